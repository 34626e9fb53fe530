"""Tables that are replaced as a whole, version by version.

Each version is a folder of its own, complete once Spark has written its success
marker. Readers take the newest complete one, so they never see a table half
written, and reading costs no more than the table's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendcast.session import hadoop_path


def version_path(root: str, version: int) -> str:
    return f"{root}/version={version}"


def versions(spark: SparkSession, root: str) -> list[int]:
    """The complete versions, oldest first."""
    place, fs = hadoop_path(spark, f"{version_path(root, '*')}/_SUCCESS")
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in fs.globStatus(place) or [])


def read_newest(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest version, or the newest one below ``before``; an empty table if there is none."""
    found = [v for v in versions(spark, root) if before is None or v < before]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, found[-1]))


def write_version(table: DataFrame, root: str, version: int, made: list[int]) -> None:
    """Writes ``table`` as a version; a version that a stopped run left half written is replaced.

    ``made`` lists the versions that the caller has written in this run. All but the
    last two are deleted: a reader that has just picked the one before may go on.
    """
    spark = table.sparkSession
    table.write.mode("overwrite").parquet(version_path(root, version))
    made.append(version)
    while len(made) > 2:
        place, fs = hadoop_path(spark, version_path(root, made.pop(0)))
        fs.delete(place, True)
