"""Session helpers: the shared work folder and tables kept there between steps.

Jobs that write files (exports, models, streaming checkpoints) put them under
the folder named by ``spark.checkpoint.dir``. On a cluster that setting points
at shared storage every executor can reach; the library only reads it.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Folders that materialize() made in this process.
_made: list[str] = []


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session that names none gets a fresh temporary folder. On a
    cluster that would lose data when an executor is lost, so there it raises.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage before running jobs that write"
            )
        path = tempfile.mkdtemp(prefix="spendcast-")
        spark.conf.set(CHECKPOINT_CONF, path)
    return path.rstrip("/")


def _parent(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else f"{shared_dir(spark)}/spendcast/{job}"


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``, in ``out_dir`` or else under the shared folder.

    Its name starts with the time in UTC, so the newest run sorts last. Earlier
    runs and anything else in ``out_dir`` stay untouched.
    """
    return f"{_parent(spark, job, out_dir)}/run-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


#: An empty file in a run's folder which says that all its outputs are written.
FINISHED = "_FINISHED"


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as Hadoop objects."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finish_run(spark: SparkSession, path: str) -> None:
    """Marks the run folder ``path`` as complete, so that ``newest_run`` finds it."""
    place, fs = hadoop_path(spark, f"{path}/{FINISHED}")
    fs.create(place, False).close()


def newest_run(spark: SparkSession, job: str, out_dir: str | None = None) -> str | None:
    """The folder of the last complete run of ``job``, in ``out_dir`` or else under the shared folder; None without one.

    Readers that always ask here see a new run replace the one before as soon as it is complete.
    """
    place, fs = hadoop_path(spark, f"{_parent(spark, job, out_dir)}/run-*/{FINISHED}")
    found = fs.globStatus(place) or []
    return max((str(f.getPath().getParent()) for f in found), default=None)


def materialize(df: DataFrame, job: str = "steps") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it from there.

    For derived tables that later steps read several times: what lies behind
    them is computed once, the lineage is cut, later steps read only the
    columns they use, and a lost executor costs a re-read, not a recompute.
    The table stays until ``clean_up`` is called, since results may read it.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    _made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def made_tables() -> list[str]:
    """The tables that ``materialize`` wrote in this process and that are still there, in order."""
    return list(_made)


def clean_up(spark: SparkSession, tables: list[str] | None = None) -> int:
    """Delete tables that ``materialize`` wrote in this process, by default all; returns how many.

    Call it once the results of the finished jobs have been written: a
    DataFrame that still reads such a table fails afterwards.
    """
    removed = 0
    for table in made_tables() if tables is None else tables:
        if table in _made:
            _made.remove(table)
            path, fs = hadoop_path(spark, table)
            removed += bool(fs.delete(path, True))
    return removed
