"""Tables replaced version by version."""

from __future__ import annotations

from spendcast.session import run_dir
from spendcast.sources import versions


def test_readers_get_the_newest_complete_version(spark):
    root = run_dir(spark, "versions")
    schema = spark.range(1).schema
    assert versions.read_newest(spark, root, schema).count() == 0
    made: list[int] = []
    for version in (0, 1, 2, 10):
        versions.write_version(spark.range(version + 1), root, version, made)
    assert versions.versions(spark, root) == [2, 10]
    assert versions.read_newest(spark, root, schema).count() == 11
    assert versions.read_newest(spark, root, schema, before=10).count() == 3
    versions.write_version(spark.range(5), root, 10, [])  # a batch that runs again
    assert versions.read_newest(spark, root, schema).count() == 5
