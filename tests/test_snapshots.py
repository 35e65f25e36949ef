"""Published versions: what readers see before, during and after a publication."""

import tempfile

import pytest
from pyspark.sql import functions as F

from encore.sources.snapshots import current_version, publish_snapshot, read_snapshot, version_history


def numbers(spark, values):
    return spark.createDataFrame([(v,) for v in values], "n INT")


def test_versions_are_complete_or_absent(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert current_version(spark, root) is None and version_history(spark, root).count() == 0
    publish_snapshot({"a": numbers(spark, [1, 1, 2, None]), "b": numbers(spark, [5])}, root)
    # the second table fails after the first one was written
    broken = numbers(spark, [1]).select(F.raise_error(F.lit("made-up failure")).cast("int").alias("n"))
    with pytest.raises(Exception, match="made-up failure"):
        publish_snapshot({"a": numbers(spark, [9]), "b": broken}, root)
    assert current_version(spark, root) == 1 and read_snapshot(spark, root, "a").count() == 4
    publish_snapshot({"a": numbers(spark, [1, 2, 2, None, None]), "c": numbers(spark, [])}, root)
    assert {tuple(r) for r in version_history(spark, root).collect()} == {
        (1, "a", 4, 4, 0, False), (1, "b", 1, 1, 0, False), (2, "a", 5, 2, 1, True), (2, "c", 0, 0, 0, True)
    }
    assert [r["n"] for r in read_snapshot(spark, root, "b", version=1).collect()] == [5]
    with pytest.raises(LookupError):
        read_snapshot(spark, root, "b")
