"""Session helpers: the shared checkpoint folder, scratch paths, concurrent jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from reglens.session import checkpoint_root, collect_concurrently, scratch_path


def test_checkpoint_root_is_reused(spark):
    first = checkpoint_root(spark)
    assert first and checkpoint_root(spark) == first
    assert spark.sparkContext.getCheckpointDir() == first


def test_scratch_paths_are_new_and_under_the_root(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b
    assert a.startswith(checkpoint_root(spark).rstrip("/")) and b.startswith(checkpoint_root(spark).rstrip("/"))


def test_collect_concurrently_keeps_order(spark):
    frames = [spark.range(n).agg(F.sum("id").alias("s")) for n in range(1, 12)]
    got = [rows[0].s for rows in collect_concurrently(frames)]
    assert got == [n * (n - 1) // 2 for n in range(1, 12)]
    assert collect_concurrently([]) == []
