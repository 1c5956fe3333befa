"""Dump CSV reading, the dump layout rule, and the table sinks."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from reglens.operators.staging import stage_crates
from reglens.sources.sinks import read_days, replace_table, write_days


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_replace_table_leaves_nothing_behind(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="reglens-test-"), "t")
    replace_table(spark.createDataFrame([(1, "x")], "a bigint, b string"), path)
    replace_table(spark.createDataFrame([(2.5,)], "c double"), path)
    df = spark.read.parquet(path)
    assert df.columns == ["c"] and [r.c for r in df.collect()] == [2.5]


def test_write_days_replaces_only_batch_days(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="reglens-test-"), "fact")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    schema = "version_id bigint, downloads bigint, date date"
    write_days(spark.createDataFrame([(1, 1, d1), (2, 2, d2)], schema), path)
    batch = spark.createDataFrame([(3, 3, d2), (3, 3, d2)], schema)
    write_days(batch, path)
    write_days(batch, path)
    got = sorted(tuple(r) for r in read_days(spark, path).collect())
    assert got == [(1, 1, d1), (3, 3, d2), (3, 3, d2)]
