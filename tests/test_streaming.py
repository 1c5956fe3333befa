"""Streams equal their batch counterparts across stops, restarts and late rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from reglens.operators import orphans
from reglens.streaming import archive_stream, orphan_rate

D = dt.date


def _tmp(name):
    return os.path.join(tempfile.mkdtemp(prefix="reglens-test-"), name)


def test_orphan_rate_stream_with_late_rows_and_restart(spark):
    schema = "version_id bigint, downloads bigint, date date"
    versions = spark.createDataFrame([(1,), (2,)], "id bigint")
    batches = [
        [(1, 10, D(2024, 1, 5)), (9, 1, D(2024, 1, 6)), (1, -1, D(2024, 1, 7))],
        [(2, 5, D(2024, 2, 1)), (9, 3, D(2024, 2, 2)), (2, None, D(2024, 2, 3))],
        [(1, 7, D(2024, 1, 30)), (8, 1, D(2023, 12, 31))],   # late rows of earlier months
        [(1, 1, D(2024, 2, 9)), (1, 1, D(2024, 2, 9))],      # repeated rows count twice
    ]
    source, result, ckpt = _tmp("src"), _tmp("out"), _tmp("ckpt")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/b{i}")
        if i in (1, 3):   # stop and restart twice
            orphan_rate.stream_monthly_orphan_rate(spark, f"{source}/b*", versions, result, ckpt,
                                                   max_files_per_trigger=1).awaitTermination()
    got = [tuple(r) for r in orphan_rate.read_monthly_orphan_rate(spark, result).collect()]
    all_rows = spark.createDataFrame([r for b in batches for r in b], schema).where("downloads >= 0")
    want = [tuple(r) for r in orphans.monthly_orphan_rate(all_rows, versions).collect()]
    assert got == want
    assert got[0] == (D(2023, 12, 1), 1, 1, 100.0)


def test_a_day_in_several_files_and_batches_keeps_all_rows(spark):
    source, target, ckpt = _tmp("parts"), _tmp("fact"), _tmp("ckpt")
    for part in range(3):
        folder = f"{source}/2024-07-01.csv/{part}"
        os.makedirs(folder)
        with open(f"{folder}/part-{part}.csv", "w") as fh:
            fh.write("version_id,downloads\n" + "".join(f"{part},{n}\n" for n in range(5)))
    archive_stream.stream_archive_days(spark, source, target, ckpt, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(target)
    assert got.count() == 15 and [r[0] for r in got.select("date").distinct().collect()] == [D(2024, 7, 1)]


def test_a_restated_file_replaces_its_rows(spark):
    """Another folder brings a day again: in a later batch, and twice in one."""
    source, target, ckpt = _tmp("files"), _tmp("fact"), _tmp("ckpt")
    for i, body in enumerate(["1,5\n2,6\n", "1,7\n", "1,8\n3,9\n"]):
        os.makedirs(f"{source}/{i}")
        with open(f"{source}/{i}/2024-07-01.csv", "w") as fh:
            fh.write("version_id,downloads\n" + body)
        os.utime(f"{source}/{i}/2024-07-01.csv", (1_700_000_000 + i, 1_700_000_000 + i))
        with open(f"{source}/{i}/2024-07-0{i + 2}.csv", "w") as fh:
            fh.write("version_id,downloads\n4,1\n")
        if i != 1:
            archive_stream.stream_archive_days(spark, source, target, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(target).select("date", "version_id", "downloads").collect())
    assert got == [(D(2024, 7, 1), 1, 8), (D(2024, 7, 1), 3, 9), *[(D(2024, 7, d), 4, 1) for d in (2, 3, 4)]]
