"""Bootstrap, refresh and backfill run end to end and keep their laws."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from reglens.operators.staging import stage_all
from reglens.plans.warehouse import (BackfillGap, StaleSourceError, Warehouse, adhoc_query, backfill,
                                     backfill_from_files, bootstrap_from_dump, repair_gaps,
                                     bootstrap, refresh, table_inventory, ReadOnlyQueryError)
from reglens.sources.sinks import read_days, write_days
from reglens.tables import read_tables

D = dt.date


@pytest.fixture(scope="module")
def built(spark, sf001):
    root = os.path.join(tempfile.mkdtemp(prefix="reglens-test-"), "wh")
    raw = read_tables(spark, sf001)
    earlier = dict(raw)
    earlier["version_downloads"] = raw["version_downloads"].where(F.col("date") <= F.lit(D(2024, 11, 15)))
    report = bootstrap(spark, earlier, root, build_marts=False)
    return root, raw, report


def test_bootstrap_report_and_layers(spark, built):
    root, raw, report = built
    rows = report.collect()
    assert rows and not [r for r in rows if r.status == "fail"]
    inv = {(r.table_schema, r.table_name): r.rows for r in table_inventory(spark, root).collect()}
    for name, df in raw.items():
        if name != "version_downloads":
            assert inv[("raw", name)] == df.count()
            assert inv[("staging", f"stg_{name}")] == df.count()


def test_refresh_adds_complete_days_once(spark, built):
    root, raw, _ = built
    old = Warehouse(spark, root)
    before = old.read("staging", "stg_version_downloads").count()
    refresh(spark, raw, root, "2024-12-01 09:41:17", build_marts=False)
    assert old.read("staging", "stg_version_downloads").count() == before
    fact = Warehouse(spark, root).read("staging", "stg_version_downloads")
    after = fact.count()
    want = raw["version_downloads"].where((F.col("downloads") >= 0) & (F.col("date") < F.lit(D(2024, 12, 1)))).count()
    assert after == want and after > before
    assert fact.agg(F.max("date")).first()[0] == D(2024, 11, 30)
    refresh(spark, raw, root, "2024-12-01 09:41:17", build_marts=False)
    assert Warehouse(spark, root).read("staging", "stg_version_downloads").count() == after


def test_refresh_stops_on_stale_source(spark, built):
    root, raw, _ = built
    with pytest.raises(StaleSourceError):
        refresh(spark, raw, root, "2024-12-10 00:00:00", build_marts=False)


def test_adhoc_query_is_read_only(spark, built):
    root, _, _ = built
    Warehouse(spark, root).register()
    n = adhoc_query(spark, "WITH x AS (SELECT count(*) AS n FROM staging_stg_crates) SELECT n FROM x -- all").first().n
    assert n == Warehouse(spark, root).read("staging", "stg_crates").count()
    with pytest.raises(ReadOnlyQueryError):
        adhoc_query(spark, "DROP TABLE staging_stg_crates")
    with pytest.raises(Exception):
        adhoc_query(spark, "SELECT 1; DROP TABLE staging_stg_crates")


def test_registering_leaves_catalog_tables_alone(spark, built):
    spark.sql("CREATE DATABASE IF NOT EXISTS raw")
    spark.sql("CREATE TABLE raw.crates USING parquet AS SELECT 7 AS n")
    try:
        Warehouse(spark, built[0]).register()
        assert adhoc_query(spark, "SELECT n FROM raw.crates").first().n == 7
    finally:
        spark.sql("DROP DATABASE raw CASCADE")


def test_warehouse_from_a_dump_equals_one_from_tables(spark, built, tmp_path):
    _, raw, _ = built
    for name, df in raw.items():
        (df.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(f"{tmp_path}/dump/2024-12-01/data/{name}.csv"))
    bootstrap_from_dump(spark, f"{tmp_path}/dump", f"{tmp_path}/wh")
    loaded = Warehouse(spark, f"{tmp_path}/wh")
    for table, want in stage_all(raw).items():
        got = loaded.read("staging", table)
        assert got.schema.simpleString() == want.schema.simpleString()
        if table not in ("stg_crates", "stg_versions", "stg_dependencies"):  # CSV has no NULL text
            assert got.count() == want.count() and want.exceptAll(got).isEmpty(), table


def test_backfill_from_daily_files(spark, tmp_path):
    write_days(spark.createDataFrame([(1, 5, D(2024, 2, 1))], "version_id bigint, downloads bigint, date date"),
               f"{tmp_path}/fact")
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "2024-01-31.csv").write_text("version_id,downloads\n3,4\n3,4\n")
    # A day may also be a folder of part files.
    (tmp_path / "files" / "2024-01-30.csv").mkdir()
    for part in (0, 1):
        (tmp_path / "files" / "2024-01-30.csv" / f"part-{part}.csv").write_text(f"version_id,downloads\n{part},7\n")
    loaded = backfill_from_files(spark, f"{tmp_path}/fact", f"{tmp_path}/files", to_date=D(2024, 1, 30))
    assert [tuple(r) for r in loaded.collect()] == [(D(2024, 1, 31), 2), (D(2024, 1, 30), 2)]
    assert read_days(spark, f"{tmp_path}/fact").count() == 5


def test_backfill_stops_at_first_missing_day(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="reglens-test-"), "fact")
    schema = "version_id bigint, downloads bigint, date date"
    write_days(spark.createDataFrame([(1, 5, D(2024, 2, 1))], schema), path)
    archive = spark.createDataFrame([("2024-01-31.csv", 1, -2), ("2024-01-31.csv", 1, -2),
                                     ("2024-01-29.csv", 3, 3)],
                                    "file_name string, version_id bigint, downloads bigint")
    with pytest.raises(BackfillGap) as gap:
        backfill(spark, path, archive, days=2)
    assert gap.value.missing == D(2024, 1, 30)
    assert [tuple(r) for r in gap.value.loaded.collect()] == [(D(2024, 1, 31), 2)]
    got = sorted(tuple(r) for r in read_days(spark, path).collect())
    assert got == [(1, -2, D(2024, 1, 31)), (1, -2, D(2024, 1, 31)), (1, 5, D(2024, 2, 1))]


def test_gaps_are_filled_once(spark, tmp_path):
    """A day with rows stays, one without a file is reported, and archives may name folders."""
    schema = "version_id bigint, downloads bigint, date date"
    write_days(spark.createDataFrame([(1, 5, D(2024, 2, 1)), (1, 5, D(2024, 2, 3)), (1, 5, D(2024, 2, 6))], schema), f"{tmp_path}/f")
    archive = spark.createDataFrame([("old/2024-02-02.csv", 1, -2), ("old/2024-02-02.csv", 1, -2), ("2024-02-03.csv", 3, 3), ("2024-02-05.csv", 4, 4),
                                     ("2024-01-31.csv", 3, 3)], "file_name string, version_id bigint, downloads bigint")
    got = sorted(map(tuple, repair_gaps(spark, f"{tmp_path}/f", archive).collect()))
    assert got == [(D(2024, 2, 2), True, 2), (D(2024, 2, 4), False, 0), (D(2024, 2, 5), True, 1)]
    assert read_days(spark, f"{tmp_path}/f").count() == 6
    assert list(map(tuple, repair_gaps(spark, f"{tmp_path}/f", archive).collect())) == [(D(2024, 2, 4), False, 0)]
