"""Versions of a warehouse: all tables change together or none does, and a
refresh costs the months that it touches."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from reglens.operators import orphans, releases
from reglens.plans import monthly, warehouse
from reglens.plans.warehouse import ROLLUP, Warehouse, bootstrap, refresh
from reglens.tables import read_tables
from tests.test_plans import explain

D = dt.date
FACT = "version_id bigint, downloads bigint, date date"
AS_OF = "2024-12-01 09:41:17"


@pytest.fixture(scope="module")
def built(spark, sf001, tmp_path_factory):
    root, raw = str(tmp_path_factory.mktemp("wh")), read_tables(spark, sf001)
    bootstrap(spark, raw | {"version_downloads": raw["version_downloads"].where("date <= '2024-11-15'")}, root)
    refresh(spark, raw, root, AS_OF)
    return root, raw


def rows(wh: Warehouse) -> dict[str, list]:
    return {f"{layer}.{t}": sorted(map(str, df.collect())) for layer in warehouse.LAYERS for t, df in wh.read_layer(layer).items()}


def test_marts_after_refresh_equal_a_full_rebuild(spark, built):
    wh = Warehouse(spark, built[0])
    fact, versions = wh.read("staging", "stg_version_downloads"), wh.read("staging", "stg_versions")
    for table, want in (("monthly_downloads", orphans.monthly_downloads(fact, versions)), ("yearly_orphans", orphans.yearly_orphans(fact, versions)),
                        ("monthly_orphan_ids", orphans.monthly_orphan_ids(fact, versions)), ("top_orphans", orphans.top_orphans(fact, versions))):
        assert sorted(map(tuple, wh.read("marts", table).collect())) == sorted(map(tuple, want.collect())), table


def test_one_day_reads_one_month_of_the_fact(spark, built, monkeypatch):
    read = []
    monkeypatch.setattr(orphans, "release_months", lambda fact, f=orphans.release_months: (read.append(fact), f(fact))[1])
    edition = Warehouse(spark, built[0]).edit()
    warehouse.write_fact_days(edition, spark.createDataFrame([(1, 5, D(2024, 10, 9))], FACT))
    assert re.search(r"PartitionFilters: \[.*trunc\(date#\d+, month\).*2024-10-01", explain(read[0], "formatted"))
    assert {r[0] for r in read[0].select(F.month("date")).distinct().collect()} == {10}
    months = edition.read("marts", ROLLUP).groupBy("month").agg(F.sum("rows")).count()
    assert months == Warehouse(spark, built[0]).read("marts", ROLLUP).select("month").distinct().count()


def test_monthly_figures_follow_the_dumps(spark, tmp_path):
    """Release 2 vanishes with the second dump: its past months are restated."""
    fact = spark.createDataFrame([(1, 10, D(2024, 1, 5)), (2, 5, D(2024, 1, 6)), (2, 5, D(2024, 1, 6)), (1, 1, D(2024, 2, 1)),
                                  (9, 2, D(2024, 3, 1)), (1, 7, D(2024, 3, 2))], FACT)
    ids = spark.createDataFrame([(1,), (2,)], "id bigint")
    path = str(tmp_path)

    def apply(day, versions):
        return sorted(tuple(r) for r in monthly.apply_monthly_dump(fact.where(F.col("date") < F.lit(day)), versions, path, day).collect())

    assert apply(D(2024, 3, 1), ids) == [(D(2024, 3, 1), D(2024, 1, 1), 0, 20, 20, None), (D(2024, 3, 1), D(2024, 2, 1), 0, 1, 1, None)]
    assert apply(D(2024, 3, 1), ids) == []
    assert apply(D(2024, 4, 1), ids.where("id = 1")) == [
        (D(2024, 4, 1), D(2024, 1, 1), 10, 10, 20, 0), (D(2024, 4, 1), D(2024, 3, 1), 2, 7, 9, None)]
    want = orphans.monthly_downloads(fact, ids.where("id = 1")).select("month", *monthly.FIGURES)
    assert sorted(map(tuple, monthly.stored_monthly_figures(spark, path).collect())) == sorted(map(tuple, want.collect()))


def test_orphan_downloads_lead_back_to_packages(spark):
    """Release 1 lives; 2 was yanked in between and deleted; 3 vanished and came
    back under another flag; 4 was never in a dump."""
    history = spark.createDataFrame([
        (1, 7, "1.0", False, D(2024, 1, 1), None), (2, 7, "1.1", False, D(2024, 1, 1), D(2024, 2, 1)),
        (2, 7, "1.1", True, D(2024, 2, 1), D(2024, 3, 1)), (3, 8, "0.1", True, D(2024, 1, 1), D(2024, 2, 1)),
        (3, 8, "0.1", False, D(2024, 3, 1), None), (5, 9, "2.0", True, D(2024, 1, 1), D(2024, 2, 1))], releases.HISTORY_SCHEMA)
    fact = spark.createDataFrame([
        (1, 100, D(2024, 1, 5)), (2, 1, D(2024, 1, 31)), (2, 2, D(2024, 2, 1)), (2, 2, D(2024, 2, 1)), (2, 4, D(2024, 2, 29)),
        (2, 8, D(2024, 3, 1)), (3, 50, D(2024, 1, 5)), (4, 3, D(2024, 1, 5)), (4, 3, D(2024, 1, 6)), (5, 6, D(2024, 1, 1))], FACT)
    crates = spark.createDataFrame([(7, "seven"), (8, "eight")], "id bigint, name string")
    got = {tuple(r) for r in releases.orphan_downloads_by_crate(fact, history, crates).collect()}
    assert got == {(7, "seven", 1, 5, 17, 8), (9, None, 1, 1, 6, 6), (None, None, 1, 2, 6, 0)}
