"""Laws that hold between jobs, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reglens.plans import analytics, dashboard, loading


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf01, odd_dir):
    return sf01 if request.param == "sf0.01" else odd_dir


def test_valid_plus_orphan_is_total(spark, tables):
    for r in dashboard.monthly_downloads(spark, tables).collect():
        assert r.orphan_downloads + r.valid_downloads == r.total_downloads
    rate = {r.month: r for r in dashboard.monthly_orphan_rate(spark, tables).collect()}
    ids = {r.month: r for r in dashboard.monthly_orphan_ids(spark, tables).collect()}
    for m, r in ids.items():
        assert r.orphan_records == rate[m].orphan_records


def test_trend_total_equals_non_orphan_fact(spark, tables):
    trend = analytics.crate_download_trend(spark, tables).agg(F.sum("downloads")).first()[0]
    flagged = dashboard.flag_orphans(spark, tables)
    valid = flagged.where(~F.col("is_orphan")).agg(F.sum("downloads")).first()[0]
    assert trend == valid


def test_quarantine_and_fact_rebuild_the_raw_table(spark, tables):
    raw = spark.read.parquet(f"{tables}/version_downloads.parquet")
    staged = loading.stage_version_downloads(spark, tables)
    rejected = loading.quarantine_invalid_downloads(spark, tables).drop("reason")
    both = staged.unionByName(rejected)
    assert both.exceptAll(raw.select(*both.columns)).count() == 0
    assert raw.select(*both.columns).exceptAll(both).count() == 0


def test_health_report_sums_match_parts(spark, tables):
    report = analytics.crate_health_report(spark, tables).agg(
        F.sum("fact_downloads"), F.sum("versions")).first()
    trend = analytics.crate_download_trend(spark, tables).agg(F.sum("downloads")).first()[0]
    versions = spark.read.parquet(f"{tables}/versions.parquet")
    crates = spark.read.parquet(f"{tables}/crates.parquet").select(F.col("id").alias("crate_id"))
    in_crates = versions.join(crates, "crate_id", "left_semi").count()
    assert report[0] == (trend or 0)
    assert report[1] == in_crates


def test_category_downloads_grow_towards_the_root(spark, tables):
    rows = {r.slug: r for r in analytics.category_downloads(spark, tables).collect()}
    for slug, r in rows.items():
        if "::" in slug:
            parent = rows.get(slug.rsplit("::", 1)[0])
            if parent is not None:
                assert parent.crates >= r.crates and parent.downloads >= r.downloads


def test_growth_agrees_with_trend(spark, tables):
    import datetime as dt
    trend = {(r.crate_id, r.month): r.downloads for r in analytics.crate_download_trend(spark, tables).collect()}
    for r in analytics.download_growth_mom(spark, tables).collect():
        prev_month = (r.month.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
        assert r.downloads == trend[(r.crate_id, r.month)]
        assert r.prev_downloads == trend.get((r.crate_id, prev_month))
        if r.prev_downloads:
            assert abs(r.growth_pct - (r.downloads - r.prev_downloads) * 100.0 / r.prev_downloads) < 1e-9
        else:
            assert r.growth_pct is None


def test_top_crates_ranks_are_contiguous_and_ordered(spark, tables):
    from collections import defaultdict
    per = defaultdict(list)
    for r in analytics.top_crates_per_category(spark, tables).collect():
        per[r.category_id].append(r)
    for rows in per.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 5
        for a, b in zip(rows, rows[1:]):
            assert (a.downloads, -a.crate_id) >= (b.downloads, -b.crate_id)
