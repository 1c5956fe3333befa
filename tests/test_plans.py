"""Plan shapes: anti joins for orphans, filters and column pruning at the
scan, top-k without a global sort, and no Python UDF anywhere."""

from __future__ import annotations

import contextlib
import io

import pytest

from reglens.operators import staging
from reglens.plans import analytics, dashboard, loading
from reglens.tables import read_table


def explain(df, mode: str) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def plan(df) -> str:
    return explain(df, "simple")


def optimized(df) -> str:
    text = explain(df, "extended")
    return text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]


def test_orphan_rows_is_an_anti_join(spark, sf01):
    p = plan(dashboard.orphan_rows(spark, sf01))
    assert "LeftAnti" in p


def test_fact_filter_reaches_the_scan(spark, sf01):
    p = plan(staging.stage_version_downloads(read_table(spark, sf01, "version_downloads")))
    assert "PushedFilters: [IsNotNull(downloads), GreaterThanOrEqual(downloads,0)]" in p


def test_versions_scan_is_pruned(spark, sf01):
    p = plan(dashboard.monthly_downloads(spark, sf01))
    scans = [line for line in p.splitlines() if "FileScan parquet" in line and "versions" in line]
    assert scans and all("ReadSchema: struct<id:bigint>" in line for line in scans)


def test_fact_is_aggregated_before_the_join(spark, sf01):
    p = optimized(dashboard.monthly_downloads(spark, sf01))
    join_at = p.find("Join")
    assert p.find("Aggregate", join_at) > join_at


def test_top_orphans_takes_top_k(spark, sf01):
    assert "TakeOrderedAndProject" in plan(dashboard.top_orphans(spark, sf01))


@pytest.mark.parametrize("job", [dashboard.orphan_headline_metrics, dashboard.yearly_orphans,
                                 analytics.crate_download_trend, analytics.latest_versions,
                                 analytics.explode_set, analytics.explode_features,
                                 analytics.category_downloads, loading.stage_versions])
def test_no_python_udf(spark, sf01, job):
    p = plan(job(spark, sf01))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_yearly_distinct_counts_need_no_expand(spark, sf01):
    p = optimized(dashboard.yearly_orphans(spark, sf01))
    assert "Expand" not in p
