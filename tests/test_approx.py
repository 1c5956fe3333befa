"""Approximate statistics stay within their stated bounds of exact answers."""

from __future__ import annotations

import math

from reglens.plans import analytics
from tests.conftest import duck


def test_monthly_distinct_within_five_percent(spark, sf01):
    exact = dict(duck(sf01).execute(
        "SELECT CAST(date_trunc('month', date) AS DATE), count(DISTINCT version_id) "
        "FROM version_downloads WHERE downloads >= 0 GROUP BY 1").fetchall())
    got = {r.month: r.approx_versions for r in analytics.approx_monthly_distinct_versions(spark, sf01).collect()}
    assert set(got) == set(exact)
    for m, v in exact.items():
        assert abs(got[m] - v) <= 0.05 * v


def test_quantiles_within_rank_bound(spark, sf01):
    con = duck(sf01)
    daily = {}
    for crate, total in con.execute(
            "SELECT v.crate_id, sum(f.downloads) FROM version_downloads f JOIN versions v ON v.id = f.version_id "
            "WHERE f.downloads >= 0 GROUP BY v.crate_id, f.date").fetchall():
        daily.setdefault(crate, []).append(int(total))
    got = {r.crate_id: r for r in analytics.approx_download_quantiles(spark, sf01).collect()}
    assert set(got) == set(daily)
    for crate, values in daily.items():
        values.sort()
        n = len(values)
        r = got[crate]
        assert r.days == n
        slack = max(1, int(0.01 * n))
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ok = {values[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert est in ok


def test_top_versions_bound(spark, sf01):
    totals = dict(duck(sf01).execute(
        "SELECT version_id, sum(downloads) FROM version_downloads WHERE downloads >= 0 GROUP BY 1").fetchall())
    got = analytics.approx_top_versions(spark, sf01).collect()
    assert len(got) == min(100, len(totals))
    hundredth = sorted(totals.values(), reverse=True)[len(got) - 1]
    assert len({r.version_id for r in got}) == len(got)
    for r in got:
        assert totals[r.version_id] >= 0.99 * hundredth
        assert abs(r.est_downloads - totals[r.version_id]) <= 0.01 * totals[r.version_id]
