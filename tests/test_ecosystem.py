"""Ecosystem jobs against brute-force versions written directly in Python."""

from __future__ import annotations

import functools
import json
from collections import defaultdict

import pytest

from reglens.functions.time import to_utc
from reglens.plans import analytics
from tests.test_functions import _semver_cmp


def test_latest_versions_brute_force(spark, odd_dir):
    from pyspark.sql import functions as F
    rows = (spark.read.parquet(f"{odd_dir}/versions.parquet")
                 .select("id", "crate_id", "num", "num_no_build", "yanked",
                         to_utc(F.col("created_at")).alias("ts")).collect())
    per = defaultdict(list)
    for r in rows:
        if r.yanked == "f":
            per[r.crate_id].append(r)

    def cmp(a, b):
        c = _semver_cmp(a.num_no_build, b.num_no_build)
        if c:
            return c
        if a.ts != b.ts:
            return -1 if (a.ts or 0) < (b.ts or 0) else 1
        return -1 if a.id < b.id else (a.id > b.id)

    want = {c: max(rs, key=functools.cmp_to_key(cmp)) for c, rs in per.items()}
    got = {r.crate_id: (r.version_id, r.num) for r in analytics.latest_versions(spark, odd_dir).collect()}
    assert got == {c: (r.id, r.num) for c, r in want.items()}


def _pg_members(text):
    """Split a set literal by hand, character by character."""
    body = text.strip()[1:-1]
    out, cur, quoted, was_quoted, i = [], "", False, False, 0
    while i < len(body):
        ch = body[i]
        if quoted:
            if ch == "\\":
                i += 1
                cur += body[i]
            elif ch == '"':
                quoted = False
            else:
                cur += ch
        elif ch == '"':
            quoted, was_quoted, cur = True, True, ""
        elif ch == ",":
            out.append(cur if was_quoted else (None if cur.strip().upper() == "NULL" else cur.strip()))
            cur, was_quoted = "", False
        else:
            if not was_quoted:
                cur += ch
        i += 1
    if body.strip():
        out.append(cur if was_quoted else (None if cur.strip().upper() == "NULL" else cur.strip()))
    return out


def test_explode_set_brute_force(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/versions.parquet").select("id", "keywords").collect()
    want = sorted((r.id, i + 1, m) for r in rows if r.keywords is not None
                  for i, m in enumerate(_pg_members(r.keywords)))
    got = sorted(tuple(r) for r in analytics.explode_set(spark, odd_dir).collect())
    assert got == want


def test_explode_features_brute_force(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/versions.parquet").select("id", "features").collect()
    want = []
    for r in rows:
        if r.features is None:
            continue
        for feat, items in json.loads(r.features).items():
            if not items:
                want.append((r.id, feat, None))
            for item in items or []:
                want.append((r.id, feat, item))
    key = lambda t: (t[0], t[1], t[2] or "")
    got = sorted((tuple(r) for r in analytics.explode_features(spark, odd_dir).collect()), key=key)
    assert got == sorted(want, key=key)


def test_health_report_parts(spark, sf01):
    report = {r.crate_id: r for r in analytics.crate_health_report(spark, sf01).collect()}
    crates = spark.read.parquet(f"{sf01}/crates.parquet").count()
    assert len(report) == crates
    latest = {r.crate_id: r.num for r in analytics.latest_versions(spark, sf01).collect()}
    normal = {r.crate_id: r.dependents for r in analytics.reverse_dependencies(spark, sf01).collect()
              if r.kind == 0}
    trend = defaultdict(int)
    for r in analytics.crate_download_trend(spark, sf01).collect():
        trend[r.crate_id] += r.downloads
    for cid, r in report.items():
        assert r.latest_num == latest.get(cid)
        assert r.normal_dependents == normal.get(cid, 0)
        assert r.fact_downloads == trend.get(cid, 0)
        assert 0 <= r.yanked_versions <= r.versions


def test_category_laws(spark, sf01):
    rows = analytics.category_rollup(spark, sf01).collect()
    by_slug = {r.slug: r for r in rows}
    for r in rows:
        assert r.total_crates >= r.direct_crates
        if "::" in r.slug:
            parent = r.slug.rsplit("::", 1)[0]
            if parent in by_slug:
                assert by_slug[parent].total_crates >= r.total_crates


def test_keyword_downloads_brute_force(spark, odd_dir):
    versions = {r.id: r for r in spark.read.parquet(f"{odd_dir}/versions.parquet").collect()}
    defaults = spark.read.parquet(f"{odd_dir}/default_versions.parquet").collect()
    per_pkg = defaultdict(int)
    for r in spark.read.parquet(f"{odd_dir}/version_downloads.parquet").collect():
        if r.downloads is not None and r.downloads >= 0 and r.version_id in versions:
            per_pkg[versions[r.version_id].crate_id] += r.downloads
    kw_pkgs = defaultdict(set)
    for d in defaults:
        v = versions.get(d.version_id)
        if v is None or v.keywords is None:
            continue
        for m in _pg_members(v.keywords):
            if m is not None:
                kw_pkgs[m].add(d.crate_id)
    want = {k: (len(p), sum(per_pkg.get(c, 0) for c in p)) for k, p in kw_pkgs.items()}
    got = {r.keyword: (r.crates, r.downloads) for r in analytics.keyword_downloads(spark, odd_dir).collect()}
    assert got == want


def test_release_cadence_hot_package(spark):
    import datetime as dt
    import random
    import statistics
    from reglens.operators.ecosystem import release_cadence
    rnd = random.Random(3)
    base = dt.datetime(2020, 1, 1)
    rows, rid = [], 0
    for crate, n in ((1, 900), (2, 3), (3, 1), (4, 40)):
        for _ in range(n):
            rid += 1
            # Whole minutes, so some releases of a package share a timestamp.
            rows.append((rid, crate, base + dt.timedelta(minutes=rnd.randrange(0, 5000))))
    df = spark.createDataFrame(rows, "id bigint, crate_id bigint, created_at timestamp_ntz")
    got = {r.crate_id: r for r in release_cadence(df).collect()}
    for crate in (1, 2, 4):
        ts = sorted((t, i) for i, c, t in rows if c == crate)
        gaps = [(b[0] - a[0]).total_seconds() / 86400 for a, b in zip(ts, ts[1:])]
        r = got[crate]
        assert r.versions == len(ts)
        assert abs(r.median_gap_days - statistics.median(gaps)) < 1e-12
    assert 3 not in got


@pytest.mark.parametrize("parts", ["3", "16"])
def test_exact_median_across_partitions(spark, parts):
    import random
    import statistics
    from reglens.operators.ecosystem import exact_median
    rnd = random.Random(11)
    rows = [(1, float(rnd.randrange(50))) for _ in range(1001)]          # dominant key, odd count
    rows += [(2, float(v)) for v in (5, 1, 3, 3)]                        # even count with a repeat
    rows += [(3, 7.0)]                                                   # single value
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        df = spark.createDataFrame(rows, "k bigint, v double")
        got = {r.k: r.median for r in exact_median(df, "k", "v").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    for k in (1, 2, 3):
        assert got[k] == statistics.median([v for kk, v in rows if kk == k])


def test_set_decoding_of_dependency_features(spark, odd_dir):
    from reglens.operators.ecosystem import explode_set
    deps = spark.read.parquet(f"{odd_dir}/dependencies.parquet").select("id", "features")
    want = sorted((r.id, i + 1, m) for r in deps.collect() if r.features is not None
                  for i, m in enumerate(_pg_members(r.features)))
    got = sorted(tuple(r) for r in explode_set(deps, "features").collect())
    assert got == want
