"""Hand-computed cases for the orphan figures and the load boundaries."""

from __future__ import annotations

import datetime as dt

import pytest
from reglens.operators import ecosystem, orphans
from reglens.operators.staging import stage_version_downloads

D = dt.date


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(1, 100, D(2023, 12, 30)), (2, 50, D(2023, 12, 31)), (9, 10, D(2023, 12, 31)),
            (1, 200, D(2024, 1, 1)), (9, 20, D(2024, 1, 15)), (8, 30, D(2024, 1, 15)),
            (1, 90, D(2024, 2, 1)), (1, -5, D(2024, 2, 2)), (2, None, D(2024, 2, 2))]
    return spark.createDataFrame(rows, "version_id bigint, downloads bigint, date date")


@pytest.fixture(scope="module")
def versions(spark):
    return spark.createDataFrame([(1, False), (2, True), (3, False)], "id bigint, yanked boolean")


@pytest.fixture(scope="module")
def fact(raw):
    return stage_version_downloads(raw)


def test_first_load(fact):
    rows = fact.collect()
    assert len(rows) == 7 and sum(r.downloads for r in rows) == 500


def test_orphan_rows(fact, versions):
    got = sorted(tuple(r) for r in orphans.orphan_rows(fact, versions).collect())
    assert got == [(8, 30, D(2024, 1, 15)), (9, 10, D(2023, 12, 31)), (9, 20, D(2024, 1, 15))]


def test_flag_orphans_keeps_every_row(fact, versions):
    rows = orphans.flag_orphans(fact, versions).collect()
    assert len(rows) == 7
    assert sum(r.is_orphan for r in rows) == 3
    assert all(r.is_orphan is not None for r in rows)


def test_headline(spark, fact, versions):
    crates = spark.createDataFrame([(1,)], "id bigint")
    r = orphans.orphan_headline_metrics(crates, versions, fact).first()
    assert (r.total_downloads, r.total_records) == (500, 7)
    assert r.orphan_ids == 2 and r.orphan_ids_pct == pytest.approx(200 / 3)
    assert r.orphan_downloads == 60 and r.orphan_downloads_pct == pytest.approx(12.0)
    assert r.orphan_records == 3 and r.orphan_records_pct == pytest.approx(300 / 7)
    assert (r.earliest, r.latest, r.days) == (D(2023, 12, 31), D(2024, 1, 15), 15)
    assert r.avg_orphan == pytest.approx(20.0)
    assert r.avg_all == pytest.approx(500 / 7)
    assert r.gap_pct == pytest.approx(-72.0)


def test_monthly_downloads(fact, versions):
    got = [tuple(r) for r in orphans.monthly_downloads(fact, versions).collect()]
    assert got == [(D(2023, 12, 1), 10, 150, 160, 6.25), (D(2024, 1, 1), 50, 200, 250, 20.0),
                   (D(2024, 2, 1), 0, 90, 90, 0.0)]


def test_monthly_orphan_ids_and_summary(fact, versions):
    ids = orphans.monthly_orphan_ids(fact, versions)
    assert [tuple(r) for r in ids.collect()] == [(D(2023, 12, 1), 1, 1, 10), (D(2024, 1, 1), 2, 2, 50)]
    s = orphans.monthly_orphan_summary(ids).first()
    assert (s.peak_ids, s.mean_ids, s.records_per_id) == (2, 1.5, 1.0)


def test_top_orphans_tie_break(fact, versions):
    got = [tuple(r) for r in orphans.top_orphans(fact, versions).collect()]
    assert got == [(8, 1, 30, D(2024, 1, 15), D(2024, 1, 15), 0),
                   (9, 2, 30, D(2023, 12, 31), D(2024, 1, 15), 15)]


def test_monthly_rate_and_summary(fact, versions):
    rate = orphans.monthly_orphan_rate(fact, versions)
    got = [tuple(r) for r in rate.collect()]
    assert [g[:3] for g in got] == [(D(2023, 12, 1), 3, 1), (D(2024, 1, 1), 3, 2), (D(2024, 2, 1), 1, 0)]
    s = orphans.orphan_rate_summary(rate).first()
    assert s.latest_rate == 0.0
    assert s.mean_rate == pytest.approx(100 / 3)
    assert s.peak_rate == pytest.approx(200 / 3)


def test_yearly_orphans(fact, versions):
    got = [tuple(r) for r in orphans.yearly_orphans(fact, versions).collect()]
    assert got == [(2023, 3, 1, 1, 10, 160, 33.33, 6.25), (2024, 3, 2, 2, 50, 340, 66.67, 14.7059)]


def test_empty_fact_gives_zero_and_null(spark, versions):
    empty = spark.createDataFrame([], "version_id bigint, downloads bigint, date date")
    crates = spark.createDataFrame([], "id bigint")
    r = orphans.orphan_headline_metrics(crates, versions, empty).first()
    assert (r.total_downloads, r.total_records, r.orphan_ids) == (0, 0, 0)
    assert (r.orphan_downloads_pct, r.orphan_records_pct) == (0.0, 0.0)
    assert (r.earliest, r.latest, r.days) == (None, None, 0)
    assert (r.avg_orphan, r.avg_all, r.gap_pct) == (None, None, None)
    s = orphans.orphan_rate_summary(orphans.monthly_orphan_rate(empty, versions)).first()
    assert tuple(s) == (None, None, None)


def test_rounding_is_half_even(spark):
    # 1 of 8 ids is 12.5 %, which rounds to 12.5 at 2 places; 1 of 800 is 0.125 -> 0.12.
    rows = [(i, 1, D(2024, 1, 1)) for i in range(800)]
    fact = spark.createDataFrame(rows, "version_id bigint, downloads bigint, date date")
    versions = spark.createDataFrame([(i,) for i in range(1, 800)], "id bigint")
    r = orphans.yearly_orphans(fact, versions).first()
    assert r.orphan_id_pct == 0.12


def test_figures_from_one_rollup_equal_direct_ones(spark, fact, versions):
    crates = spark.createDataFrame([(1,)], "id bigint")
    rollup = orphans.version_month_rollup(fact, versions).checkpoint(eager=True)
    pairs = [
        (orphans.monthly_downloads(fact, versions), orphans.monthly_downloads_from(rollup)),
        (orphans.monthly_orphan_ids(fact, versions), orphans.monthly_orphan_ids_from(rollup)),
        (orphans.monthly_orphan_rate(fact, versions), orphans.monthly_orphan_rate_from(rollup)),
        (orphans.yearly_orphans(fact, versions), orphans.yearly_orphans_from(rollup)),
        (orphans.top_orphans(fact, versions), orphans.top_orphans_from(rollup)),
        (orphans.orphan_headline_metrics(crates, versions, fact),
         orphans.headline_metrics_from(crates, versions, rollup)),
    ]
    for direct, shared in pairs:
        assert [tuple(r) for r in direct.collect()] == [tuple(r) for r in shared.collect()]
        assert direct.schema == shared.schema


def test_keyword_trends(spark):
    versions = spark.createDataFrame(
        [(1, 10, "{web,web,Web}"), (2, 10, "{old}"), (3, 20, "{web}"), (4, 30, None)],
        "id bigint, crate_id bigint, keywords string")
    default = spark.createDataFrame([(1,), (3,), (4,)], "version_id bigint")
    oct_, nov = dt.date(2024, 10, 5), dt.date(2024, 11, 1)
    fact = spark.createDataFrame([(1, 5, oct_), (2, 7, oct_), (3, 1, oct_), (3, 2, nov), (4, 9, nov), (99, 50, nov)],
                                 "version_id bigint, downloads bigint, date date")
    got = sorted(map(tuple, ecosystem.keyword_trends(versions, default, fact).collect()))
    first, second = dt.date(2024, 10, 1), dt.date(2024, 11, 1)
    assert got == [(first, "Web", 1, 12), (first, "web", 2, 13), (second, "web", 1, 2)]


def test_owner_churn(spark):
    at = dt.datetime
    owners = spark.createDataFrame(
        [(1, 7, 0, at(2024, 2, 1)), (1, 7, 0, at(2024, 1, 31, 23)), (2, 7, 0, at(2024, 2, 3)),
         (1, 7, 1, at(2024, 2, 9)), (1, 8, 2, at(2024, 2, 9))],
        "crate_id bigint, owner_id bigint, owner_kind int, created_at timestamp_ntz")
    got = sorted(map(tuple, ecosystem.owner_churn(owners).collect()))
    assert got == [(dt.date(2024, 1, 1), 1, 0), (dt.date(2024, 2, 1), 1, 1)]
