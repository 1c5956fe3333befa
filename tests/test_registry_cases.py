"""Hand-computed cases of owner, counter, licence and download figures.  All
accounts, packages and counts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from reglens.operators import ecosystem, timeseries

D, T = dt.date, dt.datetime
FACT = "version_id bigint, downloads bigint, date date"
OWNERS = "crate_id bigint, owner_id bigint, owner_kind bigint, created_at timestamp_ntz, created_by bigint"


def rows(df) -> set[tuple]:
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


def accounts(spark):
    """Users 1 (live), 2 and 3 (deleted), and team 1, whose id a user shares."""
    users = spark.createDataFrame([(1, 50, "ann"), (2, -1, "gone"), (3, 0, "lost")], "id bigint, gh_id bigint, gh_login string")
    teams = spark.createDataFrame([(1, "github:org:core")], "id bigint, login string")
    owned = [(10, 1, 0, T(2020, 1, 2), None), (10, 2, 0, T(2020, 1, 1), 1), (11, 2, 0, T(2021, 1, 1), None), (11, 3, 0, T(2021, 1, 2), 2),
             (12, 1, 1, T(2022, 1, 1), 1), (12, 2, 0, T(2022, 1, 1), 1), (13, 1, 0, T(2019, 1, 1), 1), (14, 9, 0, T(2019, 1, 1), 1)]
    return spark.createDataFrame(owned, OWNERS), users, teams


def test_owners(spark):
    owners, users, teams = accounts(spark)
    named = {(r.crate_id, r.owner_id, r.owner_kind): (r.login, r.deleted_user) for r in ecosystem.resolve_owners(owners, users, teams).collect()}
    assert len(named) == 8
    assert named[10, 1, 0] == named[13, 1, 0] == ("ann", False) and named[11, 3, 0] == ("lost", True)
    assert named[12, 1, 1][0] == "github:org:core" and not named[12, 1, 1][1] and named[14, 9, 0][0] is None


def test_owner_portfolio(spark):
    owners, users, teams = accounts(spark)
    lifetime = spark.createDataFrame([(10, 100), (11, 20), (12, 3)], "crate_id bigint, downloads bigint")
    assert rows(ecosystem.owner_portfolio(owners.unionByName(owners.limit(1)), users, teams, lifetime)) == {
        (0, 1, "ann", 2, 100, T(2019, 1, 1)), (0, 2, "gone", 3, 123, T(2020, 1, 1)), (0, 3, "lost", 1, 20, T(2021, 1, 2)),
        (1, 1, "github:org:core", 1, 3, T(2022, 1, 1)), (0, 9, None, 1, 0, T(2019, 1, 1))}


def test_abandoned_crates(spark):
    """A live user, a team or an unknown account keeps a package from being abandoned."""
    owners, users, _ = accounts(spark)
    crates = spark.createDataFrame([(i, f"c{i}") for i in range(10, 16)], "id bigint, name string")
    assert rows(ecosystem.abandoned_crates(crates, owners, users)) == {(11, "c11", 2)}


def test_licences_and_editions(spark):
    versions = spark.createDataFrame(
        [(1, 10, "MIT", "2018", T(2020, 5, 1)), (2, 10, "Apache-2.0", "2021", T(2021, 12, 31, 23, 59)), (3, 11, "MIT", "2021", T(2021, 1, 1)),
         (4, 12, None, None, T(2021, 6, 1)), (5, 13, "MIT", "2021", T(2021, 6, 1))],
        "id bigint, crate_id bigint, license string, edition string, created_at timestamp_ntz")
    default = spark.createDataFrame([(10, 2), (11, 3), (12, 4), (13, 5)], "crate_id bigint, version_id bigint")
    assert rows(ecosystem.license_mix(default, versions)) == {("MIT", 2, 50.0), ("Apache-2.0", 1, 25.0), (None, 1, 25.0)}
    assert rows(ecosystem.edition_adoption(versions)) == {(2020, "2018", 1, 100.0), (2021, "2021", 3, 75.0), (2021, None, 1, 25.0)}


def test_counters_that_disagree(spark):
    """Each kind of counter is right once and stale once; a package without releases counts 0."""
    categories = spark.createDataFrame([(1, 2), (2, 5), (3, 0)], "id bigint, crates_cnt bigint")
    links = spark.createDataFrame([(10, 1), (11, 1), (11, 1), (10, 2)], "crate_id bigint, category_id bigint")
    default = spark.createDataFrame([(10, 1, 2), (11, 3, 4), (12, 9, 1)], "crate_id bigint, version_id bigint, num_versions bigint")
    lifetime = spark.createDataFrame([(10, 30), (11, 6), (12, None)], "crate_id bigint, downloads bigint")
    versions = spark.createDataFrame([(1, 10, 10), (2, 10, 20), (3, 11, 5)], "id bigint, crate_id bigint, downloads bigint")
    assert rows(ecosystem.reconcile_counters(categories, links, default, lifetime, versions)) == {
        ("categories.crates_cnt", 2, 5, 1), ("default_versions.num_versions", 11, 4, 1), ("default_versions.num_versions", 12, 1, 0),
        ("crate_downloads.downloads", 11, 6, 5), ("crate_downloads.downloads", 12, None, 0)}


def test_yanked_downloads(spark):
    days = spark.createDataFrame([(1, 30, D(2024, 1, 1)), (2, 10, D(2024, 1, 31)), (9, 99, D(2024, 1, 1)), (2, 0, D(2024, 2, 1))], FACT)
    versions = spark.createDataFrame([(1, False), (2, True)], "id bigint, yanked boolean")
    assert rows(ecosystem.yanked_downloads_monthly(days, versions)) == {(D(2024, 1, 1), 10, 30, 25.0), (D(2024, 2, 1), 0, 0, None)}


def test_dependency_kinds(spark):
    needs = spark.createDataFrame([(1, 0, True), (1, 0, False), (1, 1, False), (1, 2, False), (2, 0, True)],
                                  "version_id bigint, kind bigint, optional boolean")
    default = spark.createDataFrame([(10, 1), (11, 3)], "crate_id bigint, version_id bigint")
    assert rows(ecosystem.dependency_kind_mix(needs, default)) == {(10, 2, 1, 1, 25.0), (11, 0, 0, 0, None)}


def test_forecast_and_anomalies(spark):
    """Package 10 grows by 10 a month, 11 skips one; a day of 100 stands out from 1, 2, 3."""
    versions = spark.createDataFrame([(1, 10), (2, 11)], "id bigint, crate_id bigint")
    months = [(1, 10, D(2024, 1, 5)), (1, 20, D(2024, 2, 5)), (1, 30, D(2024, 3, 5)), (1, 999, D(2024, 4, 5)), (2, 9, D(2024, 1, 1)), (2, 3, D(2024, 3, 1))]
    got = {r.crate_id: (round(r.slope, 9), round(r.forecast, 9)) for r in timeseries.download_forecast(spark.createDataFrame(months, FACT), versions).collect()}
    assert got == {10: (10.0, 40.0), 11: (-3.0, 0.0)}  # 9, 0, 3: the line meets -2 in April
    days = [(1, n, D(2024, 1, i)) for i, n in enumerate([1, 2, 3, 2, 100], 1)] + [(2, 5, D(2024, 1, i)) for i in range(1, 5)] + [(2, 90, D(2024, 1, 5))]
    days += [(1, 1, D(2024, 1, 6)), (1, 3, D(2024, 1, 7))]  # 1 1 2 2 3 3 100: median 2, deviations 0 0 1 1 1 1 98
    assert rows(timeseries.download_anomalies(spark.createDataFrame(days, FACT), versions)) == {(10, D(2024, 1, 5), 100, 2.0, 1.0, 98.0)}
