"""Release history, uptake, held-back requirements and lookalike names by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from reglens.operators import names, releases

D = dt.date
VERSIONS = "id bigint, crate_id bigint, num string, num_no_build string, yanked boolean, created_at timestamp_ntz"


def dump_of(spark, *rows):
    return spark.createDataFrame([(i, c, n, n, y, dt.datetime(2024, 1, 1)) for i, c, n, y in rows], VERSIONS)


def test_release_history(spark, tmp_path):
    path = f"{tmp_path}/history"

    def apply(day, *rows):
        releases.apply_release_dump(dump_of(spark, *rows), path, day)
        return sorted((tuple(r) for r in releases.read_release_history(spark, path).collect()), key=str)

    a, b, c = D(2024, 1, 1), D(2024, 2, 1), D(2024, 3, 1)
    apply(a, (1, 9, "1.0.0", False), (2, 9, "1.1.0", False), (3, 9, "1.2.0", False))
    apply(b, (1, 9, "1.0.0", False), (2, 9, "1.1.0", True))
    newest = [(1, 9, "1.0.0", False), (3, 9, "1.2.0", False)]
    got = apply(c, *newest)
    assert got == sorted([(1, 9, "1.0.0", False, a, None), (2, 9, "1.1.0", False, a, b), (2, 9, "1.1.0", True, b, c),
                          (3, 9, "1.2.0", False, a, b), (3, 9, "1.2.0", False, c, None)], key=str)
    assert apply(c, *newest) == got
    with pytest.raises(ValueError):
        apply(D(2024, 4, 1))


def test_release_uptake(spark):
    at = dt.datetime
    versions = spark.createDataFrame(
        [(1, 9, "1.0.0", "1.0.0", False, at(2023, 1, 1)), (2, 9, "2.0.0", "2.0.0", False, at(2024, 1, 2, 5)),
         (3, 9, "3.0.0", "3.0.0", True, at(2024, 1, 3)), (4, 8, "1.0.0", "1.0.0", False, at(2024, 1, 2))], VERSIONS)
    fact = spark.createDataFrame(
        [(1, 10, D(2024, 1, 1)), (1, 5, D(2024, 1, 2)), (2, 5, D(2024, 1, 2)), (1, 4, D(2024, 1, 4)),
         (2, 3, D(2024, 1, 4)), (2, 3, D(2024, 1, 4)), (4, 1, D(2024, 1, 4)), (77, 9, D(2023, 1, 1))],
        "version_id bigint, downloads bigint, date date")
    got = sorted(map(tuple, releases.release_uptake(versions, fact).collect()))
    assert got == [(2, 9, "2.0.0", D(2024, 1, 2), D(2024, 1, 4), 2), (3, 9, "3.0.0", D(2024, 1, 3), None, None)]


@pytest.mark.parametrize("latest, admitted, excluded", [
    ("0.2.5", ["^0.2.1", "0.2", "0", "*", "~0.2", ">=0.2, <0.3", "0.2.*", "^0.2.5-rc.1", ">0.2.5-rc.1", "=0.2"],
     ["^0.2.6", "0.1", "~0.1", "=0.2.4", ">0.2", "<0.2.5-rc.1", "0.3.*", ">=0.2,<0.2.5", "=0.2.5-rc.1"]),
    ("0.3.0", ["^0.3", "<= 0.3"], ["^0.2.1", "^0.0"]),
    ("1.2.9", ["1", "^1.2.3", "~1.2.3", ">1.1", "1.*", "=1.2.9+build.1-x"], [">1.2", "~1.1", "^2", "^0", "<1.2"]),
])
def test_outdated_dependencies(spark, latest, admitted, excluded):
    versions = dump_of(spark, (1, 7, latest, False), (2, 7, "9.0.0-beta.1", False), (3, 7, "9.0.0", True),
                       (4, 8, "1.0.0", False))
    deps = spark.createDataFrame([(i, 4, 7, r) for i, r in enumerate(admitted + excluded)],
                                 "id bigint, version_id bigint, crate_id bigint, req string")
    default = spark.createDataFrame([(8, 4)], "crate_id bigint, version_id bigint")
    got = releases.outdated_dependencies(deps, default, versions).collect()
    assert sorted(r.req for r in got) == sorted(excluded)
    assert {(r.crate_id, r.required_id, r.latest_num) for r in got} == {(8, 7, latest)}


def alike(a: str, b: str) -> bool:
    a, b = sorted((a.lower(), b.lower()), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_lookalikes_match_comparison_of_all_names(spark):
    texts = ["serde", "Serde", "serd", "serdee", "sedre", "xerde", "a", "b", "", "ab", "ba", "aab", "é", "é-", "tokio", "t0kio"]
    crates = [(i, t) for i, t in enumerate(texts, 1)]
    downloads = {i: i * 7 % 5 for i, _ in crates if i != 3}
    expected = []
    for i, t in crates:
        own = downloads.get(i, 0)
        better = [(downloads.get(j, 0), -j, u) for j, u in crates if alike(t, u) and downloads.get(j, 0) > own]
        if better:
            n, j, u = max(better)
            expected.append((i, t, own, -j, u, n))
    got = names.lookalike_crates(spark.createDataFrame(crates, "id bigint, name string"),
                                 spark.createDataFrame(list(downloads.items()), "crate_id bigint, downloads bigint"))
    assert sorted(map(tuple, got.collect())) == expected
