"""Column functions: UTC conversion, set-literal decoding, semantic versions."""

from __future__ import annotations

import datetime as dt
import functools
import random

import pytest
from pyspark.sql import functions as F

from reglens.functions.semver import precedence_key, semver_parts
from reglens.functions.sets import set_members
from reglens.functions.time import to_utc


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata", "Pacific/Chatham"])
def test_to_utc_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [("2020-01-02 03:04:05+02",), ("2024-03-01 00:10:00-05",),
             ("2019-03-04 05:06:07.123456+05:30",), ("2024-11-03 01:30:00.5-04",),
             ("2021-06-01 00:00:00+00",), (None,)], "s string")
        got = [r[0] for r in df.select(to_utc(F.col("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [
        dt.datetime(2020, 1, 2, 1, 4, 5),
        dt.datetime(2024, 3, 1, 5, 10, 0),
        dt.datetime(2019, 3, 3, 23, 36, 7, 123456),
        dt.datetime(2024, 11, 3, 5, 30, 0, 500000),
        dt.datetime(2021, 6, 1, 0, 0, 0),
        None,
    ]


def test_set_members_decoding(spark):
    df = spark.createDataFrame(
        [('{async,"with space",Web}',), ("{}",), (None,), ('{" web",web,NULL,"NULL"}',),
         ('{"a,b","q\\"uote",back\\\\slash}',), ("{ padded , x }",), ('{dup,dup}',)], "s string")
    got = [r[0] for r in df.select(set_members("s")).collect()]
    assert got == [
        ["async", "with space", "Web"],
        [],
        None,
        [" web", "web", None, "NULL"],
        ["a,b", 'q"uote', "back\\\\slash"],
        ["padded", "x"],
        ["dup", "dup"],
    ]


def test_semver_parts(spark):
    df = spark.createDataFrame([("1.0.0-rc.1+build.5",), ("0.3.12",), ("2.0.0+meta",),
                                ("1.2",), ("1.0.0-alpha-1",), (None,)], "num string")
    p = semver_parts("num")
    got = [tuple(r) for r in df.select(*[p[k] for k in ("major", "minor", "patch", "pre", "build")]).collect()]
    assert got == [(1, 0, 0, "rc.1", "build.5"), (0, 3, 12, None, None), (2, 0, 0, None, "meta"),
                   (None, None, None, None, None), (1, 0, 0, "alpha-1", None),
                   (None, None, None, None, None)]


def _semver_cmp(a: str, b: str) -> int:
    """Semantic-version precedence, written out directly."""
    def split(v):
        core, _, pre = v.split("+")[0].partition("-")
        return [int(x) for x in core.split(".")], (pre.split(".") if pre else None)

    (ca, pa), (cb, pb) = split(a), split(b)
    if ca != cb:
        return -1 if ca < cb else 1
    if pa is None or pb is None:
        return (pa is None) - (pb is None)
    for x, y in zip(pa, pb):
        if x == y:
            continue
        xn, yn = x.isdigit(), y.isdigit()
        if xn and yn:
            return -1 if int(x) < int(y) else 1
        if xn != yn:
            return -1 if xn else 1
        return -1 if x < y else 1
    return (len(pa) > len(pb)) - (len(pa) < len(pb))


def test_precedence_key_orders_like_semver(spark):
    base = ["1.0.0", "1.0.0-alpha", "1.0.0-alpha.1", "1.0.0-alpha.beta", "1.0.0-beta",
            "1.0.0-beta.2", "1.0.0-beta.11", "1.0.0-rc.1", "0.9.9", "1.10.0", "1.2.0",
            "2.0.0-0", "2.0.0-1.a", "2.0.0-Z", "2.0.0-a", "10.0.0", "1.0.0-10", "1.0.0-9"]
    rnd = random.Random(7)
    rnd.shuffle(base)
    df = spark.createDataFrame([(v,) for v in base], "num string")
    got = [r[0] for r in df.orderBy(precedence_key("num")).collect()]
    want = sorted(base, key=functools.cmp_to_key(_semver_cmp))
    assert got == want


def test_set_members_of_any_length(spark):
    long = "ab " * 33_000
    frame = spark.createDataFrame([('{x,"' + long + '","' + r'\"' * 30_000 + '"}',)], "s string")
    assert frame.select(set_members("s")).first()[0] == ["x", long, '"' * 30_000]
