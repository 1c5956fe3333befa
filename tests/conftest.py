"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import math
import os

import pytest

from reglens.session import build_session

TABLES = ("crates", "versions", "dependencies", "version_downloads", "download_archive",
          "default_versions", "crate_downloads", "crate_owners", "users", "teams",
          "categories", "crates_categories")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", app_name="reglens-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_dir()}/odd"


def duck(tables_dir: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)
    return cols, rows


def assert_matches_sql(df, con, sql: str) -> None:
    """The DataFrame and the reference SQL return the same columns and rows."""
    cols, expected = sql_rows(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_of(df)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
