"""Data tests must be seen to fail: seeded faults are caught, clean data passes."""

from __future__ import annotations

from pyspark.sql import functions as F

from reglens.contracts import CONTRACTS
from reglens.operators import quality
from reglens.operators.staging import stage_all
from reglens.plans.loading import staged_tables


def test_check_unique_composite_and_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "v bigint")
    assert [tuple(r) for r in quality.check_unique(df, "v").collect()] == [(1, 2)]


def test_check_accepted_values(spark):
    df = spark.createDataFrame([(0,), (3,), (3,), (None,)], "kind bigint")
    assert [tuple(r) for r in quality.check_accepted_values(df, "kind", [0, 1, 2]).collect()] == [(3, 2)]


def test_check_relationship(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,)], "id bigint")
    assert quality.check_relationship(child, "k", parent, "id").count() == 2


def test_forbidden_names_exact_lower_case(spark):
    crates = spark.createDataFrame(
        [(1, "Claude-Bot", None), (2, " claude-bot", None), (3, "claude_bot", None), (4, "CLAUDE-BOT", None)],
        "id bigint, name string, created_at timestamp_ntz")
    got = sorted(r.id for r in quality.check_forbidden_names(crates).collect())
    assert got == [1, 4]


def test_report_lists_every_declared_test(spark, sf001):
    staged = staged_tables(spark, sf001)
    rows = quality.quality_report(staged).collect()
    declared = sum(len([t for t in CONTRACTS[tb].tests()
                        if t.check != "relationships" or t.parent in staged]) for tb in staged)
    assert len(rows) == declared + 1
    assert {(r["table"], r["check"]) for r in rows if r["check"] == "forbidden_name"} == {
        ("stg_crates", "forbidden_name")}
    fact_rel = [r for r in rows if r["table"] == "stg_version_downloads" and r["check"] == "relationships"]
    assert fact_rel[0]["severity"] == "warn" and fact_rel[0]["status"] == "warn"
    assert not [r for r in rows if r["status"] == "fail"]


def test_seeded_faults_are_caught(spark, sf001):
    staged = staged_tables(spark, sf001)
    crates = staged["stg_crates"]
    bad_crates = crates.unionByName(crates.limit(1)).unionByName(
        crates.limit(1).withColumn("id", F.lit(-1).cast("bigint")).withColumn("name", F.lit("Claude-Bot")))
    owners = staged["stg_crate_owners"]
    bad_owners = owners.unionByName(owners.limit(1).withColumn("owner_kind", F.lit(7).cast("bigint"))
                                    .withColumn("owner_id", F.lit(None).cast("bigint")))
    staged = dict(staged, stg_crates=bad_crates, stg_crate_owners=bad_owners)
    rows = {(r["table"], r["column"], r["check"]): r for r in quality.quality_report(staged).collect()}
    assert rows[("stg_crates", "id", "unique")]["status"] == "fail"
    assert rows[("stg_crates", "name", "forbidden_name")]["failures"] == 1
    assert rows[("stg_crate_owners", "owner_kind", "accepted_values")]["failures"] == 1
    assert rows[("stg_crate_owners", "owner_id", "not_null")]["failures"] == 1
    assert rows[("stg_crate_owners", "owner_id", "not_null")]["status"] == "fail"
    cv = {(r["table"], r["column"], r["constraint"]): r for r in quality.constraint_violations(
        {"stg_crates": bad_crates, "stg_crate_owners": bad_owners}).collect()}
    assert cv[("stg_crates", "id", "unique")]["violations"] == 1
    assert cv[("stg_crate_owners", "owner_id", "not_null")]["ok"] is False
    assert cv[("stg_crates", "name", "not_null")]["ok"] is True


def test_enforce_contract_statuses(spark):
    df = spark.createDataFrame([], "crate_id string, extra bigint, downloads bigint")
    got = {(r[1], r[-1]) for r in quality.enforce_contract(df, "stg_crate_downloads")}
    assert got == {("crate_id", "retyped"), ("downloads", "moved"), ("extra", "extra")}
    df2 = spark.createDataFrame([], "crate_id bigint")
    assert {(r[1], r[-1]) for r in quality.enforce_contract(df2, "stg_crate_downloads")} == {
        ("crate_id", "ok"), ("downloads", "missing")}


def test_staging_matches_contracts(spark, odd_dir):
    raw = {t: spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in
           ("crates", "versions", "dependencies", "version_downloads", "default_versions",
            "crate_downloads", "crate_owners", "users", "teams", "categories", "crates_categories")}
    for table, df in stage_all(raw).items():
        assert df.schema == CONTRACTS[table].schema or [
            (f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in CONTRACTS[table].schema]
        assert all(r[-1] == "ok" for r in quality.enforce_contract(df, table))
        if table != "stg_version_downloads":
            assert df.count() == raw[CONTRACTS[table].source].count()


def test_profile_columns(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (None, "A "), (None, None)], "x bigint, s string")
    got = {r["column"]: (r["type"], r["null_pct"], r["n_distinct"])
           for r in quality.profile_columns(df, "t").collect()}
    assert got == {"x": ("bigint", 50.0, 2), "s": ("string", 25.0, 2)}


def test_profile_empty_table(spark):
    df = spark.createDataFrame([], "d date")
    r = quality.profile_columns(df, "t").first()
    assert (r["type"], r["null_pct"], r["n_distinct"]) == ("date", None, 0)


def test_profile_columns_brute_force(spark, sf01):
    from reglens.plans.loading import profile_columns
    from tests.conftest import duck
    con = duck(sf01)
    got = {(r["table"], r["column"]): (r["null_pct"], r["n_distinct"])
           for r in profile_columns(spark, sf01).collect()}
    for table in ("versions", "version_downloads", "crate_owners"):
        cols = [c[0] for c in con.execute(f"DESCRIBE SELECT * FROM {table}").fetchall()]
        n = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        for c in cols:
            nulls, distinct = con.execute(
                f'SELECT count(*) FILTER (WHERE "{c}" IS NULL), count(DISTINCT "{c}") FROM {table}').fetchone()
            pct, nd = got[(table, c)]
            assert nd == distinct and abs(pct - nulls * 100.0 / n) < 1e-9


def test_unique_ids_are_grouped_as_numbers(spark, tmp_path):
    """A large table's ids aren't turned into text to find the repeated ones."""
    spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "id bigint").write.parquet(f"{tmp_path}/t")
    found = quality._unique_metrics(spark.read.parquet(f"{tmp_path}/t"), "stg_dependencies", ["id"])
    assert sorted(map(tuple, found.collect())) == [("stg_dependencies", "id", "dup_rows", 2), ("stg_dependencies", "id", "dup_values", 1)]
    assert "cast(id" not in found._jdf.queryExecution().optimizedPlan().toString()
