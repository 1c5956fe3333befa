"""Data tests, contract enforcement and column profiles.

A check returns the offending rows or values; it passes when it returns none.
``quality_report`` runs every declared test of the staged tables as one Spark
job: per table, one fused aggregate answers all not-null, accepted-values and
forbidden-name tests; each unique test is one grouped count and each
relationship one anti join.  Only per-test counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reglens.contracts import FACT_TABLE, FORBIDDEN_NAMES, FORBIDDEN_REASON, contract_for
from reglens.session import collect_concurrently


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (all columns, repeats kept)."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Each value (or key combination without NULL members) occurring more
    than once, with its row count as ``n_records``."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (df.where(present).groupBy(*cols)
              .agg(F.count(F.lit(1)).alias("n_records"))
              .where(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Each non-NULL value outside ``values``, with its row count."""
    vals = list(values)
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(vals))
              .groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("n_records")))


def check_relationship(child: DataFrame, column: str, parent: DataFrame,
                       parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (repeats kept)."""
    keys = parent.select(F.col(parent_column).alias("__key")).where(F.col("__key").isNotNull())
    return (child.where(F.col(column).isNotNull())
                 .join(keys, F.col(column) == F.col("__key"), "left_anti"))


def check_forbidden_names(crates: DataFrame, names: Iterable[str] = FORBIDDEN_NAMES,
                          reason: str = FORBIDDEN_REASON) -> DataFrame:
    """Packages whose lower-cased name equals a banned name exactly."""
    banned = [n.lower() for n in names]
    return (crates.where(F.lower(F.col("name")).isin(banned))
                  .select("id", "name", "created_at", F.lit(reason).alias("failure_reason")))


# ---------------------------------------------------------------------------
# contract enforcement

def enforce_contract(df: DataFrame, table: str) -> list[tuple]:
    """Compare a staged frame's columns with its contract.

    One row per contract column: (table, column, position, expected_type,
    actual_type, status) with status ok, missing, retyped or moved; and one
    ``extra`` row per column the contract lacks.
    """
    contract = contract_for(table)
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    actual_pos = {name: (i + 1, t) for i, (name, t) in enumerate(actual)}
    rows = []
    for i, col in enumerate(contract.columns, start=1):
        if col.name not in actual_pos:
            rows.append((contract.table, col.name, i, col.type, None, "missing"))
            continue
        pos, t = actual_pos[col.name]
        if t != col.type:
            status = "retyped"
        elif pos != i:
            status = "moved"
        else:
            status = "ok"
        rows.append((contract.table, col.name, i, col.type, t, status))
    for name, t in actual:
        if name not in contract.names:
            rows.append((contract.table, name, None, None, t, "extra"))
    return rows


CONTRACT_CHECK_SCHEMA = ("`table` string, `column` string, position int, expected_type string, "
                         "actual_type string, status string")


def enforce_contracts(spark: SparkSession, staged: dict[str, DataFrame]) -> DataFrame:
    rows = [r for table, df in staged.items() for r in enforce_contract(df, table)]
    return spark.createDataFrame(rows, CONTRACT_CHECK_SCHEMA)


class ContractViolation(ValueError):
    """A staged table breaks its contract or a hard constraint."""


def require_contract(df: DataFrame, table: str) -> None:
    """Raise unless ``df`` has exactly the columns of the table's contract."""
    bad = [r for r in enforce_contract(df, table) if r[-1] != "ok"]
    if bad:
        raise ContractViolation(f"{table}: contract check failed: {bad}")


# ---------------------------------------------------------------------------
# shared metrics: one pass answers every declared test and hard constraint

# metric each check reads
TEST_METRIC = {"not_null": "nulls", "unique": "dup_values", "relationships": "orphan_rows",
               "accepted_values": "outside_values", "forbidden_name": "forbidden_rows"}
HARD_METRIC = {"not_null": "nulls", "unique": "dup_rows"}

METRICS_SCHEMA = "`table` string, `column` string, metric string, value bigint"


def _long(agg: DataFrame, table: str, items: list[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row aggregate with columns named in ``items`` into
    (table, column, metric, value) rows."""
    stack = ", ".join(f"'{col}', '{metric}', `{alias}`" for col, metric, alias in items)
    return agg.selectExpr(f"'{table}' AS `table`",
                          f"stack({len(items)}, {stack}) AS (`column`, metric, value)").select(
        "table", "column", "metric", F.col("value").cast("bigint").alias("value"))


def collect_metrics(staged: dict[str, DataFrame], with_tests: bool = True,
                    with_hard: bool = True, fact_summary: DataFrame | None = None) -> DataFrame:
    """All metrics, computed as concurrent small jobs and returned as a small
    local DataFrame."""
    spark = next(iter(staged.values())).sparkSession
    rows = [r for part in collect_concurrently(metric_parts(staged, with_tests, with_hard, fact_summary)) for r in part]
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def fact_metrics(summary: DataFrame) -> DataFrame:
    """NULL counts of the download fact from its rows per release and month."""
    counts = {"version_id": F.when(F.col("version_id").isNull(), F.col("rows")), "downloads": F.col("null_downloads"),
              "date": F.when(F.col("month").isNull(), F.col("rows"))}
    return _long(summary.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(c) for c, n in counts.items()]), FACT_TABLE,
                 [(c, "nulls", c) for c in counts])


def metric_parts(staged: dict[str, DataFrame], with_tests: bool = True,
                 with_hard: bool = True, fact_summary: DataFrame | None = None) -> list[DataFrame]:
    """One small aggregate per piece of every metric the declared tests and
    hard constraints of ``staged`` need, as (table, column, metric, value).

    Per table, one fused aggregate counts NULLs, values outside accepted lists
    and forbidden names; each unique column is one grouped count (giving both
    the number of repeated values and the surplus rows); each relationship is
    one anti join.  With ``fact_summary`` (``orphans.release_months``) the
    download fact itself isn't read.
    """
    parts: list[DataFrame] = []
    for table, df in staged.items():
        if table == FACT_TABLE and fact_summary is not None:
            parts.append(fact_metrics(fact_summary))
            continue
        contract = contract_for(table)
        tests = contract.tests() if with_tests else []
        null_cols = {t.column for t in tests if t.check == "not_null"}
        unique_cols = {t.column for t in tests if t.check == "unique"}
        if with_hard:
            null_cols |= {c.name for c in contract.columns if "not_null" in c.hard}
            unique_cols |= {c.name for c in contract.columns if "unique" in c.hard}
        aggs, items = [], []
        for col in [c.name for c in contract.columns if c.name in null_cols]:
            alias = f"m{len(items)}"
            aggs.append(F.count_if(F.col(col).isNull()).alias(alias))
            items.append((col, "nulls", alias))
        for t in tests:
            if t.check == "accepted_values":
                alias = f"m{len(items)}"
                outside = F.when(~F.col(t.column).isin(list(t.values)), F.col(t.column))
                aggs.append(F.count_distinct(outside).alias(alias))
                items.append((t.column, "outside_values", alias))
        if with_tests and table == "stg_crates":
            alias = f"m{len(items)}"
            banned = [n.lower() for n in FORBIDDEN_NAMES]
            aggs.append(F.count_if(F.lower(F.col("name")).isin(banned)).alias(alias))
            items.append(("name", "forbidden_rows", alias))
        if aggs:
            parts.append(_long(df.agg(*aggs), table, items))
        ucols = [c.name for c in contract.columns if c.name in unique_cols]
        if ucols:
            parts.append(_unique_metrics(df, table, ucols))
    parts.extend(_relationship_metrics(staged, with_tests, fact_summary))
    return parts


def _unique_metrics(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Repeated values and surplus rows of each unique column of one table,
    from a single grouped count.  A lone column, which large tables have, is
    grouped in its own type; several are unpivoted with their column name (as
    text, which keeps distinct values distinct)."""
    if len(cols) == 1:
        per_value = (df.select(F.col(cols[0]).alias("v")).where(F.col("v").isNotNull()).groupBy("v")
                       .agg(F.count(F.lit(1)).alias("n")).withColumn("column", F.lit(cols[0])))
    else:
        keyed = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("v")) for c in cols]))
            .alias("kv")).select("kv.column", "kv.v")
        per_value = (keyed.where(F.col("v").isNotNull()).groupBy("column", "v")
                          .agg(F.count(F.lit(1)).alias("n")))
    per_col = per_value.groupBy("column").agg(
        F.count_if(F.col("n") > 1).cast("bigint").alias("a"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("b"))
    return per_col.selectExpr(f"'{table}' AS `table`", "`column`",
                              "stack(2, 'dup_values', a, 'dup_rows', b) AS (metric, value)")


def _relationship_metrics(staged: dict[str, DataFrame], with_tests: bool,
                          fact_summary: DataFrame | None = None) -> list[DataFrame]:
    """Child rows without a parent, one anti join per parent key: the keys of
    every child column that refers to the same parent are checked together,
    as distinct keys with their row counts."""
    if not with_tests:
        return []
    by_parent: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for table in staged:
        for t in contract_for(table).tests():
            if t.check == "relationships" and t.parent in staged:
                by_parent.setdefault((t.parent, t.parent_column), []).append((table, t.column))
    parts = []
    children_of = {t: df.withColumn("__n", F.lit(1)) for t, df in staged.items()}
    if fact_summary is not None:
        children_of[FACT_TABLE] = fact_summary.withColumn("__n", F.col("rows"))
    for (parent, pcol), children in by_parent.items():
        keys = reduce(DataFrame.unionByName, [
            children_of[table].select(F.lit(table).alias("table"), F.lit(col).alias("column"),
                                      F.col(col).alias("k"), "__n").where(F.col("k").isNotNull())
            for table, col in children])
        parent_keys = staged[parent].select(F.col(pcol).alias("__key")).where(
            F.col("__key").isNotNull()).distinct()
        # Count rows per distinct key first (map-side), so the anti join sees
        # distinct keys, not every child row, even for the download fact.
        per_key = keys.groupBy("table", "column", "k").agg(F.sum("__n").alias("n"))
        missing = per_key.join(parent_keys, F.col("k") == F.col("__key"), "left_anti")
        parts.append(missing.groupBy("table", "column").agg(F.sum("n").alias("value"))
                            .select("table", "column", F.lit("orphan_rows").alias("metric"),
                                    F.col("value").cast("bigint").alias("value")))
    return parts


def _test_rows(staged: dict[str, DataFrame]) -> list[tuple]:
    rows = []
    for table in staged:
        for t in contract_for(table).tests():
            if t.check == "relationships" and t.parent not in staged:
                continue
            rows.append((table, t.column, t.check, t.severity, TEST_METRIC[t.check]))
        if table == "stg_crates":
            rows.append((table, "name", "forbidden_name", "error", TEST_METRIC["forbidden_name"]))
    return rows


def _hard_rows(staged: dict[str, DataFrame]) -> list[tuple]:
    return [(table, c.name, h, HARD_METRIC[h])
            for table in staged for c in contract_for(table).columns for h in c.hard]


def report_from_metrics(spark: SparkSession, staged: dict[str, DataFrame],
                        metrics: DataFrame) -> DataFrame:
    tests = spark.createDataFrame(_test_rows(staged),
                                  "`table` string, `column` string, `check` string, severity string, metric string")
    j = tests.join(metrics, ["table", "column", "metric"], "left")
    failures = F.coalesce(F.col("value"), F.lit(0)).cast("bigint")
    return j.select("table", "column", "check", "severity", failures.alias("failures"),
                    _status(F.col("severity"), failures).alias("status"))


def constraints_from_metrics(spark: SparkSession, staged: dict[str, DataFrame],
                             metrics: DataFrame) -> DataFrame:
    hard = spark.createDataFrame(_hard_rows(staged),
                                 "`table` string, `column` string, `constraint` string, metric string")
    j = hard.join(metrics, ["table", "column", "metric"], "left")
    violations = F.coalesce(F.col("value"), F.lit(0)).cast("bigint")
    return j.select("table", "column", "constraint", violations.alias("violations"),
                    (violations == 0).alias("ok"))


def constraint_violations(staged: dict[str, DataFrame]) -> DataFrame:
    """One row per hard constraint: table, column, constraint, violations, ok.

    not_null counts NULL rows; unique counts non-NULL rows minus distinct
    non-NULL values.
    """
    spark = next(iter(staged.values())).sparkSession
    return constraints_from_metrics(spark, staged, collect_metrics(staged, with_tests=False))


# ---------------------------------------------------------------------------
# the quality report

def _status(severity: Column, failures: Column) -> Column:
    return (F.when(failures == 0, "pass")
             .when(severity == "warn", "warn")
             .otherwise("fail"))


def quality_report(staged: dict[str, DataFrame]) -> DataFrame:
    """Every declared test of the given staged tables, plus the forbidden-name
    test on ``stg_crates``, with failures and status (one pass over each table)."""
    spark = next(iter(staged.values())).sparkSession
    return report_from_metrics(spark, staged, collect_metrics(staged, with_hard=False))


def checks_before_publish(staged: dict[str, DataFrame], fact_summary: DataFrame | None = None) -> tuple[list, list]:
    """Hard-constraint rows and quality-report rows of ``staged`` from one
    Spark job (the metrics are collected once; they are a few rows per test)."""
    spark = next(iter(staged.values())).sparkSession
    metrics = collect_metrics(staged, fact_summary=fact_summary)
    report = report_from_metrics(spark, staged, metrics).collect()
    hard = constraints_from_metrics(spark, staged, metrics).collect()
    return hard, report


class QualityFailure(RuntimeError):
    """An error-severity data test failed."""


def require_passing(report_rows: Sequence) -> None:
    failed = [r for r in report_rows if r["status"] == "fail"]
    if failed:
        raise QualityFailure("failed error tests: " + ", ".join(
            f"{r['table']}.{r['column']} {r['check']} ({r['failures']})" for r in failed))


# ---------------------------------------------------------------------------
# profiles

PROFILE_SCHEMA = "`table` string, `column` string, type string, null_pct double, n_distinct bigint"


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Per column: type as read, NULL share in percent and exact distinct count.

    Values are counted by a 128-bit digest, so what is grouped and shuffled is
    equally narrow for a flag and for a text of a megabyte.
    """
    fields = df.schema.fields
    digests = [F.when(F.col(f"`{f.name}`").isNotNull(), F.struct(*[
        F.xxhash64(F.lit(seed), F.col(f"`{f.name}`")).alias(f"d{seed}") for seed in (1, 2)])) for f in fields]
    per_value = (df.select(F.posexplode(F.array(*digests)).alias("at", "digest")).select("at", "digest.*")
                   .groupBy("at", "d1", "d2").agg(F.count(F.lit(1)).alias("n")))
    found = per_value.groupBy("at").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("d1").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("d1").alias("n_distinct"))
    columns = df.sparkSession.createDataFrame(
        [(i, table, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "at int, `table` string, `column` string, type string")
    return columns.join(found, "at", "left").select(
        "table", "column", "type", (F.col("nulls") * F.lit(100.0) / F.col("rows")).alias("null_pct"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))


# Reference SQL (DuckDB dialect, over the raw tables registered as views under
# their own names) for the declared tests the jobs run; tests compare with it.

CHECK_NOT_NULL_SQL = """
SELECT id, name, CAST(CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at,
  CAST(CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at,
  description, documentation, homepage, repository, readme, max_features, max_upload_size
FROM crates WHERE created_at IS NULL"""

CHECK_UNIQUE_SQL = """
SELECT version_id, date, count(*) AS n_records
FROM (SELECT * FROM version_downloads WHERE downloads >= 0)
WHERE version_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'stg_dependencies' AS "table", 'kind' AS "column", kind AS value, count(*) AS n_records
FROM dependencies WHERE kind IS NOT NULL AND kind NOT IN (0, 1, 2) GROUP BY kind
UNION ALL
SELECT 'stg_crate_owners', 'owner_kind', owner_kind, count(*)
FROM crate_owners WHERE owner_kind IS NOT NULL AND owner_kind NOT IN (0, 1) GROUP BY owner_kind"""

CHECK_RELATIONSHIP_SQL = """
SELECT f.version_id, f.downloads, f.date
FROM (SELECT * FROM version_downloads WHERE downloads >= 0) f
WHERE f.version_id IS NOT NULL AND f.version_id NOT IN (SELECT id FROM versions WHERE id IS NOT NULL)"""

CHECK_FORBIDDEN_NAMES_SQL = """
SELECT id, name, CAST(CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at,
  'Found a crate named Claude!' AS failure_reason
FROM crates WHERE lower(name) IN ('claude-bot')"""
