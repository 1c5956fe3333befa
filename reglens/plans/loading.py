"""Staging, fact-load and data-quality jobs over a snapshot folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from reglens.contracts import STAGING_NAME
from reglens.functions.time import to_utc as to_utc_col
from reglens.operators import fact as fact_ops
from reglens.operators import quality
from reglens.operators import staging
from reglens.plans.warehouse import BackfillGap, backfill, quality_report_schema
from reglens.session import collect_concurrently, scratch_path
from reglens.sources.archives import read_archives as read_archive_rows
from reglens.sources.sinks import read_days, replace_table, write_days
from reglens.tables import REGISTRY_TABLES, read_table

# Instant the freshness grade is taken at, unless given: two days and one
# second after the snapshot's last (partial) download day.
FRESHNESS_AS_OF = dt.datetime(2024, 12, 3, 0, 0, 1)

# Days of the daily archive that overlap the dumped fact.
OVERLAP_DAYS = (dt.date(2024, 9, 1), dt.date(2024, 9, 2))


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_version_downloads(_raw(spark, tables_dir, "version_downloads"))


def staged_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The eleven staged registry tables of a snapshot folder, by staging name."""
    raw = {name: _raw(spark, tables_dir, name) for name in REGISTRY_TABLES}
    return staging.stage_all(raw)


# -- staging -------------------------------------------------------------

def to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    crates = _raw(spark, tables_dir, "crates")
    return crates.select("id", to_utc_col(F.col("created_at")).alias("created_at"))


def replace_and_read(df: DataFrame, name: str) -> DataFrame:
    """Replace the table ``name`` of a new scratch folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    replace_table(df, path)
    return df.sparkSession.read.parquet(path)


def _stage(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        table = STAGING_NAME[name]
        staged = staging.STAGE_FUNCTIONS[table](_raw(spark, tables_dir, name))
        quality.require_contract(staged, table)
        return replace_and_read(staged, table)
    job.__name__ = f"stage_{name}"
    job.__doc__ = f"Stage raw {name} to its contract, replace its staging table and return that."
    return job


stage_crates = _stage("crates")
stage_versions = _stage("versions")
stage_dependencies = _stage("dependencies")
stage_crate_downloads = _stage("crate_downloads")
stage_default_versions = _stage("default_versions")
stage_crate_owners = _stage("crate_owners")
stage_users = _stage("users")
stage_teams = _stage("teams")
stage_categories = _stage("categories")
stage_crates_categories = _stage("crates_categories")


def stage_version_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the fact, write it by day and return the written table."""
    return read_days(spark, _published_fact(spark, tables_dir, "fact"))


def quarantine_invalid_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the download rows that the fact rejects to a table and return it."""
    return replace_and_read(staging.quarantine_invalid_downloads(
        _raw(spark, tables_dir, "version_downloads")), "quarantine")


# -- fact maintenance ----------------------------------------------------

def read_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archive_rows(_raw(spark, tables_dir, "download_archive"))


def _overlap_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archive_rows(_raw(spark, tables_dir, "download_archive"), dates=OVERLAP_DAYS)


def _published_fact(spark: SparkSession, tables_dir: str, name: str) -> str:
    path = scratch_path(spark, name)
    write_days(_fact(spark, tables_dir), path)
    return path


def write_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the fact by day, then write the archive's overlap days into it."""
    path = _published_fact(spark, tables_dir, "write-days")
    write_days(_overlap_batch(spark, tables_dir), path)
    return read_days(spark, path)


def upsert_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the archive's overlap days into a published fact and write the
    touched days; returns the fact read back."""
    path = _published_fact(spark, tables_dir, "upsert")
    current = read_days(spark, path)
    merged = fact_ops.upsert_touched_days(current, _overlap_batch(spark, tables_dir))
    write_days(merged.checkpoint(eager=True), path)
    return read_days(spark, path)


def backfill_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_ops.backfill_dates(spark, _fact(spark, tables_dir))


def backfill_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill a published fact from the archive with the default plan; the
    days loaded before the first missing archive day are reported."""
    path = _published_fact(spark, tables_dir, "backfill")
    try:
        return backfill(spark, path, _raw(spark, tables_dir, "download_archive"))
    except BackfillGap as gap:
        return gap.loaded


# Reference SQL (DuckDB dialect, over the given tables registered as views
# under their own names) for ``backfill_downloads``: the default plan of 31
# days before the fact's first day (2014-11-15 skipped), loaded newest first
# down to the first planned day without an archive file.
BACKFILL_DOWNLOADS_SQL = """
WITH f AS (SELECT * FROM version_downloads WHERE downloads >= 0),
a AS (SELECT CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS date FROM download_archive),
s AS (SELECT min(date) - 1 AS start FROM f),
plan AS (SELECT CAST(d AS DATE) AS date FROM s, generate_series(s.start - 30, s.start, INTERVAL 1 DAY) g(d)
         WHERE CAST(d AS DATE) <> DATE '2014-11-15'),
gap AS (SELECT max(p.date) AS day FROM plan p WHERE p.date NOT IN (SELECT date FROM a))
SELECT a.date, count(*) AS rows FROM a
WHERE a.date IN (SELECT date FROM plan) AND a.date > coalesce((SELECT day FROM gap), DATE '0001-01-01')
GROUP BY a.date"""


def late_download_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_ops.late_download_rows(_fact(spark, tables_dir), read_archives(spark, tables_dir))


def archive_fact_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_ops.archive_fact_overlap(read_archives(spark, tables_dir), _fact(spark, tables_dir))


def source_freshness(spark: SparkSession, tables_dir: str,
                     as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    return fact_ops.source_freshness(_raw(spark, tables_dir, "version_downloads"), as_of)


# -- data quality --------------------------------------------------------

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    crates = staging.stage_crates(_raw(spark, tables_dir, "crates"))
    return quality.check_not_null(crates, "created_at")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_fact(spark, tables_dir), ["version_id", "date"])


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    deps = staging.stage_dependencies(_raw(spark, tables_dir, "dependencies"))
    owners = staging.stage_crate_owners(_raw(spark, tables_dir, "crate_owners"))
    a = quality.check_accepted_values(deps, "kind", [0, 1, 2]).select(
        F.lit("stg_dependencies").alias("table"), F.lit("kind").alias("column"), "value", "n_records")
    b = quality.check_accepted_values(owners, "owner_kind", [0, 1]).select(
        F.lit("stg_crate_owners").alias("table"), F.lit("owner_kind").alias("column"), "value", "n_records")
    return a.unionByName(b)


def check_relationship(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_relationship(_fact(spark, tables_dir), "version_id",
                                      _raw(spark, tables_dir, "versions"), "id")


def check_forbidden_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_forbidden_names(staging.stage_crates(_raw(spark, tables_dir, "crates")))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.constraint_violations(staged_tables(spark, tables_dir))


def enforce_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.enforce_contracts(spark, staged_tables(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data test's result; a failed error test fails the run."""
    rows = quality.quality_report(staged_tables(spark, tables_dir)).collect()
    quality.require_passing(rows)
    return spark.createDataFrame(rows, quality_report_schema())


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profiles of every table, one concurrent aggregate job per table."""
    parts = [quality.profile_columns(_raw(spark, tables_dir, name), name)
             for name in REGISTRY_TABLES + ("download_archive",)]
    rows = [r for part in collect_concurrently(parts) for r in part]
    return spark.createDataFrame(rows, quality.PROFILE_SCHEMA)
