"""The warehouse: raw, staging and mart layers of Parquet tables under one root.

``bootstrap`` is the first build, ``refresh`` reloads the dump and adds only new
complete days to the download fact, and ``extend_from_archives`` extends the
fact backwards from daily files.  Each writes its tables aside, checks them, and
publishes all of them as one version (``versions``); a refused or interrupted run
leaves readers where they were.

Tables are path-based, so no metastore service is needed; ``register`` makes
them queryable as the temporary views ``raw_<t>``, ``staging_<t>`` and
``marts_<t>`` of the session, and touches no table of the catalog.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from reglens.contracts import FACT_TABLE
from reglens.operators import fact as fact_ops
from reglens.operators import orphans
from reglens.operators.quality import (ContractViolation, checks_before_publish, require_contract,
                                       require_passing)
from reglens.operators.staging import quarantine_invalid_downloads, stage_all
from reglens.plans.versions import Edition, VersionedTables
from reglens.sources.archives import archive_days, archive_table, read_archives
from reglens.sources.dump import load_dump
from reglens.session import persist
from reglens.sources.sinks import read_days, write_days

log = logging.getLogger(__name__)

LAYERS = ("raw", "staging", "marts")
#: The fact's rows per release and month, from which checks and dashboard tables derive.
ROLLUP = "version_month_rollup"


class StaleSourceError(RuntimeError):
    """The raw download table is too old to refresh from."""


class BackfillGap(RuntimeError):
    """A planned backfill day has no archive file; earlier days were kept."""

    def __init__(self, missing: dt.date, loaded: DataFrame):
        super().__init__(f"no archive file for {missing}; backfill stopped there")
        self.missing = missing
        self.loaded = loaded


class Warehouse(VersionedTables):
    """Layered tables under ``root``, as the last finished run published them."""

    def read_layer(self, layer: str) -> dict[str, DataFrame]:
        return {t: self.read(layer, t) for t in self.tables(layer)}

    def register(self) -> None:
        """Expose every table as the temporary view ``<layer>_<table>``."""
        for layer in LAYERS:
            for table, df in self.read_layer(layer).items():
                df.createOrReplaceTempView(f"{layer}_{table}")


def extended_quarantine(edition: Edition, raw_downloads: DataFrame) -> DataFrame:
    """Download rows that the raw table's rules reject, and those recorded
    earlier for days before the raw table begins."""
    rejected = quarantine_invalid_downloads(raw_downloads)
    first = raw_downloads.agg(F.min(F.col("date").cast("date"))).first()[0]
    if first is None or "version_downloads" not in edition.tables("quarantine"):
        return rejected
    return rejected.unionByName(edition.read("quarantine", "version_downloads").where(F.col("date") < F.lit(first)))


def write_fact_days(edition: Edition, days: DataFrame) -> None:
    """Write whole days of the fact, and bring its rows per release and month up
    to date for the months that they lie in; no other month is read."""
    written = edition.write_parts("staging", FACT_TABLE, days, "date")
    months = sorted({f"{day[:7]}-01" for day in written if day})
    in_months = F.trunc("date", "month").cast("string").isin(months) if months else F.lit(False)
    touched = edition.read("staging", FACT_TABLE).where(in_months | F.col("date").isNull())
    edition.write_parts("marts", ROLLUP, orphans.release_months(touched), "month")


def write_marts(edition: Edition) -> None:
    """The dashboard's tables, all from the rows per release and month and from
    the releases as they stand now.  The fact isn't read."""
    versions, crates = edition.read("staging", "stg_versions"), edition.read("staging", "stg_crates")
    rollup = persist(orphans.flag_release_months(edition.read("marts", ROLLUP), versions))
    edition.write("marts", {
        "monthly_downloads": orphans.monthly_downloads_from(rollup),
        "monthly_orphan_rate": orphans.monthly_orphan_rate_from(rollup),
        "yearly_orphans": orphans.yearly_orphans_from(rollup),
        "monthly_orphan_ids": orphans.monthly_orphan_ids_from(rollup),
        "top_orphans": orphans.top_orphans_from(rollup),
        "orphan_headline_metrics": orphans.headline_metrics_from(crates, versions, rollup),
    })


def quality_report_schema() -> str:
    return ("`table` string, `column` string, `check` string, severity string, "
            "failures bigint, status string")


def _check_and_publish(edition: Edition, staged: dict[str, DataFrame], fact_days: DataFrame | None,
                       quarantine: DataFrame | None, build_marts: bool) -> DataFrame:
    """Write the staged tables, run every check on what was written, and publish
    only if all pass; returns the report of the data tests."""
    for table, df in staged.items():
        require_contract(df, table)
    with ThreadPoolExecutor(max_workers=3) as pool:  # independent jobs, most of them small
        jobs = [pool.submit(edition.write, "staging", {t: df for t, df in staged.items() if t != FACT_TABLE})]
        if fact_days is not None:
            jobs.append(pool.submit(write_fact_days, edition, fact_days))
        if quarantine is not None:
            jobs.append(pool.submit(edition.write, "quarantine", {"version_downloads": quarantine}))
        for job in jobs:
            job.result()
    summary = edition.read("marts", ROLLUP) if FACT_TABLE in staged else None
    hard, report = checks_before_publish({t: edition.read("staging", t) for t in staged}, summary)
    broken = [r for r in hard if not r["ok"]]
    if broken:
        raise ContractViolation("hard constraints broken, nothing published: " + ", ".join(
            f"{r['table']}.{r['column']} {r['constraint']} ({r['violations']})" for r in broken))
    require_passing(report)
    if build_marts and {FACT_TABLE, "stg_versions", "stg_crates"} <= set(staged):
        write_marts(edition)
    edition.publish()
    return edition.spark.createDataFrame(report, quality_report_schema())


def bootstrap(spark: SparkSession, raw: dict[str, DataFrame], root: str,
              build_marts: bool = True) -> DataFrame:
    """First build of a warehouse at ``root`` from raw dump tables.

    Writes the raw tables, stages every table (the fact day by day, rejected
    download rows to a quarantine table), checks contracts, hard constraints and
    data tests, publishes everything at once and returns the report.  A broken
    contract or constraint (``ContractViolation``) or a failed error test
    (``QualityFailure``) publishes nothing.

    In a folder that holds a warehouse already, days of the fact that the dump
    lacks stay, and the report covers them too.
    """
    edition = Warehouse(spark, root).edit()
    edition.write("raw", raw)
    return _build(edition, list(raw), build_marts)


def _build(edition: Edition, tables: list[str], build_marts: bool = True) -> DataFrame:
    """``bootstrap`` from the raw ``tables`` that ``edition`` has written."""
    written = {name: edition.read("raw", name) for name in tables}
    staged = stage_all(written)
    rejected = quarantine_invalid_downloads(written["version_downloads"]) if "version_downloads" in written else None
    return _check_and_publish(edition, staged, staged.get(FACT_TABLE), rejected, build_marts)


def refresh(spark: SparkSession, raw: dict[str, DataFrame], root: str,
            as_of: dt.datetime | str, lookback_days: int = 0,
            build_marts: bool = True) -> DataFrame:
    """Refresh a bootstrapped warehouse; returns the quality report.

    Raises ``StaleSourceError`` (before anything is staged) when the raw
    downloads are more than three days old, and ``SchemaDriftError`` when the
    new fact rows do not have the fact's columns and types.  Only the days of
    ``incremental_slice`` are written to the fact, and only their months are read
    again; checks and dashboard tables take older months from the rows per
    release and month.  A run that fails publishes nothing.
    """
    edition = Warehouse(spark, root).edit()
    edition.write("raw", raw)
    return _renew(edition, list(raw), as_of, lookback_days, build_marts)


def _renew(edition: Edition, tables: list[str], as_of: dt.datetime | str, lookback_days: int = 0,
           build_marts: bool = True) -> DataFrame:
    """``refresh`` from the raw ``tables`` that ``edition`` has written."""
    written = {name: edition.read("raw", name) for name in tables}
    raw_dl = written["version_downloads"]
    fresh = fact_ops.source_freshness(raw_dl, as_of).first()
    if fresh["status"] == "error":
        raise StaleSourceError(f"raw downloads are stale: latest {fresh['max_loaded_at']}, "
                               f"age {fresh['age_seconds']} s")
    staged = stage_all(written)
    current = edition.read("staging", FACT_TABLE)
    fact_ops.require_same_schema(staged[FACT_TABLE], current)
    last = edition.read("marts", ROLLUP).agg(F.max("last_date")).first()[0]  # the fact's, from far fewer rows
    latest = current.where(F.col("date") == F.lit(last))
    batch = fact_ops.incremental_slice(raw_dl, latest, as_of, lookback_days=lookback_days)
    return _check_and_publish(edition, staged, fact_ops.upsert_touched_days(current, batch),
                              extended_quarantine(edition, raw_dl), build_marts)


def load_backfill(fact: DataFrame, archive: DataFrame, days: int | None = None,
                  to_date: dt.date | str | None = None) -> tuple[DataFrame | None, dt.date | None]:
    """The archive rows that extend ``fact`` backwards, up to the first planned
    day without a file, and that day.  All days are read in one scan."""
    plan = fact_ops.backfill_plan(fact, days=days, to_date=to_date)
    available = {r["date"] for r in archive_days(archive).where(F.col("date").isin(plan)).collect()}
    missing = next((day for day in plan if day not in available), None)
    load = plan if missing is None else plan[:plan.index(missing)]
    return (persist(read_archives(archive, dates=load)) if load else None), missing


def backfill(spark: SparkSession, fact_path: str, archive: DataFrame,
             days: int | None = None, to_date: dt.date | str | None = None) -> DataFrame:
    """Extend the day-partitioned fact at ``fact_path`` backwards with archive days.

    The planned days (``fact.backfill_plan``) load newest first; at the first
    planned day without an archive file the job stops with ``BackfillGap``,
    keeping the newer days it loaded.  Archive rows enter unfiltered.  Days
    already in the fact are never changed.  Returns (date, rows) per loaded day
    when no day is missing.
    """
    batch, missing = load_backfill(read_days(spark, fact_path), archive, days, to_date)
    loaded = spark.createDataFrame([], "date date, rows bigint")
    if batch is not None:
        write_days(batch, fact_path)
        loaded = batch.groupBy("date").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col("date").desc())
    if missing is not None:
        raise BackfillGap(missing, loaded)
    return loaded


def repair_gaps(spark: SparkSession, fact_path: str, archive: DataFrame) -> DataFrame:
    """Fill the days missing inside the day-partitioned fact at ``fact_path``.

    A hole is a day between the fact's first and last on which it has no row
    (days that never had an archive file are none).  Each hole with a file gets
    that file's rows, unfiltered; days that have rows stay as they are.  Returns
    one row per hole: ``date``, ``loaded`` (whether it had a file) and ``rows``.
    A second run returns only the holes that are left.
    """
    days = read_days(spark, fact_path).select("date").where("date IS NOT NULL").distinct()
    present = {r["date"] for r in days.collect()}  # the calendar bounds them
    span = range((max(present) - min(present)).days) if present else []
    holes = [day for n in span if (day := min(present) + dt.timedelta(days=n)) not in present | set(fact_ops.MISSING_ARCHIVE_DAYS)]
    report = spark.createDataFrame([(day,) for day in holes], "date date")
    batch = persist(read_archives(archive, dates=holes))
    if not batch.isEmpty():
        write_days(batch, fact_path)
    counts = batch.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    return report.join(counts, "date", "left").select(
        "date", F.col("rows").isNotNull().alias("loaded"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def load_raw(edition: Edition, dump_root: str) -> list[str]:
    """Load the one dump folder under ``dump_root`` as the raw tables of
    ``edition``, each written once, and return their names."""
    loaded = load_dump(edition.spark, dump_root, f"{edition.root}/tables/raw", edition.run).collect()
    tables = [r["table"] for r in loaded]
    edition.take_in("raw", tables)
    return tables


def bootstrap_from_dump(spark: SparkSession, dump_root: str, root: str) -> DataFrame:
    """First build of a warehouse from a dump folder of CSV files."""
    edition = Warehouse(spark, root).edit()
    return _build(edition, load_raw(edition, dump_root))


def refresh_from_dump(spark: SparkSession, dump_root: str, root: str, as_of: dt.datetime | str) -> DataFrame:
    """Refresh a warehouse from a later dump folder of CSV files."""
    edition = Warehouse(spark, root).edit()
    return _renew(edition, load_raw(edition, dump_root), as_of)


def backfill_from_files(spark: SparkSession, fact_path: str, folder: str, days: int | None = None,
                        to_date: dt.date | str | None = None) -> DataFrame:
    """Extend the fact backwards from a folder of daily ``YYYY-MM-DD.csv`` files."""
    return backfill(spark, fact_path, archive_table(spark, folder), days=days, to_date=to_date)


def extend_from_archives(spark: SparkSession, root: str, folder: str) -> dt.date | None:
    """Backfill a warehouse from a folder of daily files as far back as they go
    without a gap, and publish it with the dashboard tables over the longer fact.

    Returns the day whose missing file ended the backfill, if one did; it is
    also logged.
    """
    edition = Warehouse(spark, root).edit()
    batch, missing = load_backfill(edition.read("staging", FACT_TABLE), archive_table(spark, folder))
    if batch is not None:
        write_fact_days(edition, batch)
    if missing is not None:
        log.warning("no archive file for %s; backfill stopped there", missing)
    write_marts(edition)
    edition.publish()
    return missing


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Tables by layer with row counts, sorted by layer and name."""
    wh = Warehouse(spark, root)
    parts = [wh.read(layer, t).select(F.lit(layer).alias("table_schema"),
                                      F.lit(t).alias("table_name"))
             .groupBy("table_schema", "table_name").agg(F.count(F.lit(1)).alias("rows"))
             for layer in LAYERS for t in wh.tables(layer)]
    if not parts:
        return spark.createDataFrame([], "table_schema string, table_name string, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_schema", "table_name")


class ReadOnlyQueryError(ValueError):
    """Only SELECT or WITH queries may run through ``adhoc_query``."""


def adhoc_query(spark: SparkSession, sql: str) -> DataFrame:
    """Run a read-only SELECT or WITH query over the registered layers' views.

    The text is wrapped as a subquery, which admits ``WITH`` and rejects any
    statement that is not a query.  This guards against mistakes; it is not a
    sandbox.
    """
    text = sql.strip().removesuffix(";")
    head = text.lstrip("(").split(None, 1)[0].upper() if text else ""
    if head not in ("SELECT", "WITH"):
        raise ReadOnlyQueryError("only SELECT or WITH queries are allowed")
    return spark.sql(f"SELECT * FROM ({text}\n) AS adhoc")
