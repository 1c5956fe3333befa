"""Orphan-download analysis over the daily download fact.

A fact row is an *orphan* when its ``version_id`` matches no ``versions.id``
(the release was deleted; a yanked release still has a row and is not an
orphan).  Every figure of the orphan dashboard is here, as DataFrame plans.

Plan shape: the fact is the only large input.  Each figure first aggregates
the fact to one row per version (and month or year where the figure needs
it), which Spark does map-side before any shuffle, and only then joins the
release ids.  The join input therefore grows with the number of releases, not
with the number of fact rows; the id side is broadcast when the planner
measures it under the session's broadcast threshold, otherwise the join
shuffles (and AQE splits skewed keys).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

def month_of(col: str = "date") -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(col, "month")


def _round_half_even(x: Column, places: int) -> Column:
    """Round halves to even at ``places`` decimals (0.125 -> 0.12)."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def release_ids(versions: DataFrame) -> DataFrame:
    """Existing release ids, as ``version_id`` with a ``live`` marker.

    ``id`` is unique by the table's contract.  De-duplicating it here would
    put an aggregate before each join, and Spark then no longer splits the rows
    of a release with a large share of the fact.
    """
    return (versions.select(F.col("id").alias("version_id"), F.lit(True).alias("live"))
                    .where(F.col("version_id").isNotNull()))


def flag_orphans(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Every fact row with ``is_orphan``; row count equals the fact's."""
    return (fact.join(release_ids(versions), "version_id", "left")
                .select("version_id", "downloads", "date", F.col("live").isNull().alias("is_orphan")))


def orphan_rows(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Fact rows whose release no longer exists (an anti join)."""
    return (fact.join(release_ids(versions).select("version_id"), "version_id", "left_anti")
                .select("version_id", "downloads", "date"))


def version_rollup(fact: DataFrame, versions: DataFrame, *keys: Column) -> DataFrame:
    """Fact rolled up to (version_id, *keys) with an orphan flag.

    Columns: version_id, the keys, ``rows``, ``downloads`` (sum),
    ``first_date``, ``last_date``, ``is_orphan``.
    """
    rolled = (fact.groupBy("version_id", *keys)
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.sum("downloads").alias("downloads"),
                       F.min("date").alias("first_date"),
                       F.max("date").alias("last_date")))
    # A left join on de-duplicated ids, after the aggregate: Catalyst keeps an
    # outer join above the aggregate, so the join input stays one row per
    # release group whatever the size of the id side.
    return (rolled.join(release_ids(versions), "version_id", "left")
                  .withColumn("is_orphan", F.col("live").isNull())
                  .drop("live"))


def version_month_rollup(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """The one rollup every dashboard figure can be answered from: the fact at
    (version_id, month) grain with rows, downloads, first and last day, and the
    orphan flag.  Materialise it once to serve all figures from one scan."""
    return version_rollup(fact, versions, month_of().alias("month"))


def release_months(fact: DataFrame) -> DataFrame:
    """The fact at (version_id, month) grain, from nothing but the fact, so that
    months without new rows need no second look: ``rows``, ``downloads`` (sum),
    ``null_downloads`` (rows without a count), ``first_date`` and ``last_date``."""
    return (fact.groupBy("version_id", month_of().alias("month"))
                .agg(F.count(F.lit(1)).alias("rows"), F.sum("downloads").alias("downloads"),
                     F.count_if(F.col("downloads").isNull()).alias("null_downloads"),
                     F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def flag_release_months(rollup: DataFrame, versions: DataFrame) -> DataFrame:
    """``release_months`` with ``is_orphan`` as the releases stand now."""
    return (rollup.join(release_ids(versions), "version_id", "left")
                  .withColumn("is_orphan", F.col("live").isNull()).drop("live"))


def _orphan_sum(col: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("is_orphan"), F.col(col))), F.lit(0)).cast("bigint")


def warehouse_totals(crates: DataFrame, versions: DataFrame, fact: DataFrame) -> DataFrame:
    """total_crates, total_versions, total_downloads (0 when empty), total_records."""
    totals = fact.agg(F.coalesce(F.sum("downloads"), F.lit(0)).cast("bigint").alias("total_downloads"),
                      F.count(F.lit(1)).alias("total_records"))
    return totals.select(
        crates.select(F.count(F.lit(1))).scalar().alias("total_crates"),
        versions.select(F.count(F.lit(1))).scalar().alias("total_versions"),
        "total_downloads", "total_records")


def _headline_parts(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """One row of orphan aggregates from a single pass over the fact."""
    return headline_parts_from(version_rollup(fact, versions))


def headline_parts_from(r: DataFrame) -> DataFrame:
    """One row of orphan aggregates from a rollup at version (or finer) grain."""
    o = F.col("is_orphan")
    return r.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.sum("downloads"), F.lit(0)).cast("bigint").alias("total_downloads"),
        F.count_distinct(F.when(o, F.col("version_id"))).cast("bigint").alias("orphan_ids"),
        _orphan_sum("rows").alias("orphan_records"),
        _orphan_sum("downloads").alias("orphan_downloads"),
        F.min(F.when(o, F.col("first_date"))).alias("earliest"),
        F.max(F.when(o, F.col("last_date"))).alias("latest"),
    )


def _pct(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def _versions_rows(versions: DataFrame) -> Column:
    return versions.select(F.count(F.lit(1))).scalar()


def orphan_version_count(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Distinct orphan ids and their share of the rows of ``versions``.

    The divisor excludes the orphans themselves, so the share can pass 100.
    """
    p = _headline_parts(fact, versions)
    return p.select("orphan_ids",
                    F.coalesce(_pct(F.col("orphan_ids"), _versions_rows(versions)),
                               F.lit(0.0)).alias("orphan_pct"))


def orphan_download_share(fact: DataFrame, versions: DataFrame) -> DataFrame:
    p = _headline_parts(fact, versions)
    return p.select("orphan_downloads",
                    F.coalesce(_pct(F.col("orphan_downloads"), F.col("total_downloads")),
                               F.lit(0.0)).alias("orphan_pct"))


def orphan_record_share(fact: DataFrame, versions: DataFrame) -> DataFrame:
    p = _headline_parts(fact, versions)
    return p.select("orphan_records",
                    F.coalesce(_pct(F.col("orphan_records"), F.col("total_records")),
                               F.lit(0.0)).alias("orphan_pct"))


def orphan_date_range(fact: DataFrame, versions: DataFrame) -> DataFrame:
    p = _headline_parts(fact, versions)
    return p.select("earliest", "latest",
                    F.coalesce(F.datediff("latest", "earliest").cast("bigint"),
                               F.lit(0).cast("bigint")).alias("days"))


def _average_gap_columns() -> list[Column]:
    avg_orphan = F.try_divide(F.col("orphan_downloads").cast("double"),
                              F.col("orphan_records").cast("double"))
    avg_all = F.try_divide(F.col("total_downloads").cast("double"),
                           F.col("total_records").cast("double"))
    gap = F.when((avg_orphan != 0) & (avg_all != 0),
                 (avg_orphan - avg_all) / avg_all * F.lit(100.0))
    return [avg_orphan.alias("avg_orphan"), avg_all.alias("avg_all"), gap.alias("gap_pct")]


def orphan_average_gap(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Mean downloads per orphan row against per fact row, as a % gap."""
    return _headline_parts(fact, versions).select(*_average_gap_columns())


def orphan_headline_metrics(crates: DataFrame, versions: DataFrame, fact: DataFrame) -> DataFrame:
    """The dashboard header in one row, from one pass over the fact."""
    return headline_metrics_from(crates, versions, version_rollup(fact, versions))


def headline_metrics_from(crates: DataFrame, versions: DataFrame, rollup: DataFrame) -> DataFrame:
    p = headline_parts_from(rollup)
    versions_rows = _versions_rows(versions)
    return p.select(
        crates.select(F.count(F.lit(1))).scalar().alias("total_crates"),
        versions_rows.alias("total_versions"),
        "total_downloads", "total_records",
        "orphan_ids",
        F.coalesce(_pct(F.col("orphan_ids"), versions_rows), F.lit(0.0)).alias("orphan_ids_pct"),
        "orphan_downloads",
        F.coalesce(_pct(F.col("orphan_downloads"), F.col("total_downloads")),
                   F.lit(0.0)).alias("orphan_downloads_pct"),
        "orphan_records",
        F.coalesce(_pct(F.col("orphan_records"), F.col("total_records")),
                   F.lit(0.0)).alias("orphan_records_pct"),
        "earliest", "latest",
        F.coalesce(F.datediff("latest", "earliest").cast("bigint"),
                   F.lit(0).cast("bigint")).alias("days"),
        *_average_gap_columns(),
    )


def monthly_downloads(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Per month: orphan, valid and total downloads and the orphan share (3 places)."""
    return monthly_downloads_from(version_month_rollup(fact, versions))


def monthly_downloads_from(r: DataFrame) -> DataFrame:
    o = F.col("is_orphan")
    m = r.groupBy("month").agg(
        _orphan_sum("downloads").alias("orphan_downloads"),
        F.coalesce(F.sum(F.when(~o, F.col("downloads"))), F.lit(0)).cast("bigint").alias("valid_downloads"),
        F.coalesce(F.sum("downloads"), F.lit(0)).cast("bigint").alias("total_downloads"))
    pct = F.when(F.col("total_downloads") != 0,
                 _round_half_even(F.col("orphan_downloads") * F.lit(100.0) / F.col("total_downloads"), 3))
    return m.select("month", "orphan_downloads", "valid_downloads", "total_downloads",
                    pct.alias("orphan_pct")).orderBy("month")


def monthly_orphan_ids(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Per month with orphans: distinct orphan ids, orphan rows and downloads."""
    return monthly_orphan_ids_from(version_month_rollup(fact, versions))


def monthly_orphan_ids_from(rollup: DataFrame) -> DataFrame:
    r = rollup.where(F.col("is_orphan"))
    return (r.groupBy("month")
             .agg(F.count("version_id").alias("distinct_orphan_ids"),
                  F.sum("rows").cast("bigint").alias("orphan_records"),
                  F.coalesce(F.sum("downloads"), F.lit(0)).cast("bigint").alias("orphan_downloads"))
             .orderBy("month"))


def monthly_orphan_summary(monthly_ids: DataFrame) -> DataFrame:
    """Peak and mean of monthly orphan ids, and orphan rows per monthly id."""
    return monthly_ids.agg(
        F.max("distinct_orphan_ids").cast("bigint").alias("peak_ids"),
        F.avg("distinct_orphan_ids").alias("mean_ids"),
        F.try_divide(F.sum("orphan_records").cast("double"),
                     F.sum("distinct_orphan_ids").cast("double")).alias("records_per_id"))


def top_orphans(fact: DataFrame, versions: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` orphan ids with the most downloads (ties: smaller id first)."""
    return top_orphans_from(version_rollup(fact, versions), k)


def top_orphans_from(rollup: DataFrame, k: int = 30) -> DataFrame:
    r = (rollup.where(F.col("is_orphan"))
               .groupBy("version_id")
               .agg(F.sum("rows").alias("rows"), F.sum("downloads").alias("downloads"),
                    F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")))
    return (r.select("version_id",
                     F.col("rows").cast("bigint").alias("record_count"),
                     F.col("downloads").cast("bigint").alias("total_downloads"),
                     F.col("first_date").alias("first_seen"),
                     F.col("last_date").alias("last_seen"),
                     F.datediff("last_date", "first_date").cast("bigint").alias("days_active"))
             .orderBy(F.col("total_downloads").desc_nulls_last(), F.col("version_id").asc())
             .limit(k))


def monthly_orphan_rate(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Per month: all rows, orphan rows and the orphan share of rows (unrounded)."""
    return monthly_orphan_rate_from(version_month_rollup(fact, versions))


def monthly_orphan_rate_from(r: DataFrame) -> DataFrame:
    m = r.groupBy("month").agg(F.sum("rows").cast("bigint").alias("total_records"),
                               _orphan_sum("rows").alias("orphan_records"))
    return m.select("month", "total_records", "orphan_records",
                    (F.col("orphan_records") * F.lit(100.0) / F.col("total_records"))
                    .cast("double").alias("orphan_percentage")).orderBy("month")


def orphan_rate_summary(monthly_rate: DataFrame) -> DataFrame:
    """Rate of the latest month, unweighted mean of monthly rates, and the peak."""
    return monthly_rate.agg(
        F.max_by("orphan_percentage", "month").alias("latest_rate"),
        F.avg("orphan_percentage").alias("mean_rate"),
        F.max("orphan_percentage").alias("peak_rate"))


def daily_totals(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Rows and downloads per day, and the orphans' part of both."""
    orphan = F.col("is_orphan")
    return flag_orphans(fact, versions).groupBy("date").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("downloads"), F.lit(0)).cast("bigint").alias("downloads"),
        F.count_if(orphan).alias("orphan_records"),
        F.coalesce(F.sum(F.when(orphan, F.col("downloads"))), F.lit(0)).cast("bigint").alias("orphan_downloads"))


def yearly_orphans(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Per calendar year: ids seen, orphan rows/ids/downloads and orphan shares.

    Grouping by (year, version_id) first turns both distinct counts into plain
    counts, so no row-multiplying ``Expand`` is planned.
    """
    return yearly_orphans_from(version_rollup(fact, versions, F.year("date").cast("bigint").alias("year")))


def yearly_orphans_from(rollup: DataFrame) -> DataFrame:
    """Yearly figures from a rollup at (version_id, year) or (version_id, month) grain."""
    if "year" not in rollup.columns:
        rollup = (rollup.groupBy("version_id", F.year("month").cast("bigint").alias("year"))
                        .agg(F.sum("rows").alias("rows"), F.sum("downloads").alias("downloads"),
                             F.first("is_orphan").alias("is_orphan")))
    r = rollup
    o = F.col("is_orphan")
    y = r.groupBy("year").agg(
        F.count("version_id").alias("total_version_ids"),
        _orphan_sum("rows").alias("orphan_records"),
        F.count_if(o & F.col("version_id").isNotNull()).cast("bigint").alias("orphan_version_ids"),
        _orphan_sum("downloads").alias("orphan_downloads"),
        F.coalesce(F.sum("downloads"), F.lit(0)).cast("bigint").alias("total_downloads"))
    id_pct = _round_half_even(F.col("orphan_version_ids") * F.lit(100.0) / F.col("total_version_ids"), 2)
    dl_pct = F.when(F.col("total_downloads") != 0,
                    _round_half_even(F.col("orphan_downloads") * F.lit(100.0) / F.col("total_downloads"), 4))
    return y.select("year", "total_version_ids", "orphan_records", "orphan_version_ids",
                    "orphan_downloads", "total_downloads",
                    id_pct.alias("orphan_id_pct"), dl_pct.alias("orphan_download_pct")).orderBy("year")


# Reference SQL (DuckDB dialect, over the raw tables registered as views under
# their own names) stating what each figure returns; the tests compare the
# DataFrame plans above with it.
FACT_CTE = """WITH f AS (SELECT version_id, downloads, "date" FROM version_downloads WHERE downloads >= 0),
v AS (SELECT DISTINCT id FROM versions),
fo AS (SELECT f.*, v.id IS NULL AS is_orphan FROM f LEFT JOIN v ON f.version_id = v.id)
"""

FLAG_ORPHANS_SQL = FACT_CTE + "SELECT version_id, downloads, date, is_orphan FROM fo"

ORPHAN_ROWS_SQL = FACT_CTE + "SELECT version_id, downloads, date FROM fo WHERE is_orphan"

WAREHOUSE_TOTALS_SQL = FACT_CTE + """SELECT (SELECT count(*) FROM crates) AS total_crates,
  (SELECT count(*) FROM versions) AS total_versions,
  CAST(coalesce(sum(downloads), 0) AS BIGINT) AS total_downloads, count(*) AS total_records FROM f"""

ORPHAN_VERSION_COUNT_SQL = FACT_CTE + """SELECT count(DISTINCT version_id) FILTER (WHERE is_orphan) AS orphan_ids,
  coalesce(count(DISTINCT version_id) FILTER (WHERE is_orphan) * 100.0
           / nullif((SELECT count(*) FROM versions), 0), 0)::DOUBLE AS orphan_pct FROM fo"""

ORPHAN_DOWNLOAD_SHARE_SQL = FACT_CTE + """SELECT CAST(coalesce(sum(downloads) FILTER (WHERE is_orphan), 0) AS BIGINT) AS orphan_downloads,
  coalesce(coalesce(sum(downloads) FILTER (WHERE is_orphan), 0) * 100.0 / nullif(sum(downloads), 0), 0)::DOUBLE AS orphan_pct
  FROM fo"""

ORPHAN_RECORD_SHARE_SQL = FACT_CTE + """SELECT count(*) FILTER (WHERE is_orphan) AS orphan_records,
  coalesce(count(*) FILTER (WHERE is_orphan) * 100.0 / nullif(count(*), 0), 0)::DOUBLE AS orphan_pct FROM fo"""

ORPHAN_DATE_RANGE_SQL = FACT_CTE + """SELECT min(date) FILTER (WHERE is_orphan) AS earliest,
  max(date) FILTER (WHERE is_orphan) AS latest,
  CAST(coalesce(max(date) FILTER (WHERE is_orphan) - min(date) FILTER (WHERE is_orphan), 0) AS BIGINT) AS days FROM fo"""

ORPHAN_AVERAGE_GAP_SQL = FACT_CTE + """, a AS (SELECT avg(downloads) FILTER (WHERE is_orphan)::DOUBLE AS avg_orphan,
  avg(downloads)::DOUBLE AS avg_all FROM fo)
SELECT avg_orphan, avg_all,
  CASE WHEN avg_orphan <> 0 AND avg_all <> 0 THEN (avg_orphan - avg_all) / avg_all * 100 END AS gap_pct FROM a"""

MONTHLY_DOWNLOADS_SQL = FACT_CTE + """, m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month,
  CAST(coalesce(sum(downloads) FILTER (WHERE is_orphan), 0) AS BIGINT) AS orphan_downloads,
  CAST(coalesce(sum(downloads) FILTER (WHERE NOT is_orphan), 0) AS BIGINT) AS valid_downloads,
  CAST(coalesce(sum(downloads), 0) AS BIGINT) AS total_downloads FROM fo GROUP BY 1)
SELECT *, CASE WHEN total_downloads <> 0
  THEN round_even(orphan_downloads * 100.0 / total_downloads, 3)::DOUBLE END AS orphan_pct
FROM m ORDER BY month"""

MONTHLY_ORPHAN_IDS_SQL = FACT_CTE + """SELECT CAST(date_trunc('month', date) AS DATE) AS month,
  count(DISTINCT version_id) AS distinct_orphan_ids, count(*) AS orphan_records,
  CAST(sum(downloads) AS BIGINT) AS orphan_downloads
FROM fo WHERE is_orphan GROUP BY 1 ORDER BY 1"""

MONTHLY_ORPHAN_SUMMARY_SQL = FACT_CTE + """, m AS (SELECT date_trunc('month', date) AS month,
  count(DISTINCT version_id) AS ids, count(*) AS records FROM fo WHERE is_orphan GROUP BY 1)
SELECT max(ids) AS peak_ids, avg(ids)::DOUBLE AS mean_ids, (sum(records) / sum(ids))::DOUBLE AS records_per_id FROM m"""

TOP_ORPHANS_SQL = FACT_CTE + """SELECT version_id, count(*) AS record_count, CAST(sum(downloads) AS BIGINT) AS total_downloads,
  min(date) AS first_seen, max(date) AS last_seen, CAST(max(date) - min(date) AS BIGINT) AS days_active
FROM fo WHERE is_orphan GROUP BY version_id ORDER BY total_downloads DESC, version_id LIMIT 30"""

MONTHLY_ORPHAN_RATE_SQL = FACT_CTE + """SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS total_records,
  count(*) FILTER (WHERE is_orphan) AS orphan_records,
  (count(*) FILTER (WHERE is_orphan) * 100.0 / count(*))::DOUBLE AS orphan_percentage
FROM fo GROUP BY 1 ORDER BY 1"""

ORPHAN_RATE_SUMMARY_SQL = FACT_CTE + """, m AS (SELECT date_trunc('month', date) AS month,
  (count(*) FILTER (WHERE is_orphan) * 100.0 / count(*))::DOUBLE AS rate FROM fo GROUP BY 1)
SELECT arg_max(rate, month) AS latest_rate, avg(rate) AS mean_rate, max(rate) AS peak_rate FROM m"""

YEARLY_ORPHANS_SQL = FACT_CTE + """, y AS (SELECT CAST(year(date) AS BIGINT) AS year,
  count(DISTINCT version_id) AS total_version_ids,
  count(*) FILTER (WHERE is_orphan) AS orphan_records,
  count(DISTINCT version_id) FILTER (WHERE is_orphan) AS orphan_version_ids,
  CAST(coalesce(sum(downloads) FILTER (WHERE is_orphan), 0) AS BIGINT) AS orphan_downloads,
  CAST(coalesce(sum(downloads), 0) AS BIGINT) AS total_downloads FROM fo GROUP BY 1)
SELECT *, round_even(orphan_version_ids * 100.0 / total_version_ids, 2)::DOUBLE AS orphan_id_pct,
  CASE WHEN total_downloads <> 0 THEN round_even(orphan_downloads * 100.0 / total_downloads, 4)::DOUBLE END
    AS orphan_download_pct
FROM y ORDER BY year"""

ORPHAN_HEADLINE_METRICS_SQL = FACT_CTE + """, a AS (SELECT
  CAST(coalesce(sum(downloads), 0) AS BIGINT) AS total_downloads, count(*) AS total_records,
  count(DISTINCT version_id) FILTER (WHERE is_orphan) AS orphan_ids,
  CAST(coalesce(sum(downloads) FILTER (WHERE is_orphan), 0) AS BIGINT) AS orphan_downloads,
  count(*) FILTER (WHERE is_orphan) AS orphan_records,
  min(date) FILTER (WHERE is_orphan) AS earliest, max(date) FILTER (WHERE is_orphan) AS latest,
  avg(downloads) FILTER (WHERE is_orphan)::DOUBLE AS avg_orphan, avg(downloads)::DOUBLE AS avg_all FROM fo)
SELECT (SELECT count(*) FROM crates) AS total_crates, (SELECT count(*) FROM versions) AS total_versions,
  total_downloads, total_records, orphan_ids,
  coalesce(orphan_ids * 100.0 / nullif((SELECT count(*) FROM versions), 0), 0)::DOUBLE AS orphan_ids_pct,
  orphan_downloads, coalesce(orphan_downloads * 100.0 / nullif(total_downloads, 0), 0)::DOUBLE AS orphan_downloads_pct,
  orphan_records, coalesce(orphan_records * 100.0 / nullif(total_records, 0), 0)::DOUBLE AS orphan_records_pct,
  earliest, latest, CAST(coalesce(latest - earliest, 0) AS BIGINT) AS days,
  avg_orphan, avg_all,
  CASE WHEN avg_orphan <> 0 AND avg_all <> 0 THEN (avg_orphan - avg_all) / avg_all * 100 END AS gap_pct
FROM a"""
