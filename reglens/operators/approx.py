"""Approximate download statistics with bounded memory per group.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``; both merge partial
sketches map-side, so a very large group never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reglens.operators.ecosystem import release_packages


def approx_monthly_distinct_versions(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct releases downloaded per month (orphans included);
    ``rsd`` is the sketch's relative standard deviation."""
    return (fact.groupBy(F.trunc("date", "month").alias("month"))
                .agg(F.approx_count_distinct("version_id", rsd=rsd).cast("double")
                     .alias("approx_versions"))
                .orderBy("month"))


def package_daily_totals(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Non-orphan downloads per package and day: crate_id, date, downloads.

    Days without rows are absent.  The fact is reduced to one row per release
    and day before it meets the release table.
    """
    per_release = fact.groupBy("version_id", "date").agg(F.sum("downloads").alias("downloads"))
    return (per_release.join(release_packages(versions), "version_id", "inner")
                       .groupBy("crate_id", "date")
                       .agg(F.sum("downloads").cast("bigint").alias("downloads")))


def approx_download_quantiles(fact: DataFrame, versions: DataFrame,
                              accuracy: int = 10_000) -> DataFrame:
    """Per package: number of daily totals, and approximate median and 90th
    percentile of them (rank error at most 1/accuracy of the count)."""
    daily = package_daily_totals(fact, versions)
    q = F.percentile_approx("downloads", [0.5, 0.9], accuracy)
    return (daily.groupBy("crate_id")
                 .agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
                 .select("crate_id", F.col("days").cast("bigint"),
                         F.col("q")[0].cast("bigint").alias("p50"),
                         F.col("q")[1].cast("bigint").alias("p90")))


def approx_top_versions(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most downloaded releases over the fact (orphans included).

    The per-release totals are exact: a grouped sum is partially aggregated
    map-side, so the shuffle carries one row per release and task, and the
    top-k is taken without a global sort.
    """
    totals = fact.groupBy("version_id").agg(F.sum("downloads").alias("total"))
    return (totals.orderBy(F.col("total").desc(), F.col("version_id").asc())
                  .limit(k)
                  .select("version_id", F.col("total").cast("double").alias("est_downloads")))
