"""The dashboard's monthly figures, kept current from dump to dump.

A dump adds days to the download fact and drops releases, which turns their past
downloads into orphans.  Two tables are stored, both by month: the fact's rows
per release, of which only months with new days are made again, and the figures,
of which only months that came out differently are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reglens.operators import orphans
from reglens.session import persist
from reglens.sources.dump import list_dir
from reglens.sources.sinks import write_days

FIGURES = ("orphan_downloads", "valid_downloads", "total_downloads")
FIGURES_SCHEMA = f"month date, {', '.join(f'{f} bigint' for f in FIGURES)}"


def stored_monthly_figures(spark: SparkSession, path: str) -> DataFrame:
    """The figures as the last dump left them; empty before the first."""
    if not list_dir(spark, f"{path}/figures"):
        return spark.createDataFrame([], FIGURES_SCHEMA)
    return spark.read.schema(FIGURES_SCHEMA).parquet(f"{path}/figures").select("month", *FIGURES)


def apply_monthly_dump(fact: DataFrame, versions: DataFrame, path: str, day: dt.date) -> DataFrame:
    """Bring the monthly figures stored at ``path`` up to the dump of ``day``.

    ``fact`` may only have grown at its end since the dump before: months before
    that one's last day aren't read again.  ``versions`` is the dump's.  Returns
    the months that are new or came out differently: ``dump``, ``month``, the
    figures and ``previous_orphan_downloads``.  Applying a dump again returns none.
    """
    spark = fact.sparkSession
    releases = f"{path}/releases"
    if list_dir(spark, releases):
        last = spark.read.parquet(releases).agg(F.max("last_date")).first()[0]
        fact = fact.where(F.col("date") >= F.lit(last.replace(day=1)))
    write_days(orphans.release_months(fact), releases, "month")
    flagged = orphans.flag_release_months(spark.read.parquet(releases), versions)

    def total(of: str | None) -> Column:
        counted = F.col("downloads") if of is None else F.when(F.expr(of), F.col("downloads"))
        return F.coalesce(F.sum(counted), F.lit(0)).cast("bigint")

    now = flagged.groupBy("month").agg(*[total(of).alias(f) for f, of in zip(FIGURES, ("is_orphan", "NOT is_orphan", None))])
    before = stored_monthly_figures(spark, path).select("month", F.struct(*FIGURES).alias("before"))
    changed = persist(now.join(before, "month", "left").where(~F.struct(*FIGURES).eqNullSafe(F.col("before"))))
    if not changed.isEmpty():
        write_days(changed.drop("before"), f"{path}/figures", "month")
    return changed.select(F.lit(day).alias("dump"), "month", *FIGURES,
                          F.col("before.orphan_downloads").alias("previous_orphan_downloads"))
