"""Per-package download forecasting and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reglens.operators.approx import package_daily_totals
from reglens.operators.ecosystem import package_downloads


def download_forecast(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Straight-line forecast of each package's downloads for the current month.

    Complete months are those before the month of the fact's last day, indexed
    i = 0, 1, ... from the fact's first month; a package's missing month counts
    0.  The least-squares fit ``downloads = a + b * i`` over the n complete
    months is computed in closed form from per-package sums of y and i * y
    (the sums over i are the same for every package), so no month grid is
    materialised.  forecast = max(0, a + b * n); with one month, b = 0.
    """
    bounds = fact.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if bounds["lo"] is None:
        return fact.limit(0).select(F.col("version_id").alias("crate_id"),
                                    F.lit(0.0).alias("slope"), F.lit(0.0).alias("forecast"))
    first = bounds["lo"].replace(day=1)
    current = bounds["hi"].replace(day=1)
    n = (current.year - first.year) * 12 + (current.month - first.month)
    if n <= 0:
        return fact.limit(0).select(F.col("version_id").alias("crate_id"),
                                    F.lit(0.0).alias("slope"), F.lit(0.0).alias("forecast"))
    complete = fact.where(F.col("date") < F.lit(current))
    monthly = package_downloads(complete, versions, F.trunc("date", "month").alias("month"))
    idx = F.months_between(F.col("month"), F.lit(first)).cast("int")
    sums = monthly.groupBy("crate_id").agg(
        F.sum(F.col("downloads").cast("double")).alias("sy"),
        F.sum(idx.cast("double") * F.col("downloads").cast("double")).alias("siy"))
    si = n * (n - 1) / 2.0
    sii = (n - 1) * n * (2 * n - 1) / 6.0
    den = n * sii - si * si
    if den == 0:
        slope = F.lit(0.0)
    else:
        slope = (F.lit(float(n)) * F.col("siy") - F.lit(si) * F.col("sy")) / F.lit(den)
    intercept = (F.col("sy") - slope * F.lit(si)) / F.lit(float(n))
    forecast = F.greatest(F.lit(0.0), intercept + slope * F.lit(float(n)))
    return sums.select("crate_id", slope.cast("double").alias("slope"),
                       forecast.cast("double").alias("forecast"))


def download_anomalies(fact: DataFrame, versions: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Package-days whose total deviates from the package's median day by more
    than ``threshold`` median absolute deviations (MAD > 0).

    Medians are exact (the mean of the two middle values for an even count).  A
    package has one value per day, so the calendar bounds what each median sees.
    """
    daily = package_daily_totals(fact, versions)
    med = daily.groupBy("crate_id").agg(F.median("downloads").alias("median"))
    dev = daily.join(med, "crate_id", "inner").withColumn(
        "absdev", F.abs(F.col("downloads") - F.col("median")))
    mad = dev.groupBy("crate_id").agg(F.median("absdev").alias("mad"))
    return (dev.join(mad, "crate_id", "inner")
               .where((F.col("mad") > 0) & (F.col("absdev") > F.lit(threshold) * F.col("mad")))
               .select("crate_id", "date", "downloads",
                       F.col("median").cast("double"), F.col("mad").cast("double"),
                       (F.col("absdev") / F.col("mad")).cast("double").alias("score")))


# Reference SQL (DuckDB dialect, over the raw tables registered as views under
# their own names); tests compare the plans above with it.

_DAILY = """(SELECT v.crate_id, f.date, CAST(sum(f.downloads) AS BIGINT) AS downloads
  FROM (SELECT * FROM version_downloads WHERE downloads >= 0) f JOIN versions v ON v.id = f.version_id
  GROUP BY ALL)"""

DOWNLOAD_ANOMALIES_SQL = f"""
WITH d AS {_DAILY},
m AS (SELECT crate_id, quantile_cont(downloads, 0.5) AS median FROM d GROUP BY crate_id),
x AS (SELECT d.*, m.median, abs(d.downloads - m.median) AS dev FROM d JOIN m USING (crate_id)),
mad AS (SELECT crate_id, quantile_cont(dev, 0.5) AS mad FROM x GROUP BY crate_id)
SELECT x.crate_id, x.date, x.downloads, x.median::DOUBLE AS median, mad.mad::DOUBLE AS mad,
       (x.dev / mad.mad)::DOUBLE AS score
FROM x JOIN mad USING (crate_id) WHERE mad.mad > 0 AND x.dev > 5 * mad.mad"""

DOWNLOAD_FORECAST_SQL = """
WITH f AS (SELECT * FROM version_downloads WHERE downloads >= 0),
b AS (SELECT CAST(date_trunc('month', min(date)) AS DATE) AS first_m,
             CAST(date_trunc('month', max(date)) AS DATE) AS cur_m FROM f),
n AS (SELECT CAST(datediff('month', first_m, cur_m) AS DOUBLE) AS n FROM b),
pm AS (SELECT v.crate_id, CAST(datediff('month', b.first_m, date_trunc('month', f.date)) AS DOUBLE) AS i,
              CAST(sum(f.downloads) AS DOUBLE) AS y
       FROM f JOIN versions v ON v.id = f.version_id, b WHERE f.date < b.cur_m GROUP BY ALL),
s AS (SELECT crate_id, sum(y) AS sy, sum(i * y) AS siy FROM pm GROUP BY crate_id),
k AS (SELECT n, n * (n - 1) / 2 AS si, (n - 1) * n * (2 * n - 1) / 6 AS sii FROM n),
fit AS (SELECT s.crate_id, k.n, k.si,
               CASE WHEN k.n * k.sii - k.si * k.si = 0 THEN 0
                    ELSE (k.n * s.siy - k.si * s.sy) / (k.n * k.sii - k.si * k.si) END AS slope, s.sy
        FROM s, k)
SELECT crate_id, slope::DOUBLE AS slope, greatest(0, (sy - slope * si) / n + slope * n)::DOUBLE AS forecast
FROM fit"""
