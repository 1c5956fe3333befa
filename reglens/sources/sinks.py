"""Writing warehouse tables.

``replace_table`` is the full-refresh sink of the raw and snapshot tables.
``write_days`` adds or replaces whole days of the date-partitioned download
fact and leaves every other day untouched; writing the same days twice equals
writing them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``'s rows and schema."""
    df.write.mode("overwrite").parquet(path)


def write_days(df: DataFrame, path: str, date_col: str = "date", *more: str) -> None:
    """Overwrite exactly the days present in ``df`` in the table at ``path``.

    The table is partitioned by day, and within it by the columns ``more``.  Dynamic partition overwrite replaces
    only the partitions the batch writes.  A rebalance on the day column lets
    adaptive execution split a very large day over several writers and merge
    small days, so files stay reasonably sized whatever the skew.
    """
    (df.hint("rebalance", date_col)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(date_col, *more)
       .parquet(path))


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """Read the day-partitioned fact back with its contract column order."""
    df = spark.read.parquet(path)
    return df.select("version_id", "downloads", F.col("date").cast("date").alias("date"))
