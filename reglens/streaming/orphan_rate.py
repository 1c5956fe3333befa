"""The monthly orphan rate, maintained while download rows stream in.

Rows are filtered as the fact load filters them, flagged against the release
table (a static side of a stream-static join) and counted per month in a
stateful aggregate with complete output.  No watermark is set: a late row of
any month updates that month, and the state is one small row per month.  The
checkpoint holds the source offsets and the state together, so a restart
neither loses nor recounts rows.  Each micro-batch replaces the published
result table with the full current result, which makes the sink idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from reglens.operators.orphans import release_ids
from reglens.session import checkpoint_root
from reglens.sources.sinks import replace_table

DOWNLOAD_SCHEMA = StructType([
    StructField("version_id", LongType(), True),
    StructField("downloads", LongType(), True),
    StructField("date", DateType(), True),
])


def monthly_orphan_counts(rows: DataFrame, versions: DataFrame | None = None,
                          ids: DataFrame | None = None) -> DataFrame:
    """Per month: all valid rows and orphan rows (works on a stream or a table).

    ``ids`` are the distinct release ids with a ``live`` marker
    (``orphans.release_ids``); they are derived from ``versions`` when not given.
    """
    live = ids if ids is not None else release_ids(versions)
    flagged = (rows.where(F.col("downloads") >= 0)
                   .join(live, "version_id", "left"))
    return (flagged.groupBy(F.trunc("date", "month").alias("month"))
                   .agg(F.count(F.lit(1)).alias("total_records"),
                        F.count_if(F.col("live").isNull()).alias("orphan_records")))


def with_rate(counts: DataFrame) -> DataFrame:
    return (counts.select("month", F.col("total_records").cast("bigint"),
                          F.col("orphan_records").cast("bigint"),
                          (F.col("orphan_records") * F.lit(100.0) / F.col("total_records"))
                          .cast("double").alias("orphan_percentage"))
                  .orderBy("month"))


def stream_monthly_orphan_rate(spark: SparkSession, source_dir: str, versions: DataFrame,
                               result_path: str, checkpoint_path: str,
                               available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start maintaining monthly orphan counts from the Parquet download files
    under ``source_dir``; the current counts are published at ``result_path``."""
    reader = spark.readStream.schema(DOWNLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source_dir)
    # The release ids are the static side of the join: derive them once, when
    # the query starts, instead of once per micro-batch.
    checkpoint_root(spark)
    ids = release_ids(versions).checkpoint(eager=True)
    counts = monthly_orphan_counts(rows, ids=ids)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        replace_table(batch, result_path)

    writer = (counts.writeStream.outputMode("complete")
                    .foreachBatch(publish)
                    .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_monthly_orphan_rate(spark: SparkSession, result_path: str) -> DataFrame:
    """The published monthly orphan rate (month, total_records, orphan_records,
    orphan_percentage)."""
    return with_rate(spark.read.parquet(result_path))
