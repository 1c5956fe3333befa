"""Daily archive files as a resumable stream into the day-partitioned fact.

The file source records every processed file in the checkpoint, so each file
is loaded exactly once across stops and restarts.  The table is partitioned by
day and by the file that the rows come from (``file``: its name, or for a day in
part files the path from the day on), and a file's rows replace those that a
file of the same name left before.  So a day that arrives again in another
folder is restated, not doubled, a batch that is re-run after a failure rewrites
the same rows, and a day in several part files keeps the rows of all.  A restated
file without any row leaves the earlier one's rows in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from reglens.sources.archives import ARCHIVE_SCHEMA, file_day
from reglens.sources.sinks import write_days


# A day's file, or the part of its path that starts with the day.
_DAY_FILE = r"\d{4}-\d{2}-\d{2}\.csv.*$"


#: Spark skips files this much older than the newest it has seen.  Archives often
#: arrive with the times of the days they hold, and none may be skipped.
MAX_FILE_AGE = "36500d"


def archive_file_stream(spark: SparkSession, source_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming rows (version_id, downloads, date) of the archive CSV files
    under ``source_dir``, with the ``file`` and its ``version``; the date comes
    from each file's name."""
    reader = (spark.readStream.schema(ARCHIVE_SCHEMA)
                   .option("header", True)
                   .option("recursiveFileLookup", True)
                   .option("pathGlobFilter", "*.csv")
                   .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.csv(source_dir)
    return raw.select(F.col("version_id").cast("bigint").alias("version_id"),
                      F.col("downloads").cast("bigint").alias("downloads"),
                      file_day(F.col("_metadata.file_path")).alias("date"),
                      F.regexp_extract("_metadata.file_path", _DAY_FILE, 0).alias("file"),
                      F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("version"))


def newest_of_each_file(rows: DataFrame) -> DataFrame:
    """``rows`` without those of a file that a newer one of the same name restates."""
    newest = rows.groupBy("file").agg(F.max("version").alias("version"))  # one row per file
    return rows.join(newest, ["file", "version"], "left_semi").drop("version")


def stream_archive_days(spark: SparkSession, source_dir: str, target_path: str,
                        checkpoint_path: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start loading archive files into the day-partitioned table at
    ``target_path``.  With ``available_now`` the query processes every file
    present and stops; otherwise it keeps watching the folder."""
    rows = archive_file_stream(spark, source_dir, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_days(newest_of_each_file(batch), target_path, "date", "file")

    writer = (rows.writeStream.foreachBatch(write_batch)
                  .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
