"""Telling apart and dropping rows of documents without moving their texts."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, functions as F

from reglens.session import persist_observed, scratch_path

#: Marks of this many runs of 4,096 rows are broadcast together, about 40 MB.
MOST_RUNS = 65_536


def as_files(docs: DataFrame) -> DataFrame:
    """``docs`` if they are read from Parquet files as they are, else a written copy,
    so that every row has a place in a file."""
    try:
        docs.select("_metadata.row_index")
        return docs
    except AnalysisException:
        path = scratch_path(docs.sparkSession, "documents")
        docs.write.parquet(path)
        return docs.sparkSession.read.parquet(path)


def row_place() -> Column:
    """Where a row of ``as_files`` lies: a hash of its file, and its number there.
    No two rows share it, whatever their ids are."""
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def without_rows(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``docs`` (``as_files``) without the rows at ``places`` (``file``, ``row``).

    The rows to drop are marked by a bit each.  Marks are broadcast, in several
    rounds over different files if there are many, so no text is shuffled
    however many rows go.
    """
    words = places.groupBy("file", F.shiftright("row", 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("row") % 64).cast("int"))).alias("bits"))
    runs, seen = persist_observed(words.groupBy("file", F.shiftright("word", 6).alias("run")).agg(
        F.map_from_entries(F.collect_list(F.struct((F.col("word") % 64).alias("word"), "bits"))).alias("marks")), n=F.count(F.lit(1)))
    rounds = max(1, math.ceil(seen["n"] / MOST_RUNS))
    placed = docs.select(F.struct("*").alias("doc"), row_place().alias("place"), F.col("_metadata.file_path").alias("path"))

    def kept(n: int) -> DataFrame:
        of = F.pmod(F.xxhash64("path"), F.lit(rounds)) == n
        marks = F.broadcast(runs.where(F.pmod("file", F.lit(rounds)) == n))
        here = (F.col("place.file") == F.col("file")) & (F.shiftright("place.row", 12) == F.col("run"))
        bits = F.coalesce(F.element_at("marks", F.shiftright("place.row", 6) % 64), F.lit(0))
        marked = F.getbit(bits, (F.col("place.row") % 64).cast("int")) == 1
        return (placed if rounds == 1 else placed.where(of)).join(marks, here, "left").where(~marked).select("doc.*")

    return reduce(DataFrame.unionByName, map(kept, range(rounds)))
