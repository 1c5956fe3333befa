"""Mixing sources to target weights by Poisson replication.

A source that should make up the share ``w`` of a corpus and now makes up the
share ``s`` needs its documents ``r = w / s`` times on average.  Each document
is repeated by a draw from the Poisson distribution with mean ``r``: a hash of
its id and a seed gives a uniform number, and inverting the distribution at
that number gives the count.  Counts depend on nothing but id, seed and rate, so
a lost task or a second run repeats them, and no task has to see a whole source.

Everything is a DataFrame expression.  A mean beyond ``RATE_STEP`` is drawn as a
sum of independent draws with smaller means, which has the same distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reglens.llm.joins import broadcast_within
from reglens.session import persist

RATE_STEP = 8.0
#: Beyond this many copies a draw with mean ``RATE_STEP`` has less than the chance of the last bit of a double.
MOST_COPIES = 60


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Characters per source; each document counts one more, so none is empty."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.length(F.coalesce(F.col(text_col), F.lit(""))) + 1).alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights that soften the sizes' differences: each source weighs its
    size to the power ``exponent`` (1 keeps the mix, 0 makes all equal)."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, total: float = 1.0) -> DataFrame:
    """Mean repetitions per source, so that the sources have the target weights
    and the whole corpus ``total`` times its present size.

    Weights are relative.  A source without a weight, or with one that isn't
    positive, gets rate 0; weights of unknown sources don't count.
    """
    named = weights.select(F.col("source").alias("__named"), F.greatest("weight", F.lit(0.0)).alias("weight"))
    known = persist(sizes.join(named, F.col("source").eqNullSafe(F.col("__named")), "left").select(
        "source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    size, weight = known.agg(F.sum("size"), F.sum("weight")).first()
    if not weight:
        return known.select("source", F.lit(0.0).alias("rate"))
    return known.select("source", (F.col("weight") / weight * (size * total) / F.col("size")).alias("rate"))


def distribution(mean: Column) -> Column:
    """P(count <= k) for k = 0 .. ``MOST_COPIES`` of a Poisson distribution."""
    first = F.exp(-mean)
    grown = F.aggregate(
        F.sequence(F.lit(1), F.lit(MOST_COPIES)),
        F.struct(first.alias("p"), first.alias("sum"), F.array(first).alias("sums")),
        lambda state, k: F.struct(
            (state["p"] * mean / k).alias("p"), (state["sum"] + state["p"] * mean / k).alias("sum"),
            F.concat(state["sums"], F.array(state["sum"] + state["p"] * mean / k)).alias("sums")))
    return grown["sums"]


def uniform(seed: int, *keys: Column) -> Column:
    """A number in (0, 1) from a hash of the keys."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11).cast("double") + 0.5) / float(1 << 53)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, total: float = 1.0, seed: int = 0,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                copy_col: str | None = "copy") -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights,
    and shuffle the result.

    ``weights`` has columns ``source`` and ``weight``; by default sources weigh
    the square root of their size.  Returns the columns of ``docs`` and ``copy_col``
    (1 for a document's first copy, in place of a column of that name; left out
    if None), in random order over the whole result.

    Documents with a NULL source form a source of their own, with the weight
    given for NULL.  A count is drawn for each id and text together, so documents
    that share an id or have none are drawn one by one, and only rows that repeat
    both get the same count.  NULL and empty texts count as one character.  An empty
    table gives an empty result.
    """
    sizes = persist(source_sizes(docs, source_col, text_col))
    rates = repetition_rates(sizes, tempered_weights(sizes) if weights is None else weights, total)
    draws = F.greatest(F.ceil(F.col("rate") / RATE_STEP).cast("int"), F.lit(1))
    plans = rates.where("rate > 0").select(
        F.col("source").alias("__source"), draws.alias("__draws"),
        F.col("rate").alias("__rate")).withColumn("__sums", distribution(F.col("__rate") / F.col("__draws")))
    draw_of = F.transform(F.sequence(F.lit(1), F.col("__draws")), lambda draw: uniform(seed, draw, F.col("__row")))
    count = F.aggregate(draw_of, F.lit(0), lambda n, at: n + F.size(F.filter("__sums", lambda reached: reached < at)))
    kept = [c for c in docs.columns if c != copy_col]
    copies = (docs.join(broadcast_within(plans), F.col(source_col).eqNullSafe(F.col("__source")))
                  .withColumn("__row", F.xxhash64(id_col, text_col)).withColumn("__count", count).where("__count > 0")
                  .select(*kept, "__row", F.explode(F.sequence(F.lit(1), F.col("__count"))).alias("__copy")))
    order = uniform(seed + 1, F.col("__row"), F.col("__copy"))
    mixed = copies.withColumn("__order", order).repartition("__order").sortWithinPartitions("__order")
    return mixed.select(*kept, *([] if copy_col is None else [F.col("__copy").alias(copy_col)]))
