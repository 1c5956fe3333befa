"""Language-model scores from a probabilistic suffix tree.

The tree predicts a text byte by byte.  Its states are contexts: the last bytes,
up to ``DEPTH`` of them.  A context is kept only if what follows it differs
enough from what follows its own suffix: their divergence, times the context's
occurrences, must reach ``least_nats``.  Each kept state's distribution is
smoothed with that of its longest proper suffix, and a text is scored by the
longest kept suffix at every byte.

The test looks at a context's own counts only, so the tree grows with the corpus.
Its states are a table.  Executors hold one block of it at a time: the contexts
that end with certain two bytes, which are all that the bytes after these need.

Texts count as lower-case words (runs of non-blank characters) joined by one
blank, and end with a line break, which is predicted like any byte.

Word frequencies for a plain unigram score come from the same scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from reglens.llm.batches import parts
from reglens.llm.word_features import words_between_blanks
from reglens.session import persist, scratch_path

DEPTH = 5
#: Bytes whose contexts are held at once.
SLICE = 1 << 21
#: Word frequencies that executors hold; the others are joined.
FREQUENT_WORDS = 200_000
#: Rows of states (a context and a byte after it) that executors hold at once.
BLOCK_STATES = 1 << 22
PAIRS = 1 << 16
END_TOKEN = 0
BLANK_BYTES = bytes(32 if b in b"\t\n\x0b\f\r" else b for b in range(256))


def normal_form(text: str | None) -> bytes:
    return (text or "").encode().lower().translate(BLANK_BYTES)


def _grams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Every byte with its ``DEPTH`` predecessors as one number, oldest byte
    highest, in slices: the numbers, where each text begins among all bytes, and
    the slice's own begin.  Line breaks stand before a text's first byte."""
    lines = [b"\n" * DEPTH + b" ".join(t.split()) + b"\n" for t in texts]
    starts = np.cumsum([0] + [len(x) for x in lines])
    line = np.frombuffer(b"".join(lines), np.uint8)
    own = np.ones(len(line), bool)
    own[(starts[:-1, None] + np.arange(DEPTH)).ravel()] = False
    begins, done = starts - DEPTH * np.arange(len(starts)), 0
    for low in range(DEPTH, len(line), SLICE):
        high = min(low + SLICE, len(line))
        key = np.zeros(high - low, np.int64)
        for back in range(DEPTH + 1):
            key |= line[low - back:high - back].astype(np.int64) << 8 * back
        key = key[own[low:high]]
        yield key, begins, done
        done += len(key)


def corpus_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences over all texts: ``key`` and ``n`` of each word (``is_word``),
    and of each byte with its context."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in (batch["text"][part] for batch in batches for part in parts(batch["text"])):
            texts = [normal_form(t) for t in texts]
            words, _ = words_between_blanks(texts)
            codes, found = pd.factorize(words.key.view(np.int64))
            yield pd.DataFrame({"is_word": True, "key": np.append(found, END_TOKEN),
                                "n": np.append(np.bincount(codes, minlength=len(found)), len(texts))})
            for key, _, _ in _grams(texts):
                codes, found = pd.factorize(key)
                yield pd.DataFrame({"is_word": False, "key": found, "n": np.bincount(codes, minlength=len(found))})

    return (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "is_word boolean, key long, n long")
                .groupBy("is_word", "key").agg(F.sum("n").alias("n")))


@dataclass
class SuffixTree:
    """``single`` has the probability of each byte by itself; ``levels`` has, for
    contexts of 1, 2, ... bytes, the kept contexts and the weight of their
    suffix, then the bytes seen after them (with the context) and their
    probabilities; all in order of the numbers.  It scores the bytes after
    ``pairs`` (the last two bytes as a number, end exclusive)."""

    single: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    pairs: tuple[int, int] = (0, PAIRS)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each number after the others."""
        p = self.single[grams & 255]
        alive = np.arange(len(grams))
        for size, (contexts, backing, seen, given) in enumerate(self.levels, 1):
            context = grams[alive] >> 8 & (1 << 8 * size) - 1
            place, kept = _find(contexts, context)
            alive, place = alive[kept], place[kept]
            at, known = _find(seen, grams[alive] & (1 << 8 * (size + 1)) - 1)
            p[alive] = np.where(known, given[at] if len(given) else 0, backing[place] * p[alive])
        return np.log10(p)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """log10 probability of the bytes after ``pairs`` in each text in normal form."""
        total = np.zeros(len(texts))
        for grams, begins, low in _grams(texts):
            inside = np.clip(begins - low, 0, len(grams))
            if self.pairs != (0, PAIRS):
                pair = grams >> 8 & PAIRS - 1
                own = np.flatnonzero((pair >= self.pairs[0]) & (pair < self.pairs[1]))
                grams, inside = grams[own], np.searchsorted(own, inside)
            codes, found = pd.factorize(grams)
            total += _sums(self.log10(found)[codes], inside)
        return total


def _sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sum of each text's values; ``begins`` has their first ones and the end."""
    return np.bincount(np.repeat(np.arange(len(begins) - 1), np.diff(begins)), values, len(begins) - 1)


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a sorted table, and whether the wanted numbers are there."""
    if not len(table):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return place, table[place] == wanted


def kept_states(counts: DataFrame, least_nats: float = 5.0) -> DataFrame:
    """The contexts that predict better than their suffix: ``size`` of the context,
    ``key`` (the context and a byte seen after it) and its occurrences ``n``.
    Single bytes have size 0.

    ``counts`` comes from ``corpus_counts``.  A context must gain ``least_nats``
    beyond what chance gains it (about half a nat for each different byte seen
    after it; one is deducted).
    """
    def last(size: object) -> str:
        return f"(key & (shiftleft(1L, 8 * ({size})) - 1))"

    whole = counts.where("NOT is_word").select("key", "n")
    levels = persist(whole.select("n", "key", F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("size"))
                     .groupBy("size", F.expr(last("size + 1")).alias("key")).agg(F.sum("n").alias("n")))
    contexts = persist(levels.groupBy("size", F.shiftright("key", 8).alias("context")).agg(F.sum("n").alias("n_context"), F.count("n").alias("n_bytes")))
    given = persist(levels.withColumn("context", F.shiftright("key", 8)).join(contexts, ["size", "context"]))
    shorter = given.select((F.col("size") + 1).alias("size"), F.col("key").alias("suffix"),
                           (F.col("n") / F.col("n_context")).alias("p_suffix"))
    gained = (given.where("size > 0").withColumn("suffix", F.expr(last("size"))).join(shorter, ["size", "suffix"])
                   .groupBy("size", "context")
                   .agg((F.sum(F.col("n") * F.log(F.col("n") / F.col("n_context") / F.col("p_suffix")))
                         - F.max("n_bytes")).alias("gain"))
                   .where(F.col("gain") >= least_nats))
    # A kept context keeps its suffixes, so that each has one to be smoothed with.
    kept = (gained.select(F.col("context").alias("key"), F.explode(F.sequence(F.lit(1), F.col("size"))).alias("size"))
                  .select("size", F.expr(last("size")).alias("context")).distinct())
    states = given.join(kept, ["size", "context"]).select("size", "key", "n")
    return persist(states.union(levels.where("size = 0").select("size", "key", "n")))


def blocks_of(states: DataFrame) -> list[tuple[int, int]]:
    """Ranges of ``pairs`` that have about ``BLOCK_STATES`` rows each."""
    rows = np.zeros(PAIRS, np.int64)
    for pair, n in states.where("size > 1").groupBy(_pair()).count().collect():  # PAIRS at most
        rows[pair] = n
    cuts = np.flatnonzero(np.diff(np.cumsum(rows) // BLOCK_STATES)) + 1
    bounds = [0, *cuts.tolist(), PAIRS]
    return list(zip(bounds, bounds[1:]))


def _pair() -> Column:
    return F.shiftright("key", 8).bitwiseAND(F.lit(PAIRS - 1))


def load_tree(states: DataFrame, pairs: tuple[int, int] = (0, PAIRS)) -> SuffixTree:
    """The part of the tree that scores the bytes after ``pairs``."""
    own = (F.col("size") <= 1) | ((_pair() >= pairs[0]) & (_pair() < pairs[1]))
    rows = states.where(own).toArrow().to_pandas().sort_values(["size", "key"])
    sizes, keys, counts = (rows[c].to_numpy(np.int64) for c in ("size", "key", "n"))
    alone = np.bincount(keys[sizes == 0], counts[sizes == 0], 256)
    tree = SuffixTree((alone + 1) / (alone.sum() + 256), [], pairs)
    for size in range(1, DEPTH + 1):
        key, n = keys[sizes == size], counts[sizes == size]
        contexts, place = np.unique(key >> 8, return_inverse=True)
        # The more different bytes follow a context, the likelier another new one.
        n_bytes = np.bincount(place, minlength=len(contexts))
        weight = np.bincount(place, n, len(contexts)) + n_bytes
        given = (n + n_bytes[place] * 10 ** tree.log10(key)) / weight[place]
        tree.levels.append((contexts, n_bytes / weight, key, given))
    return tree


def fit_suffix_tree(counts: DataFrame, least_nats: float = 5.0) -> SuffixTree:
    """The whole tree of ``kept_states``, for corpora whose tree fits in memory."""
    return load_tree(kept_states(counts, least_nats))


def _block_scores(texts: DataFrame, tree: SuffixTree) -> DataFrame:
    """``row`` and ``score`` of every text by one block of the tree."""
    shared = texts.sparkSession.sparkContext.broadcast(tree)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (batch[part] for batch in batches for part in parts(batch["text"])):
            yield pd.DataFrame({"row": batch["row"], "score": shared.value.scores([normal_form(t) for t in batch["text"]])})

    scored = persist(texts.select("row", "text").mapInPandas(score, "row long, score double"))
    shared.unpersist()
    return scored


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                least_nats: float = 5.0) -> DataFrame:
    """Score every whole text of ``docs`` with models learned from ``training``.

    Returns one row per row of ``docs``: ``id_col``, ``n_tokens`` (words and one
    end), ``n_known`` (those that the training texts have), ``train_tokens``,
    ``base_score`` (log10 probability by word frequencies with one added) and
    ``score`` (by the suffix tree).

    NULL and empty texts consist of their end.  Without training texts every
    token is unknown and every byte equally likely.  Repeated training rows
    count as often as they occur.
    """
    counts = persist(corpus_counts(training, text_col))
    words = counts.where("is_word").select("key", "n")
    n, v = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    states = kept_states(counts, least_nats)
    blocks = blocks_of(states)
    # The rarer words, and any beyond the limit, are found by the join below.
    rare = words.agg(F.percentile_approx("n", max(0.0, 1 - FREQUENT_WORDS / max(v, 1)), 10_000)).first()[0] or 0
    frequent = words.where(F.col("n") >= rare).limit(FREQUENT_WORDS).toPandas().sort_values("key")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(
        (load_tree(states, blocks[0]), frequent["key"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.col(text_col).alias("text"))
    if len(blocks) > 1:  # Every block must find the same row numbers.
        path = scratch_path(spark, "texts")
        texts.write.parquet(path)
        texts = spark.read.parquet(path)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, keys, often = shared.value
        for batch in (batch[part] for batch in batches for part in parts(batch["text"])):
            texts = [normal_form(t) for t in batch["text"]]
            found, first = words_between_blanks(texts)
            codes, distinct = pd.factorize(found.key.view(np.int64))
            place, known = _find(keys, distinct)
            points = np.where(known, np.log10((often[place] if len(often) else 0) + 1), 0)
            rest = np.flatnonzero(~known[codes])
            cuts = np.searchsorted(rest, first)
            yield pd.DataFrame({
                "row": batch["row"], "id": batch["id"], "n_tokens": np.diff(first) + 1,
                "points": _sums(points[codes], first), "score": tree.scores(texts),
                "others": [distinct[codes[rest[a:b]]] for a, b in zip(cuts, cuts[1:])]})

    kind = docs.schema[id_col].dataType.simpleString()
    scored = persist(texts.mapInPandas(score, f"row long, id {kind}, n_tokens long, points double, score double, "
                                              "others array<long>"))
    shared.unpersist()
    if len(blocks) > 1:
        rest = [_block_scores(texts, load_tree(states, pairs)) for pairs in blocks[1:]]
        summed = reduce(DataFrame.union, rest, scored.select("row", "score")).groupBy("row").agg(F.sum("score").alias("score"))
        scored = persist(scored.drop("score").join(summed, "row"))
    looked_up = (scored.select("row", F.explode("others").alias("key")).join(words, "key", "left")
                       .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more"),
                                           F.count_if(F.col("n").isNull()).alias("unknown")))
    ends = words.where(F.col("key") == END_TOKEN).agg(F.sum("n")).first()[0] or 0
    zero = F.lit(0)
    return scored.join(looked_up, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", zero) - (0 if ends else 1)).alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"),
        (F.col("points") + F.coalesce("more", zero) + math.log10(ends + 1)
         - F.col("n_tokens") * math.log10(n + v + 1)).alias("base_score"), "score")
