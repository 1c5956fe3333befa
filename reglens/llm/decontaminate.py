"""Finding benchmark passages in documents: a prefix-filtered set join.

A benchmark item is cut into windows of ``window_words`` consecutive words (an
item with fewer is one window), and a window into shingles of up to
``SHINGLE_WORDS`` words.  A document contains a window exactly when all the
window's shingles stand at consecutive positions.

1. One scan of the documents finds every position where a benchmark shingle
   begins and keeps only those hits.
2. The hits are counted per shingle over the corpus, which gives the order by
   rarity.  Full containment makes one prefix token necessary, so each window is
   joined on its rarest shingle alone.
3. A hit on that shingle fixes where the window would begin.  It must begin
   inside the document and end before the document does (positional and length
   bounds); then all its other shingles are verified.

The benchmark is the query side.  It is taken in blocks of about ``BLOCK_WORDS``
words, one after the other, which bounds what the driver and executors hold.
Texts are never shuffled, so a passage that a third of them share costs no more
than any other.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from reglens.llm.batches import parts
from reglens.session import persist

SHINGLE_WORDS = 5
BLOCK_WORDS = 1_000_000

#: Bytes of words: digits, letters (A-Z in lower case) and all beyond ASCII; the rest parts words.
WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32
                   for b in range(256))

#: Unrelated factors, one for each word of a shingle.
MIXERS = np.random.default_rng(5).integers(1 << 62, size=SHINGLE_WORDS)

#: Shingles of equal length: their number of words, the first one's id, their keys in order and their word codes.
ShingleTable = tuple[int, int, np.ndarray, np.ndarray]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class BenchmarkBlock:
    """The windows of some benchmark items, with their shingles numbered.

    ``windows[w]`` holds the shingle ids of a distinct window in order, and
    ``owners[w]`` the items that contain it.  ``words[w]`` is its length.
    """

    def __init__(self, items: list[tuple[object, str | None]], window_words: int):
        windows: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            for at in range(max(1, len(words) - window_words + 1) if words else 0):
                windows[tuple(words[at:at + window_words])].add("" if item is None else str(item))
        self.codes = {w: i for i, w in enumerate(sorted({w for win in windows for w in win}))}
        cut = [[tuple(self.codes[w] for w in win[i:i + SHINGLE_WORDS])
                for i in range(max(1, len(win) - SHINGLE_WORDS + 1))] for win in windows]
        numbers: dict[tuple[int, ...], int] = {}
        self.tables: list[ShingleTable] = []
        for size in sorted({len(s) for win in cut for s in win}):
            rows = np.array(sorted({s for win in cut for s in win if len(s) == size}), np.int64)
            rows = rows[np.argsort(_mixed(rows), kind="stable")]
            keys, first = _mixed(rows), len(numbers)
            if (keys[1:] == keys[:-1]).any():
                raise ValueError("two shingles share a key")
            self.tables.append((size, first, keys, rows))
            numbers.update({tuple(s): first + i for i, s in enumerate(rows.tolist())})
        self.windows = [np.array([numbers[s] for s in win]) for win in cut]
        self.words = [len(win) for win in windows]
        self.owners = [sorted(items) for items in windows.values()]

    def hits(self, texts: list[list[bytes]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, where benchmark shingles begin and which."""
        # One sequence for all texts; an unknown word after each keeps them apart.
        begins = np.cumsum([0] + [len(words) + 1 for words in texts])
        coded = np.fromiter(map(self.codes.get, chain.from_iterable((*w, b"") for w in texts), repeat(-1)),
                            np.int64, begins[-1])
        known, at_all, shingle_all = coded >= 0, [], []
        for size, first, keys, rows in self.tables:
            run = known[:len(coded) - size + 1].copy() if len(coded) >= size else known[:0]
            for i in range(1, size):
                run &= known[i:i + len(run)]
            at = np.flatnonzero(run)
            wanted = coded[at[:, None] + np.arange(size)]
            place = np.minimum(np.searchsorted(keys, _mixed(wanted)), len(keys) - 1)
            same = (rows[place] == wanted).all(axis=1)
            at_all.append(at[same])
            shingle_all.append(first + place[same])
        at, shingle = (np.concatenate([*x, np.empty(0, np.int64)]) for x in (at_all, shingle_all))
        order = np.argsort(at, kind="stable")
        at, shingle = at[order], shingle[order]
        cuts = np.searchsorted(at, begins)
        return [(at[a:b] - start, shingle[a:b]) for start, a, b in zip(begins, cuts, cuts[1:])]


def _mixed(rows: np.ndarray) -> np.ndarray:
    """One number for each row of word codes; rows may share one."""
    return (rows * MIXERS[:rows.shape[1]]).sum(axis=1)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, window_words: int) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of about ``BLOCK_WORDS`` words, at least one."""
    size = benchmark.agg(F.sum(F.size(F.split(F.coalesce(F.col(text_col), F.lit("")), " ")))).first()[0] or 0
    n = max(1, math.ceil(size / BLOCK_WORDS))
    for block in range(n):
        rows = benchmark.where(F.pmod(F.xxhash64(item_col, text_col), F.lit(n)) == block)
        yield BenchmarkBlock(rows.select(item_col, text_col).collect(), window_words)


def _scan(block: BenchmarkBlock) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Replaces texts by their number of words and where shingles of the block begin."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (batch[part] for batch in batches for part in parts(batch["__text"])):
            words = [words_of(t) for t in batch["__text"]]
            hits = block.hits(words)
            yield batch.drop(columns="__text").assign(
                n_words=[len(w) for w in words], at=[a for a, _ in hits], shingle=[s for _, s in hits])
    return scan


def _verify(block: BenchmarkBlock, counts: dict[int, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Replaces hits by the word spans and items of the block's windows in each document."""
    prefix = defaultdict(list)
    for w, shingles in enumerate(block.windows):
        place = min(range(len(shingles)), key=lambda i: (counts.get(int(shingles[i]), 0), i))
        prefix[int(shingles[place])].append((w, place))

    def occurrences(at: np.ndarray, shingle: np.ndarray, n_words: int) -> Iterator[tuple[int, int]]:
        begins: dict[int, set[int]] | None = None
        for position, token in zip(at.tolist(), shingle.tolist()):
            for w, place in prefix.get(token, ()):
                start = position - place
                if start < 0 or start + block.words[w] > n_words:
                    continue
                if begins is None:
                    begins = defaultdict(set)
                    for a, s in zip(at.tolist(), shingle.tolist()):
                        begins[a].add(s)
                if all(int(s) in begins.get(start + i, ()) for i, s in enumerate(block.windows[w])):
                    yield w, start

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [set(occurrences(*row)) if len(row[0]) else set()
                     for row in zip(batch["at"], batch["shingle"], batch["n_words"])]
            yield batch.drop(columns=["at", "shingle"]).assign(
                spans=[_merge([(s, s + block.words[w]) for w, s in windows]) for windows in found],
                items=[sorted({i for w, _ in windows for i in block.owners[w]}) for windows in found])
    return verify


def _unite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merges the spans and items that several blocks found in each document."""
    for batch in batches:
        yield batch.assign(spans=[_merge([tuple(x) for x in spans]) for spans in batch["spans"]],
                           items=[sorted(set(items)) for items in batch["items"]])


def _merge(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The benchmark passages that each document contains.

    Returns one row per row of ``docs``: ``id_col``, ``n_words``, ``spans``
    (``[start, end)`` word ranges inside a benchmark window, merged) and
    ``items`` (ids of the items with such windows, as sorted strings).

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in
    lower case.  NULL and empty texts have no words and match nothing, on
    either side; repeated items count once; other columns are ignored.
    """
    text = F.col(text_col).cast("string")
    # Rows may share an id, so a document is known by its id and two hashes of its text.
    rows = docs.select(F.col(id_col).alias("__id"), F.xxhash64(text).alias("__h0"),
                       F.xxhash64(F.lit(1), text).alias("__h1"), text.alias("__text"))
    known_by = f"__id {docs.schema[id_col].dataType.simpleString()}, __h0 bigint, __h1 bigint, n_words bigint"
    overlap, more = None, []
    for block in _blocks(benchmark, item_col, text_col if text_col in benchmark.columns else "text", window_words):
        hits = rows.mapInPandas(_scan(block), f"{known_by}, at array<bigint>, shingle array<bigint>")
        hits = persist(hits if overlap is None else hits.where(F.size("at") > 0))
        # At most one count per shingle of the block.
        counts = dict(hits.select(F.explode("shingle").alias("s")).groupBy("s").count().collect())
        found = hits.mapInPandas(_verify(block, counts), f"{known_by}, spans array<array<bigint>>, items array<string>")
        if overlap is None:
            overlap = found
        else:
            more.append(persist(found.where(F.size("spans") > 0)))
    if more:
        # Equal rows have equal findings, so a document collects at most one of each block.
        others = reduce(DataFrame.unionByName, more).groupBy(
            F.col("__id").alias("id"), F.col("__h0").alias("h0"), F.col("__h1").alias("h1")).agg(
            F.flatten(F.collect_set("spans")).alias("more_spans"), F.flatten(F.collect_set("items")).alias("more_items"))
        same = F.col("__id").eqNullSafe(F.col("id")) & (F.col("__h0") == F.col("h0")) & (F.col("__h1") == F.col("h1"))
        united = overlap.join(others, same, "left").select("__id", "n_words", *[
            F.when(F.col(f"more_{c}").isNull(), F.col(c)).otherwise(F.concat(c, f"more_{c}")).alias(c) for c in ("spans", "items")])
        overlap = united.mapInPandas(_unite, united.schema)
    return overlap.select(F.col("__id").alias(id_col), "n_words", "spans", "items")


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``benchmark_overlap`` in figures: ``n_words``, ``n_hit`` (words inside a
    benchmark window), ``n_items``, ``items_sha256`` (of the comma-joined item
    ids) and ``contaminated``."""
    overlap = benchmark_overlap(docs, benchmark, window_words, id_col, text_col, item_col)
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span[1] - span[0])
    return overlap.select(
        id_col, "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
