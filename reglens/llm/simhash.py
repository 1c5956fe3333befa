"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; a bit is set when more than half of the
hashes of its word shingles have it set.  Documents link when their
fingerprints differ in at most ``max_distance`` bits, and linked documents form
a component.

Links come from an inverted index over byte positions.  ``d`` differing bits
touch at most ``d`` of the eight bytes, so a linked pair shares at least
``8 - d`` positional bytes, and one half of the positions holds at least half of
those.  Fingerprints are posted under the values of that many bytes of either
half.  Within a posting list the bytes that each pair shares are tallied; pairs
that reach the guaranteed minimum are verified by their bit distance.

A list of more than ``LIST_MEMBERS`` fingerprints is not tallied but split: its
members are posted again under all ``8 - d`` bytes that a linked pair of the
list can share.  So no link is lost and the work per fingerprint stays bounded
however many there are.

Equal fingerprints are one entry of the index however many documents carry
them, and a list yields the links of a spanning forest, not all its pairs, so
large groups of copies cost no more than their documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from reglens.operators.components import connected_components
from reglens.session import persist

HASH_SEED = 42
#: Hashes whose bits are counted at once, which bounds the memory of a long text.
HASH_BLOCK = 1 << 16
#: Fingerprints of a posting list whose shared bytes are tallied pair by pair.
LIST_MEMBERS = 1024


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of one text.

    Words are runs of non-blank characters with A-Z in lower case.  A text of
    fewer words than a shingle is one shingle; no words (or NULL) give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = np.concatenate(([0], ends[: n - 1] + 1)).tolist()
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, HASH_BLOCK):
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in
                           zip(first[at:at + HASH_BLOCK], last[at:at + HASH_BLOCK])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * set_bits > n, bitorder="little")
    return int(packed.view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, text_col: str = "text",
                      out: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text as a long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(out, fingerprints(F.col(text_col)))


def close_to(seed: np.int64, others: np.ndarray, max_distance: int) -> np.ndarray:
    """Which of ``others`` differ from ``seed`` in at most ``max_distance`` bits."""
    differing = others ^ seed
    tally = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    close = tally >= 8 - max_distance
    close[close] = np.bitwise_count(differing[close].view(np.uint64)) <= max_distance  # of signed ones it counts |x|
    return close


def links_of(members: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect the fingerprints of one posting list as all its
    close pairs would: each found fingerprint with the one it was found from."""
    rest = members
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            seed = frontier.pop()
            close = close_to(seed, rest, max_distance)
            for other in rest[close]:
                yield int(seed), int(other)
            frontier.extend(rest[close])
            rest = rest[~close]


def _byte_masks(positions: Sequence[int], n: int) -> list[int]:
    """Signed masks of every choice of ``n`` of the byte ``positions``."""
    masks = (sum(0xFF << 8 * p for p in kept) for kept in combinations(positions, n))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 3, list_members: int = LIST_MEMBERS) -> DataFrame:
    """``(a, b)`` links among distinct ``fingerprint`` values, enough to connect
    every two that differ in at most ``max_distance`` bits."""
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must lie between 0 and 7")
    shared = 8 - max_distance
    in_half = (shared + 1) // 2
    halves = F.lit(_byte_masks(range(4), in_half) + _byte_masks(range(4, 8), in_half))
    value = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value")
    postings = persist(fingerprints.select("fingerprint", F.explode(halves).alias("mask")).select("fingerprint", "mask", value))
    long_lists = persist(postings.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > list_members))
    split = (postings.join(long_lists, ["mask", "value"], "left_semi")
                     .select("fingerprint", F.col("mask").alias("half"),
                             F.explode(F.lit(_byte_masks(range(8), shared))).alias("mask"))
                     .where(F.col("mask").bitwiseAND(F.col("half")) == F.col("half"))
                     .select("fingerprint", "mask", value).distinct())
    lists = (postings.join(long_lists, ["mask", "value"], "left_anti").select("fingerprint", "mask", "value").unionByName(split)
                     .groupBy("mask", "value").agg(F.collect_list("fingerprint").alias("members"))
                     .where(F.size("members") > 1).select("members"))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [link for members in batch["members"]
                     for link in links_of(np.asarray(members, np.int64), max_distance)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return lists.mapInPandas(verify, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group near-duplicate documents.

    Returns one row per document: ``id_col``, ``fingerprint`` (16 lower-case hex
    digits) and ``component_id``, the smallest id among all documents that
    links reach, its own included.

    NULL texts and texts without words share fingerprint 0 and link like any
    other.  Repeated rows stay, in one component.  A NULL id never names a
    component unless no document in it has an id.  Other columns are ignored.
    """
    prints = persist(with_fingerprints(docs.select(id_col, text_col), shingle_words, text_col)
                     .select(F.col(id_col).alias("id"), "fingerprint"))
    classes = persist(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    links = fingerprint_links(classes.select("fingerprint"), max_distance)
    labels = connected_components(links).withColumnRenamed("node", "fingerprint")
    labelled = persist(classes.join(labels, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = persist(labelled.join(smallest, "component").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
