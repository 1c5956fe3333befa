"""Hard negatives and prefix tries against brute-force versions, and the laws of
sharding, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reglens.llm import negatives, prefix_trie, scans, sharding
from tests.llm.conftest import ODD_TEXTS


# -- hard negatives ----------------------------------------------------------

VECTORS = "vec_id long, label int, embedding array<float>, score string"


def all_negatives(rows, is_anchor, percent=80):
    """Every pair scored."""
    usable = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for a, label, v in filter(lambda r: is_anchor(r[0]), usable):
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in usable)
        for p, i, _ in [r for r in ranked if r[2] == label and r[1] != a][:5]:
            near = [r for r in ranked if r[2] != label and percent * -p <= 100 * -r[0] <= 100 * -p]
            found |= {(a, i, rank, j, -p, -n) for rank, (n, j, _) in enumerate(near[:5], 1)}
    return found


@pytest.mark.parametrize("block, sliced, chunk", [(4096, 8192, 2048), (7, 60, 9)])
def test_hard_negatives(spark, monkeypatch, block, sliced, chunk):
    """Small blocks and slices make every part of the search meet the others."""
    for name, value in (("BLOCK_ANCHORS", block), ("SLICE_ROWS", sliced), ("CHUNK_ROWS", chunk)):
        monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(4)), (rng.normal(size=8) + (i % 3)).tolist(), "x") for i in range(300)]
    rows += [(i, 1, [1.5] * 8, None) for i in range(300, 330)]  # equal vectors
    rows += [(330, None, [1.0] * 8, None), (340, 1, None, None), (350, 1, [math.nan] * 8, None), (360, 1, [None] * 8, None),
             (370, 1, [math.inf] * 8, None), (380, 2, [3.0] * 3, None), (390, 2, [], None), (None, 1, [1.0] * 8, None), (400, 9, [2.0] * 8, None)]
    got = negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == all_negatives(rows, lambda i: i % 10 == 0)


def test_bounds_spare_rows():
    """Near anchors leave only a small share of the rows to be scored again."""
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(2000, 6))
    anchors = rng.normal(size=6) + rng.normal(size=(50, 6)) / 100
    order, parents, edges = negatives.spanning_tree(anchors)
    scored = 0
    for at, near, scores in negatives.bounded_scores(anchors[order], parents, edges, rows, lambda a: (4.0, 5.0, np.ones(2000, bool))):
        exact = rows @ anchors[order[at]]
        assert set(np.flatnonzero((exact >= 4) & (exact <= 5))) <= set(near) and np.allclose(exact[near], scores)
        scored += len(near)
    assert scored < 0.2 * 2000 * 50


def test_no_anchor(spark):
    rows = spark.createDataFrame([(1, 1, [1.0], "x")], VECTORS)
    assert negatives.hard_negatives(rows, F.lit(False)).count() == 0
    assert negatives.hard_negatives(rows.limit(0), F.lit(True)).count() == 0


# -- prefix trie --------------------------------------------------------------

TURNS = "conv_id long, turn long, role string, text string, depth string"


def all_prefixes(conversations: dict[int, tuple]) -> set[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(c)
    found = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = sum(not any(m[:len(n)] == n and m != n for m in below) for n in below)
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(node))
        found.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(children), leaves,
                   saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_prefix_trie(spark):
    """Made-up turns: chains, stars, copies, one long conversation and odd rows."""
    rng = random.Random(3)
    talks = {c: tuple(("user", rng.choice("aé")) for _ in range(rng.randrange(9))) for c in range(5, 150)}
    talks |= {c: tuple(("user", "a") for _ in range(c % 40)) for c in range(200, 240)}  # each one turn longer than the last
    talks |= {300: tuple(("user", str(i)) for i in range(700)), 301: (), 302: (("", ""),) * 2, -7: (("user", "a"), ("user", "b"))}
    rows = [(c, i or None, role or None, text or None, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "a", None)], TURNS)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns.repartition(5), ids).collect()]
    assert len(got) == len(set(got)) and set(got) == all_prefixes(talks)


def test_trie_without_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_running_sums_split_groups(spark):
    """One group with most rows spans several parts."""
    rows = [("a" if i % 10 else "b", i, i % 7) for i in range(5000)]
    frame = spark.createDataFrame(rows, "g string, i long, v long").repartition(6)
    got = {(r.g, r.i): r.total for r in scans.running_sums(frame, "g", ["i"], {"total": F.col("v")}).collect()}
    want, sums = {}, {"a": 0, "b": 0}
    for g, i, v in rows:
        sums[g] += v
        want[g, i] = sums[g]
    assert got == want


# -- sharding ------------------------------------------------------------------

def test_shards(spark, docs_of):
    docs = docs_of([*ODD_TEXTS, *map(str, range(3000))])
    docs = docs.unionByName(docs.limit(5)).unionByName(docs.limit(50).withColumn("doc_id", F.lit(None).cast("long")))
    layout = sharding.even_layout(10)
    rows = sharding.deal_to_shards(docs, layout, sharding.with_new_region(layout)).collect()
    assert len(rows) == docs.count()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    by_shard: dict[int, list[int]] = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
        if r.doc_id is not None:
            assert (r["size"], r.text_crc32) == (len(texts[r.doc_id].encode()) + 16, zlib.crc32(texts[r.doc_id].encode()))
        assert r.grown_shard in (r.shard, 10)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values()) and len(by_shard) == 10
    assert 180 < sum(r.grown_shard == 10 for r in rows) < 380
    assert sharding.deal_to_shards(docs.limit(0), layout).count() == 0


def test_weights_move_documents_within_changed_subtrees(spark):
    layout = sharding.even_layout(16)  # two regions of two racks
    heavier = [s if s.number else sharding.Shard(0, 0, 0, 3.0) for s in layout]
    ids = spark.range(40_000)
    moved = [tuple(r) for r in ids.select(
        sharding.shard_of(F.col("id"), layout).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b")).collect()]
    share = sum(b == 0 for _, b in moved) / len(moved)
    assert abs(share - 3 / 18) < 0.01
    for a, b in moved:  # none moves between racks or shards whose weight is the same
        assert a == b or b // 8 != a // 8 or b // 4 != a // 4 and b // 4 == 0 or b == 0
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), [sharding.Shard(0, 0, 0, 0.0)])
