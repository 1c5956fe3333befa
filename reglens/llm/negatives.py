"""Hard negatives for contrastive training, found through bounds along a
spanning tree of anchors.

A hard negative of an anchor and one of its positives has another label but
scores nearly as high as the positive.  The score is the inner product, so for
two anchors ``a`` and ``b`` and a row ``x`` the scores differ by at most
``|a - b| * |x|``.  Anchors are joined by a minimum spanning tree.  Going down
from its root, the score at the parent plus or minus the edge's length times the
row's norm bounds the score at the child, and only rows whose bounds overlap the
scores looked for are scored again.  The others hand their wider bounds down.

Anchors are grouped into blocks of near neighbours, each with its own tree, and
rows into slices.  Each pair of a block and a slice is one task's work of a fixed
size, so memory doesn't grow with either table, and only the few best rows of
each pair go on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from reglens.llm.mixing import uniform
from reglens.session import persist, persist_observed

#: Anchors that share a tree, and rows that meet them in one task.
BLOCK_ANCHORS = 4096
SLICE_ROWS = 8192
#: Rows scored at once; the best found so far narrow the search among the next ones.
CHUNK_ROWS = 2048
#: Leading components whose signs say which anchors are near each other.
SIGNS = 12


def usable_vectors(table: DataFrame, id_col: str, label_col: str, vector_col: str, steps: int | None) -> DataFrame:
    """``id``, ``label`` and ``vector`` (doubles) of the rows that have all three
    and no component that is NULL or not finite.  With ``steps``, components are
    rounded down to that many steps per unit and counted in steps, which makes
    scores whole numbers."""
    whole = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall(whole, lambda x: x.isNotNull() & (F.abs(F.coalesce(x, F.lit(math.inf))) < math.inf))
    counted = whole if steps is None else F.transform(whole, lambda x: F.floor(x * steps).cast("double"))
    return table.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), counted.alias("vector"))


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows; missing components of shorter ones count as 0."""
    lengths = column.combine_chunks().value_lengths().to_numpy(zero_copy_only=False) if len(column) else np.zeros(0, int)
    width = max(width, int(lengths.max(initial=0)))
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.combine_chunks().flatten().to_numpy() if len(column) else []
    return out


def spanning_tree(points: np.ndarray) -> tuple[list[int], list[int], np.ndarray]:
    """The minimum spanning tree of ``points``: their order from the root down,
    branch by branch, each one's parent as a place in that order (-1: root), and
    the lengths of the edges to the parents."""
    n = len(points)
    squares = (points ** 2).sum(axis=1)
    nearest, parent, joined = np.full(n, np.inf), np.full(n, -1), np.zeros(n, bool)
    children: list[list[int]] = [[] for _ in range(n)]
    at = int(squares.argmin())
    for _ in range(n - 1):
        joined[at] = True
        away = squares + squares[at] - 2 * points @ points[at]
        closer = ~joined & (away < nearest)
        nearest[closer], parent[closer] = away[closer], at
        at = int(np.where(joined, np.inf, nearest).argmin())
        children[parent[at]].append(at)
    order, places, stack = [], {-1: -1}, [int(squares.argmin())] if n else []
    while stack:
        places[at := stack.pop()] = len(order)
        order.append(at)
        stack.extend(children[at])
    above = parent[order] if n else parent
    edges = np.where(above < 0, 0.0, np.linalg.norm(points[order] - points[above], axis=1)) if n else np.zeros(0)
    return order, [places[int(p)] for p in above], edges


def bounded_scores(anchors: np.ndarray, parents: list[int], edges: np.ndarray, rows: np.ndarray,
                   wanted: Callable[[int], tuple[float, float, np.ndarray]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, parents first: the places of all rows whose score lies in
    its window, and perhaps of others, with exact scores.

    ``wanted`` gives an anchor's lowest and highest score of interest, and which
    rows matter to it.
    """
    norms = np.linalg.norm(rows, axis=1)
    slack = 1e-12 * np.linalg.norm(anchors, axis=1).max(initial=0)
    last_child = {parent: at for at, parent in enumerate(parents)}
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for at, parent in enumerate(parents):
        low, high, matters = wanted(at)
        if parent < 0:
            least = most = rows @ anchors[at]
            near = np.flatnonzero(matters)
        else:
            reach = norms * (edges[at] * (1 + 1e-9) + slack)
            least, most = bounds[parent][0] - reach, bounds[parent][1] + reach
            near = np.flatnonzero(matters & (most >= low) & (least <= high))
            least[near] = most[near] = rows[near] @ anchors[at]
            if last_child[parent] == at:
                del bounds[parent]
        if at in last_child:
            bounds[at] = least, most
        yield at, near, least[near]


def best(scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` highest scores with their ids; of equal ones, those of smaller ids."""
    if len(scores) > 4 * n:
        kept = scores >= np.partition(scores, len(scores) - n)[len(scores) - n]
        scores, ids = scores[kept], ids[kept]
    order = np.lexsort((ids, -scores))[:n]
    return scores[order], ids[order]


def _search(tree: pa.Table, rows: pa.Table, n: int, least_percent: int | None) -> pa.Table:
    """The best rows of one slice for each anchor of one block, or with
    ``least_percent`` for each anchor and each of its ``goals``."""
    at_anchor = tree.sort_by("node")
    anchors = matrix(at_anchor["vector"])
    vectors = matrix(rows["vector"], anchors.shape[1])
    anchors = np.pad(anchors, ((0, 0), (0, vectors.shape[1] - anchors.shape[1])))
    parents, edges = at_anchor["parent"].to_pylist(), at_anchor["edge"].to_numpy()
    own_ids, own_labels = at_anchor["id"].to_numpy(), at_anchor["label"].to_numpy()
    goals = [[math.inf]] * len(parents) if least_percent is None else at_anchor["goals"].to_pylist()
    found = {(a, g): (np.zeros(0), np.zeros(0, np.int64)) for a, scores in enumerate(goals) for g in range(len(scores))}
    all_ids, all_labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    for first in range(0, len(all_ids), CHUNK_ROWS):
        chunk = slice(first, first + CHUNK_ROWS)
        ids, labels = all_ids[chunk], all_labels[chunk]

        def floor(a: int, g: int) -> float:
            """Scores below this one can't be among the best of anchor ``a`` and goal ``g``."""
            scores = found[a, g][0]
            least = -math.inf if least_percent is None else goals[a][g] * least_percent / 100 - 1e-9 * abs(goals[a][g])
            return max(least, scores[-1]) if len(scores) == n else least

        def wanted(a: int) -> tuple[float, float, np.ndarray]:
            same = labels == own_labels[a]
            low = min((floor(a, g) for g in range(len(goals[a]))), default=math.inf)
            return low, max(goals[a], default=-math.inf), (same & (ids != own_ids[a])) if least_percent is None else ~same

        for a, near, scores in bounded_scores(anchors, parents, edges, vectors[chunk], wanted):
            for g, goal in enumerate(goals[a]):
                fit = scores >= floor(a, g)
                if least_percent is not None:
                    fit &= (least_percent * goal <= 100 * scores) & (scores <= goal)
                if fit.any():
                    old = found[a, g]
                    found[a, g] = best(np.r_[old[0], scores[fit]], np.r_[old[1], ids[near[fit]]], n)
    keys = [(a, g, len(s)) for (a, g), (s, _) in found.items()]
    sizes = [k[2] for k in keys]
    return pa.table({
        "block": pa.array(np.full(sum(sizes), tree["block"][0].as_py() if len(tree) else 0), pa.int32()),
        "node": pa.array(np.repeat([k[0] for k in keys], sizes).astype(np.int32)),
        "goal": pa.array(np.repeat([k[1] for k in keys], sizes).astype(np.int32)),
        "found_id": pa.array(np.concatenate([i for _, i in found.values()] or [np.zeros(0, np.int64)])),
        "score": pa.array(np.concatenate([s for s, _ in found.values()] or [np.zeros(0)]))})


def _near_blocks(anchors: DataFrame, n: int) -> Column:
    """The block of each anchor: about equally many with the most alike signs."""
    signs = F.aggregate(F.slice("vector", 1, SIGNS), F.lit(1), lambda code, x: 2 * code + (x > 0).cast("int"))
    place = signs + uniform(0, F.col("id"))
    blocks = math.ceil(n / BLOCK_ANCHORS)
    if blocks < 2:
        return F.lit(0)
    cuts = anchors.agg(F.percentile_approx(place, [i / blocks for i in range(1, blocks)], 100 * blocks)).first()[0]
    return F.size(F.filter(F.lit(cuts), lambda cut: cut < place))


def anchor_trees(anchors: DataFrame) -> tuple[DataFrame, int]:
    """Anchors with their ``block`` and their place in its spanning tree (``node``,
    ``parent``, ``edge``), and the number of blocks."""
    written, seen = persist_observed(anchors, n=F.count(F.lit(1)))
    blocked = written.withColumn("block", _near_blocks(written, seen["n"]).cast("int"))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in blocked.schema)}, node int, parent int, edge double"

    def span(block: pa.Table) -> pa.Table:
        order, parents, edges = spanning_tree(matrix(block["vector"]))
        out = block.take(pa.array(order, pa.int64()))
        for name, values, kind in (("node", range(len(order)), pa.int32()), ("parent", parents, pa.int32()), ("edge", edges, pa.float64())):
            out = out.append_column(name, pa.array(values, kind))
        return out

    return persist(blocked.groupBy("block").applyInArrow(span, schema)), max(1, math.ceil(seen["n"] / BLOCK_ANCHORS))


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   steps: int | None = 256, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """The hardest negatives of each anchor and each of its positives.

    An anchor's positives are the ``positives`` rows of its label with the
    highest scores.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score`` for the first
    ``negatives`` rows of other labels that score at least ``least_percent`` % of
    the positive and no more than it.  Of equal scores, smaller ids come first.

    Rows without an id, label or vector take no part, nor do those with a
    component that is NULL or not finite; missing components of shorter vectors
    count as 0.  Rows that share an id are rows of their own, but none is its own
    anchor's positive.  Scores are exact while they stay below 2^53.  Other
    columns are ignored, and a table without anchors gives an empty result.
    """
    rows, seen = persist_observed(usable_vectors(table, id_col, label_col, vector_col, steps), n=F.count(F.lit(1)))
    anchors = usable_vectors(table.where(is_anchor), id_col, label_col, vector_col, steps)
    tree, blocks = anchor_trees(anchors)
    slices = max(1, math.ceil(seen["n"] / SLICE_ROWS))
    sliced = rows.withColumns({"slice": F.pmod(F.xxhash64("id", "vector"), F.lit(slices)).cast("int"),
                               "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}).groupBy("block", "slice")
    schema = "block int, node int, goal int, found_id long, score double"

    def searched(trees: DataFrame, n: int, percent: int | None) -> DataFrame:
        spread = trees.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).groupBy("block", "slice")
        found = spread.cogroup(sliced).applyInArrow(lambda a, b: _search(a, b, n, percent), schema)
        order = Window.partitionBy("block", "node", "goal").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    pairs = persist(searched(tree, positives, None).select(
        "block", "node", (F.col("rank") - 1).alias("goal"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))
    goals = pairs.groupBy("block", "node").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("goal", "positive_score"))), lambda g: g["positive_score"]).alias("goals"))
    with_goals = tree.join(goals, ["block", "node"], "left").withColumn("goals", F.coalesce("goals", F.array().cast("array<double>")))
    return (searched(with_goals, negatives, least_percent).join(pairs, ["block", "node", "goal"])
            .join(tree.select("block", "node", F.col("id").alias("anchor_id")), ["block", "node"])
            .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
