"""The trie of conversation prefixes, with totals of every subtree.

Conversations that begin with the same turns share the nodes of those turns, so
the trie shows which prefixes are worth keeping in a cache.  A node is named by
the smallest conversation that passes through it and by its depth.

The nodes that one conversation names lie on one path, a *branch*, and branches
form a forest by the node that each hangs from.  Subtree totals are rolled up
over that forest by centroid decomposition: each component is cut at the branch
below which at least half of its conversations lie and no branch further down
has as many.  What lies below the cut is totalled at once and added to the
branches on the path from the centroid to the component's top; then all parts
go on by themselves.  No part has more than half of its component's
conversations, so rounds grow with the logarithm of their number, however deep
or lopsided the trie is.

Conversations may be of any length and any number of them may share a prefix:
turns are numbered and prefixes hashed by running sums that split long
conversations over several tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from reglens.llm.scans import running_sums
from reglens.session import persist, persist_observed

#: Whole numbers wide enough for the sum of 10^18 hashes.
WIDE = "decimal(38,0)"


def _key(depth: Column, first: Column, second: Column) -> dict[int, Column]:
    return {seed: F.xxhash64(F.lit(seed), depth, first, second) for seed in (1, 2)}


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation: ``conv``, ``depth``, ``bytes`` of its
    last turn, and the 128-bit keys of the prefix (``k1``, ``k2``) and of the one
    before (``p1``, ``p2``).

    A prefix is known by the sums of two hashes of its turns with their places,
    which can be added up in parts.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    short = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").alias("conv"), "turn", role.alias("role"), F.octet_length(text).cast("bigint").alias("bytes"),
        F.xxhash64(F.lit(1), role, text).alias("h1"), F.xxhash64(F.lit(2), role, text).alias("h2"))
    placed = running_sums(short, "conv", ["turn", "role", "h1", "h2"], {"depth": F.lit(1).cast("bigint")})
    placed = placed.select("conv", "depth", "bytes", *[
        F.xxhash64(F.lit(seed), "depth", "h1", "h2").cast("decimal(20,0)").alias(f"t{seed}") for seed in (1, 2)])
    summed = running_sums(placed, "conv", ["depth"], {"s1": F.col("t1"), "s2": F.col("t2")})
    own = _key(F.col("depth"), F.col("s1").cast(WIDE), F.col("s2").cast(WIDE))
    before = _key(F.col("depth") - 1, (F.col("s1") - F.col("t1")).cast(WIDE), (F.col("s2") - F.col("t2")).cast(WIDE))
    return summed.select("conv", "depth", "bytes", *[c.alias(f"k{n}") for n, c in own.items()],
                         *[c.alias(f"p{n}") for n, c in before.items()])


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 per node (``owner``, ``depth``) of the ids of the conversations that
    end there, ascending and joined by commas.

    Ids stream through in order, so a node where very many conversations end
    takes no memory.
    """
    ordered = ends.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "conv")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []

        def flushed() -> pa.RecordBatch:
            rows = [(*n, s.hexdigest()) for n, s in done]
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                ["owner", "depth", "ends_sha256"])

        for batch in batches:
            owner, depth, conv = (np.asarray(batch.column(c)) for c in ("owner", "depth", "conv"))
            starts = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (depth[1:] != depth[:-1])]) if len(owner) else []
            for first, last in zip(starts, [*starts[1:], len(owner)]):
                ids = ",".join(map(str, conv[first:last].tolist())).encode()
                if node == (here := (int(owner[first]), int(depth[first]))):
                    state.update(b"," + ids)
                else:
                    if node:
                        done.append((node, state))
                    node, state = here, hashlib.sha256(ids)
            yield flushed()
        if node:
            done.append((node, state))
        yield flushed()

    return ordered.select("owner", "depth", "conv").mapInArrow(digest, "owner long, depth long, ends_sha256 string")


def subtree_totals(branches: DataFrame, above: DataFrame, values: list[str]) -> DataFrame:
    """(``branch``, the totals of ``values`` over the branch and all below it).

    ``branches`` has ``branch``, ``weight`` (its own, which must be positive, and
    that of everything below it) and the values; ``above`` has every (``branch``,
    ``at``, ``up``): ``at`` is the branch or one above it, and ``up`` the one that
    ``at`` hangs from, NULL at the top.
    """
    below = above.select("branch", F.col("up").alias("centroid"), F.col("at").alias("part"))
    path = above.where("branch != at").select(
        F.col("branch").alias("centroid"), F.col("at").alias("branch"), F.lit(True).alias("over"))
    component = F.struct(F.lit(0).cast("bigint").alias("of"), F.lit(False).alias("low"))
    rest, seen = persist_observed(branches.select(
        "branch", "weight", *values, *[F.lit(0).cast("bigint").alias(f"{v}_below") for v in values],
        component.alias("component")), n=F.count(F.lit(1)))
    finished = []
    while seen["n"] or not finished:
        weights = rest.groupBy("component").agg(F.max("weight").alias("total"))
        cuts = (rest.join(weights, "component").where("2 * weight >= total").groupBy("component")
                    .agg(F.min(F.struct("weight", "branch")).alias("least"))
                    .select("component", F.col("least.branch").alias("centroid"), F.col("least.weight").alias("cut")))
        parted = persist(rest.join(cuts, "component").join(below, ["branch", "centroid"], "left")
                             .join(path, ["branch", "centroid"], "left").withColumn("top", F.col("branch") == F.col("centroid")))
        sums = parted.where("top OR part IS NOT NULL").groupBy("centroid").agg(*[F.sum(v).alias(f"{v}_sum") for v in values])
        gains = {f"{v}_below": F.col(f"{v}_below") + F.when(F.col("top") | F.col("over"), F.col(f"{v}_sum")).otherwise(0)
                 for v in values}
        lighter = {"weight": F.col("weight") - F.when(F.col("over"), F.col("cut")).otherwise(0)}
        added, seen = persist_observed(parted.join(sums, "centroid").withColumns(gains | lighter), n=F.count_if(~F.col("top")))
        finished.append(added.where("top").select("branch", *[F.col(f"{v}_below").alias(v) for v in values]))
        # A lower part is named by its highest branch, the upper one by the centroid cut from it.
        component = F.struct(F.coalesce("part", "centroid").alias("of"), F.col("part").isNotNull().alias("low"))
        rest = added.where("NOT top").select("branch", "weight", *values, *gains, component.alias("component"))
    return reduce(DataFrame.unionByName, finished)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``
    (``conv_id``, ``turn``, ``role``, ``text``), the empty one included.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth``
    (turns), ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes of the subtree without children), ``saved_tokens``
    (UTF-8 bytes that the subtree stores once instead of once per conversation)
    and ``ends_sha256`` (SHA-256 of the ids of the conversations that end there,
    ascending and joined by commas).

    Turns follow each other by ``turn``, NULL first; equal ones by role, then by
    a hash of the text.  A NULL role or text counts as empty, rows without a
    ``conv_id`` don't count, and a repeated row is a turn of its own.
    ``conversations`` can name conversations that have no turns.  Without any
    conversation the result is empty.  Other columns are ignored.
    """
    ids = turns.select("conv_id")
    ids = persist((ids if conversations is None else ids.unionByName(conversations.select("conv_id")))
                  .where("conv_id IS NOT NULL").distinct().select(F.col("conv_id").alias("conv")))
    smallest, n_ids = ids.agg(F.min("conv"), F.count(F.lit(1))).first()
    prefixes = persist(_prefixes(turns))
    nothing = F.lit(0).cast("bigint")
    root = {f"k{n}": c for n, c in _key(nothing, F.lit(0).cast(WIDE), F.lit(0).cast(WIDE)).items()}
    top = ids.where(F.col("conv") == F.lit(smallest)).select(
        *[c.alias(k) for k, c in root.items()], F.col("conv").alias("owner"), nothing.alias("depth"),
        F.lit(n_ids).cast("bigint").alias("n_convs"), nothing.alias("bytes"),
        *[F.lit(None).cast("bigint").alias(p) for p in ("p1", "p2")])
    nodes = persist(prefixes.groupBy("k1", "k2").agg(
        F.min("conv").alias("owner"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.min("bytes").alias("bytes"), F.min("p1").alias("p1"), F.min("p2").alias("p2")).unionByName(top))
    place = nodes.select("k1", "k2", F.col("owner").alias("at"), F.col("depth").alias("at_depth"))

    # Branches, and where they hang.
    paths = nodes.groupBy("owner").agg(
        F.min("depth").alias("first"), F.max("depth").alias("last"), F.max("n_convs").alias("weight"),
        F.min_by(F.struct(F.col("p1").alias("k1"), F.col("p2").alias("k2")), "depth").alias("before"))
    paths = persist(paths.select("owner", "first", "last", "weight", "before.*").join(place, ["k1", "k2"], "left")
                         .select("owner", "first", "last", "weight", F.col("at").alias("up"), F.col("at_depth").alias("up_depth")))
    hanging = paths.where("up IS NOT NULL").groupBy(F.col("up").alias("owner"), F.col("up_depth").alias("depth")).agg(
        F.count(F.lit(1)).alias("n_hanging"))
    nodes = persist(nodes.join(paths.drop("weight"), "owner").join(hanging, ["owner", "depth"], "left").select(
        "owner", "depth", "n_convs", F.when(F.col("depth") > F.col("first"), F.col("owner")).otherwise(F.col("up")).alias("parent"),
        (F.coalesce("n_hanging", nothing) + (F.col("depth") < F.col("last")).cast("bigint")).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")).withColumn("leaves", (F.col("n_children") == 0).cast("bigint")))

    # Every branch above each branch.
    higher = (prefixes.join(paths.select(F.col("owner").alias("conv"), "first"), "conv").where("depth < first")
                      .join(place, ["k1", "k2"]).select(F.col("conv").alias("branch"), "at"))
    itself = paths.select(F.col("owner").alias("branch"), F.explode(F.array_distinct(F.array("owner", F.lit(smallest)))).alias("at"))
    above = persist(higher.unionByName(itself).distinct().join(paths.select(F.col("owner").alias("at"), "up"), "at"))
    own = nodes.groupBy(F.col("owner").alias("branch")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    totals = subtree_totals(own.join(paths.select(F.col("owner").alias("branch"), "weight"), "branch"), above, ["leaves", "saved"])

    # A node's subtree is the rest of its branch and what hangs from that.
    hung = (totals.join(paths.where("up IS NOT NULL").select(F.col("owner").alias("branch"), "up", "up_depth"), "branch")
                  .groupBy(F.col("up").alias("owner"), F.col("up_depth").alias("depth"))
                  .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
    rolled = running_sums(
        nodes.join(hung, ["owner", "depth"], "left").withColumn("height", -F.col("depth")), "owner", ["height"],
        {"n_leaves": F.col("leaves") + F.coalesce("more_leaves", nothing),
         "saved_tokens": F.col("saved") + F.coalesce("more_saved", nothing)})

    last = prefixes.groupBy("conv").agg(F.max_by(F.struct("k1", "k2"), "depth").alias("key"))
    ends = ids.join(last, "conv", "left").select("conv", *[F.coalesce(f"key.{k}", c).alias(k) for k, c in root.items()])
    digests = _digests(ends.join(place, ["k1", "k2"]).select(F.col("at").alias("owner"), F.col("at_depth").alias("depth"), "conv"))
    return rolled.join(digests, ["owner", "depth"], "left").select(
        F.col("owner").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
