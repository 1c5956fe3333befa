"""Dealing documents to shards by a hierarchical weighted hash tree.

Shards sit in racks and racks in regions, and every node weighs what its shards
weigh together.  A document descends from the top: at each level every child
gets a number from a hash of its name and the document's id, drawn from an
exponential distribution whose rate is the child's weight, and the smallest
number wins.  A child wins with the share of its weight, and no draw depends on
other children, so when a weight changes, documents move only between the
changed node and its siblings, and subtrees of unchanged weight keep theirs
among themselves.

A shard added as a region of its own therefore takes documents from everywhere
and moves none between older shards (``with_new_region``).  One added to an
existing rack makes its region heavier, and some documents that the region gains
land on the new shard's siblings.

Everything is a DataFrame expression.  Documents are dealt one by one; only
ids, sizes and checksums are shuffled, to number the rows of each shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from reglens.llm.mixing import uniform
from reglens.session import persist

#: Bytes that a row takes besides its text.
ROW_BYTES = 16


@dataclass(frozen=True)
class Shard:
    """A place for documents; shards with equal ``region`` and ``rack`` share those."""

    number: int
    region: int
    rack: int
    weight: float = 1.0


def even_layout(shards: int, racks: int = 2, per_rack: int = 4) -> list[Shard]:
    """``shards`` equal shards, filling regions of ``racks`` racks one by one."""
    return [Shard(i, i // (racks * per_rack), i // per_rack % racks) for i in range(shards)]


def with_new_region(layout: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``layout`` and one more shard, in a region of its own."""
    return [*layout, Shard(max(s.number for s in layout) + 1, max(s.region for s in layout) + 1, 0, weight)]


def _tree(layout: list[Shard]) -> Column:
    """The layout as nested arrays of (name, weight, children); a shard is a leaf."""
    found: dict[int, dict[int, list[Shard]]] = {}
    for s in layout:
        if s.weight > 0:
            found.setdefault(s.region, {}).setdefault(s.rack, []).append(s)
    if not found:
        raise ValueError("a layout needs a shard with a positive weight")

    def node(name: str, shards: list[Shard], below: Column) -> Column:
        return F.struct(F.lit(name).alias("name"), F.lit(float(sum(s.weight for s in shards))).alias("weight"),
                        below.alias("below"))

    regions = []
    for region, racks in sorted(found.items()):
        nodes = [node(f"{region}/{rack}", shards, F.array(*[
            node(f"{region}/{rack}/{s.number}", [s], F.lit(s.number)) for s in shards]))
            for rack, shards in sorted(racks.items())]
        regions.append(node(str(region), [s for shards in racks.values() for s in shards], F.array(*nodes)))
    return F.array(*regions)


def _winner(nodes: Column, key: Column, seed: int) -> Column:
    """What lies below the node that wins the draw for ``key``."""
    draws = F.transform(nodes, lambda node: F.struct(
        (-F.log(uniform(seed, node["name"], key)) / node["weight"]).alias("draw"), node["below"].alias("below")))
    return F.array_min(draws)["below"]


def shard_of(key: Column, layout: list[Shard], seed: int = 0) -> Column:
    """The number of the shard that ``key`` belongs to; it depends on nothing else."""
    racks = _winner(_tree(layout), key, seed)
    return _winner(_winner(racks, key, seed), key, seed)


def deal_to_shards(docs: DataFrame, layout: list[Shard], grown: list[Shard] | None = None, seed: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``size`` (UTF-8 bytes of the text plus
    ``ROW_BYTES``), ``text_crc32``, ``shard``, ``slot`` (its place in the shard,
    from 0 without a gap) and ``grown_shard`` (its shard under the layout
    ``grown``; NULL if none is given).

    A NULL text counts as empty.  Rows that share an id share a shard, as do
    all rows without one, but each has its own slot.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    later = F.lit(None).cast("int") if grown is None else shard_of(F.col(id_col), grown, seed)
    # Written once, so that both reads below see the same rows in the same parts.
    dealt = persist(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), shard_of(F.col(id_col), layout, seed).alias("shard"),
        later.alias("grown_shard"), F.spark_partition_id().alias("part")))
    counts = dealt.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32"))
    return (dealt.withColumn("place", within).join(starts, ["shard", "part"])
                 .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                         (F.col("start") + F.col("place") - 1).alias("slot"), "grown_shard"))
