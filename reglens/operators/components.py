"""Connected components of an undirected graph by random contraction.

Every round each node joins the neighbour (or itself) with the smallest hashed
priority, and the edges are redrawn between the merged nodes.  A round removes
a constant share of the remaining nodes whatever the graph's shape, so a chain
of n nodes needs about log2(n) rounds rather than n.  Hub nodes stay
cheap: the choice of a neighbour is a ``min`` that combines before the shuffle,
and the joins read checkpointed tables on both sides, so adaptive execution
can split the partition of a hub.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reglens.session import persist, persist_observed


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (its first two columns) by component.

    Returns ``(node, component)``, one row per node with at least one edge to
    another node; ``component`` is one node of the component.  Rows with a
    NULL end and edges from a node to itself are ignored.  No edges give an
    empty result.
    """
    a, b = edges.columns[:2]
    links = edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
    links, seen = _redraw(links)
    joined_to = []
    while seen["n"]:
        turn = len(joined_to)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        chosen = both.groupBy(F.col("a").alias("node")).agg(F.min(_ranked("b", turn)).alias("best"))
        parents = persist(chosen.select("node", F.least("best", _ranked("node", turn))["id"].alias("parent")))
        joined_to.append(parents)
        links = (links.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
                      .join(parents.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
                      .select(F.col("pa").alias("a"), F.col("pb").alias("b")))
        links, seen = _redraw(links)
    if not joined_to:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = joined_to[0].withColumnRenamed("parent", "component")
    for parents in joined_to[1:]:
        step = parents.select(F.col("node").alias("component"), "parent")
        labels = labels.join(step, "component", "left").select(
            "node", F.coalesce("parent", "component").alias("component"))
    return labels


def _redraw(links: DataFrame) -> tuple[DataFrame, dict]:
    """Distinct edges between different nodes, written, with their number."""
    distinct = (links.where(F.col("a") != F.col("b"))
                     .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return persist_observed(distinct, n=F.count(F.lit(1)))


def _ranked(col: str, turn: int) -> Column:
    """A node with this round's priority; each round deals new ones."""
    return F.struct(F.xxhash64(F.lit(turn), F.col(col)).alias("priority"), F.col(col).alias("id"))
