"""Iterative graph algorithms on DataFrames: weighted PageRank and connected components.

Both keep one row per node and one per edge, and each round is a join of the
current node values with the edges followed by an aggregate per node, so the
work of a round grows linearly with the graph and hub nodes are pre-combined by
partial aggregation.  Each round's state is written as a table to the cluster's
checkpoint folder, which cuts the lineage, so a lost executor never forces
a replay of earlier rounds and plans stay one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chirpline.session import keep_table


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8, max_rounds: int = 500) -> DataFrame:
    """Weighted PageRank of ``edges`` (``src``, ``dst``, ``weight``) as (``node``, ``rank``).

    Ranks sum to 1 and solve
    ``PR(v) = (1-d)/N + d * (sum_{u->v} PR(u) w(u,v)/W(u) + D/N)`` where ``W(u)``
    is u's outgoing weight and ``D`` the rank held by nodes without outgoing edges.
    Rounds stop when the largest change of any rank relative to its value is below
    ``tol``; if ``max_rounds`` do not get there, an error is raised.  Self-loops should be
    removed by the caller if they must not count.
    """
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    transitions = keep_table(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
    )
    nodes = keep_table(
        edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
        .join(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    for _ in range(max_rounds):
        contrib = (
            ranks.select(F.col("node").alias("src"), "rank")
            .join(transitions, "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        new = (
            ranks.join(contrib, ranks["node"] == contrib["dst"], "left")
            .select(
                "node", "has_out",
                (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
                F.col("rank").alias("old"),
            )
        )
        new = keep_table(new)
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("change"),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks = new.select("node", "has_out", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["change"] is not None and stats["change"] < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still changed by {stats['change']:.3g} after {max_rounds} rounds")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node (``node``) with the smallest node of its component.

    ``links`` holds undirected pairs (``a``, ``b``).  The graph shrinks from round to
    round: every node joins whichever of itself and its neighbours comes first in a
    random order drawn anew for the round, and links then run between what is left,
    until none are.  Each round removes a constant share of the nodes on average, so
    rounds grow with the logarithm of the graph, whatever its diameter, and rounds run
    until the labels are final.  A node without links is its own component.
    """
    links = keep_table(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    joined: list[DataFrame] = []
    while not links.isEmpty():
        order = lambda node: F.xxhash64(node, F.lit(len(joined)))
        both = links.union(links.select("b", "a")).toDF("node", "other")
        first = F.min_by("other", order("other"))
        leader = F.when(F.min(order("other")) < order("node"), first).otherwise(F.col("node"))
        joined.append(keep_table(both.groupBy("node").agg(leader.alias("leader"))))
        to_a, to_b = joined[-1].toDF("a", "new_a"), joined[-1].toDF("b", "new_b")
        moved = links.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
        links = keep_table(moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct())
    if not joined:
        return nodes.select("node").distinct().withColumn("label", F.col("node"))
    # From the last round back to the first, follow each leader to where it went later.
    labels = joined.pop()
    while joined:
        later = labels.toDF("leader", "moved")
        labels = keep_table(joined.pop().join(later, "leader", "left").select("node", F.coalesce("moved", "leader").alias("leader")))
    smallest = labels.groupBy("leader").agg(F.min("node").alias("label"))
    labels = labels.join(smallest, "leader").select("node", "label")
    return nodes.select("node").distinct().join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def with_component_size(labels: DataFrame) -> DataFrame:
    """Add ``size``, the number of nodes sharing the label."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", "label", "size")
