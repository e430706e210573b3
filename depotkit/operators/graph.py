"""Connected components as iterated DataFrame joins over a shrinking graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotkit.session import stored


def link_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable, itself
    included) for every node that occurs in ``edges``.

    Each round every node joins the neighbour that comes first in an order
    drawn anew for the round, and the edges are rewritten to what their ends
    joined. Edges inside one merged node disappear, so the graph shrinks by a
    constant factor a round in expectation, long chains included, and rounds
    run until no edge is left. The nodes' moves are stored per round and
    composed at the end. Moves are stored before they are joined, so that
    adaptive execution can split the edges of a node with very many.
    Edges with a NULL end are left out; a self-loop only names its node.
    """
    ends = stored(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL"),
                  "components-given")
    graph = stored(_undirected(ends), "components-edges")
    moves: list[DataFrame] = []
    while not graph.isEmpty():
        both = graph.select(F.col("a").alias("v"), F.col("b").alias("w")).unionByName(
            graph.select(F.col("b").alias("v"), F.col("a").alias("w")))
        # the first round orders by the node itself, which merges a star round its smallest node at once
        order = (lambda c: F.lit(0).cast("bigint")) if not moves else (
            lambda c, seed=len(moves): F.xxhash64(F.lit(seed), c))
        first = both.groupBy("v").agg(F.min(F.struct(order(F.col("w")).alias("o"), F.col("w").alias("id"))).alias("n"))
        move = stored(first.select("v", F.least(
            F.col("n"), F.struct(order(F.col("v")).alias("o"), F.col("v").alias("id")))["id"].alias("to")),
            "components-moves")
        graph = stored(_undirected(
            graph.join(move.select(F.col("v").alias("a"), F.col("to").alias("ta")), "a")
                 .join(move.select(F.col("v").alias("b"), F.col("to").alias("tb")), "b")
                 .select(F.col("ta").alias("a"), F.col("tb").alias("b"))), "components-edges")
        moves.append(move)
    lone = ends.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    if not moves:
        return lone.distinct()
    joined = moves[-1]
    for move in reversed(moves[:-1]):
        later = joined.select(F.col("v").alias("to"), F.col("to").alias("last"))
        joined = move.join(later, "to", "left").select("v", F.coalesce("last", "to").alias("to"))
    joined = stored(joined, "components-joined")
    smallest = stored(joined.groupBy("to").agg(F.min("v").alias("component")), "components-smallest")
    linked = joined.join(smallest, "to").select(F.col("v").alias("node"), "component")
    return linked.unionByName(lone.join(linked, "node", "left_anti").distinct())


def _undirected(edges: DataFrame) -> DataFrame:
    return (edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def connected_components(pairs: DataFrame, node: str, via: str) -> DataFrame:
    """Components of the graph in which two ``node`` values are linked when
    some pair gives both the same ``via`` value.

    Every node is linked to the smallest node of each of its ``via`` values,
    which joins the same nodes as linking all of them pairwise would, with
    one edge per pair. Returns ``node`` and ``component``, the smallest node
    of the component; nodes linked to no other are their own component.
    """
    pairs = stored(pairs.select(F.col(node).alias("n"), F.col(via).alias("v"))
                        .where("n IS NOT NULL AND v IS NOT NULL").distinct(), "components-pairs")
    centre = stored(pairs.groupBy("v").agg(F.min("n").alias("c")), "components-centres")
    star = pairs.join(centre, "v").select("n", "c")
    return link_components(star, "n", "c").select(F.col("node").alias(node), "component")
