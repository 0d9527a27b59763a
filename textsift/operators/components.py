"""Connected components of a graph given as a table of links.

Every round each node moves onto whichever of itself and its neighbours has
the smallest hash in that round, and the links move with it.  The hash order
is drawn anew each round, so the expected number of nodes that still have
links shrinks by a constant factor whatever the shape of the graph or the
order of its ids: a chain of a million nodes takes some tens of rounds.  The
rounds stop when no link is left; there is no limit on their number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``edges (a, b)``; the label is its component's smallest node.

    Rows with a null end and links of a node to itself are ignored.  Each
    round's tables are checkpointed to the shared folder, which keeps plans
    short and lets Spark split the rows of a hub over several join tasks.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).filter("src <> dst")
    links = ends.unionByName(ends.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    first = links.select(F.col("src").alias("node")).distinct()
    moves: list[DataFrame] = []
    while not links.isEmpty():
        order = len(moves)
        near = links.groupBy("src").agg(F.min(F.struct(F.xxhash64("dst", F.lit(order)).alias("h"), "dst")).alias("near"))
        own = F.struct(F.xxhash64("src", F.lit(order)).alias("h"), F.col("src").alias("dst"))
        move = near.select("src", F.least("near", own)["dst"].alias("to")).checkpoint()
        moves.append(move)
        links = (
            links.join(move, "src")
            .select(F.col("to").alias("left"), F.col("dst").alias("src"))
            .join(move, "src")
            .filter(F.col("left") != F.col("to"))
            .select(F.col("left").alias("src"), F.col("to").alias("dst"))
            .distinct()
            .checkpoint()
        )

    def follow(places: DataFrame, move: DataFrame) -> DataFrame:
        return places.join(move.withColumnRenamed("src", "at"), "at", "left").select(
            "node", F.coalesce("to", "at").alias("at")
        )

    places = reduce(follow, moves, first.select("node", F.col("node").alias("at"))).checkpoint()
    names = places.groupBy("at").agg(F.min("node").alias("label")).checkpoint()
    return places.join(names, "at").select("node", "label")
