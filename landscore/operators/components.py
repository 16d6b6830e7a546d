"""Connected components of graphs that may have huge components and busy nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: A node is busy if it has more than one in so many edges; so fewer nodes than this are.
SHARES = 1000


def _hooked(edges: DataFrame, total: int) -> DataFrame:
    """``edges`` (at, other) with ``low``, the smallest node among ``at`` and its neighbours.

    Edges of busy nodes stay where they are, as those few nodes are broadcast.
    ``total`` is the number of edges, or more.
    """
    lows = edges.groupBy("at").agg(F.min("other").alias("low"), F.count("*").alias("degree")) \
        .withColumn("low", F.least("at", "low"))
    is_busy = F.col("degree") * SHARES > total
    busy = F.broadcast(lows.where(is_busy).drop("degree"))
    marked = edges.join(busy, "at", "left")
    rest = marked.where("low is null").drop("low").join(lows.where(~is_busy).drop("degree"), "at")
    return marked.where("low is not null").select("at", "other", "low").unionAll(rest.select("at", "other", "low"))


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    """Hangs the larger neighbours of each node on its smallest one."""
    both = edges.select(F.col("child").alias("at"), F.col("parent").alias("other")).unionAll(
        edges.select(F.col("parent").alias("at"), F.col("child").alias("other")))
    return (_hooked(both, 2 * total).where("other > at")
            .select(F.col("other").alias("child"), F.col("low").alias("parent")).distinct())


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    """Hangs each node and its smaller neighbours on the smallest of them."""
    hooked = _hooked(edges.select(F.col("child").alias("at"), F.col("parent").alias("other")), total)
    ends = F.explode(F.array("at", "other")).alias("child")
    return hooked.select(ends, F.col("low").alias("parent")).where("child > parent").distinct()


def _unfinished(edges: DataFrame) -> tuple[int, bool]:
    """The number of edges, and whether some node has two parents or a parent and children."""
    ends = edges.select(F.col("child").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select(F.col("parent").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    found = (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
             .agg(F.sum("up").alias("edges"), F.max((F.col("up") + F.col("down") > 1) & (F.col("up") > 0)).alias("more"))
             .first())
    return found["edges"] or 0, bool(found["more"])


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The smallest reachable node of each node, by alternating star contraction.

    ``nodes`` has column ``node``, and ``edges`` has ``src`` and ``dst``, both
    in ``nodes``; direction, repeated edges and loops do not matter. Returns
    ``node`` and ``label``, one row a node.

    Each round hangs nodes on smaller ones of their component, until every
    component is a star around its smallest node. Long chains shrink by a
    factor a round. No step brings the edges of one node or the nodes of one
    component together in a task. Edges are checkpointed each round, so the
    plan stays short and a lost executor costs one round.
    """
    checkpoint_root(nodes.sparkSession)
    stars = (edges.where("src != dst")
             .select(F.greatest("src", "dst").alias("child"), F.least("src", "dst").alias("parent"))
             .distinct().checkpoint())
    total, more = _unfinished(stars)
    while more:
        stars = _small_star(_large_star(stars, total), total).checkpoint()
        total, more = _unfinished(stars)
    return (nodes.select("node").distinct().join(stars.withColumnRenamed("child", "node"), "node", "left")
            .select("node", F.coalesce("parent", "node").alias("label")).checkpoint())
