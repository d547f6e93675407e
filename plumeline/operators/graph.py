"""Connected clusters of stations through their reported neighbour lists.

Connected components are found with the alternating large-star / small-star
algorithm of Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii ("Connected
Components in MapReduce and Beyond", SoCC 2014), which needs O(log^2 n) rounds.
Each round is a grouped minimum and a join, all distributed; only a row count and hash
sums of the round's edges reach the driver, to tell whether they changed. Edges are kept as ``(hi, lo)`` pairs with
``hi > lo``. When the rounds stop changing the graph, every vertex points at the least
vertex of its component. Each round's edges are checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions.parsing import INTEGER_PATTERN


def neighbour_edges(methane: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices and undirected edges from each reading's station and neighbour list.

    Entries that are integers after trimming spaces are neighbour ids; others are
    ignored. Lists repeat from reading to reading, so distinct lists are taken first.
    """
    lists = methane.select("station_id", "neighbors").distinct()
    entries = lists.select("station_id",
                           F.explode(F.split(F.coalesce("neighbors", F.lit("")), ",")).alias("_e"))
    trimmed = F.trim(F.col("_e"))
    nbrs = entries.where(trimmed.rlike(INTEGER_PATTERN)) \
        .select("station_id", trimmed.try_cast("bigint").alias("nb")).where(F.col("nb").isNotNull())
    vertices = (methane.select(F.col("station_id").alias("v"))
                .unionByName(nbrs.select(F.col("nb").alias("v"))).distinct())
    edges = (nbrs.where(F.col("station_id") != F.col("nb"))
             .select(F.greatest("station_id", "nb").alias("hi"), F.least("station_id", "nb").alias("lo"))
             .distinct())
    return vertices, edges


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    nbr = _both_ways(edges)
    m = nbr.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = nbr.join(m, on="u").where(F.col("v") > F.col("u"))
    return out.select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    nbr = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = nbr.groupBy("u").agg(F.min("v").alias("m"))
    linked = nbr.join(m, on="u")
    others = linked.where(F.col("v") != F.col("m")).select(F.col("v").alias("hi"),
                                                          F.col("m").alias("lo"))
    self_link = m.select(F.col("u").alias("hi"), F.col("m").alias("lo"))
    return others.unionByName(self_link).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free hash sums of distinct edges; equal for equal edge sets."""
    low = F.xxhash64("hi", "lo").cast("decimal(38,0)")
    high = F.xxhash64("lo", "hi").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(low), F.sum(high)).first())


def least_members(edges: DataFrame) -> DataFrame:
    """``(v, root)``: for every vertex but the least of its component, that least vertex.

    ``edges`` has ``hi`` > ``lo``. Rounds go on until one changes nothing.
    """
    current = edges.distinct().checkpoint(eager=True)
    seen = _fingerprint(current)
    while True:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        found = _fingerprint(current)
        if found == seen:
            return current.select(F.col("hi").alias("v"), F.col("lo").alias("root"))
        seen = found


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(station_id, component, component_size)`` for every vertex."""
    labelled = vertices.join(least_members(edges), "v", "left").select(
        F.col("v").alias("station_id"), F.coalesce("root", "v").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, on="component").select("station_id", "component", "component_size")
