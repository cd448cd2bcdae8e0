"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import fresh_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of the links; a component is named by its smallest node.

    Every round points the neighbours of each node to the smallest of them, first
    the larger ones and then the others, until each component is a star around its
    smallest node.  That takes about as many rounds as the logarithm of the longest
    chain.  Only minima are gathered per node, so a node may have any number of
    links.  Each round is written to the session's work folder, which cuts the
    lineage.
    """
    edges = _saved(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).distinct())
    while True:
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        nearest = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = (both.join(nearest, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u"))
                 .union(edges.join(nearest, "v").select("v", F.col("m").alias("u"))).where("u < v").distinct())
        parents = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (large.join(parents, "v").select(F.explode(F.array("v", "u")).alias("v"), F.col("m").alias("u"))
                 .where("u < v").distinct())
        edges = _saved(small)
        roles = edges.select(F.explode(F.array(
            F.struct(F.col("v").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")),
            F.struct(F.col("u").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below")))).alias("r"))
        unfinished = (roles.groupBy("r.node").agg(F.sum("r.above").alias("above"), F.max("r.below").alias("below"))
                      .where("above > 1 or above = 1 and below = 1"))
        if unfinished.limit(1).count() == 0:
            stars = edges.select(F.col("v").alias("node"), F.col("u").alias("component"))
            return stars.union(edges.select("u", "u").distinct())


def _saved(edges: DataFrame) -> DataFrame:
    path = fresh_dir(edges.sparkSession, "component-links")
    edges.write.parquet(path)
    return edges.sparkSession.read.parquet(path)
