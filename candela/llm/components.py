"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import small_side
from candela.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that isn't the smallest of its component.

    ``links`` has two columns of node ids, each pair in either order. Every
    round hangs the larger neighbours of each node below its smallest neighbour
    and then the smaller ones, which at least halves long paths, until each
    component is a star around its smallest node. Neighbourhoods are reduced to
    their minimum before the shuffle and never gathered, so a node may have any
    number of links.
    """
    a, b = links.columns
    edges = materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .where("u > v").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        both = edges.union(edges.select("v", "u"))
        least = materialize(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "neighbour-minima")
        edges = materialize(both.join(small_side(least), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .where("u > v").distinct(), "large-stars")
        least = materialize(edges.groupBy("u").agg(F.min("v").alias("m")), "neighbour-minima")
        edges = materialize(edges.join(small_side(least), "u").select(F.explode(F.array(
            F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
            .select("e.u", F.col("e.m").alias("v")).where("u > v").distinct(), "small-stars")
