"""Connected components of a graph given as pairs of ids.

Every round first connects the larger neighbours of each node with its smallest neighbour,
then the smaller ones; paths shrink to stars in a number of rounds that grows with the
logarithm of their length. No node's neighbours are ever collected in one place: minima
are aggregated before the shuffle and joined back, and each round is a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.stages import stage


def _summary(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("big", "small")), F.sum(F.col("small").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def components(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node in a pair of ids; the component is its smallest node."""
    a, b = (F.col(x) for x in pairs.columns[:2])
    edges = stage(
        pairs.where(a != b).select(F.greatest(a, b).alias("big"), F.least(a, b).alias("small")).distinct(), "links"
    )
    before, now = None, _summary(edges)
    while now != before:
        both = edges.select("big", "small").union(edges.select(F.col("small"), F.col("big"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        stars = stage(
            both.where("other > node").join(least, "node")
            .select(F.col("other").alias("big"), F.col("least").alias("small")).distinct(), "large-stars",
        )
        least = stars.groupBy("big").agg(F.min("small").alias("least"))
        moved = stars.join(least, "big").where("small != least").select(F.col("small").alias("big"), F.col("least").alias("small"))
        edges = stage(moved.union(least.toDF("big", "small")).distinct(), "small-stars")
        before, now = now, _summary(edges)
    roots = edges.select(F.col("small").alias("node")).distinct()
    return edges.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
