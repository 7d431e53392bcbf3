"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsleuth.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(id, root): every linked id but the smallest of its component, and that smallest id.

    ``links`` has two columns of ids; their order does not matter.  Each round
    ties the neighbours of an id to the smallest of them, first the larger
    neighbours, then the smaller ones.  The number of links never grows, and
    rounds end once every component is a star around its smallest id, after a
    number of rounds that grows with the logarithm of the longest path.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = checkpoint(links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root")).filter("id <> root").distinct())
    mark = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if tuple(state) == mark or not state[0]:
            return stars
        mark = tuple(state)
        both = stars.unionByName(stars.select(F.col("root").alias("id"), F.col("id").alias("root")))
        lowest = both.groupBy("id").agg(F.min("root").alias("low")).select("id", F.least("id", "low").alias("low"))
        larger = both.join(lowest, "id").filter("root > id").select(F.col("root").alias("id"), F.col("low").alias("root"))
        lowest = larger.groupBy("id").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "id").filter("root <> low").select(F.col("root").alias("id"), F.col("low").alias("root"))
        stars = checkpoint(smaller.unionByName(lowest.withColumnRenamed("low", "root")).distinct())
