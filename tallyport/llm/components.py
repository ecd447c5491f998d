"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyport.llm.scratch import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; component is the smallest node reachable.

    Alternates two steps that keep components as they are and turn them into stars: every node's
    larger neighbours are linked to its smallest neighbour, then every node and its smaller
    neighbours are. The number of links never grows, and all minima are aggregated before they are
    shuffled, so a node with very many links is no obstacle. Links with a null end and links of a
    node to itself are left out.
    """
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    stars = stored(links.where(F.col(a) != F.col(b)).select(high, low).distinct())
    while True:
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            stars.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = (both.where("other > node").join(least, "node")
                  .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high")
        after = stored(smaller.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                       .union(least.select("high", F.col("least").alias("low"))).distinct())
        # Stars: no centre hangs from another node, and each other node hangs from one centre.
        nested = after.join(after.select(F.col("high").alias("low")), "low", "left_semi")
        several = after.groupBy("high").count().where("count > 1")
        if nested.isEmpty() and several.isEmpty():
            break
        stars = after
    centres = after.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return after.select(F.col("high").alias("node"), F.col("low").alias("component")).union(centres)
