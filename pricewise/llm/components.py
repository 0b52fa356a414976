"""Connected components of a table of links, by alternating star contractions.

Each step links every node to the smallest node it can see, first from larger
neighbours and then from smaller ones, until all components are stars around
their smallest node. Steps grow with the logarithm of a component's size, links
never leave the cluster's tables, and every step is a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.scratch import Scratch


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first())


def components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """(id, component) of every node but the smallest of each component; ``links`` has columns a and b."""
    stars = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component")).where("id != component").distinct()
    stars, state, step = scratch.save(f"{name}-0", stars), None, 0
    while state != (state := _state(stars)):
        both = stars.union(stars.select("component", "id").toDF("id", "component"))
        least = both.groupBy("id").agg(F.min("component").alias("least")).select("id", F.least("id", "least").alias("least"))
        large = both.join(least, "id").where("component > id").select(F.col("component").alias("id"), F.col("least").alias("component"))
        large = large.union(least.where("id != least"))
        lowest = large.groupBy("id").agg(F.min("component").alias("least"))
        small = large.join(lowest, "id").where("component != least").select(F.col("component").alias("id"), F.col("least").alias("component"))
        step += 1
        stars = scratch.save(f"{name}-{step}", small.union(lowest).distinct())
        scratch.drop(f"{name}-{step - 1}")
    return stars
