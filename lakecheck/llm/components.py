"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.llm.tables import settled


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a`` and ``b``); a component is named by its smallest id.

    Each step ties the neighbours of every id to the smallest of them, first the larger neighbours and then
    the smaller ones, until all ids of a component hang on one. The number of steps grows with the
    logarithm of the number of ids.
    """
    links = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        links = settled(
            large.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least).distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
