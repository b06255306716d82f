"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatline.llm.tables import with_group_value, written


def components(links: DataFrame) -> DataFrame:
    """For each node of the links (a, b) but the smallest of its component: node, component (that smallest node).

    Each round hangs every node and its neighbours on the smallest node among them, which halves
    long paths, until nothing changes. Links stay distributed, and no node's neighbours are
    gathered in one row.
    """
    seen = None
    while True:
        ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")
        both = links.where("a != b").select(ends).select("x.*")
        hung = with_group_value(both, "a", "b", F.min("b"), F.min, "least").select(F.explode(F.array("a", "b")).alias("a"), F.least("a", "least").alias("b"))
        links = written(hung.where("a != b").distinct(), "component-links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
