"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import work_path


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, its smallest connected id, for every node of ``edges`` (a, b).

    Each round hangs the neighbours of a node on the smallest of them, first
    those above the node, then those below, until every component is a star
    around its smallest id. Rounds grow with the logarithm of the longest
    path. Nodes without an edge to another node are left out.
    """
    spark = edges.sparkSession
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        now.write.parquet(path := work_path(spark, "components"))
        now = spark.read.parquet(path)
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        before = state
        both = now.union(now.select("b", "a"))
        hung = (F.col("b").alias("a"), F.col("low").alias("b"))
        found = F.col("a") == F.col("of")
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        least = least.select("of", F.least("of", "low").alias("low"))
        above = both.where("b > a").join(least, found).select(*hung).distinct()
        lowest = above.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low"))
        below = above.join(lowest, found).where("b <> low").select(*hung)
        now = below.union(lowest).distinct()
