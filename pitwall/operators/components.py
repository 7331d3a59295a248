"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, scratch: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round ties every node's larger neighbours to its smallest neighbour
    and then every node to its smallest one, until each node has one link, to a
    node that has none.  The number of rounds grows with the logarithm of the
    longest chain, and no step gathers a node's neighbours, so a node may have
    any number of them.  Each round is written to the new folder ``scratch``,
    which keeps plans short.
    """
    spark = links.sparkSession
    links, n = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), 0
    while True:
        links.write.parquet(f"{scratch}/{n}")
        links, n = spark.read.parquet(f"{scratch}/{n}"), n + 1
        ends = links.selectExpr("a as node", "1 as up", "0 as down").union(links.selectExpr("b", "0", "1"))
        ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if not ends.where("up > 0 and up + down > 1").count():
            break
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        tied = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        down = tied.groupBy("a").agg(F.min("b").alias("m"))
        links = tied.join(down, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(down).where("a > b").distinct()
    tops = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)
