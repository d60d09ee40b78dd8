"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import fresh_path


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component: node and component.

    ``edges`` holds two long columns, a and b.  Each round joins every node's
    larger neighbours, then its smaller ones, to the smallest of them, until
    all components are stars.  Rounds are written to the shared folder, so
    lost executors cost one round at most.  Edges from a node to itself
    and null ends are ignored; nodes without edges are not returned.
    """
    spark = edges.sparkSession
    path = fresh_path(spark, "components")

    def stored(rows: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        rows.distinct().write.parquet(f"{path}/{name}")
        rows = spark.read.parquet(f"{path}/{name}")
        return rows, tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31)).first())

    #: every edge points from its larger to its smaller end
    down = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    down, mark = stored(down, "round0")
    turn = 0
    while True:
        turn += 1
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select(
            "a", F.least("a", "b").alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
        down, new_mark = stored(small.where("a != b"), f"round{turn}")
        if new_mark == mark:
            break
        mark = new_mark
    roots = down.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
