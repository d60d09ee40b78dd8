"""Groups of things that are connected through links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_path


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest node that each node is connected to, directly or through others: node and leader.

    ``links`` holds two columns a and b, and each link in both directions.
    Every round takes the smallest leader among a node's neighbours and then
    that leader's own leader, so long chains close quickly.  Rounds are stored
    in the shared folder; a lost executor costs one round at most.  Joins merge
    sorted rows, so no table of nodes passes through the driver.
    """
    spark, path = links.sparkSession, fresh_path(links.sparkSession, "groups")
    links.select("a", "b").write.parquet(f"{path}/links")
    stored = spark.read.parquet(f"{path}/links")
    found = stored.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("leader"), F.lit(True).alias("moved"))
    turn = 0
    while True:
        found.write.parquet(f"{path}/{turn}")
        found = spark.read.parquet(f"{path}/{turn}")
        if found.where("moved").isEmpty():
            return found.drop("moved")
        near = stored.join(found.select(F.col("node").alias("b"), "leader").hint("merge"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("leader").alias("near"))
        closer = found.join(near.hint("merge"), "node").select("node", "leader", F.least("leader", "near").alias("next"))
        jump = found.select(F.col("node").alias("next"), F.col("leader").alias("beyond"))
        found = closer.join(jump.hint("merge"), "next").select(
            "node", F.least("next", "beyond").alias("leader"), (F.least("next", "beyond") < F.col("leader")).alias("moved"))
        turn += 1
