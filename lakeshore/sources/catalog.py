"""Named tables and views in the session catalog.

Tables are external: their files live under a path the caller chooses (the
shared folder on a cluster), and the catalog only records the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_table(df: DataFrame, name: str, path: str, mode: str = "errorifexists",
               partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the external Parquet table ``name`` at ``path``."""
    writer = df.write.mode(mode).format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """A session view over ``df``; SQL and DataFrame code can both use it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def describe(spark: SparkSession, name: str) -> DataFrame:
    return spark.sql(f"DESCRIBE TABLE {name}")


def partitions(spark: SparkSession, name: str) -> DataFrame:
    return spark.sql(f"SHOW PARTITIONS {name}")
