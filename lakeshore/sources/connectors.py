"""Database and Avro connectors, available when their jars are installed.

JDBC reads split on a numeric column so that many tasks read in parallel;
writes append in batches, parents before children.  Avro needs the
``spark-avro`` module on the classpath; without it these functions raise a
clear error instead of failing deep inside a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class ConnectorUnavailable(RuntimeError):
    pass


def jdbc_extract(spark: SparkSession, url: str, table_or_query: str, split_column: str,
                 lower: int, upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    """A table or ``(SELECT ...) q`` read in ``partitions`` parallel ranges."""
    return spark.read.jdbc(url, table_or_query, column=split_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=properties or {})


def jdbc_load(frames: Sequence[tuple[DataFrame, str]], url: str,
              properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Append each (frame, table) in order, so parents land before children."""
    for df, table in frames:
        (df.write.mode("append").option("batchsize", batch_size)
           .jdbc(url, table, properties=properties or {}))


def format_available(spark: SparkSession, fmt: str, probe_path: str) -> bool:
    """Whether the data source ``fmt`` is installed.

    Reading a path that does not exist fails with "path does not exist" when
    the format is present and with "failed to find data source" when it is
    not; nothing is written.
    """
    try:
        spark.read.format(fmt).load(probe_path.rstrip("/") + "/__no_such_path__")
    except Exception as exc:  # only the kind of failure matters here
        return "failed to find data source" not in str(exc).lower()
    return True


def _require(spark: SparkSession, fmt: str, path: str) -> None:
    if not format_available(spark, fmt, path):
        raise ConnectorUnavailable(f"the {fmt} data source is not installed")


def write_avro(df: DataFrame, path: str, schema_json: str | None = None) -> None:
    """Write Avro files, with an explicit Avro schema when given."""
    _require(df.sparkSession, "avro", path)
    writer = df.write.format("avro")
    if schema_json:
        writer = writer.option("avroSchema", schema_json)
    writer.save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    _require(spark, "avro", path)
    return spark.read.format("avro").load(path)


def read_topic_stream(spark: SparkSession, servers: str, topics: str,
                      starting: str = "earliest", probe_path: str = "/") -> DataFrame:
    """A keyed message stream (topic, partition, offset, key, value, timestamp)."""
    _require(spark, "kafka", probe_path)
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topics).option("startingOffsets", starting).load())
