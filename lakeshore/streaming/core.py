"""Structured Streaming plumbing shared by the stream jobs.

Streams here read landed files (or a table folder) with a declared schema
and write through Spark's file sink, whose metadata log makes every
micro-batch's output visible exactly once, also across restarts from the
same checkpoint.  ``run_available`` processes everything available and
stops (``availableNow``), which is how a scheduled job or a test drives a
stream; a long-running deployment starts the same query with a
processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import is_folder


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      schema: StructType | str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the files of table ``name`` in ``data_dir``.

    The table is one Parquet file or a folder of them.  A table that does not
    exist raises an error instead of giving an empty stream.
    """
    table = f"{data_dir}/{name}.parquet"
    reader = spark.readStream.schema(schema or spark.read.parquet(table).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_available(stream: DataFrame, sink_path: str, checkpoint: str,
                  fmt: str = "parquet", partition_by: Sequence[str] = (),
                  options: dict[str, str] | None = None,
                  output_mode: str = "append") -> None:
    """Run a file-sink stream over all available input, then stop."""
    writer = (stream.writeStream.format(fmt).outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .options(**(options or {})))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.trigger(availableNow=True).start(sink_path)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_foreach_batch(stream: DataFrame, checkpoint: str, handler,
                      output_mode: str = "append") -> None:
    """Run ``handler(batch_df, batch_id)`` per micro-batch over available input.

    Handlers must be idempotent per ``batch_id``: after a failure Spark may
    replay the last batch with the same id.
    """
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def encode_messages(df: DataFrame, key: str, value_cols: Sequence[str] | None = None) -> DataFrame:
    """Rows to messages: UTF-8 key and a JSON object value of the chosen columns."""
    from pyspark.sql import functions as F

    cols = [c for c in (value_cols or df.columns)]
    return df.select(F.encode(F.col(key).cast("string"), "UTF-8").alias("key"),
                     F.encode(F.to_json(F.struct(*cols)), "UTF-8").alias("value"))


def decode_messages(messages: DataFrame, schema: str) -> tuple[DataFrame, DataFrame]:
    """Messages to typed rows, and the ones whose value is not valid JSON (kept raw).

    Decoding is ``from_json`` in permissive mode with a corrupt-record column,
    so malformed values are set aside instead of failing the stream.
    """
    from pyspark.sql import functions as F

    text = F.col("value").cast("string")
    parsed = messages.withColumn(
        "_doc", F.from_json(text, f"{schema}, _corrupt string",
                            {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}))
    bad = F.col("value").isNull() | F.col("_doc._corrupt").isNotNull()
    rows = parsed.where(~bad).select(
        F.col("key").cast("string").alias("key"), "_doc.*").drop("_corrupt")
    raw = parsed.where(bad).select(F.col("key").cast("string").alias("key"),
                                   text.alias("raw_value"))
    return rows, raw
