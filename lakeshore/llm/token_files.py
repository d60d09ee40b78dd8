"""Token ids in Parquet list columns, in document order, for selective reads.

Files hold one row per document: small metadata columns and the ids as a list
column.  Ids are dictionary encoded, or delta encoded where the dictionary
grows too large; row groups and pages have chosen sizes and Parquet's page
index is written, so a reader can fetch lengths without ids, or the ids of a
few documents without the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.tokenize import (library_encoder, list_column, small_batches, texts_of,
                                    tokenizer_file)
from lakeshore.session import fresh_path, read_table

FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens int, ids array<int>"
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      row_group_bytes: int = ROW_GROUP_BYTES,
                      page_bytes: int = PAGE_BYTES) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` by ascending doc_id.

    A null text counts as empty, so its document holds only ``end_id``; null
    ids come first, and rows that share an id follow each other by their text.  Other columns
    are not written.  An empty table gives files without rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = library_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in small_batches(batches):
            ids = [np.append(x, np.int32(end_id)) for x in encoder.encode(texts_of(batch["text"]))]
            counts = np.array([len(x) for x in ids])
            starts = start + np.cumsum(counts) - counts
            start += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(np.full(len(ids), part, np.int32)),
                 pa.array(starts.astype(np.int64)), pa.array(counts.astype(np.int32)),
                 list_column(ids)],
                names=["doc_id", "part", "part_start", "n_tokens", "ids"])

    (docs.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(encode, FILE_SCHEMA)
     .write.option("parquet.block.size", row_group_bytes)
     .option("parquet.page.size", page_bytes)
     .option("parquet.writer.version", "v2")
     .option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of written files with ``start``, the number of ids in all documents before.

    Only the metadata columns are read to find the starts of the parts, one
    row per written part.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    offsets = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))
                           .alias("offset"))
    return (files.join(F.broadcast(offsets), "part")  # one row per task that wrote a part
            .select("doc_id", (F.col("offset") + F.col("part_start")).alias("start"),
                    F.col("n_tokens").cast("long").alias("n_tokens"), "ids"))


def with_ids_crc32(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = batch["ids"]
            ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            crc = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(crc, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents, read them back and return a digest per document."""
    path = fresh_path(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file(), end_id=0)
    return with_ids_crc32(read_token_files(spark, path))
