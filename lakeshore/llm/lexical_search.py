"""Rank documents for text items by their shared terms, in whole numbers.

One pass over the texts counts the items' terms in each document; a second
one, over these counts, searches a tree of documents and a tree of items
together.  Items are taken in blocks, so the terms that tasks look for stay
bounded however many items there are.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.dual_tree import Ranking, Sparse
from lakeshore.session import fresh_path, read_table

#: Bytes of item text whose terms are looked for at a time; a longer item is a block of its own.
BLOCK_BYTES = 400_000
TREE_DOCUMENTS = 1024
#: Stands for a null id, and is the smallest, as null is in Spark's order.
NO_ID = -2**63

#: Letters A to Z become lower-case; other ASCII characters but digits and letters separate terms.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text in order: runs of letters, digits and characters beyond ASCII."""
    return text.translate(FOLD).split()


def sparse(counts: list[Counter]) -> Sparse:
    """One row per counter of term numbers."""
    sizes = np.fromiter(map(len, counts), np.int64, len(counts))
    return Sparse(np.concatenate([[0], sizes.cumsum()]),
                  np.fromiter((t for c in counts for t in c), np.int64, sizes.sum()),
                  np.fromiter((n for c in counts for n in c.values()), np.int64, sizes.sum()))


def block_count(items: DataFrame, block_bytes: int) -> int:
    """How many hash blocks keep every block of several items within ``block_bytes``."""
    blocks, size = 1, F.sum(F.octet_length("text"))
    while not (items.groupBy(F.pmod("key", F.lit(blocks))).agg(size.alias("size"), F.count("*").alias("n"))
               .where((F.col("size") > block_bytes) & (F.col("n") > 1)).isEmpty()):
        blocks *= 2
    return blocks


def counted_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, length (terms with repeats), and the terms of ``vocabulary`` with their counts."""

    def count(batches):
        for batch in batches:
            words = [terms_of(text or b"") for text in batch["text"].to_pylist()]
            counts = [Counter(vocabulary[w] for w in some if w in vocabulary) for some in words]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "length": pa.array(map(len, words), pa.int64()),
                "terms": pa.array([list(c) for c in counts], pa.list_(pa.int32())),
                "counts": pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        count, "doc_id long, length long, terms array<int>, counts array<int>")


def rank_block(docs: DataFrame, items: list[Row], count: int, path: str) -> DataFrame:
    """Documents that any task ranks among the ``count`` best of ``items`` (key, item_id, text)."""
    numbers: dict[bytes, int] = {}
    asked = sparse([Counter(numbers.setdefault(w, len(numbers)) for w in terms_of(item["text"].encode()))
                    for item in items])
    counted_terms(docs, numbers).write.parquet(f"{path}/counts")
    counts = docs.sparkSession.read.parquet(f"{path}/counts")
    documents, length = counts.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["count"] + 1)))
    keys, names = pa.array([item["key"] for item in items]), pa.array([item["item_id"] for item in items])

    def search(batches):
        ranking = Ranking(asked, len(numbers), count)
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_DOCUMENTS):
                some = batch.slice(at, TREE_DOCUMENTS)
                starts = np.concatenate([[0], pc.list_value_length(some["terms"]).to_numpy().cumsum()])
                terms, found = (some[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
                share = 25 + 75 * some["length"].to_numpy() * documents // length
                parts = 10**9 * found // (1000 * found + 8 * np.repeat(share, np.diff(starts)))
                ranking.add(Sparse(starts, terms, weights[terms] * parts), some["doc_id"].to_numpy())
        item, place = np.nonzero(ranking.scores)
        yield pa.RecordBatch.from_pydict({
            "key": keys.take(pa.array(item)), "item_id": names.take(pa.array(item)),
            "doc_id": ranking.documents[item, place], "score": ranking.scores[item, place]})

    named = counts.where(F.size("terms") > 0).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    return named.mapInArrow(search, "key long, item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, count: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``count`` highest-scoring rows of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score.  A term's part of the
    score grows with its rarity and with its share of the document.  Only scores
    above 0 are listed; equal ones go to the smaller doc_id, null first.  Null
    texts have no terms.  Each row of ``docs`` is a document, also where rows
    repeat; repeated items count once, and different texts that share an
    item_id are items of their own.  Other columns are ignored.
    """
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "lexical")
    items.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct().withColumn(
        "key", F.xxhash64("item_id", "text")).write.parquet(f"{path}/items")
    asked = spark.read.parquet(f"{path}/items")
    blocks = block_count(asked, block_bytes)
    for block in range(blocks):
        some = asked.where(F.pmod("key", F.lit(blocks)) == block).collect()
        rank_block(docs, some, count, f"{path}/{block}").write.parquet(f"{path}/found/block={block}")
    best = Window.partitionBy("key").orderBy(F.desc("score"), "doc_id")
    return (spark.read.parquet(f"{path}/found").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= count)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that share most with each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), count=10)
