"""Prepare a corpus for training: filter, remove near copies, pack.

Each stage takes the documents that the stage before it kept and returns
documents again; the last one returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.divergence_rules import judge
from lakeshore.llm.neighbour_vote import fit, score_of, training_labels
from lakeshore.llm.ngram_join import near_copies
from lakeshore.llm.tiered_packing import pack_documents
from lakeshore.llm.tokenize import tokenizer_file
from lakeshore.session import fresh_path, read_table

LEAST_QUALITY = 0.3


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the basic rules and resemble their language."""
    whole = docs.select("text", "lang", F.struct(*docs.columns).alias("document"))
    return judge(whole).where("kept").select("document.*")


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the labelled documents nearest to them speak for."""
    voters = fit(docs, training_labels(read_table(spark, data_dir, "labels")))
    return docs.where(score_of(spark, voters, "text") >= LEAST_QUALITY)


def near_copy_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Different texts that share an id are documents of their own.
    """
    node = F.xxhash64("doc_id", "text")
    first = near_copies(docs, node=node).groupBy("class_id").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")).alias("first")).select("first.node")
    return (docs.select(node.alias("node"), F.struct(*docs.columns).alias("document"))
            .join(first, "node").dropDuplicates(["node"]).select("document.*"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of several lengths, one row per piece of a document."""
    return pack_documents(docs, tokenizer_file(), end_id=1)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near-copy removal", near_copy_removal),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs, path = read_table(spark, data_dir, "documents"), fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
