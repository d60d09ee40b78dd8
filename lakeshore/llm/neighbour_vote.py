"""Quality scores by a vote of the nearest labelled documents.

A document's terms are its hashed byte trigrams and a few hashed marks of how
much it repeats itself.  Singular vectors of the labelled documents' weighted
term matrix span a latent space.  The labelled vectors are broadcast, every
document's cosine with each of them is computed in blocks, and the labels of
the nearest ones are averaged, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tokenize import small_batches, texts_of
from lakeshore.session import read_table

TRIGRAMS, SPANS, MARKS = 4096, 1 << 15, 16


@dataclass(frozen=True)
class Settings:
    """The classifier is fitted on at most ``per_label`` documents of either label."""

    per_label: int = 1500
    dimensions: int = 64
    neighbours: int = 15
    sharpness: float = 24.0
    seed: int = 7


def term_weights(text: str) -> np.ndarray:
    """Weights of a whole text's terms, of length 1 unless it has none."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    weights = np.zeros(TRIGRAMS + MARKS, np.float32)
    if len(data) < 3:
        return weights
    mixed = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA77 + data[2:] * 0xC2B2AE3D).astype(np.uint32)
    weights[:TRIGRAMS] = np.log1p(np.bincount(mixed >> 20, minlength=TRIGRAMS))
    weights[:TRIGRAMS] /= np.linalg.norm(weights[:TRIGRAMS])
    # how many of the twelve-byte spans differ, in a stretch short enough for the table
    if len(data) > 20:
        span = (mixed[:-9] ^ (mixed[3:-6] * 5) ^ (mixed[6:-3] * 25) ^ (mixed[9:] * 125)) >> 17
        stretches = [span[i:i + 4096] for i in range(0, len(span), 4096)]
        fresh = sum(np.count_nonzero(np.bincount(s, minlength=SPANS)) for s in stretches) / len(span)
        weights[TRIGRAMS + min(MARKS - 1, int(fresh * MARKS))] = 1.0
    return weights / np.linalg.norm(weights)


def latent_space(terms: np.ndarray, settings: Settings) -> np.ndarray:
    """Leading right singular vectors of the term matrix, by randomised subspace iteration."""
    width = min(settings.dimensions + 16, *terms.shape)
    basis = np.random.default_rng(settings.seed).standard_normal((terms.shape[1], width))
    for _ in range(4):
        basis = np.linalg.qr(terms.T @ (terms @ basis))[0]
    _, _, right = np.linalg.svd(terms @ basis, full_matrices=False)
    return (basis @ right.T)[:, :settings.dimensions].astype(np.float32)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class Voters:
    """The labelled vectors, the space they lie in and the share of label 1 among all labels."""

    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float
    settings: Settings

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among each row's nearest labelled vectors."""
        cosines = unit_rows(terms @ self.space) @ self.vectors.T
        count = min(self.settings.neighbours, len(self.labels))
        nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        weight = np.maximum(np.take_along_axis(cosines, nearest, 1), 0) ** self.settings.sharpness
        total = weight.sum(axis=1)
        vote = (weight * self.labels[nearest]).sum(axis=1)
        return np.clip(np.where(total > 1e-9, vote / np.maximum(total, 1e-9), self.prior), 0, 1)


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Voters | None:
    """Fit on ``docs`` (doc_id, text) whose id has a 0 or 1 in ``labels`` (doc_id, label).

    Takes the labelled ids with the smallest hashes among those in ``docs``, up
    to ``per_label`` of each label.  Null labels are ignored.  None if no
    document has a label.
    """
    known = (labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    chosen = [known.where(F.col("label") == value).groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.per_label) for value in (0, 1)]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            terms = [term_weights(t).astype(np.float16).tobytes() for t in texts_of(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["label"].cast(
                pa.int32()), pa.array(terms, pa.binary())], names=["doc_id", "label", "terms"])

    rows = (docs.select("doc_id", "text")
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")  # at most 2 * per_label rows
            .select("doc_id", "label", "text")
            .mapInArrow(weigh, "doc_id long, label int, terms binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r["doc_id"], r["label"], bytes(r["terms"])))
    terms = np.stack([np.frombuffer(r["terms"], np.float16) for r in rows]).astype(np.float32)
    space = latent_space(terms, settings)
    values = np.array([r["label"] for r in rows], np.float32)
    return Voters(space, unit_rows(terms @ space), values, float(values.mean()), settings)


def score_of(spark: SparkSession, voters: Voters | None, text: str) -> Column:
    """Score of a text column, from 0 to 1.

    Null, empty and other texts without terms get the share of label 1 among
    the labelled documents; without any labels every score is 1.
    """
    shared = spark.sparkContext.broadcast(voters)  # per_label bounds its size

    @F.pandas_udf("double")
    def vote(texts: pd.Series) -> pd.Series:
        found = np.ones(len(texts))
        for at in range(0, len(texts) if shared.value else 0, 256):
            terms = np.stack([term_weights(t or "") for t in texts.iloc[at:at + 256]])
            found[at:at + 256] = shared.value.score(terms)
        return pd.Series(found)

    return vote(text)


def remainder(modulus: int) -> Column:
    """Remainder of the CRC-32 of a document's id as text, which splits off held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def training_labels(labels: DataFrame) -> DataFrame:
    """Quality labels without those of the held-out fifth."""
    return labels.where(remainder(5) != 0).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; labels of the held-out fifth play no part."""
    docs = read_table(spark, data_dir, "documents")
    voters = fit(docs, training_labels(read_table(spark, data_dir, "labels")))
    return docs.select("doc_id", score_of(spark, voters, "text").alias("score")).select(
        "doc_id", F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
