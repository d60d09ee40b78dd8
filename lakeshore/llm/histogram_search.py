"""Exact top-k search by inner product of whole-number vectors.

Every candidate is scored against every query, in blocks that fit a task.
Scores are not gathered: each pass only counts them in one histogram per query,
and the bin that holds a query's k-th highest score is the range of its next
histogram.  Once that score is located, a last pass keeps the scores that reach
it, and equal ones go to the smaller ids.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.vector_search import matrix
from lakeshore.session import fresh_path, read_table

BINS = 256
#: Candidates and queries that meet in one task, and scores that it holds at once.
PART_VECTORS, QUERY_BLOCK, LEAST_PARTS, SCORES_HELD = 50_000, 25_000, 8, 2**22
#: Scores beyond plus and minus this number count as it.
GREATEST_SCORE = 2**61


def is_finite(vector: Column) -> Column:
    """Whether a vector is given and holds finite numbers only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf"))), F.lit(False))


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vectors`` (vec_id, embedding) as vec_id and vector: components times ``scale``, rounded down.

    Vectors that are null or hold null or non-finite components are left out.
    """
    return vectors.where(is_finite(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def products(candidates: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows, one column per query."""
    sizes = np.abs(candidates.astype(np.float64)), np.abs(queries.astype(np.float64))
    if sizes[0].max(initial=0) * sizes[1].sum(axis=1).max(initial=0) < 2**52:
        return (candidates.astype(np.float64) @ queries.T.astype(np.float64)).astype(np.int64)
    exact = candidates.astype(object) @ queries.T.astype(object)
    return np.clip(exact, -GREATEST_SCORE, GREATEST_SCORE).astype(np.int64)


def each_number(count: int) -> Column:
    """One copy of the row for every number from 0 to ``count - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def score_slices(candidates: pa.Table, asked: pa.Table):
    """Candidates' ids, their scores for all queries, and whether a score counts, slice by slice."""
    ids, own = candidates["vec_id"].to_numpy(), asked["query_id"].to_numpy()
    vectors, queries = matrix(candidates["vector"], np.int64), matrix(asked["vector"], np.int64)
    rows = max(1, SCORES_HELD // len(own))
    for at in range(0, len(ids), rows):
        some = ids[at:at + rows]
        yield some, products(vectors[at:at + rows], queries), some[:, None] != own


def first_places(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of each query's ``count`` highest scores, equal ones by id."""
    order = np.lexsort((ids, -scores, query))
    grouped = query[order]
    return order[np.arange(len(order)) - np.searchsorted(grouped, grouped) < count]


def top_scores(candidates: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The ``count`` candidates with the highest inner product for each query.

    Both tables hold vec_id and vector (whole numbers); other columns are
    ignored.  Returns query_id, rank (from 1), vec_id and score; equal scores
    go to the smaller vec_id.  A query never finds its own id and meets only
    vectors of its length.  Rows without an id take no part; repeated rows count once.  Different vectors that
    share an id are candidates, and queries, of their own.
    """
    spark, path = candidates.sparkSession, fresh_path(candidates.sparkSession, "top_scores")
    named = F.col("vec_id").isNotNull()
    candidates.where(named).select("vec_id", "vector").distinct().write.parquet(f"{path}/candidates")
    stored = spark.read.parquet(f"{path}/candidates")
    size = F.aggregate("vector", F.lit(0.0), lambda most, x: F.greatest(most, F.abs(x.cast("double"))))
    total, greatest = stored.agg(F.count("*"), F.coalesce(F.max(size), F.lit(0.0))).first()
    parts = max(LEAST_PARTS, math.ceil(total / PART_VECTORS))

    asked = queries.where(named).select(F.col("vec_id").alias("query_id"), "vector").distinct()
    reach = F.least(F.aggregate("vector", F.lit(0.0), lambda a, x: a + F.abs(x.cast("double")))
                    * greatest * (1 + 1e-9) + 1, F.lit(float(GREATEST_SCORE))).cast("long")
    asked.withColumn("query", F.monotonically_increasing_id()).withColumn("low", -reach).withColumn(
        "step", F.ceil(reach.cast("double") * 2 / (BINS - 1)) + 1).write.parquet(f"{path}/ranges=0")
    blocks = max(1, math.ceil(spark.read.parquet(f"{path}/ranges=0").count() / QUERY_BLOCK))
    place = ["dims", "part", "block"]
    spread = (stored.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
              .withColumn("dims", F.size("vector")).withColumn("block", each_number(blocks)))

    def meet(ranges: DataFrame, work, schema: str) -> DataFrame:
        """Apply ``work`` to every block of queries with every part of the candidates."""
        copies = (ranges.withColumn("dims", F.size("vector")).withColumn("part", each_number(parts))
                  .withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")))
        return spread.groupBy(*place).cogroup(copies.groupBy(*place)).applyInArrow(work, schema)

    def histogram(part: pa.Table, asked: pa.Table) -> pa.Table:
        """Filled bins of each query, down to the one that holds the part's own k-th score."""
        counts = np.zeros((asked.num_rows, BINS + 1), np.int64)
        if part.num_rows and asked.num_rows:
            low, step = asked["low"].to_numpy(), asked["step"].to_numpy()
            first = np.arange(asked.num_rows) * (BINS + 1)
            for _, scores, counted in score_slices(part, asked):
                bins = np.minimum((scores - low) // step, BINS)
                counts += np.bincount((bins + first)[counted & (bins >= 0)],
                                      minlength=counts.size).reshape(counts.shape)
        higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        row, bin_ = np.nonzero((counts > 0) & (higher < count))
        return pa.table({"query": asked["query"].take(row), "bin": pa.array(bin_), "n": counts[row, bin_]})

    def reaching(part: pa.Table, asked: pa.Table) -> pa.Table:
        """Scores that reach their query's limit; of equal ones no more than are wanted."""
        kept = [np.empty(0, np.int64)] * 3
        if part.num_rows and asked.num_rows:
            low = asked["low"].to_numpy()
            for ids, scores, counted in score_slices(part, asked):
                row, query = np.nonzero(counted & (scores >= low))
                found = [np.concatenate(pair) for pair in zip(kept, (query, ids[row], scores[row, query]))]
                best = first_places(*found, count)
                kept = [values[best] for values in found]
        return pa.table({"query": asked["query"].take(kept[0]), "query_id": asked["query_id"].take(kept[0]),
                         "vec_id": kept[1], "score": kept[2]})

    done, ranges = 0, spark.read.parquet(f"{path}/ranges=0")
    while not ranges.where("step > 0").isEmpty():
        filled = meet(ranges.where("step > 0"), histogram, "query long, bin long, n long").groupBy(
            "query", "bin").agg(F.sum("n").alias("n"))
        downwards = Window.partitionBy("query").orderBy(F.desc("bin"))
        held = filled.withColumn("reached", F.sum("n").over(downwards)).where(F.col("reached") >= count)
        located = held.groupBy("query").agg(F.max("bin").alias("bin"), F.min("reached").alias("reached"))
        # A query with few candidates keeps its lowest limit; few surplus scores need no finer bins.
        settled = F.col("bin").isNull() | (F.col("step") == 1) | (F.col("reached") <= 2 * count)
        done += 1
        ranges.join(located, "query", "left").select(
            "query", "query_id", "vector",
            (F.col("low") + F.coalesce("bin", F.lit(0)) * F.col("step")).alias("low"),
            F.when(settled, 0).otherwise(F.ceil(F.col("step") / BINS)).cast("long").alias("step"),
        ).write.parquet(f"{path}/ranges={done}")
        ranges = spark.read.parquet(f"{path}/ranges={done}")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = meet(ranges, reaching, "query long, query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def embedding_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 highest-scoring embeddings for every hundredth one, against all others."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"), scale=1024)
    return top_scores(vectors, vectors.where(F.col("vec_id") % 100 == 0), count=10)
