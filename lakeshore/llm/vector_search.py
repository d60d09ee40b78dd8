"""Nearest-neighbour search by inner product over sharded graphs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.vector_graph import GraphSettings, build, search
from lakeshore.session import fresh_path, read_table

SHARD_POINTS, LEAST_SHARDS = 50_000, 8
#: Queries that search one copy of a shard in one task.
QUERY_BLOCK = 50_000


def usable(vector: Column) -> Column:
    """Whether a vector holds finite numbers only, not all of them zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_key(vector: Column) -> Column:
    """128 bits that stand for a vector."""
    return F.struct(F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b"))


def greatest_square(vectors: DataFrame) -> float:
    """The largest squared length of ``vectors`` (embedding), 0 if there are none."""
    square = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    return vectors.agg(F.max(square)).first()[0] or 0.0


def matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Vectors of one length as rows of a matrix."""
    flat = column.combine_chunks()
    flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(flat), -1)


def first_per_key(rows: DataFrame, key: str, count: int, *order: Column) -> DataFrame:
    """The first ``count`` rows of each key.  Each task drops the others before the shuffle."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("place", place).where(F.col("place") <= count).drop("place")


def build_index(vectors: DataFrame, members: int, path: str,
                settings: GraphSettings = GraphSettings()) -> None:
    """Index ``vectors`` (vec_id, embedding) and write the shards' graphs to ``path``.

    Equal vectors are one point that carries their ``members`` smallest ids,
    so copies neither crowd a graph nor gather in a task.  Unusable vectors
    and null ids are left out; vectors of different lengths lie in different
    shards.  Repeated rows count once.
    """
    valid = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", "embedding", vector_key(F.col("embedding")).alias("key")).distinct()
    points = (first_per_key(valid, "key", members, F.col("vec_id")).groupBy("key").agg(
        F.first("embedding").alias("embedding"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .drop("key"))
    points.write.parquet(f"{path}/points")
    points = vectors.sparkSession.read.parquet(f"{path}/points")
    shards = max(LEAST_SHARDS, math.ceil(points.count() / SHARD_POINTS))
    longest = greatest_square(points)

    def graph(table: pa.Table) -> pa.Table:
        vectors = matrix(table["embedding"], np.float64)
        added = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
        edges, entries = build(np.column_stack([vectors, added]).astype(np.float32), settings)
        return table.append_column("node", pa.array(np.arange(len(edges), dtype=np.int32))).append_column(
            "edges", pa.array(list(edges.astype(np.int32)), pa.list_(pa.int32()))).append_column(
            "entry", pa.array(np.isin(np.arange(len(edges)), entries)))

    (points.withColumn("dims", F.size("embedding"))
     .withColumn("shard", F.pmod(F.xxhash64("embedding", F.lit("shard")), F.lit(shards)).cast("int"))
     .groupBy("dims", "shard").applyInArrow(
         graph, "embedding array<float>, ids array<long>, dims int, shard int, node int, "
                "edges array<int>, entry boolean")
     .write.parquet(f"{path}/graphs"))


def search_index(spark: SparkSession, path: str, queries: DataFrame, neighbours: int,
                 settings: GraphSettings = GraphSettings()) -> DataFrame:
    """The ``neighbours`` nearest indexed vectors of each of ``queries`` (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id and a query never finds
    its own id.  The index must hold ``neighbours + 1`` members per point.
    Equal queries are searched once.
    """
    index = spark.read.parquet(f"{path}/graphs")
    asked = queries.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").alias("query_id"), "embedding",
        vector_key(F.col("embedding")).alias("key")).distinct()
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    shards = spark.read.parquet(f"{path}/graphs").select("dims", "shard").distinct()
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")
    unique = (asked.groupBy("key").agg(F.first("embedding").alias("embedding"))
              .select("key", "embedding", F.size("embedding").alias("dims"), block.alias("block"))
              .join(shards, "dims"))
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    wanted, longest = neighbours + 1, greatest_square(index)

    def hits(graph: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["key_a", "key_b", "score", "ids"]
        if not graph.num_rows or not asked.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.list_(
                pa.int64()))], names=names)
        graph = graph.sort_by("node")
        exact = matrix(graph["embedding"], np.float64)
        lengths = (exact**2).sum(axis=1)
        points = np.column_stack([exact, np.sqrt(np.maximum(longest - lengths, 0))]).astype(np.float32)
        edges = matrix(graph["edges"], np.int64)
        entries = np.flatnonzero(graph["entry"].to_numpy())
        least = pc.list_element(graph["ids"], 0).to_numpy()
        vectors = matrix(asked["embedding"], np.float64)
        flat = np.column_stack([vectors, np.zeros(len(vectors))]).astype(np.float32)
        rows, nodes, scores = [], [], []
        for at in range(0, len(flat), settings.batch):
            found, _ = search(points, edges, entries, flat[at:at + settings.batch], settings.beam)
            score = np.einsum("bcd,bd->bc", exact[found], vectors[at:at + settings.batch])
            score[found < 0] = -np.inf
            order = np.lexsort((least[found], -score), axis=1)[:, :wanted]
            score, found = np.take_along_axis(score, order, 1), np.take_along_axis(found, order, 1)
            row, place = np.nonzero(np.isfinite(score))
            rows.append(row + at)
            nodes.append(found[row, place])
            scores.append(score[row, place])
        row, node = np.concatenate(rows), np.concatenate(nodes)
        return pa.table([asked["key_a"].take(row), asked["key_b"].take(row), pa.array(
            np.concatenate(scores)), graph["ids"].take(node)], names=names)

    flat_key = unique.select(F.col("key.a").alias("key_a"), F.col("key.b").alias("key_b"),
                             "embedding", "dims", "shard", "block")
    found = (copies.groupBy("dims", "shard", "block").cogroup(flat_key.groupBy("dims", "shard", "block"))
             .applyInArrow(hits, "key_a long, key_b long, score double, ids array<long>")
             .select(F.struct(F.col("key_a").alias("a"), F.col("key_b").alias("b")).alias("key"),
                     "score", F.explode("ids").alias("vec_id")))
    best = first_per_key(found, "key", wanted, F.desc("score"), F.col("vec_id")).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score")))
        .alias("hits"))
    return (asked.select("query_id", "key").join(best, "key")
            .select("query_id", F.posexplode(F.slice(F.filter(
                "hits", lambda h: h["vec_id"] != F.col("query_id")), 1, neighbours)).alias("n", "hit"))
            .select("query_id", (F.col("n") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, against all others."""
    vectors, path = read_table(spark, data_dir, "embeddings"), fresh_path(spark, "vector_index")
    build_index(vectors, members=21, path=path)
    return search_index(spark, path, vectors.where(F.col("vec_id") % 20 == 0), neighbours=20)
