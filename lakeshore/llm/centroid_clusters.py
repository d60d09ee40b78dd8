"""Clusters of vectors around centroids, in exact whole numbers.

Each round builds a vantage-point tree over the centroids and ships it to all
tasks; these assign their vectors and return one sum per cluster, so no vector
is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.centroid_tree import CentroidTree
from lakeshore.llm.histogram_search import whole_vectors
from lakeshore.llm.vector_search import matrix
from lakeshore.session import fresh_path, read_table

#: Larger components count as this number, so that squared distances fit 64 bits.
GREATEST_COMPONENT = 2**27


def starting_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose hash of seed and id is smallest, in that order; fewer if there are fewer."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([r["vector"] for r in rows], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; centroids without vectors stay."""
    tree, dims = CentroidTree(centroids), centroids.shape[1]

    def sums(batches):
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                values = matrix(pa.chunked_array([batch["vector"]]), np.int64)
                cluster, _ = tree.nearest(values)
                counts += np.bincount(cluster, minlength=len(counts))
                for number in np.unique(cluster):
                    totals[number] += values[cluster == number].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "members": counts[used],
                                          "total": pa.array(list(totals[used]), pa.list_(pa.int64()))})

    total = F.array(*(F.sum(F.col("total")[d].cast("decimal(38,0)")) for d in range(dims)))
    rows = (vectors.select("vector").mapInArrow(sums, "cluster int, members long, total array<long>")
            .groupBy("cluster").agg(F.sum("members").alias("members"), total.alias("total")).collect())
    moved = centroids.copy()
    for row in rows:
        moved[row["cluster"]] = [int(t) // row["members"] for t in row["total"]]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int = 1) -> DataFrame:
    """Cluster ``vectors`` (vec_id, vector: whole numbers, all of one length).

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid, the final
    centroid's components.  Ties go to the smaller cluster number.  Every row
    counts, repeated ones too; other columns are ignored.  An empty table gives
    no rows.
    """
    spark, path = vectors.sparkSession, fresh_path(vectors.sparkSession, "clusters")
    limit = F.lit(GREATEST_COMPONENT)
    vectors.select("vec_id", F.transform("vector", lambda x: F.greatest(F.least(x, limit), -limit))
                   .alias("vector")).write.parquet(f"{path}/vectors")
    stored = spark.read.parquet(f"{path}/vectors")
    centroids = starting_centroids(stored, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(stored, centroids)
    tree = CentroidTree(centroids)

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                cluster, distance = tree.nearest(matrix(pa.chunked_array([batch["vector"]]), np.int64))
                yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "distance": distance,
                                                  "cluster": cluster.astype(np.int32)})

    stored.mapInArrow(assign, "vec_id long, distance long, cluster int").write.parquet(f"{path}/assigned")
    assigned = spark.read.parquet(f"{path}/assigned")
    sums = {r["cluster"]: r["total"] for r in
            assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    found = spark.createDataFrame(
        [(number, sums[number], sum(sums.values()), centroids[number].tolist()) for number in sums],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(found), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of 64 components in 16 clusters after 3 rounds."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"), scale=64)
    found = cluster_vectors(vectors.where(F.size("vector") == 64), clusters=16, rounds=3)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
