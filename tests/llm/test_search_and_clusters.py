"""Exact searches and clusters against brute force, on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeshore.llm import centroid_clusters, dual_tree, histogram_search, lexical_search, vector_graph
from lakeshore.llm.centroid_tree import CentroidTree

VECTORS = "vec_id long, embedding array<float>, score string, cluster string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", None) for i, v in rows], VECTORS)


def odd_vectors():
    """Many equal vectors and scores, broken ones, one of another length and one with huge numbers."""
    chance = random.Random(4)
    rows = [(i, [chance.randint(-2, 2) / 4 for _ in range(4)]) for i in range(150)]
    rows += [(200 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(60)] + rows[:5]
    broken = [(400, None), (401, [1.0, None, 0.0, 0.0]), (402, [float("nan")] * 4), (403, [float("inf")] * 4)]
    return rows, [*broken, (500, [1.0, 2.0]), (600, [])]


def test_top_scores_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(histogram_search, "PART_VECTORS", 100)
    monkeypatch.setattr(histogram_search, "QUERY_BLOCK", 12)
    monkeypatch.setattr(histogram_search, "BINS", 50)  # so that several passes are needed
    rows, odd = odd_vectors()
    table = histogram_search.whole_vectors(vectors(spark, rows + odd), scale=1024)
    found = histogram_search.top_scores(table, table.where("vec_id % 10 = 0"), count=6).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    expected = []
    for query in whole:
        if query % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
            expected += [(query, n + 1, i, -s) for n, (s, i) in enumerate(scores[:6])]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_top_scores_of_few_huge_and_no_vectors(spark):
    table = vectors(spark, [(0, [1e6, -1.0]), (1, [1e6, 2.0]), (None, [1.0, 1.0])])
    whole = histogram_search.whole_vectors(table, scale=1024)
    first, second = (math.floor(1024 * x) for x in (1e6, 2.0))
    assert histogram_search.top_scores(whole, whole, count=3).orderBy("query_id").collect() == [
        (0, 1, 1, first**2 - 1024 * second), (1, 1, 0, first**2 - 1024 * second)]
    assert histogram_search.top_scores(whole.limit(0), whole, count=3).isEmpty()
    assert histogram_search.top_scores(whole, whole.limit(0), count=3).isEmpty()


def test_centroid_tree_finds_the_nearest_and_smallest():
    chance = np.random.default_rng(1)
    for count in (1, 3, 4, 17, 60):
        centroids = chance.integers(-3, 4, (count, 3))
        points = chance.integers(-4, 5, (500, 3))
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        cluster, distance = CentroidTree(centroids).nearest(points)
        assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_clusters_against_brute_force(spark):
    rows, odd = odd_vectors()
    whole = histogram_search.whole_vectors(vectors(spark, rows + odd), scale=64).where("size(vector) = 4")
    found = centroid_clusters.cluster_vectors(whole, clusters=7, rounds=3).collect()
    ids, points = [i for i, _ in rows], np.floor(64 * np.array([v for _, v in rows])).astype(int)
    order = sorted(range(len(ids)), key=lambda n: (hashlib.sha256(f"1:{ids[n]}".encode()).hexdigest()))
    centroids = points[order[:7]]

    def nearest():
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(3):
        cluster, _ = nearest()
        centroids = np.array([points[cluster == c].sum(axis=0) // max(1, (cluster == c).sum())
                              if (cluster == c).any() else centroids[c] for c in range(7)])
    cluster, distance = nearest()
    expected = [(i, c, d, distance[cluster == c].sum(), distance.sum(), centroids[c].tolist())
                for i, c, d in zip(ids, cluster, distance)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert centroid_clusters.cluster_vectors(whole.limit(0), clusters=7, rounds=3).isEmpty()
    assert centroid_clusters.cluster_vectors(whole.limit(2), clusters=7, rounds=1).count() == 2


def ranked_by_brute_force(docs, items, count):
    pattern, fold = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", {65 + i: 97 + i for i in range(26)}
    terms = [Counter(re.findall(pattern, (text or "").translate(fold))) for _, text in docs]
    sizes = [sum(c.values()) for c in terms]
    number, length = sum(n > 0 for n in sizes), sum(sizes)
    holders = Counter(t for c in terms for t in c)
    rows = []
    for item, text in set(items):
        scores = []
        for (doc, _), found, size in zip(docs, terms, sizes):
            share = 25 + 75 * size * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holders[t] + 1)))
                        * (10**9 * found[t] // (1000 * found[t] + 8 * share))
                        for t in re.findall(pattern, (text or "").translate(fold)) if found[t])
            if score > 0:
                scores.append((-score, doc is not None, doc))
        rows += [(item, n + 1, doc, -score) for n, (score, _, doc) in enumerate(sorted(scores)[:count])]
    return rows


@pytest.mark.parametrize("block_bytes", [400_000, 60])
def test_documents_ranked_for_items(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "TREE_DOCUMENTS", 50)
    monkeypatch.setattr(dual_tree, "LEAF_DOCUMENTS", 4)
    monkeypatch.setattr(dual_tree, "LEAF_ITEMS", 2)
    chance = random.Random(7)
    words = ["Word", "éa", "x9", "the", "of", "naïve", "ΣΑ", "b\xa0c", *(f"w{i}" for i in range(40))]
    docs = [(i, chance.choice([" ", ", ", "\x00"]).join(chance.choices(words, k=chance.randint(1, 30))))
            for i in range(150)]
    docs += [(500 + i, "the same text") for i in range(20)] + docs[:3]
    docs += [(None, "the same text"), (900, None), (901, ""), (902, "?!"), (903, "the " * 5000 + "w1")]
    items = [(i, " ".join(chance.choices(words, k=6))) for i in range(12)]
    items += [items[0], (0, "same TEXT"), (50, None), (51, ""), (52, "absent"), (53, "the the of")]
    found = lexical_search.rank_documents(
        spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3),
        spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int"),
        count=5, block_bytes=block_bytes).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, ranked_by_brute_force(docs, items, 5)))


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.rank_documents(docs.limit(0), items, 5).isEmpty()
    assert lexical_search.rank_documents(docs, items.limit(0), 5).isEmpty()


@pytest.mark.parametrize("values", [(-1, 1), (0, 1, 2)])
def test_graphs_over_equal_distances_end(values):
    points = np.unique(np.random.default_rng(3).choice(values, (2500, 12)), axis=0).astype(np.float32)
    settings = vector_graph.GraphSettings()
    edges, entries = vector_graph.build(points, settings)
    found, near = vector_graph.search(points, edges, entries, points[:200], settings.beam)
    exact = ((points[:200, None] - points) ** 2).sum(axis=2)
    assert (np.sort(near, axis=1)[:, :10] <= np.sort(exact, axis=1)[:, :10] + 1e-3).mean() >= 0.9
