"""Similarity join of documents on their sets of word n-grams.

MinHash signatures are cut into bands; documents that agree in a band are
candidates.  How many bands there are follows from the recall wanted at the
similarity threshold.  Candidates are verified on their full n-gram sets.

Documents with equal sets are one candidate that counts its copies.  The
others that share a band are gathered into neighbourhoods, and all pairs of a
neighbourhood are compared in blocks by matrix products.  A task returns, for
each of its documents, how many it is linked to and one link that ties it to its group,
so a group of thousands of near copies costs no row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.components import connected_components
from lakeshore.llm.tokenize import small_batches, texts_of
from lakeshore.session import fresh_path, read_table

#: Documents compared with each other in one block, and word hashes a worker keeps.
BLOCK = 2048
CACHED_WORDS = 500_000
COLUMNS = 4096


@dataclass(frozen=True)
class Similarity:
    """Which documents are near copies: n-gram length, least Jaccard index, and recall at it."""

    words: int = 5
    least: float = 0.8
    recall: float = 0.999
    rows: int = 8

    @property
    def bands(self) -> int:
        return math.ceil(math.log(1 - self.recall) / math.log(1 - self.least**self.rows))


class WordHashes(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    """The hashes that one worker has at hand."""
    return WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """Values spread over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def ngrams(text: str, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; all words are one n-gram if they are fewer."""
    hashes, words = word_hashes(), text.encode().split()
    if len(hashes) > CACHED_WORDS:
        hashes.clear()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(length, len(values))
    if not length:
        return values
    joined = np.zeros(len(values) - length + 1, np.uint64)
    for i in range(length):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + values[i:len(values) - length + 1 + i]
    return np.unique(mixed(joined))


def band_keys(grams: np.ndarray, similarity: Similarity) -> np.ndarray:
    """One key per band of a set's MinHash signature."""
    count = similarity.bands * similarity.rows
    draws = np.random.default_rng(11).integers(0, 2**32, (2, count, 1), np.uint64).astype(np.uint32)
    factors, shifts = draws[0] | np.uint32(1), draws[1]
    low = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 2**32 - 1, np.uint32)
    for at in range(0, len(low), 1024):
        np.minimum(least, (low[at:at + 1024] * factors + shifts).min(axis=1), out=least)
    bands = least.reshape(similarity.bands, similarity.rows).astype(np.uint64)
    key = np.arange(similarity.bands, dtype=np.uint64)
    for row in bands.T:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + row)
    return key.view(np.int64)


def signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """node, set_a, set_b (128 bits that stand for the n-gram set) and bands, for texts with words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [ngrams(t, similarity.words) for t in texts_of(batch["text"])]
            full = np.array([len(s) > 0 for s in sets], bool)
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets if len(s)]
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            bands = [band_keys(s, similarity) for s in sets if len(s)]
            yield pa.RecordBatch.from_arrays(
                [batch["node"].filter(pa.array(full)), pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                 pa.array(bands, pa.list_(pa.int64()))], names=["node", "set_a", "set_b", "bands"])

    return docs.select("node", "text").mapInArrow(
        sign, "node long, set_a long, set_b long, bands array<long>")


def linked(sets: list[np.ndarray], others: list[np.ndarray], least: float) -> np.ndarray:
    """Which of ``sets`` (rows) have a Jaccard index of ``least`` or more with which of ``others``."""
    def flat(group: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(s) for s in group])
        return np.concatenate(group), np.repeat(np.arange(len(group)), sizes), sizes

    (a, row_a, size_a), (b, row_b, size_b) = flat(sets), flat(others)
    shared = np.intersect1d(a, b)

    def places(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(shared, values), max(0, len(shared) - 1))
        found = shared[at] == values if len(shared) else np.zeros(len(values), bool)
        order = np.argsort(at[found], kind="stable")
        return at[found][order], rows[found][order]

    (at_a, row_a), (at_b, row_b) = places(a, row_a), places(b, row_b)
    common = np.zeros((len(sets), len(others)), np.float32)
    for start in range(0, len(shared), COLUMNS):
        width = min(COLUMNS, len(shared) - start)
        dense = []
        for at, rows, count in ((at_a, row_a, len(sets)), (at_b, row_b, len(others))):
            part = slice(*np.searchsorted(at, [start, start + width]))
            cells = np.zeros((count, width), np.float32)
            cells[rows[part], at[part] - start] = 1
            dense.append(cells)
        common += dense[0] @ dense[1].T
    return common >= least * (size_a[:, None] + size_b - common) - 1e-4


def roots(links: np.ndarray) -> np.ndarray:
    """The first row of each row's connected component in a symmetric matrix of links."""
    root = np.arange(len(links))
    while True:
        new = np.where(links, root, len(links)).min(axis=1, initial=len(links))
        new = np.minimum(new, root)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compare(table: pa.Table, least: float) -> pa.Table:
    """Links of the documents of one cell: node, links and tie, one node it is linked to."""
    nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["grams"]]
    keys = np.column_stack([table["component"].to_numpy(), table["side"].to_numpy()])
    order = np.lexsort((nodes, keys[:, 1], keys[:, 0]))
    links, tie = np.zeros(len(nodes), np.int64), nodes.copy()
    groups = np.split(order, np.flatnonzero(np.diff(keys[order, 0])) + 1) if len(order) else []
    for group in groups:
        side = keys[group, 1]  # -1: compare all with all, else side 0 with side 1
        within = side[0] < 0
        first, second = (group, group) if within else (group[side == 0], group[side == 1])
        if not len(first) or not len(second):
            continue
        found = linked([sets[i] for i in first], [sets[i] for i in second], least)
        if within:
            np.fill_diagonal(found, False)
            links[first] = found @ copies[first]
            tie[first] = nodes[first][roots(found)]
            continue
        links[first], links[second] = found @ copies[second], found.T @ copies[first]
        whole = np.zeros((len(group), len(group)), bool)
        whole[:len(first), len(first):] = found
        both = np.concatenate([first, second])
        tie[both] = nodes[both][roots(whole | whole.T)]
    return pa.table({"node": nodes, "links": links, "tie": tie})


def near_copies(docs: DataFrame, similarity: Similarity = Similarity(), node: Column | None = None) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose n-gram sets are similar.

    Returns one row per row of ``docs``: doc_id, node, class_id and n_links.
    n_links counts the other documents with a Jaccard index of at least
    ``least``, copies included; class_id is the smallest id that can be reached
    over such links.  Texts without words have no links.  A null doc_id is
    replaced by a hash of the text in node, and rows that share a doc_id
    belong to one class.  ``node``, a column of whole numbers, takes the place
    of the doc_id in this.  Other columns are ignored.
    """
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "ngram_join")
    docs = docs.select("doc_id", node_of() if node is None else node.alias("node"), "text")
    signatures(docs, similarity).write.parquet(f"{path}/signatures")
    signed = spark.read.parquet(f"{path}/signatures")
    signed.groupBy("set_a", "set_b").agg(
        F.min("node").alias("node"), F.count("*").alias("copies"), F.first("bands").alias("bands")
    ).write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")

    bands = classes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where(
        "first < last").select("band", "first")
    neighbourhoods = connected_components(
        bands.join(shared, "band").select(F.col("node").alias("a"), F.col("first").alias("b")))
    _compare_all(docs, classes, neighbourhoods, similarity).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")

    groups = connected_components(links.select(F.col("node").alias("a"), F.col("tie").alias("b")))
    of_class = (classes.select("set_a", "set_b", "node", "copies")
                .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                .join(groups, "node", "left")
                .select("set_a", "set_b", F.coalesce("component", "node").alias("class_id"),
                        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    grouped = signed.select("node", "set_a", "set_b").join(of_class, ["set_a", "set_b"]).groupBy("node").agg(
        F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return docs.select("doc_id", "node").join(grouped, "node", "left").select(
        "doc_id", "node", F.coalesce("class_id", "node").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def node_of() -> Column:
    """The id of a document, or a hash of its text if it has none."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("node")


def _compare_all(docs: DataFrame, classes: DataFrame, neighbourhoods: DataFrame,
                 similarity: Similarity) -> DataFrame:
    """Compare the classes of each neighbourhood: node, links and tie, once per cell.

    Small neighbourhoods share cells.  A large one is dealt to blocks, and there is a cell for
    each pair of blocks.
    """
    def with_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            grams = [ngrams(t, similarity.words).tobytes() for t in texts_of(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in ("node", "copies", "component", "size")]
                + [pa.array(grams, pa.binary())],
                names=["node", "copies", "component", "size", "grams"])

    sizes = neighbourhoods.groupBy("component").agg(F.count("*").alias("size"))
    large = sizes.where(F.col("size") > BLOCK)
    placed = neighbourhoods.join(large, "component", "left").join(
        classes.groupBy("node").agg(F.sum("copies").alias("copies")), "node")
    sets = docs.select("node", "text").join(placed, "node").select(
        "node", "copies", "component", F.coalesce("size", F.lit(0)).alias("size"), "text").mapInArrow(
        with_grams, "node long, copies long, component long, size long, grams binary")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    cells = max(1, neighbourhoods.count() // BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    pairs = F.when(F.col("size") > 0, F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
            F.least(own, other).alias("i"), F.greatest(own, other).alias("j"),
            F.when(own == other, -1).otherwise((own > other).cast("int")).alias("side")))).otherwise(F.array(F.struct(
                F.lit(-1).alias("i"), F.pmod(F.xxhash64("component"), F.lit(cells)).cast("int").alias("j"),
                F.lit(-1).alias("side"))))
    dealt = sets.withColumn("pair", F.explode(pairs)).select(
        F.when(F.col("size") > 0, F.col("component")).otherwise(0).alias("cell"),
        "pair.i", "pair.j", "pair.side", "component", "node", "copies", "grams")
    return dealt.groupBy("cell", "i", "j").applyInArrow(
        lambda table: compare(table, similarity.least), "node long, links long, tie long")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near copies and the number of its links."""
    return near_copies(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")
