"""Sharding by a hierarchical weighted hash tree.

A row descends from regions to racks to shards.  At each level every child
draws an exponential waiting time from a hash of the row's key and the
child's name, scaled by the child's weight, and the shortest wait wins.  A
child's draws depend on nothing but the key, its name and its weight, so a
change of weights moves rows only into or out of the subtrees whose weights
changed.  A new shard opens a region of its own and so takes rows from all
others without moving any row between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.session import read_table

#: region name -> rack name -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]
ROWS_PER_BLOCK = 50_000


def balanced_tree(regions: int, racks: int, shards: int) -> Tree:
    """``regions`` of ``racks`` of ``shards`` shards each, all of weight 1."""
    return {f"region{r}": {f"region{r}/rack{k}": {(r * racks + k) * shards + s: 1.0
                                                  for s in range(shards)}
                           for k in range(racks)} for r in range(regions)}


def add_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, numbered after the others, in a new region."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    region = f"region-of-{shard}"
    return {**tree, region: {f"{region}/rack0": {shard: weight}}}


def draw(key: Column, children: dict) -> Column:
    """The child (name or number) with the shortest weighted wait for ``key``."""
    def wait(name, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(str(name))), 11) + 0.5) * 2.0**-53
        return F.struct((-F.ln(uniform) / weight).alias("wait"), F.lit(name).alias("child"))

    return F.array_min(F.array(*(wait(n, w) for n, w in children.items())))["child"]


def with_shard(rows: DataFrame, key: str, tree: Tree, name: str = "shard") -> DataFrame:
    """``rows`` with the shard of their ``key`` as column ``name``.

    Rows with equal keys (null too) share a shard.  Each level is a column of
    its own, so its draws are made once and only among the children of the
    chosen parent.
    """
    racks = {k: shards for region in tree.values() for k, shards in region.items()}
    weights = {k: sum(shards.values()) for k, shards in racks.items()}
    region, rack = f"{name}_region", f"{name}_rack"
    levels = {
        region: draw(F.col(key), {r: sum(weights[k] for k in tree[r]) for r in tree}),
        rack: _branch(region, {r: draw(F.col(key), {k: weights[k] for k in tree[r]}) for r in tree}),
        name: _branch(rack, {k: draw(F.col(key), shards) for k, shards in racks.items()}),
    }
    for column, choice in levels.items():
        rows = rows.withColumn(column, choice)
    return rows.drop(region, rack)


def _branch(chosen: str, branches: dict[str, Column]) -> Column:
    """The branch that column ``chosen`` names; each row evaluates only that branch."""
    return F.coalesce(*(F.when(F.col(chosen) == n, choice) for n, choice in branches.items()))


def assign_shards(docs: DataFrame, tree: Tree, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Deal ``docs`` (doc_id, text) to the tree's shards and number each shard's rows.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a null text has
    none), text_crc32, shard and slot, which runs from 0 without gaps in each
    shard.  Shards are numbered in blocks of about ``rows_per_block`` rows, so
    no task holds a whole shard.  Repeated rows get slots of their own; other
    columns are ignored.
    """
    blocks = max(1, docs.count() // (rows_per_block * sum(
        len(shards) for racks in tree.values() for shards in racks.values())))
    block = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.lit(blocks))
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    dealt = with_shard(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), block.alias("block")), "doc_id", tree)
    counts = (with_shard(docs.select("doc_id", block.alias("block")), "doc_id", tree)
              .groupBy("shard", "block").agg(F.count("*").alias("rows")))
    before = counts.select("shard", "block", (F.sum("rows").over(
        Window.partitionBy("shard").orderBy("block")) - F.col("rows")).alias("before"))
    place = F.row_number().over(
        Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")) - 1
    return (dealt.withColumn("place", place).join(before, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("before") + F.col("place")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 16 shards by doc_id, and show where a 17th would take them."""
    tree = balanced_tree(regions=2, racks=2, shards=4)
    shards = assign_shards(read_table(spark, data_dir, "documents"), tree)
    return with_shard(shards.withColumn("law", F.lit("key")), "doc_id", add_shard(tree),
                      "grown_shard").select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                                            "grown_shard")
