"""Order documents kept as untyped JSON, and their lines as a typed table.

Documents are stored as variants: parsed once, readable by path, and open to
new fields.  Fields are looked up by name, so their order doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import write_version


def store_documents(texts: DataFrame, base: str) -> DataFrame:
    """Write JSON texts (column ``document``) as a new version of the raw table; text that isn't JSON is NULL."""
    parsed = texts.select(F.try_parse_json("document").alias("document"))
    return texts.sparkSession.read.parquet(write_version(parsed, base))


def order_lines(documents: DataFrame) -> DataFrame:
    """One row per element of the documents' ``lines``; absent fields are NULL."""
    def field(source: str, path: str, kind: str):
        return F.try_variant_get(source, f"$.{path}", kind)

    return documents.select(
        field("document", "order_id", "bigint").alias("order_id"),
        field("document", "customer.id", "bigint").alias("customer_id"),
        field("document", "customer.name", "string").alias("customer_name"),
        F.explode(field("document", "lines", "array<variant>")).alias("line"),
    ).select("order_id", "customer_id", "customer_name", field("line", "part", "bigint").alias("part_id"),
             field("line", "quantity", "double").alias("quantity"), field("line", "price", "double").alias("price"))


def flatten_orders(spark: SparkSession, texts: DataFrame, base: str) -> DataFrame:
    """Job: store the raw documents, then write and return their lines."""
    lines = order_lines(store_documents(texts, f"{base}/documents"))
    return spark.read.parquet(write_version(lines, f"{base}/lines"))


# --- reference SQL (DuckDB) ----------------------------------------------------------

ORDER_LINES_SQL = """
SELECT o_orderkey AS order_id, c_custkey AS customer_id, c_name AS customer_name, l_partkey AS part_id,
  CAST(l_quantity AS DOUBLE) AS quantity, CAST(l_extendedprice AS DOUBLE) AS price
FROM orders JOIN lineitem ON l_orderkey = o_orderkey LEFT JOIN customer ON c_custkey = o_custkey
"""
