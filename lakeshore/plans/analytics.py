"""Batch analytics over relational tables: destination rankings, discounted
product pricing, profit labelling, per-year summaries kept fresh after
updates, referentially consistent samples, character frequencies and daily
user activity.

Each function takes DataFrames with the columns it names; the jobs that
read the stored tables bind them.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality, relational, sequence, warehouse
from ..operators.warehouse import overwrite_days
from ..session import dataset_path, new_version_path, read_table


def top_destinations(flights: DataFrame, k: int = 5) -> DataFrame:
    """Destinations by summed flight count, with domestic traffic.

    ``flights`` has DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME and count.
    """
    per = flights.groupBy(F.col("DEST_COUNTRY_NAME").alias("dest_country_name")).agg(
        F.sum("count").cast("bigint").alias("total_flights"),
        F.coalesce(F.sum(F.when(F.col("ORIGIN_COUNTRY_NAME") == F.col("DEST_COUNTRY_NAME"),
                                F.col("count"))), F.lit(0)).cast("bigint").alias("within_country"))
    return relational.top_k(per, [F.desc("total_flights"), F.asc("dest_country_name")], k)


def discount_top(products: DataFrame, k: int = 10, rate: float = 0.10) -> DataFrame:
    """Top products by discounted price; the model is characters 7-15 of the name.

    ``products`` has p_partkey, product_name and mrp.
    """
    priced = products.where(F.col("mrp").isNotNull()).select(
        "p_partkey", "product_name", F.substring("product_name", 7, 9).alias("model"), "mrp",
        (F.col("mrp") * rate).alias("dis_price"))
    priced = priced.withColumn("new_price", F.col("mrp") - F.col("dis_price"))
    return relational.top_k(priced, [F.desc("new_price"), F.asc("p_partkey")], k)


def label_profit(details: DataFrame) -> DataFrame:
    """Order detail rows labelled 'profitable' or 'not profitable'."""
    return details.withColumn(
        "label", F.when(F.col("profit") < 0, "not profitable")
                  .when(F.col("profit").isNotNull(), "profitable"))


def year_summary(orders: DataFrame) -> DataFrame:
    """Per year of o_orderdate: row count and min/max priority and status."""
    return orders.groupBy(F.year("o_orderdate").alias("year")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("o_orderpriority").alias("min_priority"), F.max("o_orderpriority").alias("max_priority"),
        F.min("o_orderstatus").alias("min_status"), F.max("o_orderstatus").alias("max_status"))


def refresh_year_summary(summary: DataFrame, updated_orders: DataFrame,
                         changed_rows: DataFrame) -> DataFrame:
    """Recompute only the years holding changed rows; keep the others."""
    touched = changed_rows.select(F.year("o_orderdate").alias("year")).distinct()
    return warehouse.refresh_summary(
        summary, updated_orders.withColumn("year", F.year("o_orderdate")), touched, "year",
        lambda rows: year_summary(rows.drop("year")))


def sample_with_children(orders: DataFrame, lineitem: DataFrame, customer: DataFrame,
                         n: int, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sample orders, then keep exactly the lines and customers they name."""
    sampled = relational.sample_exact(orders, n, seed)
    lines = lineitem.join(sampled.select(F.col("o_orderkey").alias("l_orderkey")),
                          on="l_orderkey", how="left_semi")
    custs = customer.join(sampled.select(F.col("o_custkey").alias("c_custkey")),
                          on="c_custkey", how="left_semi")
    return sampled, lines, custs


def grocery_sample_load(spark: SparkSession, data_dir: str, n: int = 10_000,
                        seed: int = 42) -> DataFrame:
    """Job: load a sample of orders, then only their customers and lines.

    Parents are written before children; the sample is materialised once so
    every child load sees the same sampled orders, and a foreign-key check on
    the written tables must find no orphan.
    """
    orders = read_table(spark, data_dir, "orders")
    base = new_version_path(dataset_path(spark, data_dir, "grocery"))
    sampled = relational.sample_exact(orders, n, seed)
    sampled.write.parquet(f"{base}/orders")
    loaded = spark.read.parquet(f"{base}/orders")
    custs = read_table(spark, data_dir, "customer").join(
        loaded.select(F.col("o_custkey").alias("c_custkey")), "c_custkey", "left_semi")
    lines = read_table(spark, data_dir, "lineitem").join(
        loaded.select(F.col("o_orderkey").alias("l_orderkey")), "l_orderkey", "left_semi")
    custs.write.parquet(f"{base}/customer")
    lines.write.parquet(f"{base}/lineitem")
    orphans = quality.check_foreign_key(spark.read.parquet(f"{base}/lineitem"), loaded,
                                        "l_orderkey", "o_orderkey")
    if orphans.limit(1).count():
        raise RuntimeError("sampled lines reference orders that were not loaded")
    return loaded


def letter_counts(documents: DataFrame) -> DataFrame:
    """Occurrences of every non-whitespace character, case-insensitively.

    Unicode whitespace is stripped once per lower-cased text, and the rest is
    split into code points; the explode feeds a partial hash aggregate in the
    same stage, so no per-character rows are materialised or shuffled.
    """
    letters = F.regexp_replace(F.lower("text"), r"(?U)\s+", "")
    chars = documents.select(F.explode(F.split(letters, "")).alias("character"))
    return (chars.where(F.col("character") != "")
                 .groupBy("character").agg(F.count(F.lit(1)).alias("count")))


def letter_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return letter_counts(read_table(spark, data_dir, "documents"))


def daily_user_events(events: DataFrame, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Events per (date, user) in ``[start, end)`` of ts; NULL users grouped."""
    if start is not None:
        events = events.where(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        events = events.where(F.col("ts") < F.lit(end).cast("timestamp_ntz"))
    return events.groupBy(F.to_date("ts").alias("event_date"), "user_id").agg(
        F.count(F.lit(1)).alias("event_count"))


def daily_user_events_job(spark: SparkSession, data_dir: str, start: str | None = None,
                          end: str | None = None) -> DataFrame:
    """Job: count per day and user; a rerun replaces only the interval's days."""
    out = dataset_path(spark, data_dir, "web", "daily_user_events")
    counts = daily_user_events(read_table(spark, data_dir, "events"), start, end)
    interval = F.lit(True)
    if start is not None:
        interval = interval & (F.col("event_date") >= F.lit(start[:10]).cast("date"))
    if end is not None:
        interval = interval & (F.col("event_date") < F.lit(end[:10]).cast("date"))
    overwrite_days(counts, out, "event_date", interval)
    return spark.read.parquet(out).where(interval & F.col("event_count").isNotNull()).select(
        "event_date", "user_id", "event_count")


def purchase_paths(events: DataFrame) -> DataFrame:
    """What each user did before every purchase, since the purchase before it.

    An event belongs to the user's next purchase.  That is looked up day by
    day, which keeps a busy user's events in many tasks.
    """
    bought = F.col("event_type").eqNullSafe("purchase")
    known = events.where("user_id is not null and ts is not null").distinct().withColumns(
        {"bought": bought, "own_purchase": F.when(bought, F.col("ts"))})
    paths = sequence.segmented_backfill(known, "user_id", F.to_date("ts"), ["ts", "bought"], "own_purchase", "purchased_at")
    hours = (F.unix_micros(F.col("purchased_at").cast("timestamp"))
             - F.unix_micros(F.col("started_at").cast("timestamp"))) / 3_600_000_000
    return paths.where("purchased_at is not null").groupBy("user_id", "purchased_at").agg(
        F.min("ts").alias("started_at"), F.count("*").alias("events"),
        *(F.count_if(F.col("event_type") == kind).alias(f"{kind}s") for kind in ("view", "click", "error")),
        F.sum(F.when(F.col("bought"), F.col("value"))).alias("purchase_value"),
    ).select("user_id", "purchased_at", "started_at", hours.alias("hours"), "events", "views", "clicks", "errors",
             "purchase_value")


def website_purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: the path to each purchase on the website."""
    return purchase_paths(read_table(spark, data_dir, "events"))


PURCHASE_PATHS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT *, min(CASE WHEN event_type = 'purchase' THEN ts END) OVER (
        PARTITION BY user_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS purchased_at FROM e)
SELECT user_id, purchased_at, min(ts) AS started_at, (epoch_us(purchased_at) - epoch_us(min(ts))) / 3.6e9 AS hours,
  count(*) AS events, count(*) FILTER (WHERE event_type = 'view') AS views,
  count(*) FILTER (WHERE event_type = 'click') AS clicks, count(*) FILTER (WHERE event_type = 'error') AS errors,
  sum(value) FILTER (WHERE event_type = 'purchase') AS purchase_value
FROM p WHERE purchased_at IS NOT NULL GROUP BY user_id, purchased_at
"""

DAILY_USER_EVENTS_SQL = """
SELECT CAST(ts AS DATE) AS event_date, user_id, count(*) AS event_count FROM events GROUP BY ALL
"""

LETTER_COUNTS_SQL = r"""
SELECT c AS character, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(lower(text), '\S')) AS c FROM documents)
GROUP BY c
"""
