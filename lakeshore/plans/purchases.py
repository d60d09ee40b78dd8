"""Purchase topic as a message log: decode keyed JSON messages, split out
schema drift, derive a filtered stream, and seek or commit offsets.

A message is identified by (topic, partition, offset).  Values are UTF-8
JSON; NULL values (tombstones) and text that is not a JSON object go to a
quarantine output with their raw text.  JSON is parsed once into a variant
and fields are read by path with typed, non-failing casts, all inside the
JVM.  User ``zanvo`` sends about 5% of messages; nothing here groups by user.
"""

from __future__ import annotations

import unicodedata
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import udf
from ..session import dataset_path, read_table, write_version
from ..streaming.commits import TableGroup
from ..streaming.core import read_table_stream, run_available, run_foreach_batch

FIELDS = {"username": "string", "currency": "string", "amount": "double",
          "timestamp": "string", "category": "string", "location": "string",
          "items": "int"}


def _field(v: Column, name: str, typ: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", typ)


def decode(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded purchase rows and quarantined messages (raw text kept)."""
    text = F.col("value").cast("string")
    parsed = log.withColumns({"_raw": text, "_v": F.try_parse_json(text)})
    is_object = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    ok = parsed.where(F.col("_v").isNotNull() & is_object)
    bad = parsed.where(~(F.col("_v").isNotNull() & is_object)).select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("username_key"),
        F.col("_raw").alias("raw_value"), "timestamp",
        F.when(F.col("value").isNull(), "null value").otherwise("not a JSON object").alias("reason"))
    v = F.col("_v")
    rows = ok.select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("username_key"),
        _field(v, "username", "string").alias("username"),
        _field(v, "currency", "string").alias("currency"),
        _field(v, "amount", "double").alias("amount"),
        _field(v, "timestamp", "string").try_cast("timestamp").alias("event_time"),
        _field(v, "category", "string").alias("category"),
        _field(v, "location", "string").alias("location"),
        _field(v, "items", "int").alias("items"),
        "timestamp",
        _field(v, "amount_pennies", "double").alias("_amount_pennies"),
        _field(v, "timestamp", "string").alias("_ts_text"))
    return rows, bad


DECODED_COLUMNS = ["topic", "partition", "offset", "username_key", "username", "currency",
                   "amount", "event_time", "category", "location", "items", "timestamp"]


def encode(decoded: DataFrame) -> DataFrame:
    """Rows back to key + JSON value messages (the inverse of ``decode``)."""
    ts_text = F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    body = F.struct(F.col("username"), F.col("currency"), F.col("amount"),
                    ts_text.alias("timestamp"), F.col("category"), F.col("location"),
                    F.col("items"))
    return decoded.select("topic", "partition", "offset",
                          F.encode(F.col("username_key"), "UTF-8").alias("key"),
                          F.encode(F.to_json(body), "UTF-8").alias("value"), "timestamp")


def load_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode(read_table(spark, data_dir, "purchase_log"))[0]


def consume(log: DataFrame, group: TableGroup) -> None:
    """Decode the messages of ``log`` that no earlier run has consumed.

    Each partition is read from its stored next offset.  Rows, quarantined
    messages and the new offsets are committed together, so a broken run is
    repeated from where it started and nothing is decoded twice.
    """
    stored = group.latest("offsets")
    new = log if stored is None else (
        log.join(F.broadcast(stored.select("topic", "partition", "next_offset")), ["topic", "partition"], "left")
        .where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).drop("next_offset"))
    if new.isEmpty():
        return
    rows, bad = decode(new)
    offsets = next_offsets(new).drop("messages")
    if stored is not None:
        offsets = offsets.unionByName(stored).groupBy("topic", "partition").agg(
            F.max("next_offset").alias("next_offset"))
    group.commit(uuid.uuid4().hex, lambda: {
        "rows": rows.select(*DECODED_COLUMNS), "quarantine": bad, "offsets": offsets})


def purchase_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: decode what the topic's log gained since the last run; returns all decoded rows."""
    group = TableGroup(spark, dataset_path(spark, data_dir, "purchases", "decoded"))
    consume(read_table(spark, data_dir, "purchase_log"), group)
    return group.appended("rows")


def schema_drift(decoded: DataFrame) -> DataFrame:
    """Valid rows and dead letters: drifted amount name or missing fields."""
    drifted = F.col("amount").isNull() & F.col("_amount_pennies").isNotNull()
    dead = (drifted | F.col("username").isNull() | F.col("_ts_text").isNull()
            | (F.col("amount").isNull() & F.col("_amount_pennies").isNull()))
    return decoded.select(
        "topic", "partition", "offset", "username",
        F.coalesce("amount", "_amount_pennies").alias("amount"),
        drifted.alias("drifted"),
        F.when(dead, "dead_letter").otherwise("valid").alias("status"))


def purchase_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: split decoded purchases; dead letters go to their own output."""
    out = schema_drift(load_decoded(spark, data_dir))
    path = write_version(out, dataset_path(spark, data_dir, "purchases", "drift_split"),
                         partition_by=["status"])
    return spark.read.parquet(path).select("topic", "partition", "offset", "username",
                                           "amount", "drifted", "status")


LARGE_COLUMNS = ["topic", "partition", "offset", "username", "amount", "category", "event_time"]


def large_amounts(decoded: DataFrame, threshold: float = 20.0) -> DataFrame:
    return decoded.where(F.col("amount") > threshold).select(*LARGE_COLUMNS)


def purchase_large_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous query: the log as a stream, decoded and filtered, to a sink."""
    stream = read_table_stream(spark, data_dir, "purchase_log")
    derived = large_amounts(decode(stream)[0])
    sink = dataset_path(spark, data_dir, "purchases", "large_amounts")
    run_available(derived, sink, dataset_path(spark, data_dir, "checkpoints", "large_amounts"))
    return spark.read.parquet(sink).select(*LARGE_COLUMNS)


def next_offsets(log: DataFrame) -> DataFrame:
    return log.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset"), F.count(F.lit(1)).alias("messages"))


def purchase_next_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_offsets(read_table(spark, data_dir, "purchase_log"))


def default_starts(log: DataFrame) -> DataFrame:
    """Per partition: smallest offset plus a tenth of its messages."""
    return log.groupBy("topic", "partition").agg(
        (F.min("offset") + F.floor(F.count(F.lit(1)) / 10)).cast("bigint").alias("start"))


def offset_replay(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Rows at or after the start offset of their partition (a seek)."""
    return (log.join(starts, on=["topic", "partition"])
               .where(F.col("offset") >= F.col("start")).drop("start"))


def purchase_offset_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "purchase_log")
    return offset_replay(log, default_starts(log)).select(
        "topic", "partition", "offset", "key", "value", "timestamp")


def conditional_totals(decoded: DataFrame) -> DataFrame:
    usd = F.coalesce(F.sum(F.when(F.col("currency") == "USD", F.col("items"))), F.lit(0))
    elec = F.coalesce(F.sum(F.when(F.col("category") == "electronics", F.col("items"))), F.lit(0))
    return decoded.agg(usd.cast("bigint").alias("usd_items"),
                       elec.cast("bigint").alias("electronics_items")).withColumn(
        "total", F.col("usd_items") + F.col("electronics_items"))


def purchase_conditional_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return conditional_totals(load_decoded(spark, data_dir))


def split_sales(log: DataFrame) -> dict[str, DataFrame]:
    """Sales, with misnamed amounts repaired, and the messages that can't be sold, with a reason."""
    rows, unreadable = decode(log)
    amount = F.coalesce("amount", "_amount_pennies")
    marked = rows.select(
        *DECODED_COLUMNS[:6], amount.alias("amount"), *DECODED_COLUMNS[7:],
        (F.col("amount").isNull() & F.col("_amount_pennies").isNotNull()).alias("repaired"),
        F.when(F.col("username").isNull(), "no username").when(F.col("event_time").isNull(), "no valid time")
        .when(amount.isNull(), "no amount").alias("reason"))
    place = ["topic", "partition", "offset", "reason"]
    return {"sales": marked.where("reason is null").drop("reason"),
            "dead_letters": marked.where("reason is not null").select(*place).unionByName(unreadable.select(*place))}


def sales_by_day(sales: DataFrame) -> DataFrame:
    """Purchases, revenue and items per day, currency and category."""
    return sales.groupBy(F.to_date("event_time").alias("sales_date"), "currency", "category").agg(
        F.count("*").alias("purchases"), F.count_if("repaired").alias("repaired"),
        F.sum("amount").alias("revenue"), F.sum("items").alias("items"))


def purchase_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job: split new messages into sales and dead letters; report all sales so far."""
    group = TableGroup(spark, dataset_path(spark, data_dir, "purchases", "sales"))
    run_foreach_batch(read_table_stream(spark, data_dir, "purchase_log"),
                      dataset_path(spark, data_dir, "checkpoints", "purchase_sales"), group.batch_handler(split_sales))
    return sales_by_day(group.appended("sales"))


def plain_names(texts: pd.Series) -> pd.Series:
    """Texts without accents, case and outer blanks, so that spellings of one place agree."""
    return texts.map(lambda t: t if t is None else "".join(
        c for c in unicodedata.normalize("NFKD", t) if not unicodedata.combining(c)).casefold().strip())


def sales_by_location(decoded: DataFrame) -> DataFrame:
    """Purchases and revenue per place, whichever way its name was spelt.

    Spellings are counted first, so only one row per spelling leaves Spark.
    """
    spelt = decoded.groupBy("location").agg(F.count("*").alias("purchases"), F.sum("amount").alias("revenue"))
    named = udf.map_partitions(spelt, lambda rows: rows.assign(place=plain_names(rows["location"])),
                               "location string, purchases bigint, revenue double, place string")
    return named.groupBy("place").agg(F.count("*").alias("spellings"), F.sum("purchases").alias("purchases"),
                                      F.sum("revenue").alias("revenue"))


def purchase_sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_location(load_decoded(spark, data_dir))


# --- reference SQL (DuckDB) ----------------------------------------------------------

_DECODED_CTE = """
WITH t AS (SELECT *, decode(value) AS txt FROM purchase_log),
ok AS (SELECT * FROM t WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT')
"""

_FIELDS_SQL = """
  decode(key) AS username_key, json_extract_string(txt, '$.username') AS username,
  json_extract_string(txt, '$.currency') AS currency,
  TRY_CAST(json_extract(txt, '$.amount') AS DOUBLE) AS amount,
  timezone('UTC', TRY_CAST(json_extract_string(txt, '$.timestamp') AS TIMESTAMP)) AS event_time,
  json_extract_string(txt, '$.category') AS category,
  json_extract_string(txt, '$.location') AS location,
  TRY_CAST(json_extract(txt, '$.items') AS INTEGER) AS items
"""

DECODE_SQL = f"""{_DECODED_CTE}
SELECT topic, partition, "offset", {_FIELDS_SQL}, "timestamp" FROM ok
"""

SCHEMA_DRIFT_SQL = f"""{_DECODED_CTE},
d AS (SELECT topic, partition, "offset", json_extract_string(txt, '$.username') AS username,
        TRY_CAST(json_extract(txt, '$.amount') AS DOUBLE) AS a,
        TRY_CAST(json_extract(txt, '$.amount_pennies') AS DOUBLE) AS ap,
        json_extract_string(txt, '$.timestamp') AS ts FROM ok)
SELECT topic, partition, "offset", username, coalesce(a, ap) AS amount,
  (a IS NULL AND ap IS NOT NULL) AS drifted,
  CASE WHEN (a IS NULL AND ap IS NOT NULL) OR username IS NULL OR ts IS NULL
            OR (a IS NULL AND ap IS NULL) THEN 'dead_letter' ELSE 'valid' END AS status
FROM d
"""

LARGE_AMOUNTS_SQL = f"""
SELECT topic, partition, "offset", username, amount, category, event_time
FROM ({DECODE_SQL}) WHERE amount > 20
"""

NEXT_OFFSETS_SQL = """
SELECT topic, partition, max("offset") + 1 AS next_offset, count(*) AS messages
FROM purchase_log GROUP BY topic, partition
"""

OFFSET_REPLAY_SQL = """
WITH s AS (SELECT topic, partition, CAST(min("offset") + floor(count(*) / 10) AS BIGINT) AS start
           FROM purchase_log GROUP BY topic, partition)
SELECT l.topic, l.partition, l."offset", l.key, l.value, l."timestamp"
FROM purchase_log l JOIN s USING (topic, partition) WHERE l."offset" >= s.start
"""

CONDITIONAL_TOTALS_SQL = f"""
WITH d AS ({DECODE_SQL})
SELECT CAST(coalesce(sum(items) FILTER (WHERE currency = 'USD'), 0) AS BIGINT) AS usd_items,
       CAST(coalesce(sum(items) FILTER (WHERE category = 'electronics'), 0) AS BIGINT) AS electronics_items,
       CAST(coalesce(sum(items) FILTER (WHERE currency = 'USD'), 0)
          + coalesce(sum(items) FILTER (WHERE category = 'electronics'), 0) AS BIGINT) AS total
FROM d
"""

SALES_BY_DAY_SQL = f"""{_DECODED_CTE},
d AS (SELECT {_FIELDS_SQL}, TRY_CAST(json_extract(txt, '$.amount_pennies') AS DOUBLE) AS pennies FROM ok)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS sales_date, currency, category, count(*) AS purchases,
  count(*) FILTER (WHERE amount IS NULL) AS repaired, sum(coalesce(amount, pennies)) AS revenue,
  CAST(sum(items) AS BIGINT) AS items
FROM d WHERE username IS NOT NULL AND event_time IS NOT NULL AND coalesce(amount, pennies) IS NOT NULL GROUP BY ALL
"""

SALES_BY_LOCATION_SQL = f"""
SELECT lower(strip_accents(trim(location))) AS place, count(DISTINCT coalesce(location, '')) AS spellings,
  count(*) AS purchases, sum(amount) AS revenue
FROM ({DECODE_SQL}) GROUP BY 1
"""
