"""Customer change capture: landed customer files become a current table
(type 1), a change feed and a full history (type 2), with time travel and
restore over that history.

Every landed file is a full image of the customers it mentions.  Files apply
in (landed_at, file_name) order; within a file the last row of a customer
counts.  Because the state after a file equals that file's image, a file
changes a customer exactly when its image differs null-safely from the
customer's previous image.  That makes the whole replay a window over one
image per (customer, file): per-customer work is bounded by the number of
files, even for a customer that changes in every file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import relational, warehouse
from ..session import dataset_path, read_table, write_version

ATTRS = ["first_name", "last_name", "email", "street", "city", "state", "country"]
FILE_ORDER = ["landed_at", "file_name"]
RESTORE_POINT = "2024-02-15 00:00:00"
RESTORE_AS_OF = "2024-03-02 00:00:00"

FEED_SCHEMA = ("customer_id bigint, first_name string, last_name string, email string, "
               "street string, city string, state string, country string, "
               "file_name string, file_row int, landed_at timestamp")


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_feed")


def ingest_once(feed: DataFrame) -> DataFrame:
    """Each landed line once: a re-delivered file adds nothing."""
    return feed.dropDuplicates(["file_name", "file_row"])


def file_images(feed: DataFrame) -> DataFrame:
    """One image per (customer, file): the customer's last row in the file."""
    return relational.dedupe_latest(
        feed.select("customer_id", *ATTRS, "file_name", "file_row", "landed_at"),
        ["customer_id", "file_name"], [F.col("file_row")])


def scd1_current(images: DataFrame) -> DataFrame:
    return warehouse.scd1_replay(images, "customer_id", ATTRS, FILE_ORDER, "landed_at")


def scd2_history(images: DataFrame) -> DataFrame:
    return warehouse.scd2_from_images(images, "customer_id", ATTRS, FILE_ORDER, "landed_at")


def customer_scd1_current(spark: SparkSession, data_dir: str) -> DataFrame:
    images = file_images(ingest_once(load_feed(spark, data_dir)))
    base = dataset_path(spark, data_dir, "customers", "current")
    return spark.read.parquet(write_version(scd1_current(images), base))


def customer_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    images = file_images(ingest_once(load_feed(spark, data_dir)))
    base = dataset_path(spark, data_dir, "customers", "history")
    return spark.read.parquet(write_version(scd2_history(images), base))


def change_feed_for_file(feed: DataFrame, file_name: str, landed_at: dt.datetime) -> DataFrame:
    """Net changes that one file makes to the type 1 table.

    Only customers that the file mentions can change, so only their rows up to
    the file are read closely; one pass gives each customer's row before and
    after it.
    """
    earlier = (F.col("landed_at") < landed_at) | ((F.col("landed_at") == landed_at) & (F.col("file_name") < file_name))
    rows = feed.where(earlier | (F.col("file_name") == file_name)).join(
        feed.where(F.col("file_name") == file_name).select("customer_id"), "customer_id", "left_semi")
    marked = warehouse.mark_changes(file_images(ingest_once(rows)), "customer_id", ATTRS, FILE_ORDER)
    changed = F.when(F.col("_changed"), F.col("landed_at"))

    def state(where: F.Column) -> F.Column:
        image = F.max_by(F.when(where, F.struct(*ATTRS)), F.when(where, F.struct(*FILE_ORDER)))
        return F.struct(image.alias("image"), F.max(F.when(where, changed)).alias("update_timestamp"))

    states = marked.groupBy("customer_id").agg(state(earlier).alias("old"), state(F.lit(True)).alias("new"))
    pairs = states.select(*(F.when(F.col(f"{side}.image").isNotNull(), F.struct(
        "customer_id", *(F.col(f"{side}.image.{a}").alias(a) for a in ATTRS), F.col(f"{side}.update_timestamp")))
        .alias(name) for side, name in (("old", "before"), ("new", "after"))))
    return warehouse.change_rows(pairs, ["customer_id", *ATTRS, "update_timestamp"])


def customer_change_feed(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """Report: what a file changed; by default the tenth one that landed."""
    feed = load_feed(spark, data_dir)
    files = feed.select("file_name", "landed_at").distinct()
    chosen = (files.where(F.col("file_name") == file_name) if file_name else
              files.orderBy("landed_at", "file_name").offset(9)).first()
    return change_feed_for_file(feed, *(chosen or ("", dt.datetime.min.replace(year=1900))))


def customer_state_as_of(spark: SparkSession, data_dir: str,
                         point: str = RESTORE_POINT) -> DataFrame:
    history = scd2_history(file_images(ingest_once(load_feed(spark, data_dir))))
    return warehouse.state_as_of(history, point, "customer_id").select(
        "customer_id", *ATTRS, "start_time")


def customer_restore_as_of(spark: SparkSession, data_dir: str, point: str = RESTORE_POINT,
                           as_of: str = RESTORE_AS_OF) -> DataFrame:
    """Job: restore every customer to its image at ``point``, keeping history."""
    history = scd2_history(file_images(ingest_once(load_feed(spark, data_dir))))
    restored = warehouse.restore_as_of(history, "customer_id", ATTRS, point, as_of)
    base = dataset_path(spark, data_dir, "customers", "history_restored")
    return spark.read.parquet(write_version(restored, base))


# --- reference SQL (DuckDB) ----------------------------------------------------------

_NS_CHANGED = " OR ".join(f"p_{a} IS DISTINCT FROM {a}" for a in ATTRS)
_LAGS = ", ".join(f"lag({a}) OVER w AS p_{a}" for a in ATTRS)
_COLS = ", ".join(ATTRS)

IMAGES_SQL = f"""
WITH f AS (SELECT * FROM customer_feed
           QUALIFY row_number() OVER (PARTITION BY file_name, file_row) = 1),
img AS (SELECT customer_id, {_COLS}, file_name, file_row, landed_at FROM f
        QUALIFY row_number() OVER (PARTITION BY customer_id, file_name ORDER BY file_row DESC) = 1),
m AS (SELECT *, row_number() OVER w AS rn, {_LAGS} FROM img
      WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at, file_name))
SELECT customer_id, {_COLS}, file_name, landed_at, (rn = 1 OR {_NS_CHANGED}) AS changed FROM m
"""

INGEST_SQL = """
SELECT * FROM customer_feed QUALIFY row_number() OVER (PARTITION BY file_name, file_row) = 1
"""

SCD1_SQL = f"""
WITH c AS ({IMAGES_SQL}),
last AS (SELECT * FROM c QUALIFY row_number() OVER
           (PARTITION BY customer_id ORDER BY landed_at DESC, file_name DESC) = 1),
stamp AS (SELECT customer_id, max(landed_at) FILTER (WHERE changed) AS update_timestamp
          FROM c GROUP BY customer_id)
SELECT customer_id, {_COLS}, update_timestamp FROM last JOIN stamp USING (customer_id)
"""

SCD2_SQL = f"""
WITH v AS (SELECT customer_id, {_COLS}, landed_at AS start_time FROM ({IMAGES_SQL}) WHERE changed)
SELECT customer_id, {_COLS}, start_time,
  coalesce(lead(start_time) OVER (PARTITION BY customer_id ORDER BY start_time),
           TIMESTAMPTZ '9999-12-31 00:00:00+00') AS end_time,
  lead(start_time) OVER (PARTITION BY customer_id ORDER BY start_time) IS NULL AS is_current
FROM v
"""

STATE_AS_OF_SQL = f"""
SELECT customer_id, {_COLS}, start_time FROM ({SCD2_SQL})
WHERE start_time <= TIMESTAMPTZ '2024-02-15 00:00:00+00'
  AND TIMESTAMPTZ '2024-02-15 00:00:00+00' < end_time
"""

_SAME = " AND ".join(f"h.{a} IS NOT DISTINCT FROM t.{a}" for a in ATTRS)

RESTORE_SQL = f"""
WITH h AS ({SCD2_SQL}), t AS ({STATE_AS_OF_SQL}),
j AS (SELECT h.*, t.customer_id IS NOT NULL AS existed,
             h.is_current AND (t.customer_id IS NULL OR NOT ({_SAME})) AS close,
             {", ".join(f"t.{a} AS t_{a}" for a in ATTRS)}
      FROM h LEFT JOIN t USING (customer_id))
SELECT customer_id, {_COLS}, start_time,
  CASE WHEN close THEN TIMESTAMPTZ '2024-03-02 00:00:00+00' ELSE end_time END AS end_time,
  CASE WHEN close THEN false ELSE is_current END AS is_current
FROM j
UNION ALL
SELECT customer_id, {", ".join(f"t_{a}" for a in ATTRS)}, TIMESTAMPTZ '2024-03-02 00:00:00+00',
  TIMESTAMPTZ '9999-12-31 00:00:00+00', true
FROM j WHERE close AND existed
"""

_FILE10 = """(SELECT landed_at, file_name FROM (SELECT DISTINCT landed_at, file_name FROM customer_feed)
  ORDER BY landed_at, file_name LIMIT 1 OFFSET 9)"""


def _scd1_upto(op: str) -> str:
    return f"""(WITH c AS (SELECT * FROM ({IMAGES_SQL}) i
      WHERE (i.landed_at, i.file_name) {op} (SELECT (landed_at, file_name) FROM {_FILE10})),
     last AS (SELECT * FROM c QUALIFY row_number() OVER
           (PARTITION BY customer_id ORDER BY landed_at DESC, file_name DESC) = 1),
     stamp AS (SELECT customer_id, max(landed_at) FILTER (WHERE changed) AS update_timestamp
          FROM c GROUP BY customer_id)
     SELECT customer_id, {_COLS}, update_timestamp FROM last JOIN stamp USING (customer_id))"""


_SAME_BA = " AND ".join(f"b.{a} IS NOT DISTINCT FROM a.{a}" for a in ATTRS + ["update_timestamp"])

CHANGE_FEED_SQL = f"""
WITH b AS {_scd1_upto('<')}, a AS {_scd1_upto('<=')}
SELECT a.customer_id, {", ".join(f"a.{c}" for c in ATTRS)}, a.update_timestamp,
       'INSERT' AS action, b.customer_id IS NOT NULL AS is_update
FROM a LEFT JOIN b USING (customer_id)
WHERE b.customer_id IS NULL OR NOT ({_SAME_BA})
UNION ALL
SELECT b.customer_id, {", ".join(f"b.{c}" for c in ATTRS)}, b.update_timestamp,
       'DELETE', true
FROM b JOIN a USING (customer_id) WHERE NOT ({_SAME_BA})
"""


def history_violations(history: DataFrame) -> DataFrame:
    """Rows breaking the type 2 laws; empty when the history is sound.

    'gap_or_overlap': a version whose end is not the next version's start;
    'bad_interval': end not after start; 'current_count': a customer without
    exactly one current version, or whose current version is not the last.
    Each per-customer check runs over that customer's versions only.
    """
    w = Window.partitionBy("customer_id").orderBy("start_time")
    marked = history.select(
        "customer_id", "start_time", "end_time", "is_current",
        F.lead("start_time").over(w).alias("_next"),
        F.count_if("is_current").over(Window.partitionBy("customer_id")).alias("_currents"))
    gap = marked.where(F.col("_next").isNotNull() & (F.col("end_time") != F.col("_next")))
    bad = marked.where(F.col("end_time") <= F.col("start_time"))
    cur = marked.where((F.col("_currents") != 1)
                       | (F.col("is_current") & F.col("_next").isNotNull())
                       | (~F.col("is_current") & F.col("_next").isNull()))
    return relational.union_by_name([
        gap.select("customer_id", F.lit("gap_or_overlap").alias("check"), "start_time"),
        bad.select("customer_id", F.lit("bad_interval").alias("check"), "start_time"),
        cur.select("customer_id", F.lit("current_count").alias("check"), "start_time")])


def customer_history_laws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data test over the type 2 customer history built from the landed feed."""
    return history_violations(scd2_history(file_images(ingest_once(load_feed(spark, data_dir)))))


HISTORY_LAWS_SQL = f"""
WITH h AS ({SCD2_SQL}),
m AS (SELECT *, lead(start_time) OVER (PARTITION BY customer_id ORDER BY start_time) AS nxt,
             count(*) FILTER (WHERE is_current) OVER (PARTITION BY customer_id) AS currents FROM h)
SELECT customer_id, 'gap_or_overlap' AS "check", start_time FROM m WHERE nxt IS NOT NULL AND end_time <> nxt
UNION ALL
SELECT customer_id, 'bad_interval', start_time FROM m WHERE end_time <= start_time
UNION ALL
SELECT customer_id, 'current_count', start_time FROM m
WHERE currents <> 1 OR (is_current AND nxt IS NOT NULL) OR (NOT is_current AND nxt IS NULL)
"""
