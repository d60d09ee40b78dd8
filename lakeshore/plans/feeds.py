"""Small ingestion and reporting jobs over landed feeds: monthly weather
means, hourly page-view counts for a watch list, rental listings cleaning
and quoted export, coin market snapshots, bike-station feed flattening,
source cut-over and landing-folder inventories.

Each function takes the landed data (a DataFrame or a path) and does its
work with built-in Spark expressions; none of them moves a table through
the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..operators import relational
from ..sources import files


# --- weather ------------------------------------------------------------------------

def weather_monthly_means(obs: DataFrame, ts: str = "Date/Time") -> DataFrame:
    """Mean of every numeric measure per calendar month (1-12) of ``ts``."""
    measures = [f.name for f in obs.schema.fields
                if isinstance(f.dataType, NumericType) and f.name != ts]
    return obs.groupBy(F.month(F.col(f"`{ts}`")).alias("month")).agg(
        *[F.avg(F.col(f"`{m}`")).alias(m) for m in measures])


def weather_snow(obs: DataFrame) -> DataFrame:
    """Observations whose weather description mentions snow."""
    return obs.where(F.col("Weather").contains("Snow"))


def weather_high_wind(obs: DataFrame, wind: float = 24.0, visibility: float = 25.0) -> DataFrame:
    """Observations with wind above ``wind`` km/h and visibility of exactly ``visibility``."""
    return obs.where((F.col("`Wind Spd (km/h)`") > wind)
                     & (F.col("`Visibility (km)`") == visibility))


def snow_and_wind(obs: DataFrame, wind: float = 24.0, visibility: float = 25.0) -> DataFrame:
    """Observations with snow, or with wind above ``wind`` km/h at exactly ``visibility`` km, and which it was.

    ``obs`` has weather, wind_kmh and visibility_km; a test on a missing value fails.
    """
    snow = F.lower("weather").contains("snow")
    windy = (F.col("wind_kmh") > wind) & (F.col("visibility_km") == visibility)
    return obs.withColumns({"snow": F.coalesce(snow, F.lit(False)), "high_wind": F.coalesce(windy, F.lit(False))}).where(
        F.col("snow") | F.col("high_wind"))


# --- page views --------------------------------------------------------------------

def read_pageview_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Space-separated page-view lines (domain, title, views, ignored) with order.

    ``line_no`` follows file order (partitions of one file are read in
    order), so "the last line of a page" is well defined.  Lines spread over
    several files have no such order; ``numbered`` takes it from their fourth field.
    """
    parts = F.split(F.col("value"), " ")
    return spark.read.text(path).select(
        parts.getItem(0).alias("domain"), parts.getItem(1).alias("title"),
        parts.getItem(2).try_cast("bigint").alias("views"),
        (F.get(parts, F.lit(3)).try_cast("bigint") if numbered
         else F.monotonically_increasing_id()).alias("line_no"))


def pageview_counts(lines: DataFrame, watchlist: Sequence[str], domain: str = "en") -> DataFrame:
    """Views per watched page in ``domain``; a repeated page keeps its last line,
    an absent page gives 0."""
    spark = lines.sparkSession
    last = (lines.where(F.col("domain") == domain)
                 .where(F.col("title").isin(list(watchlist)))
                 .groupBy("title").agg(F.max_by("views", "line_no").alias("views")))
    wanted = spark.createDataFrame([(t,) for t in watchlist], "title string")
    return (wanted.join(last, on="title", how="left")
                  .select(F.col("title").alias("page"),
                          F.coalesce("views", F.lit(0)).cast("bigint").alias("views")))


# --- listings -------------------------------------------------------------------------

LISTING_SCHEMA = (
    "id string, name string, host_id string, host_name string, neighbourhood_group string, "
    "neighbourhood string, latitude string, longitude string, room_type string, price string, "
    "minimum_nights string, number_of_reviews string, last_review string, "
    "reviews_per_month string, calculated_host_listings_count string, availability_365 string, "
    "number_of_reviews_ltm string, license string")

LISTING_TYPES = {"id": "bigint", "host_id": "bigint", "latitude": "double",
                 "longitude": "double", "price": "decimal(18,2)", "minimum_nights": "int",
                 "number_of_reviews": "int", "last_review": "date",
                 "reviews_per_month": "decimal(10,2)", "calculated_host_listings_count": "int",
                 "availability_365": "int", "number_of_reviews_ltm": "int"}


def clean_listings(raw: DataFrame) -> DataFrame:
    """Blank or whitespace-only fields become NULL, then typed casts; prices may look like $1,200.00."""
    blanks = relational.fill_nulls(raw, {}, blank_as_null=raw.columns).withColumn(
        "price", F.regexp_replace("price", "[$,]", ""))
    return relational.cast_columns(blanks, LISTING_TYPES)


def listings_clean_export(spark: SparkSession, csv_path: str, out_path: str,
                          n_files: int = 4) -> DataFrame:
    """Job: read a multi-line listings CSV, clean it, export it fully quoted."""
    raw = files.scan_csv(spark, csv_path, LISTING_SCHEMA, multiLine="true", escape='"')
    cleaned = clean_listings(raw)
    files.write_csv_exact(cleaned, out_path, n_files)
    return files.read_csv_exact(spark, out_path, cleaned.schema)


# --- coins ------------------------------------------------------------------------------

COIN_FIELDS = ["id", "symbol", "name", "current_price", "market_cap", "total_volume",
               "last_updated"]


def coin_snapshot(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Selected coin fields stamped with the snapshot's load time."""
    return raw.select(*COIN_FIELDS, F.lit(loaded_at).cast("timestamp").alias("timestamp"))


def append_coin_snapshot(raw: DataFrame, table_path: str,
                         loaded_at: dt.datetime | None = None) -> DataFrame:
    """Job: append one snapshot to the snapshot table; return that snapshot."""
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    snap = coin_snapshot(raw, loaded_at)
    snap.write.mode("append").parquet(table_path)
    stamp = F.lit(loaded_at).cast("timestamp")
    return raw.sparkSession.read.parquet(table_path).where(F.col("timestamp") == stamp)


# --- bike-station feeds -------------------------------------------------------------------

STATION_FEED_SCHEMA = ("data struct<stations: array<struct<id: string, name: string, "
                       "free_bikes: int, empty_slots: int, latitude: double, longitude: double, "
                       "timestamp: string>>>")


def flatten_station_feeds(feeds: DataFrame) -> DataFrame:
    """One keyed message per station from feed documents (``feed``, ``payload``).

    The payload is parsed with a declared schema; each element of
    ``data.stations`` becomes a message keyed by station id with the station
    as its JSON value.
    """
    parsed = feeds.select("feed", F.from_json("payload", STATION_FEED_SCHEMA).alias("doc"))
    stations = parsed.select("feed", F.explode("doc.data.stations").alias("s"))
    return stations.select("feed", F.col("s.id").alias("station_id"),
                           F.col("s.id").alias("key"), F.to_json("s").alias("value"))


# --- source cut-over ---------------------------------------------------------------------

def cutover_union(old: DataFrame, new: DataFrame, ts: str, cutover: str) -> DataFrame:
    """Rows of ``old`` before ``cutover`` and of ``new`` from it on, as one table.

    Both inputs carry the same logical columns (the new source renamed to
    them by the caller); columns only one side has become NULL on the other.
    """
    at = F.lit(cutover).cast(old.schema[ts].dataType)
    before = old.where(F.col(ts) < at).withColumn("source", F.lit("old"))
    after = new.where(F.col(ts) >= at).withColumn("source", F.lit("new"))
    return relational.union_by_name([before, after])


# --- landing inventory -----------------------------------------------------------------------

def file_inventory(spark: SparkSession, root: str, marker: str = "SUCCESS") -> DataFrame:
    """Files and bytes per landing folder, and whether data and marker both exist.

    The listing uses the binary-file source without reading contents (only
    path and length are selected), so it scales with the number of files.
    Spark's listing hides names starting with ``_`` or ``.`` and its scan
    skips empty files, so the marker a producer writes to close a folder must
    have a visible name and some content (for example the closing time).
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .load(root).select("path", "length"))
    name = F.regexp_extract("path", "[^/]*$", 0)
    folder = F.regexp_replace(F.col("path"), "/[^/]*$", "")
    per = listed.groupBy(folder.alias("folder")).agg(
        F.count_if(name != marker).alias("data_files"),
        F.sum(F.when(name != marker, F.col("length")).otherwise(0)).cast("bigint").alias("bytes"),
        F.max((name == marker).cast("int")).cast("boolean").alias("has_marker"))
    return per.withColumn("ready", (F.col("data_files") > 0) & F.col("has_marker"))


STATION_RECORD = "name: string, latitude: double, longitude: double, provider: string"


def station_registry(spark: SparkSession, path: str) -> DataFrame:
    """Stations from registry files, each an object keyed by station id; one row per station and provider."""
    return files.scan_json_keyed(spark, path, STATION_RECORD, key="location_id").distinct()
