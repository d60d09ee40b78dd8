"""Ride-stream lakehouse: refine delivered trip events, build a star schema,
report on it and test it.

Delivered ride events arrive at least once: a trip can be re-sent with a
later ``event_time`` and corrected amounts, and some events are plain copies.
Refining keeps the latest version per trip and quarantines invalid trips;
the star schema has vendor, payment and location dimensions with surrogate
keys and a daily trip fact.  Surrogate keys are functions of the natural key
(``operators.keys``), so the fact never joins back to its dimensions.

The pickup zone ``Skyport Terminal`` holds about a tenth of all trips; every
step here shuffles on keys that include more than the zone (trip id, date,
vendor, payment), or aggregates map-side first, so the hot zone never lands
in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import quality, relational
from ..operators.keys import surrogate_key, surrogate_key_sql
from ..operators.warehouse import cluster_rewrite, overwrite_days
from ..session import cut_lineage, dataset_path, read_table, write_version

TRIP_COLUMNS = [
    "trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "event_time",
    "passenger_count", "pickup_borough", "pickup_location", "dropoff_borough",
    "dropoff_location", "payment_type", "rate_code", "trip_type", "trip_distance",
    "fare_amount", "tip_amount", "tolls_amount", "total_amount",
    "congestion_surcharge", "airport_fee"]

# Declared schema of landed trip files.
TRIP_SCHEMA = (
    "trip_id string, vendor_id int, pickup_datetime timestamp, "
    "dropoff_datetime timestamp, event_time timestamp, passenger_count int, "
    "pickup_borough string, pickup_location string, dropoff_borough string, "
    "dropoff_location string, payment_type string, rate_code string, "
    "trip_type string, trip_distance double, fare_amount double, "
    "tip_amount double, tolls_amount double, total_amount double, "
    "congestion_surcharge double, airport_fee double")

LOCATION_KEY = ["pickup_borough", "pickup_location", "dropoff_borough", "dropoff_location"]
FACT_NATURAL_KEY = ["vendor_id", "payment_type", *LOCATION_KEY, "trip_date"]


# Columns the star schema and its reports read; refining only these lets
# the scan skip the other trip columns.
REPORT_COLUMNS = ["trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime",
                  "event_time", *LOCATION_KEY, "payment_type", "trip_distance",
                  "fare_amount", "tip_amount", "total_amount"]


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips").select(*TRIP_COLUMNS)


def refined_for_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined trips restricted to the columns the star schema needs."""
    return refine(load_trips(spark, data_dir).select(*REPORT_COLUMNS))


# --- refine -----------------------------------------------------------------

def latest_versions(trips: DataFrame) -> DataFrame:
    """The latest version (greatest event_time) of every trip id."""
    return relational.dedupe_latest(trips, ["trip_id"], [F.col("event_time")])


def with_reason(latest: DataFrame) -> DataFrame:
    """Trips with the ``reason`` why they are invalid, or NULL."""
    return latest.withColumn("reason", F.when(F.col("pickup_datetime").isNull(), "missing pickup_datetime")
                             .when(F.col("total_amount").isNull(), "missing total_amount")
                             .when(F.col("dropoff_datetime") < F.col("pickup_datetime"), "dropoff before pickup"))


def split_valid(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid trips (with trip_date) and quarantined ones (with a reason)."""
    marked = with_reason(latest)
    good = (marked.where(F.col("reason").isNull()).drop("reason")
                  .withColumn("trip_date", F.to_date("pickup_datetime")))
    return good, marked.where(F.col("reason").isNotNull())


def refine(trips: DataFrame) -> DataFrame:
    """Refined trips: latest valid version per trip, plus ``trip_date``."""
    return split_valid(latest_versions(trips))[0]


def ride_trips_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: refine landed trips, write them by pickup date, quarantine the rest.

    Valid and quarantined trips are written in one go, into folders of their
    own; the valid ones by pickup date.  Spark gathers each date's trips and
    splits busy dates by size, so files grow neither tiny nor huge.
    """
    trips = with_reason(latest_versions(load_trips(spark, data_dir))).withColumns({
        "status": F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"),
        "trip_date": F.to_date("pickup_datetime")})
    out = write_version(trips.hint("rebalance", "status", "trip_date"),
                        dataset_path(spark, data_dir, "ride", "trips_by_status"), partition_by=["status", "trip_date"])
    return spark.read.parquet(out).where("status = 'valid'").select(*TRIP_COLUMNS, "trip_date")


# --- star schema ----------------------------------------------------------------

def dimensions(refined: DataFrame) -> dict[str, DataFrame]:
    """Vendor, payment and location dimensions; NULL is a value of its own."""
    return {
        "dim_vendor": refined.select("vendor_id").distinct()
                             .select(surrogate_key("vendor_id").alias("vendor_key"), "vendor_id"),
        "dim_payment": refined.select("payment_type").distinct()
                              .select(surrogate_key("payment_type").alias("payment_key"), "payment_type"),
        "dim_location": refined.select(*LOCATION_KEY).distinct()
                               .select(surrogate_key(*LOCATION_KEY).alias("location_key"), *LOCATION_KEY),
    }


def trip_fact(refined: DataFrame) -> DataFrame:
    """Daily trip fact per vendor, payment type and route.

    Aggregation is partial on the map side, so the shuffle carries one row
    per key and task; surrogate keys are computed on the aggregated rows.
    """
    agg = (refined.groupBy(*FACT_NATURAL_KEY)
                  .agg(F.count(F.lit(1)).alias("total_trips"),
                       F.sum("total_amount").alias("total_revenue"),
                       F.avg("trip_distance").alias("avg_distance"),
                       F.avg("fare_amount").alias("avg_fare"),
                       F.sum("tip_amount").alias("total_tips")))
    return agg.select(
        surrogate_key("vendor_id").alias("vendor_key"),
        surrogate_key("payment_type").alias("payment_key"),
        surrogate_key(*LOCATION_KEY).alias("location_key"),
        *FACT_NATURAL_KEY, "total_trips", "total_revenue", "avg_distance",
        "avg_fare", "total_tips")


def ride_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the three dimensions and the trip fact; return the fact.

    The refined trips feed four writes, so they are stored once; each write
    then reads only its own columns.
    """
    refined = spark.read.parquet(write_version(refined_for_reports(spark, data_dir),
                                               dataset_path(spark, data_dir, "ride", "trips_for_reports")))
    for name, dim in dimensions(refined).items():
        write_version(dim, dataset_path(spark, data_dir, "ride", name))
    fact_path = write_version(trip_fact(refined), dataset_path(spark, data_dir, "ride", "fact_trips"))
    return spark.read.parquet(fact_path)


# --- reports ------------------------------------------------------------------

def revenue_by_vendor(fact: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    per_key = fact.groupBy("vendor_key").agg(F.sum("total_revenue").alias("revenue"))
    return (dim_vendor.join(per_key, on="vendor_key", how="left")
                      .select("vendor_id", "revenue")
                      .orderBy(F.desc("revenue"), F.asc_nulls_last("vendor_id")))


def ride_revenue_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: revenue per vendor, saved as a named model table."""
    refined = refined_for_reports(spark, data_dir)
    out = revenue_by_vendor(trip_fact(refined), dimensions(refined)["dim_vendor"])
    path = write_version(out, dataset_path(spark, data_dir, "ride", "models", "revenue_by_vendor"))
    spark.read.parquet(path).createOrReplaceTempView("ride_revenue_by_vendor")
    return spark.table("ride_revenue_by_vendor").orderBy(
        F.desc("revenue"), F.asc_nulls_last("vendor_id"))


def daily_avg_fare(fact: DataFrame, refined: DataFrame) -> DataFrame:
    """Average of daily averages (as reported) beside the trip-weighted mean."""
    unweighted = fact.groupBy("trip_date").agg(F.avg("avg_fare").alias("avg_daily_fare"))
    weighted = refined.groupBy("trip_date").agg(F.avg("fare_amount").alias("weighted_avg_fare"))
    return (unweighted.join(weighted, on="trip_date", how="left")
                      .select("trip_date", "avg_daily_fare", "weighted_avg_fare")
                      .orderBy("trip_date"))


def ride_daily_avg_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    refined = refined_for_reports(spark, data_dir)
    return daily_avg_fare(trip_fact(refined), refined)


def revenue_by_payment(fact: DataFrame, dim_payment: DataFrame) -> DataFrame:
    per_key = fact.groupBy("payment_key").agg(F.sum("total_revenue").alias("revenue"))
    return (dim_payment.join(per_key, on="payment_key", how="left")
                       .select("payment_type", "revenue")
                       .orderBy(F.desc("revenue"), F.asc_nulls_last("payment_type")))


def ride_revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    refined = refined_for_reports(spark, data_dir)
    return revenue_by_payment(trip_fact(refined), dimensions(refined)["dim_payment"])


def top_routes(fact: DataFrame, dim_location: DataFrame, k: int = 10) -> DataFrame:
    """The k routes (pickup, dropoff location) with the greatest revenue."""
    per_key = (fact.groupBy("location_key")
                   .agg(F.sum("total_revenue").alias("revenue"),
                        F.sum("total_trips").alias("trips")))
    routes = (dim_location.join(per_key, on="location_key")
                          .groupBy("pickup_location", "dropoff_location")
                          .agg(F.sum("revenue").alias("revenue"),
                               F.sum("trips").alias("trips")))
    return relational.top_k(routes, [F.desc("revenue"),
                                     F.asc_nulls_last("pickup_location"),
                                     F.asc_nulls_last("dropoff_location")], k)


def ride_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    refined = refined_for_reports(spark, data_dir)
    return top_routes(trip_fact(refined), dimensions(refined)["dim_location"])


def fact_tests(fact: DataFrame, revenue: DataFrame) -> DataFrame:
    """Lakehouse data tests; one row per violating row and check."""
    nulls = {"payment_type": "string", "pickup_location": "string",
             "dropoff_location": "string", "trip_date": "date"}

    def on_revenue(check: str, violations: DataFrame) -> DataFrame:
        return violations.select(
            F.lit(check).alias("check"), "vendor_id",
            *[F.lit(None).cast(t).alias(c) for c, t in nulls.items()],
            F.col("revenue").alias("total_revenue"))

    dup_ids = quality.check_unique(revenue.where(F.col("vendor_id").isNotNull()),
                                   ["vendor_id"]).select("vendor_id")
    parts = [
        on_revenue("vendor_not_null", quality.check_not_null(revenue, ["vendor_id"])),
        on_revenue("vendor_unique", revenue.join(dup_ids, on="vendor_id", how="left_semi")),
        on_revenue("revenue_not_null", quality.check_not_null(revenue, ["revenue"])),
        quality.check_rule(fact, F.col("total_revenue") < 0).select(
            F.lit("revenue_not_negative").alias("check"), "vendor_id", *nulls,
            "total_revenue"),
    ]
    return relational.union_by_name(parts)


def ride_fact_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    refined = refined_for_reports(spark, data_dir)
    fact = trip_fact(refined)
    return fact_tests(fact, revenue_by_vendor(fact, dimensions(refined)["dim_vendor"]))


def fact_for_day(trips: DataFrame, day: str) -> DataFrame:
    """Trip fact rows of one pickup day, without surrogate keys.

    Only trips with some version picked up that day can matter; their ids
    are found with a pushed-down range filter and semi-joined back, so the
    refine step (latest version per trip) stays exact.
    """
    d = dt.date.fromisoformat(day)
    lo = F.lit(f"{d} 00:00:00").cast("timestamp")
    hi = F.lit(f"{d + dt.timedelta(days=1)} 00:00:00").cast("timestamp")
    ids = (trips.where((F.col("pickup_datetime") >= lo) & (F.col("pickup_datetime") < hi))
                .select("trip_id").distinct())
    candidates = trips.join(ids, on="trip_id", how="left_semi")
    refined = refine(candidates).where(F.col("trip_date") == F.lit(day).cast("date"))
    return trip_fact(refined).drop("vendor_key", "payment_key", "location_key")


def ride_fact_for_day(spark: SparkSession, data_dir: str, day: str = "2024-02-15") -> DataFrame:
    """Job: recompute one day of the fact and overwrite only that partition."""
    out = dataset_path(spark, data_dir, "ride", "fact_by_day")
    that_day = F.col("trip_date") == F.lit(day).cast("date")
    overwrite_days(fact_for_day(load_trips(spark, data_dir), day), out, "trip_date", that_day)
    return (spark.read.parquet(out).where(that_day & F.col("total_trips").isNotNull())
                 .select("vendor_id", "payment_type", *LOCATION_KEY, "trip_date",
                         "total_trips", "total_revenue", "avg_distance", "avg_fare",
                         "total_tips"))


def ride_trips_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: rewrite refined trips range-clustered on trip_date.

    Each output file covers a contiguous range of dates sorted by pickup
    time, so Parquet min/max statistics let a date filter skip other files.
    """
    refined = cut_lineage(refine(load_trips(spark, data_dir)))
    out = write_version(cluster_rewrite(refined, "trip_date", ["pickup_datetime"]),
                        dataset_path(spark, data_dir, "ride", "trips_clustered"))
    return spark.read.parquet(out).select("trip_id", "trip_date", "pickup_datetime",
                                          "pickup_location", "total_amount")


def hot_zone_share(refined: DataFrame) -> DataFrame:
    """Trips, share, revenue and dense rank per pickup zone.

    The per-zone aggregate is partial on the map side, so the hot zone
    contributes one row per task to the shuffle; the ranking window then
    runs over one row per zone only.
    """
    zones = (refined.groupBy("pickup_borough", "pickup_location")
                    .agg(F.count(F.lit(1)).alias("trips"),
                         F.sum("total_amount").alias("revenue")))
    everything = Window.partitionBy()
    return zones.select(
        "pickup_borough", "pickup_location", "trips",
        (F.col("trips") / F.sum("trips").over(everything)).alias("share"),
        "revenue",
        F.dense_rank().over(Window.orderBy(F.desc("trips"))).alias("rank"))


def ride_hot_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_zone_share(refined_for_reports(spark, data_dir))


def zone_flow_balance(refined: DataFrame) -> DataFrame:
    """Pickups and dropoffs per zone side by side, with net flow."""
    pick = (refined.where(F.col("pickup_location").isNotNull())
                   .groupBy(F.col("pickup_location").alias("location"))
                   .agg(F.count(F.lit(1)).alias("pickups")))
    drop = (refined.where(F.col("dropoff_location").isNotNull())
                   .groupBy(F.col("dropoff_location").alias("location"))
                   .agg(F.count(F.lit(1)).alias("dropoffs")))
    return (relational.align_by_key(pick, drop, "location")
            .select("location", "pickups", "dropoffs",
                    (F.col("pickups") - F.col("dropoffs")).alias("net")))


def ride_zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_flow_balance(refined_for_reports(spark, data_dir))


def ride_borough_payment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per pickup borough and payment type, for a fixed list of types."""
    refined = refined_for_reports(spark, data_dir)
    return relational.pivot_sum(
        refined, "pickup_borough", "payment_type", "total_amount",
        ["Cash", "Credit Card", "Dispute", "No Charge", "Unknown"],
        ["cash", "credit_card", "dispute", "no_charge", "unknown"])


def ride_distance_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    refined = refined_for_reports(spark, data_dir).select("trip_id", "trip_distance")
    return (relational.impute_mean(refined, "trip_distance", "trip_distance_filled")
            .withColumn("was_null", F.col("trip_distance").isNull()))


# --- reference SQL (DuckDB) for the reports above -------------------------------

REFINED_TRIPS_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY event_time DESC) rn
    FROM trips) WHERE rn = 1)
SELECT *, CAST(timezone('UTC', pickup_datetime) AS DATE) AS trip_date
FROM latest
WHERE pickup_datetime IS NOT NULL AND total_amount IS NOT NULL
  AND NOT coalesce(dropoff_datetime < pickup_datetime, false)
"""

TRIP_FACT_SQL = f"""
WITH refined AS ({REFINED_TRIPS_SQL})
SELECT {surrogate_key_sql('vendor_id')} AS vendor_key,
       {surrogate_key_sql('payment_type')} AS payment_key,
       {surrogate_key_sql(*LOCATION_KEY)} AS location_key,
       vendor_id, payment_type, pickup_borough, pickup_location, dropoff_borough,
       dropoff_location, trip_date,
       count(*) AS total_trips, sum(total_amount) AS total_revenue,
       avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare,
       sum(tip_amount) AS total_tips
FROM refined
GROUP BY ALL
"""

REVENUE_BY_VENDOR_SQL = f"""
WITH fact AS ({TRIP_FACT_SQL})
SELECT vendor_id, sum(total_revenue) AS revenue FROM fact GROUP BY vendor_id
ORDER BY revenue DESC, vendor_id ASC NULLS LAST
"""

DAILY_AVG_FARE_SQL = f"""
WITH fact AS ({TRIP_FACT_SQL}), refined AS ({REFINED_TRIPS_SQL})
SELECT f.trip_date, f.avg_daily_fare, r.weighted_avg_fare FROM
  (SELECT trip_date, avg(avg_fare) AS avg_daily_fare FROM fact GROUP BY trip_date) f
  LEFT JOIN (SELECT trip_date, avg(fare_amount) AS weighted_avg_fare FROM refined GROUP BY trip_date) r
  USING (trip_date)
ORDER BY f.trip_date
"""

REVENUE_BY_PAYMENT_SQL = f"""
WITH fact AS ({TRIP_FACT_SQL})
SELECT payment_type, sum(total_revenue) AS revenue FROM fact GROUP BY payment_type
ORDER BY revenue DESC, payment_type ASC NULLS LAST
"""

TOP_ROUTES_SQL = f"""
WITH fact AS ({TRIP_FACT_SQL})
SELECT pickup_location, dropoff_location, sum(total_revenue) AS revenue,
       CAST(sum(total_trips) AS BIGINT) AS trips
FROM fact GROUP BY pickup_location, dropoff_location
ORDER BY revenue DESC, pickup_location ASC NULLS LAST, dropoff_location ASC NULLS LAST
LIMIT 10
"""

FACT_TESTS_SQL = f"""
WITH fact AS ({TRIP_FACT_SQL}),
revenue AS (SELECT vendor_id, sum(total_revenue) AS revenue FROM fact GROUP BY vendor_id)
SELECT 'vendor_not_null' AS "check", vendor_id, NULL::VARCHAR AS payment_type,
       NULL::VARCHAR AS pickup_location, NULL::VARCHAR AS dropoff_location,
       NULL::DATE AS trip_date, revenue AS total_revenue
FROM revenue WHERE vendor_id IS NULL
UNION ALL
SELECT 'vendor_unique', vendor_id, NULL, NULL, NULL, NULL, revenue FROM revenue
WHERE vendor_id IN (SELECT vendor_id FROM revenue WHERE vendor_id IS NOT NULL
                    GROUP BY vendor_id HAVING count(*) > 1)
UNION ALL
SELECT 'revenue_not_null', vendor_id, NULL, NULL, NULL, NULL, revenue FROM revenue
WHERE revenue IS NULL
UNION ALL
SELECT 'revenue_not_negative', vendor_id, payment_type, pickup_location,
       dropoff_location, trip_date, total_revenue FROM fact WHERE total_revenue < 0
"""

FACT_FOR_DAY_SQL = f"""
WITH fact AS ({TRIP_FACT_SQL})
SELECT * EXCLUDE (vendor_key, payment_key, location_key) FROM fact
WHERE trip_date = DATE '2024-02-15'
"""

TRIPS_CLUSTERED_SQL = f"""
SELECT trip_id, trip_date, pickup_datetime, pickup_location, total_amount
FROM ({REFINED_TRIPS_SQL})
"""

REFINED_TRIPS_OUTPUT_SQL = f"SELECT * FROM ({REFINED_TRIPS_SQL})"

HOT_ZONE_SHARE_SQL = f"""
WITH z AS (SELECT pickup_borough, pickup_location, count(*) AS trips,
                  sum(total_amount) AS revenue
           FROM ({REFINED_TRIPS_SQL}) GROUP BY ALL)
SELECT pickup_borough, pickup_location, trips,
       trips / sum(trips) OVER () AS share, revenue,
       CAST(dense_rank() OVER (ORDER BY trips DESC) AS INTEGER) AS rank
FROM z
"""

ZONE_FLOW_BALANCE_SQL = f"""
WITH r AS ({REFINED_TRIPS_SQL}),
p AS (SELECT pickup_location AS location, count(*) AS pickups FROM r
      WHERE pickup_location IS NOT NULL GROUP BY 1),
d AS (SELECT dropoff_location AS location, count(*) AS dropoffs FROM r
      WHERE dropoff_location IS NOT NULL GROUP BY 1)
SELECT coalesce(p.location, d.location) AS location, p.pickups, d.dropoffs,
       p.pickups - d.dropoffs AS net
FROM p FULL JOIN d ON p.location = d.location
"""

BOROUGH_PAYMENT_PIVOT_SQL = f"""
SELECT pickup_borough,
  sum(total_amount) FILTER (WHERE payment_type = 'Cash') AS cash,
  sum(total_amount) FILTER (WHERE payment_type = 'Credit Card') AS credit_card,
  sum(total_amount) FILTER (WHERE payment_type = 'Dispute') AS dispute,
  sum(total_amount) FILTER (WHERE payment_type = 'No Charge') AS no_charge,
  sum(total_amount) FILTER (WHERE payment_type = 'Unknown') AS unknown
FROM ({REFINED_TRIPS_SQL}) GROUP BY pickup_borough
"""

DISTANCE_IMPUTED_SQL = f"""
WITH r AS ({REFINED_TRIPS_SQL}),
m AS (SELECT round(avg(trip_distance), 2) AS m FROM r)
SELECT trip_id, trip_distance, coalesce(trip_distance, m) AS trip_distance_filled,
       trip_distance IS NULL AS was_null
FROM r, m
"""


# --- landing the raw stream -------------------------------------------------------

LANDED_COLUMNS = ["trip_id", "event_time", "pickup_datetime", "total_amount",
                  "year", "month", "day", "hour"]


def land_by_hour(events: DataFrame) -> DataFrame:
    """Delivered events with the UTC year, month, day and hour of event_time."""
    return events.withColumns({"year": F.year("event_time"), "month": F.month("event_time"),
                               "day": F.dayofmonth("event_time"), "hour": F.hour("event_time")})


def ride_trips_land_by_hour(spark: SparkSession, data_dir: str,
                            max_records_per_file: int = 100_000) -> DataFrame:
    """Stream job: land every delivered row under year/month/day/hour folders.

    Runs as a file-source stream into a partitioned file sink; the sink's
    metadata log and the checkpoint make each delivered row land exactly
    once, also when the job restarts.  Late events land in their own
    event_time folder.  Files roll at ``max_records_per_file`` rows.
    """
    from ..streaming.core import read_table_stream, run_available

    stream = read_table_stream(spark, data_dir, "trips")
    sink = dataset_path(spark, data_dir, "ride", "raw_by_hour")
    # Rows of an hour meet in one task, so a trigger writes one file per hour.
    run_available(land_by_hour(stream).repartition("year", "month", "day", "hour"), sink,
                  dataset_path(spark, data_dir, "checkpoints", "ride_land_by_hour"),
                  partition_by=["year", "month", "day", "hour"],
                  options={"maxRecordsPerFile": str(max_records_per_file)})
    return spark.read.parquet(sink).select(
        "trip_id", "event_time", "pickup_datetime", "total_amount",
        *[F.col(c).cast("int").alias(c) for c in ("year", "month", "day", "hour")])


LAND_BY_HOUR_SQL = """
SELECT trip_id, event_time, pickup_datetime, total_amount,
  CAST(year(timezone('UTC', event_time)) AS INTEGER) AS year,
  CAST(month(timezone('UTC', event_time)) AS INTEGER) AS month,
  CAST(day(timezone('UTC', event_time)) AS INTEGER) AS day,
  CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour
FROM trips
"""


def ride_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined trips per reason, with their share of all latest versions.

    Monitors the refine step: a jump in one reason points at a broken
    producer (for example dropoffs before pickups after a clock change).
    """
    latest = latest_versions(load_trips(spark, data_dir).select(
        "trip_id", "event_time", "pickup_datetime", "dropoff_datetime", "total_amount"))
    _, bad = split_valid(latest)
    total = latest.agg(F.count(F.lit(1)).alias("_all"))
    return (bad.groupBy("reason").agg(F.count(F.lit(1)).alias("trips"))
               .crossJoin(F.broadcast(total))
               .select("reason", "trips", (F.col("trips") / F.col("_all")).alias("share")))


QUARANTINE_REPORT_SQL = """
WITH latest AS (SELECT * FROM trips
                QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY event_time DESC) = 1),
r AS (SELECT CASE WHEN pickup_datetime IS NULL THEN 'missing pickup_datetime'
                  WHEN total_amount IS NULL THEN 'missing total_amount'
                  WHEN dropoff_datetime < pickup_datetime THEN 'dropoff before pickup' END AS reason
      FROM latest)
SELECT reason, count(*) AS trips, count(*) / (SELECT count(*) FROM latest) AS share
FROM r WHERE reason IS NOT NULL GROUP BY reason
"""


def ride_zone_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup day and zone: trips, share of the day's trips and the day's rank.

    Counting is a partial aggregate per (day, zone); the share and rank
    windows run per day over one row per zone, so the busiest zone never
    gathers its trips in one task.
    """
    refined = refined_for_reports(spark, data_dir)
    per = refined.groupBy("trip_date", "pickup_borough", "pickup_location").agg(
        F.count(F.lit(1)).alias("trips"))
    day = Window.partitionBy("trip_date")
    return per.select(
        "trip_date", "pickup_borough", "pickup_location", "trips",
        (F.col("trips") / F.sum("trips").over(day)).alias("share"),
        F.dense_rank().over(day.orderBy(F.desc("trips"))).alias("rank"))


ZONE_SHARE_BY_DAY_SQL = f"""
WITH z AS (SELECT trip_date, pickup_borough, pickup_location, count(*) AS trips
           FROM ({REFINED_TRIPS_SQL}) GROUP BY ALL)
SELECT trip_date, pickup_borough, pickup_location, trips,
       trips / sum(trips) OVER (PARTITION BY trip_date) AS share,
       CAST(dense_rank() OVER (PARTITION BY trip_date ORDER BY trips DESC) AS INTEGER) AS rank
FROM z
"""


def fleet_in_use(refined: DataFrame) -> DataFrame:
    """Pickups and the greatest number of trips under way, per vendor and hour.

    Every pickup adds a trip and every dropoff takes one away.  Running totals
    are taken within an hour and start from the sum of all earlier hours, so
    no vendor's trips meet in one task.
    """
    trips = refined.where("dropoff_datetime is not null").withColumn("start", F.date_trunc("hour", "pickup_datetime"))
    hours = trips.groupBy("vendor_id", F.col("start").alias("hour_start")).agg(F.count("*").alias("pickups"))
    ends = F.array(F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")))
    changes = (trips.select("vendor_id", F.explode(ends).alias("end")).select("vendor_id", "end.*")
               .unionByName(hours.select("vendor_id", F.col("hour_start").alias("at"), F.lit(0).alias("change")))
               .withColumn("hour_start", F.date_trunc("hour", "at")))
    earlier = Window.partitionBy("vendor_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("vendor_id", "hour_start").agg(F.sum("change").alias("net")).select(
        F.col("vendor_id").alias("_vendor"), F.col("hour_start").alias("_hour"),
        F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("vendor_id", "hour_start").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)

    def same_hour(table: DataFrame, vendor: str, hour: str):
        return table[vendor].eqNullSafe(F.col("v")) & (table[hour] == F.col("h"))

    running = changes.select(F.col("vendor_id").alias("v"), F.col("hour_start").alias("h"), "at",
                             F.sum("change").over(within).alias("so_far"))
    peaks = running.join(carried, same_hour(carried, "_vendor", "_hour")).groupBy("v", "h").agg(
        F.max(F.struct((F.col("so_far") + F.col("before")).alias("trips"), (-F.unix_micros("at")).alias("at"))).alias("peak"))
    return hours.join(peaks, same_hour(hours, "vendor_id", "hour_start")).select(
        "vendor_id", "hour_start", "pickups", F.col("peak.trips").alias("peak_trips"),
        F.when(F.col("peak.trips") > 0, F.timestamp_micros(-F.col("peak.at"))).alias("peak_at"))


def ride_fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: how many vehicles each vendor needed at once, hour by hour."""
    return fleet_in_use(refined_for_reports(spark, data_dir))


FLEET_SQL = f"""
WITH t AS (SELECT vendor_id, pickup_datetime AS p, dropoff_datetime AS d FROM ({REFINED_TRIPS_SQL})
           WHERE dropoff_datetime IS NOT NULL),
h AS (SELECT vendor_id, date_trunc('hour', p) AS hour_start, count(*) AS pickups FROM t GROUP BY ALL),
e AS (SELECT vendor_id, p AS moment, 1 AS c FROM t UNION ALL SELECT vendor_id, d, -1 FROM t
      UNION ALL SELECT vendor_id, hour_start, 0 FROM h),
r AS (SELECT vendor_id, moment, sum(c) OVER (PARTITION BY vendor_id ORDER BY moment) AS n FROM e),
k AS (SELECT vendor_id, date_trunc('hour', moment) AS hour_start, moment, n FROM r
      QUALIFY row_number() OVER (PARTITION BY vendor_id, date_trunc('hour', moment) ORDER BY n DESC, moment) = 1)
SELECT h.vendor_id, h.hour_start, pickups, CAST(n AS BIGINT) AS peak_trips, CASE WHEN n > 0 THEN moment END AS peak_at
FROM h JOIN k ON h.vendor_id IS NOT DISTINCT FROM k.vendor_id AND h.hour_start = k.hour_start
"""


#: Codes of the payment types in trip records; anything else is 5, unknown.
PAYMENT_CODES = {"credit card": 1, "cash": 2, "no charge": 3, "dispute": 4, "unknown": 5}


def revenue_by_payment_code(refined: DataFrame) -> DataFrame:
    """Trips and revenue per standard payment code, across the spellings that were delivered."""
    codes = refined.sparkSession.createDataFrame(list(PAYMENT_CODES.items()), "name string, payment_code int")
    named = refined.select(F.lower(F.trim("payment_type")).alias("name"), "total_amount")
    return relational.lookup(named, F.broadcast(codes), "name", "payment_code", default=5).groupBy("payment_code").agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))


def ride_revenue_by_payment_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_payment_code(refined_for_reports(spark, data_dir))


PAYMENT_CODE_SQL = f"""
SELECT CASE lower(trim(payment_type)) WHEN 'credit card' THEN 1 WHEN 'cash' THEN 2 WHEN 'no charge' THEN 3
         WHEN 'dispute' THEN 4 ELSE 5 END AS payment_code, count(*) AS trips, sum(total_amount) AS revenue
FROM ({REFINED_TRIPS_SQL}) GROUP BY 1
"""
