"""Keep the daily trip fact correct while late and corrected trip events arrive.

A run takes all delivery days since the last one in a single pass.  Each changed
trip gives a before and an after image; the first is taken out of the fact of
its pickup day and the second is added.  Only pickup days that changed are
written again.  Sums are kept as decimals, so taking rows out leaves no error.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import dataset_path
from ..streaming.commits import TableGroup
from .ride import FACT_NATURAL_KEY, TRIP_COLUMNS, load_trips, split_valid

#: Columns that the fact sums; a mean is a sum over a count of known values.
MEASURES = {"revenue": "total_amount", "tips": "tip_amount", "distance": "trip_distance", "fare": "fare_amount"}
PARTS = ["trips", *MEASURES, *(f"known_{m}" for m in MEASURES)]
LOG_COLUMNS = ["delivery_date", "trip_date", "trips_before", "trips_after", "revenue_before", "revenue_after"]


def trip_changes(events: DataFrame, known: DataFrame | None) -> DataFrame:
    """Trips that each delivery day takes out of a pickup day's fact and adds to it.

    ``events`` are the new days' rows and ``known`` the latest versions from
    before.  Returns delivery_date, the trip's columns with trip_date, and
    ``sign``: -1 for a refined trip as it was, 1 as it is.
    """
    versions = events.withColumn("delivery_date", F.to_date("event_time"))
    if known is not None:
        versions = versions.unionByName(known.join(events, "trip_id", "left_semi").withColumn(
            "delivery_date", F.lit(None).cast("date")))
    last = versions.groupBy("trip_id", "delivery_date").agg(
        F.max_by(F.struct(*TRIP_COLUMNS), "event_time").alias("trip"))
    days = Window.partitionBy("trip_id").orderBy("delivery_date")
    pairs = last.withColumn("before", F.lag("trip").over(days)).where(F.col("delivery_date").isNotNull())
    images = pairs.select("delivery_date", F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("trip")),
        F.struct(F.lit(1).alias("sign"), "trip"))).alias("image")).where("image.trip is not null")
    return split_valid(images.select("delivery_date", "image.sign", "image.trip.*"))[0]


def newest_by_date(group: TableGroup) -> DataFrame | None:
    """The last log row of every pickup day."""
    log = group.appended("log")
    return None if log is None else log.groupBy("trip_date").agg(
        F.max_by(F.struct("delivery_date", "trips_after", "revenue_after"), "delivery_date").alias("last")
    ).select("trip_date", "last.*")


def current_parts(group: TableGroup) -> DataFrame:
    """The fact's counts and sums as the last run that touched each pickup day wrote them."""
    newest = newest_by_date(group).select("trip_date", F.col("delivery_date").alias("restated_on"))
    return group.appended("fact").join(newest, ["trip_date", "restated_on"])


def restate(group: TableGroup, trips: DataFrame) -> None:
    """Fold the delivery days that ``group`` has not seen yet into its fact."""
    before = newest_by_date(group)
    done = before.agg(F.max("delivery_date")).first()[0] if before else None
    events = trips if done is None else trips.where(F.col("event_time") >= F.date_add(F.lit(done), 1))
    if events.isEmpty():
        return

    def build() -> dict[str, DataFrame]:
        changes = trip_changes(events, group.appended("versions"))
        sums = {"trips": F.sum("sign").alias("trips")}
        for name, column in MEASURES.items():
            value = F.col(column).cast("decimal(24,8)") * F.col("sign")
            sums[name] = F.sum(value).cast("decimal(38,8)").alias(name)
            sums[f"known_{name}"] = F.sum(F.when(F.col(column).isNotNull(), F.col("sign"))).alias(f"known_{name}")
        deltas = changes.groupBy("delivery_date", *FACT_NATURAL_KEY).agg(*(sums[p] for p in PARTS)).checkpoint()

        so_far = Window.partitionBy("trip_date").orderBy("delivery_date")
        touched = deltas.groupBy("delivery_date", "trip_date").agg(
            F.sum("trips").alias("trips"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
        if before is None:
            start = touched.withColumns({"trips_then": F.lit(0), "revenue_then": F.lit(0)})
        else:
            start = touched.join(before.select(
                "trip_date", F.col("trips_after").alias("trips_then"),
                F.col("revenue_after").cast("decimal(38,8)").alias("revenue_then")), "trip_date", "left")
        log = start.select("delivery_date", "trip_date", *(column for name in ("trips", "revenue") for column in (
            (F.coalesce(f"{name}_then", F.lit(0)) + F.sum(name).over(so_far)).alias(f"{name}_after"),
            F.col(name).alias(f"{name}_change"))))
        log = log.select("delivery_date", "trip_date", *(value.cast(kind).alias(name) for name, value, kind in [
            ("trips_before", F.col("trips_after") - F.col("trips_change"), "bigint"),
            ("trips_after", F.col("trips_after"), "bigint"),
            ("revenue_before", F.col("revenue_after") - F.col("revenue_change"), "double"),
            ("revenue_after", F.col("revenue_after"), "double")]))

        dates = log.groupBy("trip_date").agg(F.max("delivery_date").alias("restated_on"))
        rows = [deltas.select(*FACT_NATURAL_KEY, *PARTS)]
        if before is not None:
            rows.append(current_parts(group).select(*FACT_NATURAL_KEY, *PARTS).join(dates, "trip_date", "left_semi"))
        fact = reduce(DataFrame.unionByName, rows).groupBy(*FACT_NATURAL_KEY).agg(
            *(F.sum(p).cast("decimal(38,8)" if p in MEASURES else "bigint").alias(p) for p in PARTS))
        latest = events.groupBy("trip_id").agg(F.max_by(F.struct(*TRIP_COLUMNS), "event_time").alias("trip"))
        return {"log": log.select(*LOG_COLUMNS), "fact": fact.where("trips > 0").join(dates, "trip_date"),
                "versions": latest.select("trip.*")}

    group.commit(uuid.uuid4().hex, build, partition_by={"fact": ["trip_date"]})


def restated_fact(group: TableGroup) -> DataFrame:
    """The daily trip fact, as after the last delivery day."""
    def mean(name: str, alias: str):
        return (F.col(name).cast("double") / F.when(F.col(f"known_{name}") > 0, F.col(f"known_{name}"))).alias(alias)

    return current_parts(group).select(
        *FACT_NATURAL_KEY, F.col("trips").alias("total_trips"), F.col("revenue").cast("double").alias("total_revenue"),
        mean("distance", "avg_distance"), mean("fare", "avg_fare"),
        F.when(F.col("known_tips") > 0, F.col("tips").cast("double")).alias("total_tips"))


def ride_fact_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: fold newly delivered days into the trip fact; returns the log of touched pickup days."""
    group = TableGroup(spark, dataset_path(spark, data_dir, "ride", "restated_fact"))
    restate(group, load_trips(spark, data_dir))
    return group.appended("log")


# --- reference SQL (DuckDB) ----------------------------------------------------------

_IMAGE = ", ".join(TRIP_COLUMNS)

RESTATEMENT_SQL = f"""
WITH v AS (SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS delivery_date FROM trips),
last AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY trip_id, delivery_date ORDER BY event_time DESC) = 1),
good AS (SELECT *, lead(delivery_date) OVER (PARTITION BY trip_id ORDER BY delivery_date) AS until,
                CASE WHEN pickup_datetime IS NOT NULL AND total_amount IS NOT NULL
                          AND coalesce(dropoff_datetime >= pickup_datetime, true)
                     THEN CAST(timezone('UTC', pickup_datetime) AS DATE) END AS trip_date FROM last),
ch AS (SELECT delivery_date, trip_date, 1 AS n, total_amount AS amount FROM good WHERE trip_date IS NOT NULL
       UNION ALL
       SELECT until, trip_date, -1, -total_amount FROM good WHERE trip_date IS NOT NULL AND until IS NOT NULL),
d AS (SELECT delivery_date, trip_date, sum(n) AS n, sum(amount) AS amount FROM ch GROUP BY ALL),
t AS (SELECT *, sum(n) OVER w AS trips, sum(amount) OVER w AS revenue FROM d
      WINDOW w AS (PARTITION BY trip_date ORDER BY delivery_date))
SELECT delivery_date, trip_date, CAST(trips - n AS BIGINT) AS trips_before, CAST(trips AS BIGINT) AS trips_after,
  revenue - amount AS revenue_before, revenue AS revenue_after FROM t
"""
