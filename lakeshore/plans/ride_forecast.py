"""Forecast hourly pickups per zone, so that vehicles can be placed before demand arises.

A zone's forecast is its mean per day, spread over the hours by a profile and
scaled by how busy the weekday is.  Zones with few trips mostly follow the
profile of all zones, busy ones their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ride import refined_for_reports

#: Trips of all zones that a zone's own profile is mixed with.
SHARED_TRIPS = 500


def demand_forecast(refined: DataFrame, cutoff: str, days: int = 7) -> DataFrame:
    """Predicted and actual pickups of each zone for every hour of the ``days`` from ``cutoff``.

    Only trips picked up before ``cutoff`` (a UTC date) tell about the future.
    Trips are counted per zone and hour first, so the profiles are small tables.
    """
    start = F.lit(cutoff).cast("timestamp")
    hourly = (refined.where("pickup_location is not null")
              .groupBy("pickup_location", F.date_trunc("hour", "pickup_datetime").alias("hour_start"))
              .agg(F.count("*").alias("pickups")))
    past = hourly.where(F.col("hour_start") < start).withColumns(
        {"hour": F.hour("hour_start"), "weekday": F.dayofweek("hour_start")})

    total = past.agg(F.sum("pickups").alias("all_trips"), F.greatest(F.lit(1), F.datediff(
        start, F.min("hour_start"))).alias("past_days"))
    shared = past.groupBy("hour").agg(F.sum("pickups").alias("of_hour")).crossJoin(F.broadcast(total)).select(
        "hour", (F.col("of_hour") / F.col("all_trips")).alias("shared"))
    calendar = total.select("all_trips", "past_days", F.explode(F.sequence(
        F.date_sub(start.cast("date"), F.col("past_days").cast("int")), F.date_sub(start.cast("date"), 1))).alias("day"))
    busy = calendar.groupBy(F.dayofweek("day").alias("weekday")).agg(
        (F.max("all_trips") / F.max("past_days") * F.count("*")).alias("expected")).join(
        past.groupBy("weekday").agg(F.sum("pickups").alias("of_weekday")), "weekday", "left").select(
        "weekday", (F.coalesce("of_weekday", F.lit(0)) / F.col("expected")).alias("busy"))

    zones = past.groupBy("pickup_location").agg(F.sum("pickups").alias("zone_trips"))
    own = past.groupBy("pickup_location", "hour").agg(F.sum("pickups").alias("own"))
    ahead = F.explode(F.sequence(start, start + F.make_dt_interval(days=F.lit(days), hours=F.lit(-1)),
                                 F.expr("INTERVAL 1 HOUR")))
    grid = zones.select("*", ahead.alias("hour_start")).withColumns(
        {"hour": F.hour("hour_start"), "weekday": F.dayofweek("hour_start")})
    share = ((F.coalesce("own", F.lit(0)) + SHARED_TRIPS * F.coalesce("shared", F.lit(0.0)))
             / (F.col("zone_trips") + SHARED_TRIPS))
    return (grid.join(own, ["pickup_location", "hour"], "left").join(shared, "hour", "left").join(busy, "weekday", "left")
            .crossJoin(F.broadcast(total.select("past_days"))).join(hourly, ["pickup_location", "hour_start"], "left")
            .select("pickup_location", "hour_start", F.coalesce("pickups", F.lit(0)).alias("actual"),
                    (F.col("zone_trips") / F.col("past_days") * share * F.coalesce("busy", F.lit(1.0))).alias("predicted")))


def ride_demand_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2024-03-25") -> DataFrame:
    return demand_forecast(refined_for_reports(spark, data_dir), cutoff)
