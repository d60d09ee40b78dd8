"""Reports whose rows follow from their tables, compared with SQL, and a forecast compared with simple ones."""

import os

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import  feeds, food, playlists, ride, ride_forecast


def test_forecast_beats_simple_ones_and_ignores_the_future(spark, data_root):
    refined = ride.refined_for_reports(spark, os.path.join(data_root, "sf0.1")).select(
        "pickup_location", "pickup_datetime").checkpoint()
    cutoff = "2024-03-25"
    found = ride_forecast.demand_forecast(refined, cutoff).checkpoint()
    hourly = refined.groupBy("pickup_location", F.date_trunc("hour", "pickup_datetime").alias("h")).count()
    week_before = hourly.select("pickup_location", (F.col("h") + F.expr("INTERVAL 7 DAYS")).alias("hour_start"), "count")
    means = refined.where(F.col("pickup_datetime") < cutoff).groupBy("pickup_location").agg(
        (F.count("*") / (84 * 24)).alias("mean"))
    errors = found.join(week_before, ["pickup_location", "hour_start"], "left").join(means, "pickup_location").agg(*(
        F.avg((F.coalesce(c, F.lit(0)) - F.col("actual")) ** 2) for c in ("predicted", "count", "mean"))).first()
    assert errors[0] < min(errors[1:])
    assert found.groupBy("pickup_location").count().where("count <> 168").isEmpty()
    past = ride_forecast.demand_forecast(refined.where(F.col("pickup_datetime") < cutoff), cutoff)
    assert past.drop("actual").exceptAll(found.drop("actual")).isEmpty()


def test_links_that_lead_elsewhere(spark):
    # made-up links: a sound one with a query, one of another track, a missing one
    link = "external_urls struct<spotify: string>"
    item = (("a", ("https://x.example/track/a?s=1",), ("A", ("https://x.example/album/B/",))),)
    pages = spark.createDataFrame(
        [("p", None, [item, (("b", (None,), (None, ("https://x.example/",))),), (None,)]), ("q", None, None)],
        f"playlist_id string, fetched_at timestamp, items array<struct<track: struct<id: string, {link}, "
        f"album: struct<id: string, {link}>>>>")
    assert sorted((r.kind, r.id) for r in playlists.link_violations(pages).collect()) == [("album", "A"), ("track", "b")]


def test_partner_copies_read_back_unchanged(spark, odd_dir, tmp_path):
    restaurants = spark.read.parquet(f"{odd_dir}/restaurants.parquet").dropDuplicates(["restaurant_id"])
    assert food.partner_copies(restaurants, str(tmp_path)).isEmpty()


def test_keyed_registry(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"s1": {"name": "One",\n "latitude": 1.5}, "s2": {"provider": "P", "new": 1}}')
    (tmp_path / "b.json").write_text('{"s1": {"latitude": 1.5, "name": "One"}}')
    assert sorted(map(tuple, feeds.station_registry(spark, str(tmp_path)).collect())) == [
        ("s1", "One", 1.5, None, None), ("s2", None, None, None, "P")]


def test_pairs_of_songs_are_counted_where_they_are_formed(spark, monkeypatch):
    # made-up pages: song a is on all of them, twice on the last one; d is always alone
    monkeypatch.setattr(playlists, "PAIRS_PER_TASK", 5)
    pages = spark.createDataFrame([([((s,),) for s in page],) for page in ("abc", "ab", "ac", "aab", "d")] + [(None,), ([],), ([(None,)],)],
                                  "items array<struct<track: struct<id: string>>>")
    together = playlists.songs_together(pages, 1)
    assert sorted(tuple(r) for r in together.collect()) == [
        ("a", 1, "b", 3, 4, 0.75), ("b", 1, "a", 3, 3, 1.0), ("c", 1, "a", 2, 2, 1.0)]
    plan = together._jdf.queryExecution().optimizedPlan().toString()
    moved = together._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert moved.count("Exchange") == 2 and "WindowGroupLimit" in plan  # the pages, then each song's lists
