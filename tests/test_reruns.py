"""Reruns of loads: NULL keys and days that lose their rows."""

from pyspark.sql import functions as F

from lakeshore.operators import warehouse
from lakeshore.plans import analytics


def rows(table):
    return sorted(map(tuple, table.collect()), key=repr)


def test_merges_match_null_keys(spark):
    target = spark.createDataFrame([(1, "a", "x"), (None, "b", "y")], "id long, name string, kept string")
    source = spark.createDataFrame([(None, "c", "z"), (2, None, "w")], "id long, name string, kept string")
    merged = warehouse.merge_upsert(target, source, ["id"], update_cols=["name"])
    assert rows(merged) == rows(spark.createDataFrame(
        [(1, "a", "x"), (2, None, "w"), (None, "c", "y")], target.schema))
    assert rows(warehouse.merge_upsert(merged, source, ["id"], update_cols=["name"])) == rows(merged)
    inserted = warehouse.merge_insert_only(target, source, ["id"])
    assert inserted.count() == 3 and rows(warehouse.merge_insert_only(inserted, source, ["id"])) == rows(inserted)


def test_a_day_without_rows_disappears(spark, tmp_path):
    def counted(*days):
        spark.createDataFrame([(7, d) for d in days], "user_id long, day string").select(
            "user_id", F.to_timestamp_ntz("day").alias("ts")).write.mode("overwrite").parquet(f"{tmp_path}/events.parquet")
        return sorted(r.event_date.day for r in analytics.daily_user_events_job(
            spark, str(tmp_path), "2024-01-01", "2024-01-03").collect())

    assert counted("2024-01-01", "2024-01-02", "2024-01-02") == [1, 2]
    assert counted("2024-01-02") == [2]
    assert counted() == []
    assert counted("2024-01-01") == [1]
