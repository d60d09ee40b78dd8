from pyspark.sql import functions as F
from lakeshore.plans import analytics
from lakeshore.session import dataset_path

from .conftest import assert_same_rows


def test_daily_user_events_rerun_replaces_interval(spark, sf001):
    full = analytics.daily_user_events_job(spark, sf001)
    assert_same_rows(full, sf001, analytics.DAILY_USER_EVENTS_SQL)
    before = sorted(map(tuple, full.collect()), key=repr)
    part = analytics.daily_user_events_job(spark, sf001, "2024-01-05", "2024-01-07")
    assert part.select("event_date").distinct().count() <= 2
    everything = spark.read.parquet(dataset_path(spark, sf001, "web", "daily_user_events"))
    after = sorted(map(tuple, everything.select("event_date", "user_id", "event_count").collect()), key=repr)
    assert after == before


def test_letter_counts(spark, sf001):
    assert_same_rows(analytics.letter_counts_job(spark, sf001), sf001, analytics.LETTER_COUNTS_SQL)


def test_letter_counts_case_and_whitespace(spark):
    # made-up text with mixed case, tabs, newlines and non-ASCII letters
    docs = spark.createDataFrame([("Aa b\tÄä\nA",), (None,)], "text string")
    got = {r.character: r["count"] for r in analytics.letter_counts(docs).collect()}
    assert got == {"a": 3, "b": 1, "ä": 2}


def test_summary_refresh_equals_recompute(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/orders.parquet")
    hit = F.col("o_orderkey") % 7 == 0
    updated = orders.withColumn("o_orderstatus", F.when(hit, F.lit("Z")).otherwise(F.col("o_orderstatus")))
    refreshed = analytics.refresh_year_summary(analytics.year_summary(orders), updated, updated.where(hit))
    full = analytics.year_summary(updated)
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0


def test_summary_refresh_null_group(spark):
    # made-up orders: one with no date, whose priority the update changes
    rows = [(1, None, "1-URGENT", "F"), (2, "2024-01-01", "2-HIGH", "O"), (50, None, "3-MEDIUM", "P")]
    orders = spark.createDataFrame(rows, "o_orderkey long, d string, o_orderpriority string, o_orderstatus string") \
        .withColumn("o_orderdate", F.col("d").cast("timestamp")).drop("d")
    hit = F.col("o_orderkey") % 50 == 0
    updated = orders.withColumn("o_orderpriority", F.when(hit, "0-OVERRIDE").otherwise(F.col("o_orderpriority")))
    refreshed = analytics.refresh_year_summary(analytics.year_summary(orders), updated, updated.where(hit))
    full = analytics.year_summary(updated)
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0
