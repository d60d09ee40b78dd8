from pyspark.sql import functions as F

from lakeshore.operators import warehouse
from lakeshore.plans import customers as cust

from .conftest import assert_same_rows


def test_scd1(spark, sf001):
    assert_same_rows(cust.customer_scd1_current(spark, sf001), sf001, cust.SCD1_SQL)


def test_scd2_and_time_travel(spark, sf001):
    hist = cust.customer_scd2_history(spark, sf001)
    assert_same_rows(hist, sf001, cust.SCD2_SQL)
    assert_same_rows(cust.customer_state_as_of(spark, sf001), sf001, cust.STATE_AS_OF_SQL)
    assert_same_rows(cust.customer_restore_as_of(spark, sf001), sf001, cust.RESTORE_SQL)


def test_change_feed(spark, sf001):
    assert_same_rows(cust.customer_change_feed(spark, sf001), sf001, cust.CHANGE_FEED_SQL)


def test_history_laws(spark, sf001):
    images = cust.file_images(cust.ingest_once(cust.load_feed(spark, sf001)))
    hist = cust.scd2_history(images)
    current = cust.scd1_current(images)
    # exactly one current row per customer, equal to its type 1 row
    assert hist.where("is_current").groupBy("customer_id").count().where("count > 1").count() == 0
    cur = hist.where("is_current").select("customer_id", *cust.ATTRS, F.col("start_time").alias("update_timestamp"))
    assert cur.exceptAll(current).count() == 0 and current.exceptAll(cur).count() == 0
    # intervals touch end to start
    nxt = hist.alias("a").join(hist.alias("b"), (F.col("a.customer_id") == F.col("b.customer_id"))
                               & (F.col("a.end_time") == F.col("b.start_time")))
    assert nxt.count() == hist.where("not is_current").count()
    # replaying a file (a second delivery) changes nothing
    feed = cust.load_feed(spark, sf001)
    again = cust.file_images(cust.ingest_once(feed.unionByName(feed)))
    assert cust.scd1_current(again).exceptAll(current).count() == 0


def test_change_feed_applies(spark):
    # made-up snapshots: insert, update, no-op, value to NULL
    before = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y")],
                                   "id long, name string, city string")
    after = spark.createDataFrame([(1, "a", "z"), (2, "b", "x"), (3, "c", None), (4, "d", "w")],
                                  "id long, name string, city string")
    feed = warehouse.change_feed(before, after, "id", ["name", "city"])
    got = sorted((r.id, r.action, r.is_update) for r in feed.collect())
    assert got == [(1, "DELETE", True), (1, "INSERT", True), (3, "DELETE", True),
                   (3, "INSERT", True), (4, "INSERT", False)]
    applied = warehouse.apply_change_feed(before, feed, "id")
    assert applied.exceptAll(after).count() == 0 and after.exceptAll(applied).count() == 0


def test_scd1_null_safe_and_hot_key(spark):
    # made-up images: customer 7 changes to NULL and back; customer 8 repeats itself
    rows = [(7, "x", "f1", "2024-02-01 00:00:00"), (7, None, "f2", "2024-02-02 00:00:00"),
            (7, "x", "f3", "2024-02-03 00:00:00"), (8, "y", "f1", "2024-02-01 00:00:00"),
            (8, "y", "f2", "2024-02-02 00:00:00")]
    images = spark.createDataFrame(rows, "customer_id long, city string, file_name string, t string") \
        .withColumn("landed_at", F.col("t").cast("timestamp")).drop("t")
    cur = {r.customer_id: r for r in warehouse.scd1_replay(
        images, "customer_id", ["city"], ["landed_at", "file_name"], "landed_at").collect()}
    assert str(cur[7].update_timestamp) == "2024-02-03 00:00:00"
    assert str(cur[8].update_timestamp) == "2024-02-01 00:00:00"
    hist = warehouse.scd2_from_images(images, "customer_id", ["city"], ["landed_at", "file_name"],
                                      "landed_at")
    assert hist.where("customer_id = 7").count() == 3 and hist.where("customer_id = 8").count() == 1


def test_history_laws_job(spark, sf001):
    assert_same_rows(cust.customer_history_laws(spark, sf001), sf001, cust.HISTORY_LAWS_SQL)
    assert cust.customer_history_laws(spark, sf001).count() == 0


def test_history_violations_flag_broken_rows(spark):
    # made-up broken history: an overlap and two current versions
    rows = [(1, "2024-01-01", "2024-01-05", False), (1, "2024-01-03", "9999-12-31", True),
            (2, "2024-01-01", "9999-12-31", True), (2, "2024-02-01", "9999-12-31", True)]
    h = spark.createDataFrame(rows, "customer_id long, s string, e string, is_current boolean").select(
        "customer_id", F.col("s").cast("timestamp").alias("start_time"),
        F.col("e").cast("timestamp").alias("end_time"), "is_current")
    got = sorted((r.customer_id, r.check) for r in cust.history_violations(h).collect())
    assert (1, "gap_or_overlap") in got and (2, "current_count") in got
