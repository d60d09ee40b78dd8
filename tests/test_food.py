import pytest
from pyspark.sql import functions as F

from lakeshore.plans import food

from .conftest import assert_same_rows


def test_dimensions_and_fact(spark, sf001):
    assert_same_rows(food.food_dim_customers(spark, sf001), sf001, food.DIM_CUSTOMERS_SQL)
    assert_same_rows(food.food_dim_restaurants(spark, sf001), sf001, food.DIM_RESTAURANTS_SQL)
    assert_same_rows(food.food_fact_order_patterns(spark, sf001), sf001, food.FACT_SQL)


def test_reports(spark, sf001):
    assert_same_rows(food.food_orders_per_cuisine(spark, sf001), sf001, food.ORDERS_PER_CUISINE_SQL)
    assert_same_rows(food.food_italian_customers(spark, sf001), sf001, food.ITALIAN_CUSTOMERS_SQL)
    assert_same_rows(food.food_spend_by_weekday(spark, sf001), sf001, food.SPEND_BY_WEEKDAY_SQL)
    assert_same_rows(food.food_max_spend_per_restaurant(spark, sf001), sf001,
                     food.MAX_SPEND_PER_RESTAURANT_SQL)
    assert_same_rows(food.food_max_spend_per_restaurant_cuisine(spark, sf001), sf001,
                     food.MAX_SPEND_PER_RESTAURANT_CUISINE_SQL)
    assert_same_rows(food.food_spend_pivot(spark, sf001), sf001, food.SPEND_PIVOT_SQL)


def test_checks_dml_masking(spark, sf001):
    assert_same_rows(food.food_orders_orphans(spark, sf001), sf001, food.ORPHANS_SQL)
    assert_same_rows(food.food_orders_update_where(spark, sf001), sf001, food.UPDATE_WHERE_SQL)
    assert_same_rows(food.food_orders_delete_where(spark, sf001), sf001, food.DELETE_WHERE_SQL)
    assert_same_rows(food.food_customers_masked(spark, sf001), sf001, food.MASKED_SQL)
    assert_same_rows(food.food_orders_split_chunks(spark, sf001), sf001, food.SPLIT_CHUNKS_SQL)


def test_export_round_trip(spark, sf001):
    out = food.food_orders_export_quoted(spark, sf001)
    assert_same_rows(out, sf001, food.EXPORT_SQL)


def test_dml_guards(spark, sf001):
    with pytest.raises(ValueError):
        food.food_orders_update_where(spark, sf001, assignments={})
    with pytest.raises(ValueError):
        food.food_orders_delete_where(spark, sf001, predicate=None, use_default=False)


def test_audit_rows(spark, sf001):
    audit = food.food_load_audit(spark, sf001).collect()
    assert sorted(r.job_name for r in audit) == ["dim_customers", "dim_restaurants",
                                                 "fact_order_patterns"]
    assert all(r.load_status == "SUCCESS" and r.load_start_time <= r.load_end_time
               for r in audit)
    counts = {r.job_name: r.records_inserted for r in audit}
    assert counts["dim_restaurants"] == spark.read.parquet(
        f"{sf001}/restaurants.parquet").count()


def test_segment_thresholds(spark):
    # made-up customers and orders at each band edge
    customers = spark.createDataFrame(
        [(1, "A", "B", "2000-01-01"), (2, "C", None, None), (3, "E", "F", "1990-01-02")],
        "customer_id long, first_name string, last_name string, registration_date string"
    ).withColumn("registration_date", F.col("registration_date").cast("date"))
    for c in ["email", "phone", "address", "city", "state", "zip_code"]:
        customers = customers.withColumn(c, F.lit(None).cast("string"))
    orders = spark.createDataFrame(
        [(1, "499.99"), (2, "500.00"), (2, "1500.00"), (3, "2000.01")],
        "customer_id long, amt string").select(
        "customer_id", F.col("amt").cast("decimal(10,2)").alias("total_amount"),
        F.lit("2024-05-01 10:00:00").cast("timestamp").alias("order_date"))
    rows = {r.customer_id: r for r in food.dim_customers(customers, orders).collect()}
    assert rows[1].customer_segment == "REGULAR" and rows[1].age_group == "18-25"
    assert rows[2].customer_segment == "GOLD" and rows[2].age_group == "50+"
    assert rows[2].full_name is None and rows[2].customer_tenure_days is None
    assert rows[3].customer_segment == "PLATINUM" and rows[3].age_group == "26-35"


def test_address_without_domain_is_hidden(spark):
    columns = "customer_id, first_name, last_name, phone, address, city, state, zip_code".split(", ")
    # made-up customers
    rows = spark.createDataFrame([("ann@example.org",), ("no address",), (None,)], "email string").select(
        "email", *(F.lit("x").alias(c) for c in columns), F.current_date().alias("registration_date"))
    assert [r.email for r in food.mask_customers(rows, "ANALYST_MASKED").collect()] == [
        "*****@example.org", "********", None]


def test_failed_load_gets_its_audit_row(spark, tmp_path):
    good = spark.range(3)
    bad = good.select(F.raise_error(F.lit("made-up failure")).cast("string").alias("id"))
    rows = {r.job_name: r for r in food.audited_loads(spark, str(tmp_path), {"bad": bad, "good": good}).collect()}
    assert rows["bad"].load_status == "FAILED" and "made-up failure" in rows["bad"].error_message
    assert (rows["good"].load_status, rows["good"].records_inserted) == ("SUCCESS", 3)
