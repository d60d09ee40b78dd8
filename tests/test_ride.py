import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeshore.plans import ride

from .conftest import assert_same_rows


def test_top_routes_matches_sql(spark, sf001):
    assert_same_rows(ride.ride_top_routes(spark, sf001), sf001, ride.TOP_ROUTES_SQL)


def test_star_schema_fact_matches_sql(spark, sf001):
    assert_same_rows(ride.ride_star_schema(spark, sf001), sf001, ride.TRIP_FACT_SQL)


def test_reports_match_sql(spark, sf001):
    assert_same_rows(ride.ride_revenue_by_vendor(spark, sf001), sf001, ride.REVENUE_BY_VENDOR_SQL)
    assert_same_rows(ride.ride_revenue_by_payment(spark, sf001), sf001, ride.REVENUE_BY_PAYMENT_SQL)
    assert_same_rows(ride.ride_daily_avg_fare(spark, sf001), sf001, ride.DAILY_AVG_FARE_SQL)
    assert_same_rows(ride.ride_fact_tests(spark, sf001), sf001, ride.FACT_TESTS_SQL)


def test_refine_and_layout_jobs(spark, sf001):
    assert_same_rows(ride.ride_trips_refine(spark, sf001), sf001, ride.REFINED_TRIPS_OUTPUT_SQL)
    assert_same_rows(ride.ride_trips_clustered(spark, sf001), sf001, ride.TRIPS_CLUSTERED_SQL)
    assert_same_rows(ride.ride_fact_for_day(spark, sf001), sf001, ride.FACT_FOR_DAY_SQL)


def test_zone_reports(spark, sf001):
    assert_same_rows(ride.ride_hot_zone_share(spark, sf001), sf001, ride.HOT_ZONE_SHARE_SQL)
    assert_same_rows(ride.ride_zone_flow_balance(spark, sf001), sf001, ride.ZONE_FLOW_BALANCE_SQL)
    assert_same_rows(ride.ride_borough_payment_pivot(spark, sf001), sf001,
                     ride.BOROUGH_PAYMENT_PIVOT_SQL)
    assert_same_rows(ride.ride_distance_imputed(spark, sf001), sf001, ride.DISTANCE_IMPUTED_SQL)


def test_fact_for_day_leaves_other_days(spark, sf001):
    from lakeshore.session import dataset_path
    ride.ride_fact_for_day(spark, sf001, "2024-02-14")
    path = dataset_path(spark, sf001, "ride", "fact_by_day")
    before = spark.read.parquet(path).where("trip_date = DATE'2024-02-14'").count()
    ride.ride_fact_for_day(spark, sf001, "2024-02-15")
    after = spark.read.parquet(path)
    assert after.where("trip_date = DATE'2024-02-14'").count() == before
    assert after.select("trip_date").distinct().count() >= 2


def test_refine_quarantine_rules(spark):
    rows = [  # made-up trips covering each rule
        ("a", "2024-01-01 10:00:00", "2024-01-01 10:30:00", "2024-01-01 11:00:00", 10.0),
        ("a", "2024-01-01 10:00:00", "2024-01-01 10:30:00", "2024-01-02 11:00:00", 12.0),
        ("b", None, "2024-01-01 10:30:00", "2024-01-01 11:00:00", 5.0),
        ("c", "2024-01-01 10:00:00", "2024-01-01 09:00:00", "2024-01-01 11:00:00", 5.0),
        ("d", "2024-01-01 10:00:00", None, "2024-01-01 11:00:00", None),
        ("e", "2024-01-01 10:00:00", None, "2024-01-01 11:00:00", 1.0),
        ("e", "2024-01-01 10:00:00", None, "2024-01-01 11:00:00", 1.0),
    ]
    df = spark.createDataFrame(rows, "trip_id string, p string, d string, e string, total_amount double")
    df = df.select("trip_id", F.col("p").cast("timestamp").alias("pickup_datetime"),
                   F.col("d").cast("timestamp").alias("dropoff_datetime"),
                   F.col("e").cast("timestamp").alias("event_time"), "total_amount")
    good, bad = ride.split_valid(ride.latest_versions(df))
    assert sorted((r.trip_id, r.total_amount) for r in good.collect()) == [("a", 12.0), ("e", 1.0)]
    assert sorted(r.trip_id for r in bad.collect()) == ["b", "c", "d"]


def test_land_by_hour_stream(spark, sf001):
    first = ride.ride_trips_land_by_hour(spark, sf001)
    assert_same_rows(first, sf001, ride.LAND_BY_HOUR_SQL)
    again = ride.ride_trips_land_by_hour(spark, sf001)  # restart adds nothing
    assert again.count() == first.count()


def test_quarantine_report(spark, sf001):
    assert_same_rows(ride.ride_quarantine_report(spark, sf001), sf001, ride.QUARANTINE_REPORT_SQL)


def test_exact_quantiles_match_brute_force(spark):
    import random

    import pandas as pd

    from lakeshore.operators.relational import exact_quantiles
    rng = random.Random(5)
    # made-up values: heavy ties, negatives, NULLs and single-value groups
    rows = ([("a", float(rng.choice([0, 0, 0, 1.5, -2, 7]))) for _ in range(500)]
            + [("b", rng.uniform(-1e6, 1e6)) for _ in range(300)] + [("b", None)] * 5
            + [("c", 42.0)] + [("d", 1.0), ("d", 2.0)])
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.p): r.quantile for r in exact_quantiles(df, "g", "v", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    for g, part in pdf.groupby("g"):
        for p in [0.0, 0.25, 0.5, 0.9, 1.0]:
            assert abs(got[(g, p)] - part["v"].quantile(p)) <= 1e-9 * max(1.0, abs(part["v"].quantile(p)))


def test_clustered_files_cover_narrow_date_ranges(spark, sf001):
    out = ride.ride_trips_clustered(spark, sf001)
    per_file = (out.select(F.input_file_name().alias("f"), "trip_date").groupBy("f")
                   .agg(F.min("trip_date").alias("lo"), F.max("trip_date").alias("hi")).collect())
    ranges = sorted((r.lo, r.hi) for r in per_file)
    # ranges do not interleave: each file starts at or after the previous file's end
    assert all(b[0] >= a[1] for a, b in zip(ranges, ranges[1:]))
    day = ranges[len(ranges) // 2][0]
    touching = [r for r in ranges if r[0] <= day <= r[1]]
    assert len(touching) <= 3


def test_zone_share_by_day(spark, sf001):
    assert_same_rows(ride.ride_zone_share_by_day(spark, sf001), sf001, ride.ZONE_SHARE_BY_DAY_SQL)


def test_describe_finds_exact_quartiles(spark):
    import random

    from lakeshore.operators.relational import describe_numeric
    chance = random.Random(8)
    for size in (1, 2, 3, 4, 5, 7, 3000):
        # made-up columns: an outlier, many ties, and one without values
        rows = [(chance.gauss(0, 1) if n else 1e12, chance.randint(0, 3), None) for n in range(size)]
        df = spark.createDataFrame(rows, "a double, b int, c double")
        found = {r.column_name: r for r in describe_numeric(df.repartition(3)).collect()}
        for at, name in enumerate("ab"):
            values = pd.Series([float(r[at]) for r in rows])
            assert [found[name].q25, found[name].q50, found[name].q75] == pytest.approx(
                values.quantile([0.25, 0.5, 0.75]).tolist())
        assert (found["c"]["count"], found["c"].nulls, found["c"].q50) == (0, size, None)
