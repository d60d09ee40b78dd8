from pyspark.sql import functions as F

from lakeshore.plans import loan

from .conftest import assert_same_rows


def test_stages(spark, sf001):
    assert_same_rows(loan.loan_stage_customers(spark, sf001), sf001, loan.STAGE_CUSTOMERS_SQL)
    assert_same_rows(loan.loan_stage_applications(spark, sf001), sf001, loan.STAGE_APPLICATIONS_SQL)
    assert_same_rows(loan.loan_stage_devices(spark, sf001), sf001, loan.STAGE_DEVICES_SQL)
    assert_same_rows(loan.loan_stage_bureau(spark, sf001), sf001, loan.STAGE_BUREAU_SQL)


def test_dimensions_rerun_is_noop(spark, sf001):
    first = loan.loan_dim_customer(spark, sf001)
    assert_same_rows(first, sf001, loan.DIM_CUSTOMER_SQL)
    second = loan.loan_dim_customer(spark, sf001)
    assert second.exceptAll(first).count() == 0 and first.exceptAll(second).count() == 0
    assert_same_rows(loan.loan_dim_credit_profile(spark, sf001), sf001, loan.DIM_CREDIT_PROFILE_SQL)
    assert_same_rows(loan.loan_dim_credit_profile(spark, sf001), sf001, loan.DIM_CREDIT_PROFILE_SQL)
    assert_same_rows(loan.loan_dim_device(spark, sf001), sf001, loan.DIM_DEVICE_SQL)


def test_fact_and_reports(spark, sf001):
    assert_same_rows(loan.loan_fraud_fact(spark, sf001), sf001, loan.FRAUD_FACT_SQL)
    assert_same_rows(loan.loan_applications_by_device(spark, sf001), sf001, loan.BY_DEVICE_SQL)
    assert_same_rows(loan.loan_customer_active_loans(spark, sf001), sf001, loan.ACTIVE_LOANS_SQL)
    assert_same_rows(loan.loan_fraud_case_count(spark, sf001), sf001, loan.FRAUD_CASE_COUNT_SQL)
    assert_same_rows(loan.loan_risky_application_count(spark, sf001), sf001, loan.RISKY_COUNT_SQL)
    assert_same_rows(loan.loan_applications_by_age_group(spark, sf001), sf001, loan.AGE_GROUP_SQL)


def test_fraud_rule_edges(spark):
    # made-up applications at each rule edge
    apps = spark.createDataFrame(
        [("A1", "C1", 1_000_000, "WEB"), ("A2", "C2", 1_000_001, "MOBILE"),
         ("A3", "C3", 10, "WEB"), ("A4", "C4", 10, "BRANCH"), ("A5", "C5", None, "WEB")],
        "application_id string, customer_id string, requested_amount bigint, channel string"
    ).withColumns({"application_ts": F.lit("2024-05-01 00:00:00").cast("timestamp"),
                   "tenure_months": F.lit(12), "interest_rate": F.lit(9.5)})
    customers = spark.createDataFrame([("C1", 1)], "customer_id string, customer_key bigint")
    devices = spark.createDataFrame([("A3", 7, "UNKNOWN"), ("A5", 8, "IOS")],
                                    "application_id string, device_key bigint, device_type string")
    credit = spark.createDataFrame(
        [("C1", 1, 600, "2024-01-01"), ("C4", 2, 700, "2023-01-01"), ("C4", 3, 599, "2024-01-01")],
        "customer_id string, credit_key bigint, credit_score int, report_date string"
    ).withColumn("report_date", F.col("report_date").cast("date"))
    rows = {r.application_id: r for r in loan.fraud_fact(apps, customers, devices, credit).collect()}
    assert (rows["A1"].fraud_flag, rows["A1"].fraud_reason) == (0, None)
    assert (rows["A2"].fraud_flag, rows["A2"].fraud_reason) == (1, "High Loan Amount")
    assert (rows["A3"].fraud_flag, rows["A3"].fraud_reason) == (1, None)
    assert (rows["A4"].fraud_flag, rows["A4"].fraud_reason, rows["A4"].credit_key) == (1, "Low Credit Score", 3)
    assert rows["A5"].fraud_flag == 0


def test_score_bands(spark):
    df = spark.createDataFrame([(749,), (750,), (649,), (650,), (None,)], "s int")
    got = [r[0] for r in df.select(loan.score_band(F.col("s"))).collect()]
    assert got == ["Good", "Excellent", "Risky", "Good", "Risky"]


def test_date_dimension(spark, sf001):
    assert_same_rows(loan.loan_date_dimension(spark, sf001), sf001, loan.DATE_DIMENSION_SQL)


def test_application_velocity(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same_rows(loan.loan_application_velocity(spark, folder), folder, loan.VELOCITY_SQL)


def test_velocity_at_the_edges_of_a_span(spark):
    # made-up applications: a tie, one exactly a day earlier and one a microsecond later than that
    times = ["2024-05-01 10:00:00", "2024-05-01 10:00:00.000001", "2024-05-02 10:00:00", "2024-05-02 10:00:00"]
    rows = [(f"e{n}", "C", t, None if n == 1 else 10 ** n) for n, t in enumerate(times)] + [("x", None, times[0], 1)]
    applications = spark.createDataFrame(rows, "event_id string, customer_id string, t string, requested_amount bigint") \
        .withColumns({"application_ts": F.to_timestamp("t"), "application_id": F.col("event_id")})
    found = {r.event_id: r[4:] for r in loan.application_velocity(applications, days=1).collect()}
    assert found["e0"] == (1, 1, None) and found["e1"][:2] == (2, 1)
    assert found["e2"][:2] == found["e3"][:2] == (3, 1100) and abs(found["e3"][2] - 24) < 1e-6
    assert len(found) == 4


def test_bureau_requests(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same_rows(loan.loan_bureau_request_file(spark, folder), folder, loan.BUREAU_REQUESTS_SQL)


def test_bureau_records_keep_their_width(spark):
    # made-up customers: an accented name with a line break, a long pincode, one with a recent report
    customers = spark.createDataFrame(
        [("C1", "e1", "Zoë\nLee", "1234567"), ("C1", None, "Old", "1"), ("C2", "e2", None, "77"), ("C3", "e3", "x" * 50, None),
         (None, "e4", "Nobody", "1")], "customer_id string, event_id string, full_name string, pincode string"
    ).withColumns({"event_ts": F.lit(None).cast("timestamp"), "date_of_birth": F.to_date(F.lit("1990-02-03"))})
    reports = spark.createDataFrame([("C2", "2024-06-30"), ("C3", "2024-04-01"), ("C1", "2024-07-02"), ("C9", "2020-01-01")],
                                    "customer_id string, d string").withColumn("report_date", F.to_date("d"))
    found = {r.customer_id: (r.last_report_date and str(r.last_report_date), r.line)
             for r in loan.bureau_requests(customers, reports).collect()}
    assert found == {"C1": (None, "C1" + " " * 18 + "Zoë Lee" + " " * 33 + "19900203123456"),
                     "C3": ("2024-04-01", "C3" + " " * 18 + "x" * 40 + "19900203" + " " * 6)}


def test_applicant_rings(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same_rows(loan.loan_applicant_rings(spark, folder), folder, loan.APPLICANT_RINGS_SQL)


def test_rings_of_made_up_applicants(spark):
    # a chain over 40 customers, each exactly an hour after the one before; D and E miss each other by a microsecond
    rows = [(f"C{n:02}", f"2024-05-0{1 + n // 24} {n % 24:02}:00:00", "1.1.1.1", 10) for n in range(40)]
    rows += [("D", "2024-05-01 00:00:00", "2.2.2.2", 1), ("E", "2024-05-01 01:00:00.000001", "2.2.2.2", 1),
             ("F", "2024-05-01 00:10:00", "", 1), ("G", "2024-05-01 00:10:00", "", 1), ("D", "2024-05-01 00:30:00", "2.2.2.2", None),
             ("H", "2024-05-01 00:59:00", "3.3.3.3", None), ("I", "2024-05-01 01:01:00", "3.3.3.3", 5)]
    events = spark.createDataFrame(rows, "customer_id string, t string, ip_address string, requested_amount bigint")
    found = {r[0]: r[1:] for r in loan.applicant_rings(events.withColumn("application_ts", F.to_timestamp("t"))).collect()}
    assert {c: found[c] for c in ("C00", "C20", "C39")} == {
        "C00": ("C00", 40, 1, 1, 10), "C20": ("C00", 40, 2, 1, 10), "C39": ("C00", 40, 1, 1, 10)}
    assert found["D"] == ("D", 2, 1, 2, 1) and found["E"][0] == "D"  # its second event is near enough
    assert found["H"] == ("H", 2, 1, 1, None) and len(found) == 44


def test_rings_grow_with_customers_not_with_their_pairs(spark):
    # 100 made-up customers share an address for three hours
    events = spark.range(300).selectExpr(
        "concat('C', id % 100) AS customer_id", "timestamp_seconds(id * 36) AS application_ts", "'1.1.1.1' AS ip_address",
        "id AS requested_amount")
    assert loan.applicant_runs(loan.applicants_seen(events, 1), 1).count() == 2 * 99
    rings = loan.applicant_rings(events)
    assert {tuple(r)[1:5] for r in rings.collect()} == {("C0", 100, 99, 3)}
    assert "Broadcast" not in rings._jdf.queryExecution().executedPlan().toString()
