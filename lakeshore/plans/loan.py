"""Loan fraud monitoring: stage nested application events and credit-bureau
rows, maintain customer, credit-profile and device dimensions, build the
application fact with fraud rules, and report on it.

Applicant ``CUST1`` applies very often.  Per-customer dimension rows come
from ``min_by``/``max_by`` aggregates, which combine on the map side, so the
hot customer contributes one partial row per task to the shuffle.  The
dimensions accumulate across runs (upsert or insert-only), so they live in
versioned folders private to the input dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import make_date
from ..operators import relational, warehouse
from ..operators.graph import connected_groups
from ..operators.keys import surrogate_key, surrogate_key_sql
from ..session import cut_lineage, dataset_path, new_version_path, read_latest, read_table, write_version

AS_OF = "2024-07-01"
HOUR = 3_600_000_000  # microseconds

# Declared shape of one application event as it arrives on the stream.
EVENT_SCHEMA = (
    "event_id string, event_ts string, "
    "customer struct<customer_id: string, full_name: string, date_of_birth: string, "
    "gender: string, city: string, state: string, pincode: string, "
    "employment_type: string, annual_income: bigint, account_open_date: string, "
    "kyc_status: string, customer_status: string>, "
    "application struct<application_id: string, channel: string, loan_product: string, "
    "purpose: string, requested_amount: bigint, tenure_months: int, "
    "interest_rate: double, branch_cd: string, application_status: string>, "
    "device struct<device_id: string, device_type: string, os_version: string, "
    "browser: string, ip_address: string, latitude: double, longitude: double>")

BUREAU_COUNTS = ["credit_score", "total_accounts", "active_loans", "past_defaults",
                 "enquiries_last_6m"]


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan events, one per event id (re-sent events are exact copies)."""
    return read_table(spark, data_dir, "loan_events").dropDuplicates(["event_id"])


def _day_first_date(c: str) -> F.Column:
    """The ``dd/MM/yyyy`` part of ``dd/MM/yyyy, HH:mm:ss.SSS +05:30`` text."""
    return F.try_to_date(F.split(F.col(c), ",").getItem(0), "dd/MM/yyyy")


# --- staging ------------------------------------------------------------------------

def stage_customers(events: DataFrame) -> DataFrame:
    return events.select(
        "event_id", F.col("event_ts").try_cast("timestamp").alias("event_ts"),
        "customer.customer_id", "customer.full_name",
        _day_first_date("customer.date_of_birth").alias("date_of_birth"),
        "customer.gender", "customer.city", "customer.state", "customer.pincode",
        "customer.employment_type", "customer.annual_income",
        _day_first_date("customer.account_open_date").alias("account_open_date"),
        "customer.kyc_status", "customer.customer_status")


def stage_applications(events: DataFrame) -> DataFrame:
    return events.select(
        "application.application_id", "event_id", "customer.customer_id",
        F.col("event_ts").try_cast("timestamp").alias("application_ts"),
        "application.channel", "application.loan_product", "application.purpose",
        "application.requested_amount", "application.tenure_months",
        "application.interest_rate", "application.branch_cd",
        "application.application_status")


def stage_devices(events: DataFrame) -> DataFrame:
    return events.where(F.col("device").isNotNull()).select(
        "device.device_id", "application.application_id", "device.device_type",
        "device.os_version", "device.browser", "device.ip_address",
        "device.latitude", "device.longitude")


def stage_bureau(raw: DataFrame) -> DataFrame:
    """Drop repeated header lines, normalise ids, cast counts and dates."""
    body = raw.where(F.col("cust_omer_id") != "CUST_OMER_ID")
    return body.select(
        F.regexp_replace("cust_omer_id", "^CUST_", "CUST").alias("customer_id"),
        *[F.col(c).try_cast("int").alias(c) for c in BUREAU_COUNTS],
        "bureau_source",
        F.try_to_date("report_date", "yyyy-MM-dd").alias("report_date"))


def _write_stage(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    return spark.read.parquet(write_version(df, dataset_path(spark, data_dir, "loan", name)))


def loan_stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_stage(spark, data_dir, "stage_customer",
                        stage_customers(load_events(spark, data_dir)))


def loan_stage_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_stage(spark, data_dir, "stage_application",
                        stage_applications(load_events(spark, data_dir)))


def loan_stage_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_stage(spark, data_dir, "stage_device",
                        stage_devices(load_events(spark, data_dir)))


def loan_stage_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_stage(spark, data_dir, "stage_bureau",
                        stage_bureau(read_table(spark, data_dir, "bureau_reports")))


# --- bursts of applications -----------------------------------------------------------

def application_velocity(applications: DataFrame, days: int = 7) -> DataFrame:
    """How often and for how much a customer applied in the ``days`` up to each application.

    A span's total is the customer's running total at its end less that at its
    start, so every application is two points in time.  Running totals are
    taken within an hour and carried over from one row per earlier hour, which
    spreads a busy customer's applications over many tasks.
    """
    at, span, hour = F.unix_micros("application_ts"), days * 86_400_000_000, 3_600_000_000
    ends = F.array(F.struct(at.alias("at"), F.lit(1).alias("sign")),
                   F.struct((at - span).alias("at"), F.lit(-1).alias("sign")))
    own = ["event_id", "application_id", "customer_id", "application_ts"]
    points = (applications.where("customer_id is not null and application_ts is not null")
              .select(*own, "requested_amount", F.explode(ends).alias("end")).select("*", "end.*")
              .withColumn("hour", F.floor(F.col("at") / hour)))
    amount = F.when(F.col("sign") == 1, F.col("requested_amount"))
    measures = {"n": F.count_if(F.col("sign") == 1), "known": F.count(amount), "total": F.sum(amount)}
    last = F.max(F.when(F.col("sign") == 1, F.col("at")))

    hours = points.groupBy("customer_id", "hour").agg(*(m.alias(name) for name, m in measures.items()), last.alias("last"))
    earlier = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("customer_id", "hour", F.max("last").over(earlier).alias("last_before"),
                           *(F.sum(name).over(earlier).alias(f"{name}_before") for name in measures))
    within = Window.partitionBy("customer_id", "hour").orderBy("at")
    running = points.withColumns(
        {name: m.over(within.rangeBetween(Window.unboundedPreceding, 0)) for name, m in measures.items()}
        | {"last": last.over(within.rangeBetween(Window.unboundedPreceding, -1))}).join(carried, ["customer_id", "hour"])

    def in_span(name: str) -> F.Column:
        return F.sum(F.col("sign") * (F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))))

    previous = F.max(F.when(F.col("sign") == 1, F.coalesce("last", "last_before")))
    return running.groupBy(*own).agg(
        in_span("n").alias("applications"), F.when(in_span("known") > 0, in_span("total")).alias("requested_total"),
        ((F.unix_micros("application_ts") - previous) / hour).alias("hours_since_previous"))


def loan_application_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: each application with its customer's applications of the week before."""
    return application_velocity(stage_applications(load_events(spark, data_dir)))


# --- rings of applicants -----------------------------------------------------------------

def applicants_seen(events: DataFrame, hours: int) -> DataFrame:
    """One row per IP address, span of ``hours`` and customer: first and last event in microseconds, and totals."""
    at = F.unix_micros("application_ts")
    return events.groupBy("ip_address", F.floor(at / (hours * HOUR)).alias("span"), "customer_id").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("applications"),
        F.sum("requested_amount").alias("requested_total"))


def linked_applicants(seen: DataFrame, hours: int) -> DataFrame:
    """How many other customers each customer is linked to: customer_id and linked_customers.

    Customers seen in the same span are linked, and in neighbouring spans if the
    last event of one is near enough to the first of the other.
    """
    here = seen.select("ip_address", "span", F.col("customer_id").alias("a"), "last", F.lit(False).alias("earlier"))
    before = here.withColumns({"span": F.col("span") + 1, "earlier": F.lit(True)})
    others = seen.select("ip_address", "span", F.col("customer_id").alias("b"), "first")
    near = F.when(F.col("earlier"), (F.col("a") != F.col("b")) & (F.col("first") - F.col("last") <= hours * HOUR)).otherwise(
        F.col("a") < F.col("b"))
    pairs = here.unionByName(before).join(others.hint("merge"), ["ip_address", "span"]).where(near).select("a", "b")
    return pairs.union(pairs.select("b", "a")).distinct().groupBy(F.col("a").alias("customer_id")).agg(
        F.count("*").alias("linked_customers"))


def applicant_runs(seen: DataFrame, hours: int) -> DataFrame:
    """Links a and b, in both directions, that connect the same customers as all links do.

    An address's events form a run as long as none is more than ``hours`` after
    the one before.  All customers of a run are connected, so each is linked to
    the smallest of them only.
    """
    spans = seen.groupBy("ip_address", "span").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("customer_id").alias("least"))
    in_order = Window.partitionBy("ip_address").orderBy("span")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > hours * HOUR, F.lit(True))
    runs = spans.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_order)).select(
        "ip_address", "span", F.min("least").over(Window.partitionBy("ip_address", "run")).alias("b"))
    links = seen.join(runs.hint("merge"), ["ip_address", "span"]).select(F.col("customer_id").alias("a"), "b").where(
        "a <> b").distinct()
    return links.union(links.select("b", "a"))


def applicant_rings(events: DataFrame, hours: int = 1) -> DataFrame:
    """Customers connected through shared IP addresses, with their ring and what they applied for.

    ``events`` has customer_id, application_ts, ip_address and requested_amount.
    Tables that grow with the customers are joined by merging, never sent to every executor.
    """
    known = events.where("customer_id is not null and application_ts is not null and ip_address <> ''")
    seen = cut_lineage(applicants_seen(known, hours))
    rings = connected_groups(applicant_runs(seen, hours)).select(
        F.col("node").alias("customer_id"), F.col("leader").alias("ring_id"))
    applied = seen.groupBy("customer_id").agg(F.sum("applications").alias("applications"),
                                              F.sum("requested_total").alias("requested_total"))
    sizes = rings.groupBy("ring_id").agg(F.count("*").alias("ring_customers"))
    return (rings.join(sizes.hint("merge"), "ring_id").join(linked_applicants(seen, hours).hint("merge"), "customer_id")
            .join(applied.hint("merge"), "customer_id").select(
        "customer_id", "ring_id", "ring_customers", "linked_customers", "applications", "requested_total"))


def loan_applicant_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report: groups of customers who may apply together."""
    return applicant_rings(load_events(spark, data_dir).select(
        "customer.customer_id", F.col("event_ts").try_cast("timestamp").alias("application_ts"), "device.ip_address",
        "application.requested_amount"))


# --- repayment -------------------------------------------------------------------------

def repayment_schedule(applications: DataFrame, due_day: int = 5) -> DataFrame:
    """Monthly instalments of every requested loan: equal payments, due on ``due_day`` from the next month on.

    ``interest_rate`` is a yearly percentage.  The last instalment leaves a
    balance of zero.  Applications without an amount, a rate or a time get none.
    """
    rate = F.col("interest_rate") / 1200
    payment = F.when(rate > 0, F.col("requested_amount") * rate / (1 - F.pow(1 + rate, -F.col("tenure_months")))).otherwise(
        F.col("requested_amount") / F.col("tenure_months"))
    growth = F.pow(1 + rate, F.col("instalment"))
    owed = F.when(rate > 0, F.col("requested_amount") * growth - F.col("payment") * (growth - 1) / rate).otherwise(
        F.col("requested_amount") - F.col("payment") * F.col("instalment"))
    first = make_date(F.year("application_ts"), F.month("application_ts"), F.lit(due_day))
    return (applications.where("tenure_months > 0 and requested_amount is not null and interest_rate is not null "
                               "and application_ts is not null")
            .withColumns({"payment": payment, "first": first})
            .withColumn("instalment", F.explode(F.sequence(F.lit(1), "tenure_months")))
            .select("event_id", "application_id", "instalment", F.add_months("first", F.col("instalment")).alias("due_date"),
                    F.round("payment", 2).alias("payment"), F.abs(F.round(owed, 2)).alias("balance")))


def loan_repayment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment_schedule(stage_applications(load_events(spark, data_dir)))


# --- requests to the credit bureau ------------------------------------------------------

def bureau_requests(customers: DataFrame, reports: DataFrame, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Customers without a report in the ``days`` up to ``as_of``, each with a fixed-width record.

    A record holds customer_id (20 characters), full_name (40), date_of_birth
    (8) and pincode (6, filled up with zeros).  Reports on customers without an
    event are ignored.
    """
    latest = customers.where("customer_id is not null").groupBy("customer_id").agg(F.max_by(
        F.struct("full_name", "date_of_birth", "pincode"), F.struct("event_ts", "event_id")).alias("c"))
    day = F.lit(as_of).cast("date")
    last = reports.where(F.col("report_date") <= day).groupBy("customer_id").agg(
        F.max("report_date").alias("last_report_date"))
    due = last.join(latest, "customer_id", "right").where(
        F.col("last_report_date").isNull() | (F.col("last_report_date") < F.date_sub(day, days)))

    def part(value: F.Column, width: int, pad=F.rpad, fill: str = " ") -> F.Column:
        return F.coalesce(pad(F.translate(value, "\r\n", "  "), width, fill), F.lit(" " * width))

    return due.select("customer_id", "last_report_date", F.concat(
        part(F.col("customer_id"), 20), part(F.col("c.full_name"), 40),
        part(F.date_format("c.date_of_birth", "yyyyMMdd"), 8), part(F.col("c.pincode"), 6, F.lpad, "0")).alias("line"))


def loan_bureau_request_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the bureau's request file, one record per line; returns whom it asks for."""
    requests = _write_stage(spark, data_dir, "bureau_requests", bureau_requests(
        stage_customers(load_events(spark, data_dir)), stage_bureau(read_table(spark, data_dir, "bureau_reports"))))
    requests.select("line").coalesce(1).write.text(
        new_version_path(dataset_path(spark, data_dir, "loan", "bureau_request_file")))
    return requests


# --- dimensions ---------------------------------------------------------------------

FIRST_FIELDS = ["gender", "employment_type", "customer_status"]
LATEST_FIELDS = ["full_name", "city", "state", "annual_income", "kyc_status", "date_of_birth"]
CUSTOMER_UPDATABLE = ["full_name", "age", "city", "state", "annual_income", "kyc_status"]


def dim_customer(staged: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row per customer: stable fields from its first event, the rest
    (even NULL) from its latest event; age as a calendar-year difference."""
    order = F.struct("event_ts", "event_id")
    per = (staged.groupBy("customer_id")
                 .agg(F.min_by(F.struct(*FIRST_FIELDS), order).alias("f"),
                      F.max_by(F.struct(*LATEST_FIELDS), order).alias("l")))
    return per.select(
        surrogate_key("customer_id").alias("customer_key"), "customer_id",
        "l.full_name",
        (F.lit(int(as_of[:4])) - F.year("l.date_of_birth")).alias("age"),
        "f.gender", "l.city", "l.state", "f.employment_type", "l.annual_income",
        "l.kyc_status", "f.customer_status",
        F.lit(as_of).cast("date").alias("effective_from"),
        F.lit(None).cast("date").alias("effective_to"),
        F.lit(True).alias("is_current"))


def score_band(score: F.Column) -> F.Column:
    return relational.case_bands(score, [(score >= 750, "Excellent"), (score >= 650, "Good")],
                                 "Risky")


def dim_credit_profile(staged_bureau: DataFrame) -> DataFrame:
    """One profile per customer and report date; the best report wins."""
    rank = F.struct("credit_score", "active_loans", "past_defaults", "enquiries_last_6m",
                    "total_accounts", "bureau_source")
    best = (staged_bureau.where(F.col("report_date").isNotNull())
                         .groupBy("customer_id", "report_date")
                         .agg(F.max_by(F.struct("credit_score", "past_defaults",
                                                "active_loans", "enquiries_last_6m"),
                                       rank).alias("b")))
    return best.select(
        surrogate_key("customer_id", "report_date").alias("credit_key"),
        "customer_id", "report_date", "b.credit_score",
        score_band(F.col("b.credit_score")).alias("credit_score_band"),
        "b.past_defaults", "b.active_loans", "b.enquiries_last_6m")


def dim_device(events: DataFrame) -> DataFrame:
    """One row per device, from its first application."""
    ts = F.col("event_ts").try_cast("timestamp")
    first = (events.where(F.col("device").isNotNull())
                   .groupBy(F.col("device.device_id").alias("device_id"))
                   .agg(F.min_by(F.struct(F.col("application.application_id").alias("application_id"),
                                          "device.device_type", "device.os_version",
                                          "device.browser", "device.ip_address",
                                          "device.latitude", "device.longitude"),
                                 F.struct(ts, F.col("application.application_id"))).alias("d")))
    return first.select(surrogate_key("device_id").alias("device_key"), "device_id", "d.*")


def _accumulate(spark: SparkSession, data_dir: str, name: str, new: DataFrame,
                merge) -> DataFrame:
    base = dataset_path(spark, data_dir, "loan", name)
    current = read_latest(spark, base)
    state = new if current is None else merge(current, new)
    return spark.read.parquet(write_version(state, base))


def loan_dim_customer(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Job: upsert the customer dimension (name, age, city, state, income, KYC)."""
    new = dim_customer(stage_customers(load_events(spark, data_dir)), as_of)
    return _accumulate(spark, data_dir, "dim_customer", new,
                       lambda cur, src: warehouse.merge_upsert(cur, src, ["customer_id"],
                                                               CUSTOMER_UPDATABLE))


def loan_dim_credit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: insert-only load of credit profiles keyed by customer and date."""
    new = dim_credit_profile(stage_bureau(read_table(spark, data_dir, "bureau_reports")))
    return _accumulate(spark, data_dir, "dim_credit_profile", new,
                       lambda cur, src: warehouse.merge_insert_only(
                           cur, src, ["customer_id", "report_date"]))


def loan_dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: insert-only load of the device dimension."""
    new = dim_device(load_events(spark, data_dir))
    return _accumulate(spark, data_dir, "dim_device", new,
                       lambda cur, src: warehouse.merge_insert_only(cur, src, ["device_id"]))


# --- fact and reports ----------------------------------------------------------------

def fraud_fact(apps: DataFrame, customers: DataFrame, devices: DataFrame,
               credit: DataFrame) -> DataFrame:
    """Application fact with fraud flag and reason.

    The credit profile joined is the customer's latest report (greatest
    report_date), chosen by an aggregate so each application matches at most
    one profile.  A NULL operand fails its rule.
    """
    latest_credit = (credit.groupBy("customer_id")
                           .agg(F.max_by(F.struct("credit_key", "credit_score"),
                                         F.col("report_date")).alias("c"))
                           .select("customer_id", "c.credit_key", "c.credit_score"))
    j = (apps.join(customers.select("customer_id", "customer_key"), "customer_id", "left")
             .join(devices.select("application_id", "device_key", "device_type"),
                   "application_id", "left")
             .join(latest_credit, "customer_id", "left"))
    low = F.coalesce(F.col("credit_score") < 600, F.lit(False))
    high = F.coalesce(F.col("requested_amount") > 1_000_000, F.lit(False))
    web_unknown = F.coalesce((F.col("channel") == "WEB") & (F.col("device_type") == "UNKNOWN"),
                             F.lit(False))
    return j.select(
        "application_id", "customer_id", "customer_key", "device_key", "credit_key",
        F.date_format("application_ts", "yyyyMMdd").cast("int").alias("date_key"),
        "requested_amount", "tenure_months", "interest_rate", "credit_score",
        F.when(low | high | web_unknown, 1).otherwise(0).alias("fraud_flag"),
        F.when(low, "Low Credit Score").when(high, "High Loan Amount").alias("fraud_reason"))


def _model(spark: SparkSession, data_dir: str):
    events = load_events(spark, data_dir)
    customers = dim_customer(stage_customers(events))
    devices = dim_device(events)
    credit = dim_credit_profile(stage_bureau(read_table(spark, data_dir, "bureau_reports")))
    fact = fraud_fact(stage_applications(events), customers, devices, credit)
    return fact, customers, devices, credit


def loan_fraud_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _model(spark, data_dir)[0]
    return spark.read.parquet(write_version(fact, dataset_path(spark, data_dir, "loan", "fact_application")))


def _view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def loan_applications_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, _, devices, _ = _model(spark, data_dir)
    out = (fact.join(devices.select("device_key", "device_type"), "device_key")
               .groupBy("device_type").agg(F.count(F.lit(1)).alias("count_per_device")))
    return _view(out, "loan_applications_by_device")


def loan_customer_active_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    _, customers, _, credit = _model(spark, data_dir)
    out = (customers.select("customer_id", "full_name")
                    .join(credit.select("customer_id", "report_date", "active_loans"), "customer_id")
                    .select("customer_id", "report_date", "full_name", "active_loans"))
    return _view(out, "loan_customer_active_loans")


def loan_fraud_case_count(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _model(spark, data_dir)[0]
    out = fact.agg(F.count_if(F.col("fraud_flag") == 1).alias("number_of_fraud_cases"))
    return _view(out, "loan_fraud_case_count")


def loan_risky_application_count(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, _, _, credit = _model(spark, data_dir)
    out = (fact.join(credit.select("credit_key", "credit_score_band"), "credit_key", "left")
               .agg(F.count_if(F.col("credit_score_band") == "Risky").alias("number_of_risky_loans")))
    return _view(out, "loan_risky_application_count")


def loan_applications_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, customers, _, _ = _model(spark, data_dir)
    age = F.col("age")
    group = relational.case_bands(age, [(age.between(18, 30), "Early Starters"),
                                        (age.between(31, 60), "Mid Rangers")], "Senior Citizens")
    out = (fact.join(customers.select("customer_key", "age"), "customer_key")
               .groupBy(group.alias("age_groups"))
               .agg(F.count(F.lit(1)).alias("age_group_counts")))
    return _view(out, "loan_applications_by_age_group")


# --- reference SQL (DuckDB) ----------------------------------------------------------

_EVENTS = "(SELECT * FROM loan_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1)"


def _dmy(c: str) -> str:
    return f"CAST(try_strptime(split_part({c}, ',', 1), '%d/%m/%Y') AS DATE)"


STAGE_CUSTOMERS_SQL = f"""
SELECT event_id, CAST(event_ts AS TIMESTAMPTZ) AS event_ts, customer.customer_id,
  customer.full_name, {_dmy('customer.date_of_birth')} AS date_of_birth, customer.gender,
  customer.city, customer.state, customer.pincode, customer.employment_type,
  customer.annual_income, {_dmy('customer.account_open_date')} AS account_open_date,
  customer.kyc_status, customer.customer_status
FROM {_EVENTS}
"""

STAGE_APPLICATIONS_SQL = f"""
SELECT application.application_id, event_id, customer.customer_id,
  CAST(event_ts AS TIMESTAMPTZ) AS application_ts, application.channel,
  application.loan_product, application.purpose, application.requested_amount,
  application.tenure_months, application.interest_rate, application.branch_cd,
  application.application_status
FROM {_EVENTS}
"""

STAGE_DEVICES_SQL = f"""
SELECT device.device_id, application.application_id, device.device_type, device.os_version,
  device.browser, device.ip_address, device.latitude, device.longitude
FROM {_EVENTS} WHERE device IS NOT NULL
"""

STAGE_BUREAU_SQL = """
SELECT regexp_replace(cust_omer_id, '^CUST_', 'CUST') AS customer_id,
  TRY_CAST(credit_score AS INTEGER) AS credit_score,
  TRY_CAST(total_accounts AS INTEGER) AS total_accounts,
  TRY_CAST(active_loans AS INTEGER) AS active_loans,
  TRY_CAST(past_defaults AS INTEGER) AS past_defaults,
  TRY_CAST(enquiries_last_6m AS INTEGER) AS enquiries_last_6m,
  bureau_source, CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) AS report_date
FROM bureau_reports WHERE cust_omer_id <> 'CUST_OMER_ID'
"""

DIM_CUSTOMER_SQL = f"""
WITH s AS ({STAGE_CUSTOMERS_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY customer_id
               ORDER BY event_ts ASC NULLS FIRST, event_id ASC NULLS FIRST) AS fr,
             row_number() OVER (PARTITION BY customer_id
               ORDER BY event_ts DESC NULLS LAST, event_id DESC NULLS LAST) AS lr
      FROM s)
SELECT {surrogate_key_sql('l.customer_id')} AS customer_key, l.customer_id, l.full_name,
  CAST(2024 - year(l.date_of_birth) AS INTEGER) AS age, f.gender, l.city, l.state,
  f.employment_type, l.annual_income, l.kyc_status, f.customer_status,
  DATE '2024-07-01' AS effective_from, NULL::DATE AS effective_to, true AS is_current
FROM (SELECT * FROM o WHERE lr = 1) l JOIN (SELECT * FROM o WHERE fr = 1) f USING (customer_id)
"""

DIM_CREDIT_PROFILE_SQL = f"""
WITH b AS ({STAGE_BUREAU_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id, report_date
        ORDER BY credit_score DESC NULLS LAST, active_loans DESC NULLS LAST,
                 past_defaults DESC NULLS LAST, enquiries_last_6m DESC NULLS LAST,
                 total_accounts DESC NULLS LAST, bureau_source DESC NULLS LAST) AS rn
      FROM b WHERE report_date IS NOT NULL)
SELECT {surrogate_key_sql('customer_id', "strftime(report_date, '%Y-%m-%d')")} AS credit_key,
  customer_id, report_date, credit_score,
  CASE WHEN credit_score >= 750 THEN 'Excellent' WHEN credit_score >= 650 THEN 'Good'
       ELSE 'Risky' END AS credit_score_band,
  past_defaults, active_loans, enquiries_last_6m
FROM r WHERE rn = 1
"""

DIM_DEVICE_SQL = f"""
WITH d AS (SELECT device.*, application.application_id AS application_id,
             row_number() OVER (PARTITION BY device.device_id
               ORDER BY CAST(event_ts AS TIMESTAMPTZ), application.application_id) AS rn
           FROM {_EVENTS} WHERE device IS NOT NULL)
SELECT {surrogate_key_sql('device_id')} AS device_key, device_id, application_id, device_type,
  os_version, browser, ip_address, latitude, longitude
FROM d WHERE rn = 1
"""

FRAUD_FACT_SQL = f"""
WITH a AS ({STAGE_APPLICATIONS_SQL}), c AS ({DIM_CUSTOMER_SQL}), d AS ({DIM_DEVICE_SQL}),
p AS ({DIM_CREDIT_PROFILE_SQL}),
lp AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY report_date DESC) = 1),
j AS (SELECT a.*, c.customer_key, d.device_key, d.device_type, lp.credit_key, lp.credit_score
      FROM a LEFT JOIN c USING (customer_id) LEFT JOIN d USING (application_id)
             LEFT JOIN lp USING (customer_id))
SELECT application_id, customer_id, customer_key, device_key, credit_key,
  CAST(strftime(timezone('UTC', application_ts), '%Y%m%d') AS INTEGER) AS date_key,
  requested_amount, tenure_months, interest_rate, credit_score,
  CASE WHEN coalesce(credit_score < 600, false) OR coalesce(requested_amount > 1000000, false)
         OR coalesce(channel = 'WEB' AND device_type = 'UNKNOWN', false) THEN 1 ELSE 0 END AS fraud_flag,
  CASE WHEN credit_score < 600 THEN 'Low Credit Score'
       WHEN requested_amount > 1000000 THEN 'High Loan Amount' END AS fraud_reason
FROM j
"""

BY_DEVICE_SQL = f"""
SELECT d.device_type, count(*) AS count_per_device
FROM ({FRAUD_FACT_SQL}) f JOIN ({DIM_DEVICE_SQL}) d USING (device_key) GROUP BY d.device_type
"""

ACTIVE_LOANS_SQL = f"""
SELECT c.customer_id, p.report_date, c.full_name, p.active_loans
FROM ({DIM_CUSTOMER_SQL}) c JOIN ({DIM_CREDIT_PROFILE_SQL}) p USING (customer_id)
"""

FRAUD_CASE_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE fraud_flag = 1) AS number_of_fraud_cases FROM ({FRAUD_FACT_SQL})
"""

RISKY_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE p.credit_score_band = 'Risky') AS number_of_risky_loans
FROM ({FRAUD_FACT_SQL}) f LEFT JOIN ({DIM_CREDIT_PROFILE_SQL}) p USING (credit_key)
"""

AGE_GROUP_SQL = f"""
SELECT CASE WHEN c.age BETWEEN 18 AND 30 THEN 'Early Starters'
            WHEN c.age BETWEEN 31 AND 60 THEN 'Mid Rangers' ELSE 'Senior Citizens' END AS age_groups,
       count(*) AS age_group_counts
FROM ({FRAUD_FACT_SQL}) f JOIN ({DIM_CUSTOMER_SQL}) c USING (customer_key)
GROUP BY 1
"""


def loan_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension covering every application date (one row per day).

    The span comes from a one-row aggregate over the staged applications, so
    the dimension grows with the date range, not with the number of events.
    """
    apps = stage_applications(load_events(spark, data_dir))
    span = apps.agg(F.to_date(F.min("application_ts")).alias("lo"),
                    F.to_date(F.max("application_ts")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"), "date",
        F.dayofmonth("date").alias("day"), F.month("date").alias("month"),
        F.year("date").alias("year"), F.weekofyear("date").alias("week"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.date_format("date", "MMMM").alias("month_name"), F.quarter("date").alias("quarter"))


DATE_DIMENSION_SQL = f"""
WITH a AS ({STAGE_APPLICATIONS_SQL}),
s AS (SELECT CAST(timezone('UTC', min(application_ts)) AS DATE) AS lo,
             CAST(timezone('UTC', max(application_ts)) AS DATE) AS hi FROM a),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM s)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
  CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
  CAST(year(date) AS INTEGER) AS year, CAST(weekofyear(date) AS INTEGER) AS week,
  dayname(date) AS day_name, monthname(date) AS month_name,
  CAST(quarter(date) AS INTEGER) AS quarter
FROM d
"""

VELOCITY_SQL = f"""
WITH a AS (SELECT * FROM ({STAGE_APPLICATIONS_SQL}) WHERE customer_id IS NOT NULL AND application_ts IS NOT NULL)
SELECT event_id, application_id, customer_id, application_ts, count(*) OVER span AS applications,
  CAST(sum(requested_amount) OVER span AS BIGINT) AS requested_total,
  epoch_us(application_ts) / 3.6e9 - max(epoch_us(application_ts)) OVER before / 3.6e9 AS hours_since_previous
FROM a
WINDOW span AS (PARTITION BY customer_id ORDER BY epoch_us(application_ts)
                RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW),
       before AS (PARTITION BY customer_id ORDER BY epoch_us(application_ts)
                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

BUREAU_REQUESTS_SQL = f"""
WITH c AS (SELECT * FROM ({STAGE_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY customer_id
                                      ORDER BY event_ts DESC NULLS LAST, event_id DESC NULLS LAST) = 1),
r AS (SELECT customer_id, max(report_date) AS last_report_date FROM ({STAGE_BUREAU_SQL})
      WHERE report_date <= DATE '2024-07-01' GROUP BY customer_id)
SELECT customer_id, last_report_date,
  rpad(translate(customer_id, chr(13) || chr(10), '  '), 20, ' ')
  || coalesce(rpad(translate(full_name, chr(13) || chr(10), '  '), 40, ' '), repeat(' ', 40))
  || coalesce(strftime(date_of_birth, '%Y%m%d'), repeat(' ', 8))
  || coalesce(lpad(translate(pincode, chr(13) || chr(10), '  '), 6, '0'), repeat(' ', 6)) AS line
FROM c LEFT JOIN r USING (customer_id)
WHERE last_report_date IS NULL OR last_report_date < DATE '2024-07-01' - INTERVAL 90 DAYS
"""

REPAYMENT_SQL = f"""
WITH a AS (SELECT *, interest_rate / 1200 AS r, CAST(date_trunc('month', timezone('UTC', application_ts)) AS DATE) AS m
           FROM ({STAGE_APPLICATIONS_SQL}) WHERE tenure_months > 0 AND requested_amount IS NOT NULL
             AND interest_rate IS NOT NULL AND application_ts IS NOT NULL),
p AS (SELECT *, CASE WHEN r > 0 THEN requested_amount * r / (1 - pow(1 + r, -tenure_months))
                     ELSE requested_amount / tenure_months END AS pay,
             CAST(unnest(range(1, tenure_months + 1)) AS INTEGER) AS instalment FROM a)
SELECT event_id, application_id, instalment, CAST(m + to_months(instalment) + INTERVAL 4 DAYS AS DATE) AS due_date,
  round(pay, 2) AS payment, abs(round(CASE WHEN r > 0
    THEN requested_amount * pow(1 + r, instalment) - pay * (pow(1 + r, instalment) - 1) / r
    ELSE requested_amount - pay * instalment END, 2)) AS balance
FROM p
"""

APPLICANT_RINGS_SQL = """
WITH RECURSIVE e AS (
  SELECT customer.customer_id AS c, epoch_us(TRY_CAST(event_ts AS TIMESTAMP)) AS t, device.ip_address AS ip,
         application.requested_amount AS amount
  FROM (SELECT * FROM loan_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
  WHERE customer.customer_id IS NOT NULL AND TRY_CAST(event_ts AS TIMESTAMP) IS NOT NULL AND device.ip_address <> ''),
l AS (SELECT DISTINCT a.c AS a, b.c AS b FROM e a JOIN e b ON a.ip = b.ip AND a.c <> b.c AND abs(a.t - b.t) <= 3600000000),
r(c, other) AS (SELECT a, a FROM l UNION SELECT r.c, l.b FROM r JOIN l ON r.other = l.a)
SELECT c AS customer_id, ring_id, ring_customers, linked_customers, applications, requested_total
FROM (SELECT c, min(other) AS ring_id, count(*) AS ring_customers FROM r GROUP BY c)
JOIN (SELECT a AS c, count(*) AS linked_customers FROM l GROUP BY a) USING (c)
JOIN (SELECT c, count(*) AS applications, CAST(sum(amount) AS BIGINT) AS requested_total FROM e GROUP BY c) USING (c)
"""
