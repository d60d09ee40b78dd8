"""Food-ordering analytics hub: customer and restaurant dimensions, the
order-pattern fact, audited loads, parameterised DML, masking and reports.

Customer 1 (an office account) and restaurant 1 receive many orders.  Order
measures are therefore aggregated *before* any join (partial aggregation on
the map side), and the dimensions, one row per id, are joined to the much
smaller aggregate.  Surrogate keys are functions of the natural id
(``operators.keys``), so they are stable across reruns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import udf
from ..operators import quality, relational, warehouse
from ..operators.keys import surrogate_key, surrogate_key_sql
from ..session import dataset_path, new_version_path, read_table, write_version
from ..sources import files

AS_OF = "2025-01-01"

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "phone",
                    "address", "city", "state", "zip_code", "registration_date"]
RESTAURANT_ATTRS = ["restaurant_id", "restaurant_name", "cuisine_type", "address",
                    "city", "state", "zip_code", "phone", "email"]
ORDER_COLUMNS = ["order_id", "customer_id", "restaurant_id", "order_date",
                 "order_status", "total_amount", "delivery_address",
                 "payment_method", "payment_status", "delivery_instructions"]


def _tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "food_customers"),
            read_table(spark, data_dir, "restaurants"),
            read_table(spark, data_dir, "food_orders"))


def meal_period(hour: Column, names=("Breakfast", "Lunch", "Dinner", "Late Night")) -> Column:
    """Hours 6-11, 12-16, 17-21, and the rest of the day."""
    return relational.case_bands(hour, [
        (hour.between(6, 11), names[0]), (hour.between(12, 16), names[1]),
        (hour.between(17, 21), names[2])], names[3])


# --- dimensions and fact ----------------------------------------------------------

def dim_customers(customers: DataFrame, orders: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Customer dimension with age group, spend segment and loyalty tier."""
    per_customer = (orders.where(F.col("customer_id").isNotNull())
                          .groupBy("customer_id")
                          .agg(F.sum("total_amount").alias("_spend"),
                               F.count(F.lit(1)).alias("_orders"),
                               F.min("order_date").alias("_first"),
                               F.max("order_date").alias("_last")))
    asof = F.lit(as_of).cast("date")
    years = F.expr(f"timestampdiff(YEAR, registration_date, DATE'{as_of}')")
    spend = F.coalesce(F.col("_spend"), F.lit(0))
    n = F.coalesce(F.col("_orders"), F.lit(0))
    return (customers.join(per_customer, on="customer_id", how="left").select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id", "first_name", "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email", "phone", "address", "city", "state", "zip_code",
        relational.case_bands(years, [(years <= 25, "18-25"), (years <= 35, "26-35"),
                                      (years <= 50, "36-50")], "50+").alias("age_group"),
        relational.case_bands(spend, [(spend < 500, "REGULAR"), (spend <= 2000, "GOLD")],
                              "PLATINUM").alias("customer_segment"),
        relational.case_bands(n, [(n < 5, "NEW"), (n <= 15, "LOYAL")], "VIP").alias("loyalty_tier"),
        "registration_date",
        F.to_date("_first").alias("first_order_date"),
        F.to_date("_last").alias("last_order_date"),
        F.datediff(asof, F.col("registration_date")).alias("customer_tenure_days"),
        asof.alias("start_date"), F.lit(True).alias("current_flag"),
        F.lit(1).alias("version_number")))


def dim_restaurants(restaurants: DataFrame) -> DataFrame:
    return restaurants.select(surrogate_key("restaurant_id").alias("restaurant_key"),
                              *RESTAURANT_ATTRS)


def fact_order_patterns(orders: DataFrame, dim_cust: DataFrame,
                        dim_rest: DataFrame) -> DataFrame:
    """Orders per customer, restaurant, day and hour, with spend and cuisine."""
    hour = F.hour("order_date")
    grouped = (orders.where(F.col("customer_id").isNotNull() & F.col("restaurant_id").isNotNull())
                     .groupBy("customer_id", "restaurant_id",
                              F.date_format("order_date", "yyyyMMdd").cast("int").alias("date_key"),
                              hour.alias("preferred_order_hour"))
                     .agg(F.count(F.lit(1)).alias("order_count"),
                          F.sum("total_amount").alias("total_spent"),
                          F.avg("total_amount").alias("avg_basket_size"),
                          F.min("order_date").alias("_any_time"),
                          F.max("delivery_address").alias("preferred_delivery_address")))
    c = dim_cust.select("customer_key", "customer_id")
    r = dim_rest.select("restaurant_key", "restaurant_id",
                        F.col("cuisine_type").alias("preferred_cuisine"))
    return (grouped.join(c, on="customer_id").join(r, on="restaurant_id").select(
        "customer_key", "restaurant_key", "customer_id", "restaurant_id", "date_key",
        "order_count", "total_spent", "avg_basket_size", "preferred_cuisine",
        meal_period(F.col("preferred_order_hour")).alias("meal_period"),
        "preferred_order_hour",
        F.date_format("_any_time", "EEEE").alias("preferred_order_day"),
        "preferred_delivery_address",
        F.lit(None).cast("double").alias("avg_delivery_distance")))


def _audit_path(spark: SparkSession, data_dir: str) -> str:
    return dataset_path(spark, data_dir, "food", "load_audit")


def _load(spark: SparkSession, data_dir: str, job: str, table: str,
          df: DataFrame) -> tuple[DataFrame, DataFrame]:
    path = new_version_path(dataset_path(spark, data_dir, "food", table))
    audit = warehouse.audited_write(
        spark, _audit_path(spark, data_dir), job, table, df,
        lambda d: d.write.parquet(path))
    return spark.read.parquet(path), audit


def food_dim_customers(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Job: load the customer dimension and append its audit row."""
    customers, _, orders = _tables(spark, data_dir)
    return _load(spark, data_dir, "dim_customers", "dim_customers",
                 dim_customers(customers, orders, as_of))[0]


def food_dim_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    _, restaurants, _ = _tables(spark, data_dir)
    return _load(spark, data_dir, "dim_restaurants", "dim_restaurants", dim_restaurants(restaurants))[0]


def _model(spark: SparkSession, data_dir: str):
    customers, restaurants, orders = _tables(spark, data_dir)
    dc = dim_customers(customers, orders)
    dr = dim_restaurants(restaurants)
    return dc, dr, fact_order_patterns(orders, dc, dr)


def food_fact_order_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    dc, dr, fact = _model(spark, data_dir)
    return _load(spark, data_dir, "fact_order_patterns", "fact_order_patterns", fact)[0]


def food_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: run the three loads into fresh targets; return their audit rows."""
    dc, dr, fact = _model(spark, data_dir)
    return audited_loads(spark, data_dir, {
        "dim_customers": dc, "dim_restaurants": dr, "fact_order_patterns": fact})


def audited_loads(spark: SparkSession, data_dir: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Load each table under its name; one audit row each, also for loads that fail."""
    def load(table: str, rows: DataFrame) -> DataFrame:
        path = new_version_path(dataset_path(spark, data_dir, "food", table))
        return warehouse.audited_write(spark, _audit_path(spark, data_dir), table, table, rows,
                                       lambda d: d.write.parquet(path), raise_errors=False)

    return relational.union_by_name([load(table, rows) for table, rows in tables.items()])


# --- reports ------------------------------------------------------------------------

def food_orders_per_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact = _model(spark, data_dir)
    return fact.groupBy("preferred_cuisine").agg(F.count(F.lit(1)).alias("fact_rows"))


def food_italian_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    dc, _, fact = _model(spark, data_dir)
    return (fact.where(F.col("preferred_cuisine") == "Italian")
                .join(dc.select("customer_key", "full_name", "email"), on="customer_key")
                .select("customer_id", "restaurant_id", "date_key", "preferred_order_hour",
                        "order_count", "total_spent", "full_name", "email"))


def food_spend_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact = _model(spark, data_dir)
    return (fact.groupBy("preferred_order_day")
                .agg(F.sum("total_spent").alias("total_spent"))
                .orderBy(F.desc("total_spent")))


def _spend_per_restaurant(spark: SparkSession, data_dir: str, keys: list[str]) -> DataFrame:
    _, dr, fact = _model(spark, data_dir)
    per_key = (fact.groupBy("restaurant_key", "preferred_cuisine")
                   .agg(F.max("total_spent").alias("max_spent")))
    return (per_key.join(dr.select("restaurant_key", "restaurant_name"), on="restaurant_key")
                   .groupBy(*keys).agg(F.max("max_spent").alias("max_spent")))


def food_max_spend_per_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    return _spend_per_restaurant(spark, data_dir, ["restaurant_name"])


def food_max_spend_per_restaurant_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _spend_per_restaurant(spark, data_dir, ["restaurant_name", "preferred_cuisine"])


def food_spend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per restaurant and meal period, one column per period."""
    _, _, orders = _tables(spark, data_dir)
    names = ("breakfast", "lunch", "dinner", "late_night")
    marked = (orders.where(F.col("restaurant_id").isNotNull())
                    .withColumn("meal_period", meal_period(F.hour("order_date"), names)))
    return relational.pivot_sum(marked, "restaurant_id", "meal_period", "total_amount",
                                list(names), list(names))


# --- checks, DML, masking, export -----------------------------------------------------

def food_orders_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, restaurants, orders = _tables(spark, data_dir)
    c = quality.check_foreign_key(orders, customers, "customer_id", "customer_id").select(
        "order_id", F.lit("customer").alias("check"), F.col("customer_id").alias("missing_id"))
    r = quality.check_foreign_key(orders, restaurants, "restaurant_id", "restaurant_id").select(
        "order_id", F.lit("restaurant").alias("check"), F.col("restaurant_id").alias("missing_id"))
    return c.unionByName(r)


def food_orders_update_where(spark: SparkSession, data_dir: str,
                             assignments: dict | None = None,
                             predicate: Column | None = None,
                             as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Job: UPDATE orders SET ... WHERE ...; audit the changed-row count."""
    _, _, orders = _tables(spark, data_dir)
    assignments = {"order_status": "Cancelled"} if assignments is None else assignments
    if predicate is None:
        predicate = ((F.col("order_status") == "Pending")
                     & (F.col("order_date") < F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 2 DAYS")))
    updated, hit = warehouse.update_where(orders.select(*ORDER_COLUMNS), assignments, predicate)
    path = new_version_path(dataset_path(spark, data_dir, "food", "orders_updated"))
    warehouse.audited_write(spark, _audit_path(spark, data_dir), "orders_update", "orders", updated,
                            lambda d: d.drop("_hit").write.parquet(path),
                            updated=hit)
    return spark.read.parquet(path)


def food_orders_delete_where(spark: SparkSession, data_dir: str,
                             predicate: Column | None = None,
                             use_default: bool = True) -> DataFrame:
    """Job: DELETE FROM orders WHERE ... (mandatory predicate); audit deletions."""
    _, _, orders = _tables(spark, data_dir)
    if predicate is None and use_default:
        predicate = (F.col("order_status") == "Cancelled") & (F.col("payment_status") == "Refunded")
    cols = ["order_id", "customer_id", "restaurant_id", "order_date", "order_status",
            "total_amount", "payment_status"]
    kept = warehouse.delete_where(orders.select(*cols), predicate)
    path = new_version_path(dataset_path(spark, data_dir, "food", "orders_after_delete"))
    warehouse.audited_write(spark, _audit_path(spark, data_dir), "orders_delete", "orders", kept,
                            lambda d: d.write.parquet(path),
                            deleted_from=orders)
    return spark.read.parquet(path)


def mask_customers(customers: DataFrame, role: str) -> DataFrame:
    """Apply the column masking policies for ``role`` (a projection)."""
    reg = F.date_format("registration_date", "yyyy-MM-dd")
    if role == "ANALYST_FULL":
        return customers.select(*CUSTOMER_COLUMNS[:-1], reg.alias("registration_date"))

    def two_plus_stars(c: str) -> Column:
        return F.concat(F.substring(F.col(c), 1, 2), F.lit("*" * 7))

    email = F.lit("*" * 8)
    if role == "ANALYST_MASKED":  # shows the domain, where there is one
        email = F.when(F.col("email").contains("@"), F.concat(
            F.lit("*****@"), F.substring_index(F.col("email"), "@", -1))).otherwise(email)
    return customers.select(
        "customer_id", two_plus_stars("first_name").alias("first_name"),
        two_plus_stars("last_name").alias("last_name"),
        F.when(F.col("email").isNotNull(), email).alias("email"),
        F.lit("##-###-##").alias("phone"),
        F.sha2(F.col("address"), 256).alias("address"),
        "city", "state", "zip_code", F.lit("0001-01-01").alias("registration_date"))


def food_customers_masked(spark: SparkSession, data_dir: str,
                          role: str = "ANALYST_MASKED") -> DataFrame:
    customers, _, _ = _tables(spark, data_dir)
    return mask_customers(customers, role)


EXPORT_COLUMNS = ["order_id", "customer_id", "restaurant_id", "order_date",
                  "order_status", "total_amount", "delivery_instructions"]
EXPORT_SCHEMA = ("order_id bigint, customer_id bigint, restaurant_id bigint, "
                 "order_date timestamp, order_status string, total_amount decimal(10,2), "
                 "delivery_instructions string")


def food_orders_export_quoted(spark: SparkSession, data_dir: str, n_files: int = 4,
                              query: DataFrame | None = None) -> DataFrame:
    """Job: export orders as fully quoted CSV files; return the rows read back."""
    _, _, orders = _tables(spark, data_dir)
    df = (query if query is not None else orders).select(*EXPORT_COLUMNS)
    path = new_version_path(dataset_path(spark, data_dir, "food", "orders_export"))
    files.write_csv_exact(df, path, n_files)
    return files.read_csv_exact(spark, path, EXPORT_SCHEMA)


def food_orders_split_chunks(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Job: number orders by id and write n consecutive chunks, one folder each."""
    _, _, orders = _tables(spark, data_dir)
    numbered = relational.global_row_number(orders.select("order_id"), "order_id")
    total = orders.agg(F.count(F.lit(1)).alias("_r"))
    size = F.ceil(F.col("_r") / F.lit(n))
    chunks = (numbered.crossJoin(F.broadcast(total))
                      .withColumn("chunk", F.ceil(F.col("position") / size).cast("int"))
                      .drop("_r"))
    path = write_version(chunks, dataset_path(spark, data_dir, "food", "order_chunks"),
                         partition_by=["chunk"])
    return spark.read.parquet(path).select("order_id", "position", "chunk")


def customer_retention(orders: DataFrame) -> DataFrame:
    """For each month's new customers, how many of them order in every later month.

    Orders shrink to one row per customer and month first; the months without
    orders come from a calendar between each cohort and the latest month.
    """
    month = F.trunc("order_date", "month")
    active = orders.where("customer_id is not null and order_date is not null").select(
        "customer_id", month.alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    returned = active.join(first, "customer_id").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("active_customers"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    latest = active.agg(F.max("month").alias("latest"))
    calendar = sizes.crossJoin(F.broadcast(latest)).select("cohort_month", "cohort_size", F.explode(F.sequence(
        F.lit(0), F.months_between("latest", "cohort_month").cast("int"))).alias("months_since"))
    found = F.coalesce("active_customers", F.lit(0))
    return calendar.join(returned, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", found.alias("active_customers"),
        (found / F.col("cohort_size")).alias("retention"))


def food_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_retention(read_table(spark, data_dir, "food_orders"))


def migration_differences(copies: dict[str, tuple[DataFrame, DataFrame, str]], log_path: str) -> DataFrame:
    """Check migrated tables, given as source, target and key by name, against their sources.

    Returns table_name, id, difference and changed_columns of every key that
    differs, and appends both sides' row counts to the log at ``log_path``.
    """
    differences = [quality.reconcile(source, target, key).select(
        F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("id"), "difference", "changed_columns")
        for name, (source, target, key) in copies.items()]
    counts = [rows.agg(F.lit(name).alias("table_name"), F.lit(side).alias("side"), F.count("*").alias("rows"))
              for name, pair in copies.items() for side, rows in zip(("source", "target"), pair)]
    relational.union_by_name(counts).write.mode("append").parquet(log_path)
    return relational.union_by_name(differences)


def served_places(customers: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Every place where a customer or a restaurant is, once."""
    place = ["city", "state", "zip_code"]
    return relational.union_distinct([customers.select(*place), restaurants.select(*place)])


def food_served_places(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, restaurants, _ = _tables(spark, data_dir)
    return served_places(customers, restaurants)


def partner_copies(restaurants: DataFrame, path: str) -> DataFrame:
    """Write the restaurants for partners as JSON lines and as ORC; returns what differs when read back.

    A copy must hold every restaurant unchanged, so a sound export gives no rows.
    """
    spark = restaurants.sparkSession
    for kind in ("json", "orc"):
        files.write_files(restaurants, f"{path}/{kind}", kind)
    copies = {"json": files.scan_json(spark, f"{path}/json", restaurants.schema), "orc": files.scan_orc(spark, f"{path}/orc")}
    return relational.union_by_name([quality.reconcile(restaurants, copy, "restaurant_id").withColumn(
        "copy", F.lit(name)) for name, copy in copies.items()])


def restaurant_partner_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return partner_copies(_tables(spark, data_dir)[1], new_version_path(dataset_path(spark, data_dir, "food", "partner_copies")))


def food_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers' contacts for support staff, masked by named functions that any SQL of the session can use."""
    udf.sql_function(spark, "mask_email", "address STRING", "STRING",
                     "regexp_replace(address, '^.*(?=@)|^[^@]*$', '*****')")
    udf.sql_function(spark, "mask_digits", "number STRING", "STRING", "regexp_replace(number, '[0-9](?=(.*[0-9]){2})', '#')")
    return _tables(spark, data_dir)[0].select("customer_id", udf.call("mask_email", "email").alias("email"),
                                              udf.call("mask_digits", "phone").alias("phone"))


# --- reference SQL (DuckDB) ----------------------------------------------------------

DIM_CUSTOMERS_SQL = f"""
WITH o AS (SELECT customer_id, sum(total_amount) AS spend, count(*) AS n,
                  min(order_date) AS first_o, max(order_date) AS last_o
           FROM food_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
c AS (SELECT c.*, coalesce(o.spend, 0) AS spend, coalesce(o.n, 0) AS n, o.first_o, o.last_o,
             date_sub('year', c.registration_date, DATE '2025-01-01') AS years
      FROM food_customers c LEFT JOIN o USING (customer_id))
SELECT {surrogate_key_sql('customer_id')} AS customer_key, customer_id, first_name, last_name,
  first_name || ' ' || last_name AS full_name, email, phone, address, city, state, zip_code,
  CASE WHEN years <= 25 THEN '18-25' WHEN years <= 35 THEN '26-35'
       WHEN years <= 50 THEN '36-50' ELSE '50+' END AS age_group,
  CASE WHEN spend < 500 THEN 'REGULAR' WHEN spend <= 2000 THEN 'GOLD' ELSE 'PLATINUM' END AS customer_segment,
  CASE WHEN n < 5 THEN 'NEW' WHEN n <= 15 THEN 'LOYAL' ELSE 'VIP' END AS loyalty_tier,
  registration_date,
  CAST(timezone('UTC', first_o) AS DATE) AS first_order_date,
  CAST(timezone('UTC', last_o) AS DATE) AS last_order_date,
  CAST(DATE '2025-01-01' - registration_date AS INTEGER) AS customer_tenure_days,
  DATE '2025-01-01' AS start_date, true AS current_flag, 1 AS version_number
FROM c
"""

DIM_RESTAURANTS_SQL = f"""
SELECT {surrogate_key_sql('restaurant_id')} AS restaurant_key, restaurant_id, restaurant_name,
  cuisine_type, address, city, state, zip_code, phone, email FROM restaurants
"""

FACT_SQL = f"""
WITH o AS (SELECT *, timezone('UTC', order_date) AS t FROM food_orders
           WHERE customer_id IS NOT NULL AND restaurant_id IS NOT NULL),
g AS (SELECT customer_id, restaurant_id, CAST(strftime(t, '%Y%m%d') AS INTEGER) AS date_key,
             CAST(hour(t) AS INTEGER) AS preferred_order_hour, count(*) AS order_count,
             sum(total_amount)::DECIMAL(20,2) AS total_spent,
             avg(total_amount)::DECIMAL(14,6) AS avg_basket_size,
             min(t) AS any_t, max(delivery_address) AS preferred_delivery_address
      FROM o GROUP BY ALL)
SELECT {surrogate_key_sql('g.customer_id')} AS customer_key,
       {surrogate_key_sql('g.restaurant_id')} AS restaurant_key,
       g.customer_id, g.restaurant_id, date_key, order_count, total_spent, avg_basket_size,
       r.cuisine_type AS preferred_cuisine,
       CASE WHEN preferred_order_hour BETWEEN 6 AND 11 THEN 'Breakfast'
            WHEN preferred_order_hour BETWEEN 12 AND 16 THEN 'Lunch'
            WHEN preferred_order_hour BETWEEN 17 AND 21 THEN 'Dinner' ELSE 'Late Night' END AS meal_period,
       preferred_order_hour, dayname(any_t) AS preferred_order_day,
       preferred_delivery_address, NULL::DOUBLE AS avg_delivery_distance
FROM g JOIN food_customers c ON c.customer_id = g.customer_id
       JOIN restaurants r ON r.restaurant_id = g.restaurant_id
"""

ORDERS_PER_CUISINE_SQL = f"""
SELECT preferred_cuisine, count(*) AS fact_rows FROM ({FACT_SQL}) GROUP BY preferred_cuisine
"""

ITALIAN_CUSTOMERS_SQL = f"""
WITH f AS ({FACT_SQL})
SELECT f.customer_id, f.restaurant_id, date_key, preferred_order_hour, order_count, total_spent,
       c.first_name || ' ' || c.last_name AS full_name, c.email
FROM f JOIN food_customers c ON c.customer_id = f.customer_id
WHERE preferred_cuisine = 'Italian'
"""

SPEND_BY_WEEKDAY_SQL = f"""
SELECT preferred_order_day, sum(total_spent)::DECIMAL(30,2) AS total_spent
FROM ({FACT_SQL}) GROUP BY preferred_order_day ORDER BY total_spent DESC
"""

MAX_SPEND_PER_RESTAURANT_SQL = f"""
SELECT r.restaurant_name, max(f.total_spent) AS max_spent
FROM ({FACT_SQL}) f JOIN restaurants r ON r.restaurant_id = f.restaurant_id
GROUP BY r.restaurant_name
"""

MAX_SPEND_PER_RESTAURANT_CUISINE_SQL = f"""
SELECT r.restaurant_name, f.preferred_cuisine, max(f.total_spent) AS max_spent
FROM ({FACT_SQL}) f JOIN restaurants r ON r.restaurant_id = f.restaurant_id
GROUP BY r.restaurant_name, f.preferred_cuisine
"""

SPEND_PIVOT_SQL = """
WITH o AS (SELECT restaurant_id, total_amount, hour(timezone('UTC', order_date)) AS h
           FROM food_orders WHERE restaurant_id IS NOT NULL)
SELECT restaurant_id,
  sum(total_amount) FILTER (WHERE h BETWEEN 6 AND 11)::DECIMAL(20,2) AS breakfast,
  sum(total_amount) FILTER (WHERE h BETWEEN 12 AND 16)::DECIMAL(20,2) AS lunch,
  sum(total_amount) FILTER (WHERE h BETWEEN 17 AND 21)::DECIMAL(20,2) AS dinner,
  sum(total_amount) FILTER (WHERE h < 6 OR h > 21)::DECIMAL(20,2) AS late_night
FROM o GROUP BY restaurant_id
"""

ORPHANS_SQL = """
SELECT order_id, 'customer' AS "check", customer_id AS missing_id FROM food_orders o
WHERE customer_id IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM food_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT order_id, 'restaurant', restaurant_id FROM food_orders o
WHERE restaurant_id IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM restaurants r WHERE r.restaurant_id = o.restaurant_id)
"""

UPDATE_WHERE_SQL = """
SELECT order_id, customer_id, restaurant_id, order_date,
  CASE WHEN coalesce(order_status = 'Pending'
                     AND order_date < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 2 DAYS, false)
       THEN 'Cancelled' ELSE order_status END AS order_status,
  total_amount, delivery_address, payment_method, payment_status, delivery_instructions
FROM food_orders
"""

DELETE_WHERE_SQL = """
SELECT order_id, customer_id, restaurant_id, order_date, order_status, total_amount, payment_status
FROM food_orders
WHERE NOT coalesce(order_status = 'Cancelled' AND payment_status = 'Refunded', false)
"""

MASKED_SQL = """
SELECT customer_id,
  substr(first_name, 1, 2) || '*******' AS first_name,
  substr(last_name, 1, 2) || '*******' AS last_name,
  CASE WHEN email LIKE '%@%' THEN '*****@' || regexp_extract(email, '[^@]*$')
       WHEN email IS NOT NULL THEN '********' END AS email,
  '##-###-##' AS phone, sha256(address) AS address, city, state, zip_code,
  '0001-01-01' AS registration_date
FROM food_customers
"""

EXPORT_SQL = """
SELECT order_id, customer_id, restaurant_id, order_date, order_status, total_amount,
       delivery_instructions FROM food_orders
"""

SPLIT_CHUNKS_SQL = """
WITH n AS (SELECT order_id, row_number() OVER (ORDER BY order_id) AS position FROM food_orders),
s AS (SELECT ceil(count(*) / 8) AS size FROM food_orders)
SELECT order_id, position, CAST(ceil(position / size) AS INTEGER) AS chunk FROM n, s
"""

RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', order_date)) AS DATE) AS m
           FROM food_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
c AS (SELECT cohort_month, cohort_size, CAST(unnest(range(
        date_diff('month', cohort_month, (SELECT max(m) FROM a)) + 1)) AS INTEGER) AS months_since FROM s),
r AS (SELECT cohort_month, date_diff('month', cohort_month, m) AS months_since, count(*) AS n
      FROM a JOIN f USING (customer_id) GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, coalesce(n, 0) AS active_customers,
  coalesce(n, 0) / cohort_size AS retention
FROM c LEFT JOIN r USING (cohort_month, months_since)
"""

SERVED_PLACES_SQL = """
SELECT city, state, zip_code FROM food_customers UNION SELECT city, state, zip_code FROM restaurants
"""

CONTACT_LIST_SQL = """
SELECT customer_id, CASE WHEN email LIKE '%@%' THEN '*****@' || split_part(email, '@', -1)
                         WHEN email IS NOT NULL THEN '*****' END AS email,
  CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) < 3 THEN phone
       ELSE regexp_replace(regexp_extract(phone, '^(.*)([0-9][^0-9]*[0-9][^0-9]*)$', 1), '[0-9]', '#', 'g')
            || regexp_extract(phone, '^(.*)([0-9][^0-9]*[0-9][^0-9]*)$', 2) END AS phone
FROM food_customers
"""
