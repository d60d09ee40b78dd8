"""Air-quality stream: decode text readings, enrich them into JSON files,
and monitor ingestion with per-minute counts, dashboards and per-batch
delivery summaries.

Readings arrive in arrival order with every field as text.  Enrichment is
stateless, so it runs as a real stream into a JSON file sink; the counting
jobs are windowed aggregates over ``arrival_time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import relational
from ..session import complete_versions, dataset_path, path_exists, read_table, write_version
from ..streaming.core import read_table_stream, run_available

ENRICHED_SCHEMA = (
    "location_id string, location_name string, parameter_of_aqi string, "
    "parameter_upper string, value double, converted_value double, unit string, "
    "measured_at timestamp, latitude double, longitude double, country_iso string, "
    "is_monitor boolean, arrival_time timestamp")

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _flag(c: str) -> Column:
    return F.when(F.col(c) == "true", True).when(F.col(c) == "false", False)


def enrich(readings: DataFrame, *kept: str, factor: float = 1.8, offset: float = 32.0) -> DataFrame:
    """Typed readings with the upper-cased parameter and a linear conversion.

    Nothing is filtered: empty or non-numeric values become NULL, the -999
    sentinel is kept as a number.  Columns named in ``kept`` stay as they are.
    """
    value = F.col("value_of_aqi").try_cast("double")
    return readings.select(
        "location_id", "location_name", "parameter_of_aqi",
        F.upper("parameter_of_aqi").alias("parameter_upper"),
        value.alias("value"), (value * factor + offset).alias("converted_value"),
        "unit", F.col("datetime_utc").try_cast("timestamp").alias("measured_at"),
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
        F.when(F.col("country_iso") != "", F.col("country_iso")).alias("country_iso"),
        _flag("is_monitor").alias("is_monitor"), "arrival_time", *kept)


def aqi_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job: readings to rolling JSON files, exactly once via checkpoint."""
    stream = read_table_stream(spark, data_dir, "aqi_readings")
    sink = dataset_path(spark, data_dir, "aqi", "enriched_json")
    run_available(enrich(stream), sink, dataset_path(spark, data_dir, "checkpoints", "aqi_enrich"),
                  fmt="json", options={**JSON_OPTIONS, "maxRecordsPerFile": "100000"})
    return spark.read.schema(ENRICHED_SCHEMA).options(**JSON_OPTIONS).json(sink)


MINUTE_COUNT_SCHEMA = "window_start timestamp, window_end timestamp, record_count bigint"


def minute_counts(readings: DataFrame) -> DataFrame:
    """Messages per epoch-aligned one-minute window of arrival time."""
    return (readings.groupBy(F.window("arrival_time", "1 minute").alias("w"))
                    .agg(F.count(F.lit(1)).alias("record_count"))
                    .select(F.col("w.start").alias("window_start"),
                            F.col("w.end").alias("window_end"), "record_count"))


def stream_minute_counts(readings: DataFrame, sink: str, checkpoint: str,
                         delay: str = "5 seconds") -> DataFrame:
    """Count a stream of readings; each window is appended to ``sink`` once, when it closes.

    Returns the closed windows and those still open after the last reading,
    which are read from the stream's state and stay there for the next run.
    """
    spark = readings.sparkSession
    run_available(minute_counts(readings.withWatermark("arrival_time", delay)), sink, checkpoint)
    closed = spark.read.schema(MINUTE_COUNT_SCHEMA).parquet(sink)
    if not path_exists(spark, f"{checkpoint}/state"):
        return closed
    open_ = spark.read.format("statestore").load(checkpoint).select(
        F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
        F.col("value.count").alias("record_count"))
    return closed.unionByName(open_)


def aqi_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job: messages per minute of arrival, the last minute included."""
    return stream_minute_counts(read_table_stream(spark, data_dir, "aqi_readings"),
                                dataset_path(spark, data_dir, "aqi", "minute_counts"),
                                dataset_path(spark, data_dir, "checkpoints", "aqi_minute_counts"))


def aqi_latest_window_counts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    counts = minute_counts(read_table(spark, data_dir, "aqi_readings"))
    return relational.top_k(counts, [F.desc("window_end")], n).select("window_end", "record_count")


def aqi_ingest_rate_by_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = minute_counts(read_table(spark, data_dir, "aqi_readings"))
    step = 300 * 1_000_000
    bin_start = F.timestamp_micros(F.floor(F.unix_micros("window_end") / step) * step)
    return counts.groupBy(bin_start.alias("bin_start")).agg(
        F.max("record_count").alias("max_count"), F.min("record_count").alias("min_count"),
        F.avg("record_count").alias("avg_count"))


def delivery_batches(readings: DataFrame, seconds: int = 60) -> DataFrame:
    """Messages per delivery batch of ``seconds`` of arrival time, zeros included.

    Batches span from the first to the last arrival; a batch with no message
    gets an explicit zero row.  The batch grid comes from a one-row aggregate
    and grows with the time span, not with the number of messages.
    """
    step = seconds * 1_000_000
    idx = F.floor(F.unix_micros("arrival_time") / step).cast("bigint")
    counts = readings.groupBy(idx.alias("batch_index")).agg(F.count(F.lit(1)).alias("message_count"))
    span = counts.agg(F.min("batch_index").alias("lo"), F.max("batch_index").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("batch_index"))
    return (grid.join(counts, on="batch_index", how="left")
                .select(F.timestamp_micros(F.col("batch_index") * step).alias("batch_start"),
                        F.timestamp_micros((F.col("batch_index") + 1) * step).alias("batch_end"),
                        F.coalesce("message_count", F.lit(0)).cast("bigint").alias("message_count")))


def record_batch_summary(summary_path: str):
    """A ``foreachBatch`` handler storing one count row per delivered batch.

    Empty batches get a row with count 0.  Each batch has a folder of its own,
    named by its id, so a replayed batch is recognised and adds nothing.
    """
    def handler(batch: DataFrame, batch_id: int) -> None:
        if batch_id in complete_versions(batch.sparkSession, summary_path, "batch_id"):
            return
        (batch.agg(F.count(F.lit(1)).alias("message_count"))
              .select("message_count", F.current_timestamp().alias("recorded_at"))
              .write.mode("append").parquet(f"{summary_path}/batch_id={batch_id}"))
    return handler


def aqi_delivery_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    path = write_version(delivery_batches(read_table(spark, data_dir, "aqi_readings")),
                         dataset_path(spark, data_dir, "aqi", "delivery_batches"))
    return spark.read.parquet(path)


def daily_by_station(readings: DataFrame, no_value: float = -999.0) -> DataFrame:
    """Readings, valid ones, hours covered, mean and maximum per station, pollutant, unit and local day."""
    day = F.try_to_date(F.substring("datetime_local", 1, 10), "yyyy-MM-dd")
    value = F.when(~F.isnan("value") & (F.abs("value") < float("inf")) & (F.col("value") != no_value), F.col("value"))
    return (enrich(readings.distinct(), "datetime_local").withColumns({"local_date": day, "valid": value})
            .where("local_date is not null").groupBy("location_id", "parameter_upper", "unit", "local_date").agg(
        F.count("*").alias("readings"), F.count("valid").alias("valid_readings"),
        F.count_distinct(F.when(F.col("valid").isNotNull(), F.date_trunc("hour", "measured_at"))).alias("hours_covered"),
        F.avg("valid").alias("mean_value"), F.max("valid").alias("max_value")))


def aqi_daily_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_by_station(read_table(spark, data_dir, "aqi_readings"))


#: Levels in micrograms per cubic metre above which a warning is due.
PARTICLE_LIMITS = {"PM25": 60.0, "PM10": 100.0}


def pollution_episodes(readings: DataFrame, limits: dict[str, float] | None = None, no_value: float = -999.0) -> DataFrame:
    """Longest runs of hours in which a station's mean level stayed above the pollutant's limit.

    Hours without a reading are skipped, so they don't end an episode.
    ``ended`` tells whether a later hour has a level.  Readings shrink to one
    row per station and hour before they are put in order.
    """
    limit = F.create_map(*(F.lit(x) for pair in (limits or PARTICLE_LIMITS).items() for x in pair))
    station = ["location_id", "parameter_upper"]
    valid = (F.col("measured_at").isNotNull() & (F.col("unit") == "µg/m³") & ~F.isnan("value")
             & (F.abs("value") < float("inf")) & (F.col("value") != no_value))
    levels = (enrich(readings.distinct()).withColumn("limit", limit[F.col("parameter_upper")])
              .where(F.col("limit").isNotNull() & valid)
              .groupBy(*station, "limit", F.date_trunc("hour", "measured_at").alias("hour"))
              .agg(F.avg("value").alias("level")))
    in_order = Window.partitionBy(*station).orderBy("hour")
    runs = levels.withColumns({
        "over": F.col("level") > F.col("limit"), "last": F.max("hour").over(Window.partitionBy(*station)),
        "run": F.count_if(F.col("level") <= F.col("limit")).over(in_order)})
    return runs.where("over").groupBy(*station, "run").agg(
        F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"), F.count("*").alias("hours_over"),
        F.max("level").alias("peak_level"), F.avg("level").alias("mean_level"),
        (F.max("hour") < F.max("last")).alias("ended")).drop("run")


def aqi_pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pollution_episodes(read_table(spark, data_dir, "aqi_readings"))


# --- reference SQL (DuckDB) ----------------------------------------------------------

ENRICH_SQL = """
SELECT location_id, location_name, parameter_of_aqi, upper(parameter_of_aqi) AS parameter_upper,
  TRY_CAST(value_of_aqi AS DOUBLE) AS value, TRY_CAST(value_of_aqi AS DOUBLE) * 1.8 + 32 AS converted_value,
  unit, TRY_CAST(datetime_utc AS TIMESTAMPTZ) AS measured_at,
  TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude,
  nullif(country_iso, '') AS country_iso,
  CASE WHEN is_monitor = 'true' THEN true WHEN is_monitor = 'false' THEN false END AS is_monitor,
  arrival_time
FROM aqi_readings
"""

MINUTE_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, arrival_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
  time_bucket(INTERVAL 1 MINUTE, arrival_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 MINUTE AS window_end,
  count(*) AS record_count
FROM aqi_readings GROUP BY 1, 2
"""

LATEST_WINDOW_COUNTS_SQL = f"""
SELECT window_end, record_count FROM ({MINUTE_COUNTS_SQL}) ORDER BY window_end DESC LIMIT 20
"""

INGEST_RATE_SQL = f"""
SELECT to_timestamp(floor(epoch_us(window_end) / 300000000) * 300) AS bin_start,
  max(record_count) AS max_count, min(record_count) AS min_count, avg(record_count) AS avg_count
FROM ({MINUTE_COUNTS_SQL}) GROUP BY 1
"""

DELIVERY_BATCHES_SQL = """
WITH c AS (SELECT CAST(floor(epoch_us(arrival_time) / 60000000) AS BIGINT) AS b, count(*) AS n
           FROM aqi_readings GROUP BY 1),
g AS (SELECT unnest(range((SELECT min(b) FROM c), (SELECT max(b) FROM c) + 1)) AS b)
SELECT to_timestamp(g.b * 60) AS batch_start, to_timestamp((g.b + 1) * 60) AS batch_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS message_count
FROM g LEFT JOIN c USING (b)
"""

DAILY_BY_STATION_SQL = """
WITH r AS (SELECT DISTINCT * FROM aqi_readings),
v AS (SELECT location_id, upper(parameter_of_aqi) AS parameter_upper, unit,
             TRY_CAST(left(datetime_local, 10) AS DATE) AS local_date, TRY_CAST(datetime_utc AS TIMESTAMPTZ) AS moment,
             CASE WHEN isfinite(TRY_CAST(value_of_aqi AS DOUBLE)) AND TRY_CAST(value_of_aqi AS DOUBLE) <> -999
                  THEN TRY_CAST(value_of_aqi AS DOUBLE) END AS value FROM r)
SELECT location_id, parameter_upper, unit, local_date, count(*) AS readings, count(value) AS valid_readings,
  count(DISTINCT date_trunc('hour', moment)) FILTER (WHERE value IS NOT NULL) AS hours_covered,
  avg(value) AS mean_value, max(value) AS max_value
FROM v WHERE local_date IS NOT NULL GROUP BY ALL
"""

EPISODES_SQL = """
WITH v AS (SELECT DISTINCT * FROM aqi_readings),
l AS (SELECT location_id, upper(parameter_of_aqi) AS parameter_upper,
             date_trunc('hour', TRY_CAST(datetime_utc AS TIMESTAMPTZ)) AS hour, avg(TRY_CAST(value_of_aqi AS DOUBLE)) AS level
      FROM v WHERE upper(parameter_of_aqi) IN ('PM25', 'PM10') AND unit = 'µg/m³'
        AND TRY_CAST(datetime_utc AS TIMESTAMPTZ) IS NOT NULL AND isfinite(TRY_CAST(value_of_aqi AS DOUBLE))
        AND TRY_CAST(value_of_aqi AS DOUBLE) <> -999 GROUP BY ALL),
r AS (SELECT *, level > CASE parameter_upper WHEN 'PM25' THEN 60 ELSE 100 END AS high,
             max(hour) OVER (PARTITION BY location_id, parameter_upper) AS final FROM l),
g AS (SELECT *, count(*) FILTER (WHERE NOT high) OVER (PARTITION BY location_id, parameter_upper ORDER BY hour) AS run FROM r)
SELECT location_id, parameter_upper, min(hour) AS start_hour, max(hour) AS end_hour, count(*) AS hours_over,
  max(level) AS peak_level, avg(level) AS mean_level, max(hour) < max(final) AS ended
FROM g WHERE high GROUP BY location_id, parameter_upper, run
"""
