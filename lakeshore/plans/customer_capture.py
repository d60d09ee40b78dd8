"""Customer change capture as a running job.

Each trigger takes the files that landed, skips those loaded before, and
merges the rest into the current table (type 1) and the history (type 2).  It
also logs what each file changed.  All of this becomes visible with one commit,
so the tables never disagree and a restart loses and repeats nothing.

A version that a later one closed never changes again, so history is stored
as closed versions, which are only added, beside the current table, which holds
the open ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import warehouse
from ..session import cut_lineage
from ..sources.files import ingest_new_files, landed_files, new_files_only
from ..streaming.commits import TableGroup
from ..streaming.core import run_foreach_batch
from .customers import ATTRS, FEED_SCHEMA, FILE_ORDER, file_images, ingest_once

LOG_COLUMNS = ["file_name", "landed_at", "rows_loaded", "customers", "inserted", "updated", "unchanged"]
_BEFORE_ALL = "0001-01-01 00:00:00"


def known_images(current: DataFrame, customers: DataFrame) -> DataFrame:
    """The current rows of ``customers`` as images that precede every file."""
    return current.join(customers, "customer_id", "left_semi").select(
        "customer_id", *ATTRS, F.lit("").alias("file_name"), F.lit(0).alias("file_row"),
        F.lit(_BEFORE_ALL).cast("timestamp").alias("landed_at"), F.col("update_timestamp").alias("start_time"))


def apply_files(group: TableGroup, batch: DataFrame) -> dict[str, DataFrame]:
    """The tables of ``group`` after the new files of ``batch``, in file order.

    ``current`` is written whole; ``closed`` and ``log`` get only what is new.
    """
    rows = cut_lineage(new_files_only(ingest_once(batch), group.appended("log"), "file_name"))
    images = file_images(rows).withColumn("start_time", F.col("landed_at"))
    current = group.latest("current")
    if current is not None:
        images = images.unionByName(known_images(current, rows.select("customer_id")))
    per_customer = Window.partitionBy("customer_id").orderBy(*FILE_ORDER)
    marked = cut_lineage(warehouse.mark_changes(images, "customer_id", ATTRS, FILE_ORDER)
                         .withColumn("_first", F.row_number().over(per_customer) == 1))

    changes = marked.where("file_row > 0").groupBy("file_name").agg(
        F.count("*").alias("customers"), F.count_if("_first").alias("inserted"),
        F.count_if(F.col("_changed") & ~F.col("_first")).alias("updated"),
        F.count_if(~F.col("_changed")).alias("unchanged"))
    log = rows.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"), F.count_distinct("file_row").alias("rows_loaded")
    ).join(changes, "file_name").select(*LOG_COLUMNS)

    versions = marked.where("_changed").select(
        "customer_id", *ATTRS, "start_time", F.lead("start_time").over(per_customer).alias("end_time"))
    after = versions.where("end_time is null").select(
        "customer_id", *ATTRS, F.col("start_time").alias("update_timestamp"))
    if current is not None:
        after = after.unionByName(current.join(rows, "customer_id", "left_anti"))
    return {"current": after, "closed": versions.where("end_time is not null"), "log": log}


def history(group: TableGroup) -> DataFrame:
    """All versions of all customers, with their validity intervals."""
    open_ = group.latest("current").withColumnRenamed("update_timestamp", "start_time").withColumns({
        "end_time": F.lit(warehouse.OPEN_END).cast("timestamp"), "is_current": F.lit(True)})
    return open_.unionByName(group.appended("closed").withColumn("is_current", F.lit(False)))


def capture_files(spark: SparkSession, landing: str, base: str, checkpoint: str, fmt: str = "csv",
                  archive: str | None = None, **options: str) -> TableGroup:
    """Apply all files that landed under ``landing`` since the last run; returns the tables.

    Files that arrive in different triggers must land in file order; the
    number of files per trigger (``maxFilesPerTrigger``) is free.
    """
    group = TableGroup(spark, base)
    stream = landed_files(spark, landing, FEED_SCHEMA, fmt, archive, **options)
    run_foreach_batch(stream, checkpoint, group.batch_handler(lambda batch: apply_files(group, batch)))
    return group


def stage_files(spark: SparkSession, landing: str, base: str, checkpoint: str, fmt: str = "csv",
                archive: str | None = None, **options: str) -> DataFrame:
    """Load every landed file once into staging, one row per line."""
    stream = landed_files(spark, landing, FEED_SCHEMA, fmt, archive, **options)
    return ingest_once(ingest_new_files(stream, base, checkpoint)).select(
        "customer_id", *ATTRS, "file_name", "file_row", "landed_at")


# --- reference SQL (DuckDB) ----------------------------------------------------------

CAPTURE_LOG_SQL = f"""
WITH f AS (SELECT * FROM customer_feed QUALIFY row_number() OVER (PARTITION BY file_name, file_row) = 1),
img AS (SELECT * FROM f
        QUALIFY row_number() OVER (PARTITION BY customer_id, file_name ORDER BY file_row DESC) = 1),
m AS (SELECT file_name, row_number() OVER w AS n,
             ({" OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in ATTRS)}) AS changed
      FROM img WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at, file_name))
SELECT file_name, landed_at, rows_loaded, customers, inserted, updated, unchanged
FROM (SELECT file_name, landed_at, count(*) AS rows_loaded FROM f GROUP BY ALL)
JOIN (SELECT file_name, count(*) AS customers, count(*) FILTER (WHERE n = 1) AS inserted,
             count(*) FILTER (WHERE n > 1 AND changed) AS updated,
             count(*) FILTER (WHERE n > 1 AND NOT changed) AS unchanged FROM m GROUP BY ALL) USING (file_name)
"""
