"""Load chosen folders of landed quote files by column position.

Files lie in one folder per delivery (``folder=<name>``) and start with a header
line, whose names don't matter.  Lines without a readable time are kept as
text beside the table, and a report says per folder how the load went.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import relational
from ..sources.files import new_files_only
from ..streaming.commits import TableGroup

FIELDS = ["symbol", "price", "change", "percent_change", "volume", "timestamp"]
NO_VALUE = ["", "N/A"]
DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"


def folder_lines(group: TableGroup, root: str, contains: str) -> DataFrame:
    """Lines after the header, with their folder and file; only matching folders are read.

    A separator that no line holds makes the reader return each line as it is.
    """
    reader = group.spark.read.schema("line string, folder string").options(header="true", sep="\u0001", quote="")
    return (reader.csv(root).select("line", F.coalesce("folder", F.lit("")).alias("folder"),
                                    F.col("_metadata.file_path").alias("file"))
            .where(F.col("folder").contains(contains)))


def typed(lines: DataFrame) -> DataFrame:
    """``lines`` with their fields in the declared types; NULL where a field holds no such value."""
    fields = F.from_csv("line", ", ".join(f"{name} string" for name in FIELDS), {"escape": '"'})
    split = lines.withColumn("f", fields).select(*lines.columns, *(
        F.when(~F.col(f"f.{name}").isin(NO_VALUE), F.col(f"f.{name}")).alias(name) for name in FIELDS))
    return split.withColumns({
        "price": F.col("price").try_cast("double"), "change": F.col("change").try_cast("double"),
        "percent_change": F.regexp_replace("percent_change", "%$", "").try_cast("double"),
        "volume": F.col("volume").try_cast("bigint"),
        "ts": F.when(F.col("timestamp").rlike(DATE_TIME), F.col("timestamp").try_cast("timestamp"))})


def load_tick_folders(group: TableGroup, root: str, contains: str = "") -> None:
    """Load the new files in all folders below ``root`` whose name ``contains`` a text.

    Writes the tables ``ticks``, ``rejected`` (lines as text), ``files`` and
    ``report``; they are committed together, so no file is ever loaded twice.
    """
    lines = new_files_only(folder_lines(group, root, contains), group.appended("files"), "file")
    if lines.isEmpty():
        return
    rows = typed(lines)
    loaded = F.col("ts").isNotNull()
    read, accepted = F.col("lines_read"), F.col("lines_loaded")
    report = rows.groupBy("folder").agg(
        F.count("*").alias("lines_read"), F.count_if(loaded).alias("lines_loaded"),
        F.count_if(~loaded).alias("lines_rejected"), F.sum(F.when(loaded, F.col("volume"))).alias("volume_loaded"),
        F.avg(F.when(loaded, F.col("percent_change"))).alias("avg_percent"),
    ).withColumn("status", relational.case_bands(
        accepted, [(accepted == read, "LOADED"), (accepted == 0, "LOAD_FAILED")], "PARTIALLY_LOADED"))
    group.commit(uuid.uuid4().hex, lambda: {
        "ticks": rows.where(loaded).select("folder", *FIELDS[:-1], "ts"),
        "rejected": rows.where(~loaded).select("folder", "file", "line"),
        "files": lines.select("file").distinct(), "report": report})


# --- reference SQL (DuckDB) ----------------------------------------------------------

FOLDER_REPORT_SQL = r"""
WITH l AS (SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS folder, volume,
                  TRY_CAST(regexp_replace(percent_change, '%$', '') AS DOUBLE) AS pct,
                  TRY_CAST("timestamp" AS TIMESTAMP) IS NOT NULL AS ok FROM ticks)
SELECT folder, count(*) AS lines_read, count(*) FILTER (WHERE ok) AS lines_loaded,
  count(*) FILTER (WHERE NOT ok) AS lines_rejected, CAST(sum(volume) FILTER (WHERE ok) AS BIGINT) AS volume_loaded,
  avg(pct) FILTER (WHERE ok) AS avg_percent,
  CASE WHEN bool_and(ok) THEN 'LOADED' WHEN NOT bool_or(ok) THEN 'LOAD_FAILED' ELSE 'PARTIALLY_LOADED' END AS status
FROM l GROUP BY folder
"""
