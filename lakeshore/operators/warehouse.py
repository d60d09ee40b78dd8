"""Warehouse maintenance over DataFrames: surrogate keys, merges, slowly
changing dimensions, change feeds, time travel, audited DML, summary refresh,
masking and layout rewrites.

Each function takes DataFrames and returns the new table state as a
DataFrame; persisting it is a separate step (see ``write_version``).  There
is no table format underneath: a new state is written to a fresh folder and
readers take the latest complete one, so a path is never overwritten while
it is being read.
"""

from __future__ import annotations

import datetime as dt
import getpass
import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import path_exists

ROWS_PER_FILE = 1_000_000
OPEN_END = "9999-12-31 00:00:00"


# --- keys ---------------------------------------------------------------------

def null_safe_equal(cols: Sequence[str], left: str, right: str) -> Column:
    """True when every column is equal between two aliases, NULL == NULL."""
    return reduce(and_, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols))


# --- merges -------------------------------------------------------------------

def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 update_cols: Sequence[str] | None = None) -> DataFrame:
    """Update matched rows (all or some columns), insert the rest, keep others.

    ``source`` must hold one row per key (dedupe it first).  A full outer
    join on the key, in which NULLs match, decides per row; columns outside ``update_cols`` keep
    the target's value on a match.
    """
    cols = target.columns
    upd = set(cols if update_cols is None else update_cols) - set(keys)
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    s = source.withColumn("_in_source", F.lit(True)).alias("s")
    j = t.join(s, null_safe_equal(keys, "t", "s"), "full")
    s_present, t_present = F.col("_in_source").isNotNull(), F.col("_in_target").isNotNull()
    out = []
    for c in cols:
        if c in keys:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
        elif c in upd and c in source.columns:
            out.append(F.when(s_present, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in source.columns:
            out.append(F.when(t_present, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return j.select(*out)


def merge_insert_only(target: DataFrame, source: DataFrame,
                      keys: Sequence[str]) -> DataFrame:
    """Insert source rows whose key is not in the target; never update.

    NULL keys match each other, so a rerun inserts nothing.
    """
    new = source.alias("s").join(target.select(*keys).alias("t"), null_safe_equal(keys, "t", "s"), "left_anti")
    return target.unionByName(new.select(*target.columns))


def scd1_replay(images: DataFrame, key: str, attrs: Sequence[str],
                order: Sequence[str], stamp: str) -> DataFrame:
    """Type 1 state after applying images in ``order`` per ``key``.

    ``images`` holds one image per key and load (a file, a batch).  The state
    after each load equals that load's image, so a load changes a key exactly
    when its image differs null-safely from the key's previous image.  The
    result keeps the last image with ``update_timestamp`` = ``stamp`` of the
    last load that really changed it.  Per-key work is bounded by the number
    of loads, however hot the key.
    """
    marked = mark_changes(images, key, attrs, order)
    w_last = F.struct(*[F.col(o) for o in order])
    changed_stamp = F.when(F.col("_changed"), F.col(stamp))
    return (marked.groupBy(key)
                  .agg(F.max_by(F.struct(*[F.col(a) for a in attrs]), w_last).alias("_img"),
                       F.max(changed_stamp).alias("update_timestamp"))
                  .select(key, *[F.col(f"_img.{a}").alias(a) for a in attrs],
                          "update_timestamp"))


def mark_changes(images: DataFrame, key: str, attrs: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Flag each image that differs null-safely from the key's previous one."""
    w = Window.partitionBy(key).orderBy(*[F.col(o) for o in order])
    prev = F.lag(F.struct(*[F.col(a) for a in attrs])).over(w)
    same = F.lit(True)
    for i, a in enumerate(attrs):
        same = same & F.col("_prev")[a].eqNullSafe(F.col(a))
    return (images.withColumn("_prev", prev)
                  .withColumn("_changed", F.col("_prev").isNull() | ~same)
                  .drop("_prev"))


def scd2_from_images(images: DataFrame, key: str, attrs: Sequence[str],
                     order: Sequence[str], stamp: str) -> DataFrame:
    """Type 2 history: one version per effective change of a key.

    A version starts at the ``stamp`` of the load that changed the key and
    ends at the next version's start; the open version ends ``9999-12-31``
    and is the only current one.  Intervals touch end to start and never
    overlap.
    """
    changes = mark_changes(images, key, attrs, order).where("_changed")
    w = Window.partitionBy(key).orderBy("start_time")
    open_end = F.lit(OPEN_END).cast("timestamp")
    return (changes.select(key, *attrs, F.col(stamp).alias("start_time"))
                   .withColumn("end_time", F.coalesce(F.lead("start_time").over(w), open_end))
                   .withColumn("is_current", F.col("end_time") == open_end))


def change_feed(before: DataFrame, after: DataFrame, key: str,
                attrs: Sequence[str]) -> DataFrame:
    """Net change rows between two snapshots of a table.

    New key: one INSERT (after image, ``is_update`` false).  Removed key: one
    DELETE (before image, false).  Changed key: DELETE of the before image
    and INSERT of the after image, both ``is_update`` true.  One full outer
    join on the key; the pair is produced by exploding an array of images.
    """
    cols = [key] + list(attrs)
    b, a = (side.select(F.struct(*cols).alias(name)) for side, name in ((before, "before"), (after, "after")))
    return change_rows(b.join(a, F.col(f"before.{key}") == F.col(f"after.{key}"), "full"), cols)


def change_rows(pairs: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Net change rows of ``pairs``: structs ``before`` and ``after`` of one key each, NULL where it is absent."""
    def row(side: str, action: str, is_update: bool) -> Column:
        return F.struct(F.col(side).alias("img"), F.lit(action).alias("action"), F.lit(is_update).alias("is_update"))

    old, new = F.col("before").isNotNull(), F.col("after").isNotNull()
    rows = (F.when(new & ~old, F.array(row("after", "INSERT", False)))
             .when(old & ~new, F.array(row("before", "DELETE", False)))
             .when(~null_safe_equal(cols, "before", "after"),
                   F.array(row("before", "DELETE", True), row("after", "INSERT", True))))
    return (pairs.select(F.explode(rows).alias("r"))
             .select(*[F.col(f"r.img.{c}").alias(c) for c in cols], "r.action", "r.is_update"))


def apply_change_feed(before: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Apply net change rows to a snapshot (the inverse of ``change_feed``)."""
    cols = before.columns
    touched = feed.select(key).distinct()
    kept = before.join(touched, on=key, how="left_anti")
    inserted = feed.where(F.col("action") == "INSERT").select(*cols)
    return kept.unionByName(inserted)


def state_as_of(history: DataFrame, point: str | Column, key: str) -> DataFrame:
    """Versions valid at ``point``: ``start_time <= point < end_time``."""
    p = F.lit(point).cast("timestamp") if isinstance(point, str) else point
    return history.where((F.col("start_time") <= p) & (p < F.col("end_time")))


def restore_as_of(history: DataFrame, key: str, attrs: Sequence[str],
                  point: str, as_of: str) -> DataFrame:
    """Undo later changes: reopen each key with its image at ``point``.

    A key whose current image differs from its image at ``point`` gets its
    current version closed at ``as_of`` and a new current version with the
    old image.  A key that did not exist at ``point`` is closed with no new
    version.  History is kept; nothing is deleted.
    """
    at = F.lit(as_of).cast("timestamp")
    then = (state_as_of(history, point, key)
            .select(key, *[F.col(a).alias(f"_then_{a}") for a in attrs],
                    F.lit(True).alias("_existed")))
    cur = history.join(then, on=key, how="left")
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.col(f"_then_{a}"))
    close = F.col("is_current") & (F.col("_existed").isNull() | ~same)
    closed = cur.withColumns({
        "end_time": F.when(close, at).otherwise(F.col("end_time")),
        "is_current": F.when(close, F.lit(False)).otherwise(F.col("is_current")),
        "_reopen": close & F.col("_existed").isNotNull()})
    base = closed.select(*history.columns)
    reopened = (closed.where("_reopen")
                .select(key, *[F.col(f"_then_{a}").alias(a) for a in attrs],
                        at.alias("start_time"),
                        F.lit(OPEN_END).cast("timestamp").alias("end_time"),
                        F.lit(True).alias("is_current")))
    return base.unionByName(reopened.select(*history.columns))


# --- DML ----------------------------------------------------------------------

def update_where(df: DataFrame, assignments: Mapping[str, Column | object],
                 predicate: Column) -> tuple[DataFrame, Column]:
    """UPDATE ... SET ... WHERE as one projection.

    Returns the new rows and a boolean column marking changed rows (true
    only where the predicate is true, never where it is NULL).  Empty
    assignments are rejected.
    """
    if not assignments:
        raise ValueError("UPDATE needs at least one assignment")
    hit = F.coalesce(predicate, F.lit(False))
    new = {c: F.when(hit, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(c))
           for c, v in assignments.items()}
    return df.withColumn("_hit", hit).withColumns(new), F.col("_hit")


def delete_where(df: DataFrame, predicate: Column | None) -> DataFrame:
    """DELETE ... WHERE: keep rows where the predicate is not true.

    The predicate is mandatory; a NULL outcome keeps the row.
    """
    if predicate is None:
        raise ValueError("DELETE needs a predicate")
    return df.where(~F.coalesce(predicate, F.lit(False)))


def audit_row(spark: SparkSession, audit_id: int, job_name: str,
              target_table: str, start: dt.datetime, end: dt.datetime,
              inserted: int, updated: int, deleted: int, status: str,
              error: str | None) -> DataFrame:
    """One load-audit record (a single row built from load metadata)."""
    schema = ("audit_id bigint, job_name string, target_table string, "
              "load_start_time timestamp, load_end_time timestamp, "
              "records_inserted bigint, records_updated bigint, "
              "records_deleted bigint, load_status string, error_message string, "
              "executed_by string")
    return spark.createDataFrame(
        [(audit_id, job_name, target_table, start, end, inserted, updated,
          deleted, status, error, getpass.getuser())], schema)


def overwrite_days(rows: DataFrame, path: str, day: str, within: Column) -> None:
    """Replace the days that meet ``within`` in the table at ``path``, partitioned by column ``day``.

    A day that lost all its rows is replaced by a single row of NULLs, which
    readers leave out.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        days = spark.read.parquet(path).where(within).select(day).distinct().collect()
        old = spark.createDataFrame([(d[0],) for d in days], f"{day} date")
        rows = rows.unionByName(old.join(rows.select(day).distinct(), day, "left_anti"), allowMissingColumns=True)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day).parquet(path))


# --- summaries, masking, layout -------------------------------------------------

def refresh_summary(summary: DataFrame, base_after: DataFrame,
                    touched_groups: DataFrame, group: str,
                    summarize) -> DataFrame:
    """Refresh a grouped summary after an update, recomputing touched groups.

    min and max cannot be retracted, so each touched group is recomputed from
    the updated base rows of that group only (a semi join prunes the rest);
    untouched groups keep their summary rows.  Group keys match null-safely,
    so a NULL group is refreshed like any other.
    """
    touched = touched_groups.select(F.col(group).alias("_touched"))

    def hit(df: DataFrame) -> Column:
        return df[group].eqNullSafe(touched["_touched"])

    keep = summary.join(touched, hit(summary), how="left_anti")
    redo = summarize(base_after.join(touched, hit(base_after), how="left_semi"))
    return keep.unionByName(redo)


def date_dimension(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day in ``[start, end]`` with calendar attributes (ISO week)."""
    days = spark.sql(
        f"SELECT explode(sequence(DATE'{start}', DATE'{end}', INTERVAL 1 DAY)) AS date")
    return days.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"),
        "date",
        F.dayofmonth("date").alias("day"), F.month("date").alias("month"),
        F.year("date").alias("year"), F.weekofyear("date").alias("week"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.quarter("date").alias("quarter"))


def cluster_rewrite(df: DataFrame, by: str, sort_by: Sequence[str],
                    n_parts: int | None = None) -> DataFrame:
    """Lay rows out so each output file holds a contiguous range of ``by``.

    Range partitioning on ``by`` followed by a per-partition sort gives files
    whose min/max statistics are narrow, so a filter on ``by`` skips files.
    The sort columns join the range key, so a very busy ``by`` value is split
    over several files rather than written by one task.  Without ``n_parts``,
    ``df`` is counted to give each file about a million rows; pass stored rows.
    """
    parts = n_parts or max(1, math.ceil(df.count() / ROWS_PER_FILE))
    return df.repartitionByRange(parts, by, *sort_by).sortWithinPartitions(by, *sort_by)


# --- audited loads -------------------------------------------------------------

def audited_write(spark: SparkSession, audit_path: str, job_name: str,
                  target_table: str, df: DataFrame, write,
                  updated: Column | None = None,
                  deleted_from: DataFrame | None = None,
                  raise_errors: bool = True) -> DataFrame:
    """Run ``write(observed_df)`` and append one audit row for it.

    Row counts come from a Spark ``Observation`` on the written DataFrame,
    so the load is not scanned a second time.  ``updated`` is a boolean
    column counted as updated rows; ``deleted_from`` is the input whose
    row count minus the written rows gives deleted rows.  A failing load
    still gets its audit row (status FAILED with the error) before the
    error is raised again, or instead of that if ``raise_errors`` is false.
    """
    from pyspark.sql import Observation

    obs = Observation(f"audit_{job_name}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if updated is not None:
        metrics.append(F.count_if(updated).alias("updated"))
    observed = df.observe(obs, *metrics)
    start = dt.datetime.now(dt.timezone.utc)
    status, error = "SUCCESS", None
    try:
        write(observed)
    except Exception as exc:  # logged in the audit row
        status, error = "FAILED", str(exc)
    end = dt.datetime.now(dt.timezone.utc)
    got = obs.get if status == "SUCCESS" else {}
    rows = int(got.get("rows", 0))
    upd = int(got.get("updated", 0)) if updated is not None else 0
    deleted = 0
    if deleted_from is not None and status == "SUCCESS":
        deleted = deleted_from.count() - rows
    inserted = 0 if (updated is not None or deleted_from is not None) else rows
    audit_id = int(start.timestamp() * 1_000_000)
    row = audit_row(spark, audit_id, job_name, target_table, start, end,
                    inserted, upd, deleted, status, error)
    row.write.mode("append").parquet(audit_path)
    if error is not None and raise_errors:
        raise RuntimeError(f"load {job_name} failed: {error}")
    return row
