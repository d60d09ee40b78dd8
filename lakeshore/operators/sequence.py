"""Ordered per-key computations that stay balanced when one key is hot.

A window partitioned by a key alone sends every row of that key to one
task; a key holding a third of the data would then run in one task.  These
helpers split each key's sequence into time segments (for example one hour),
compute inside each segment with a window partitioned by (key, segment), and
stitch segment boundaries together through a small table of one row per
segment.  The result equals the plain per-key window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _seg_window(key: str, seg: str, order: Sequence[str]):
    return Window.partitionBy(key, seg).orderBy(*[F.col(o) for o in order])


def segmented_lag(df: DataFrame, key: str, seg: Column, order: Sequence[str],
                  value: str, out: str) -> DataFrame:
    """``lag(value)`` per ``key`` in ``order``, computed per segment.

    ``seg`` must be non-decreasing along ``order`` (a truncation of the
    leading order column).  The first row of a segment takes the last
    value of the nearest earlier non-empty segment of the same key.
    """
    d = df.withColumn("_seg", seg)
    w = _seg_window(key, "_seg", order)
    inner = d.withColumns({"_lag": F.lag(value).over(w), "_pos": F.row_number().over(w)})
    last = (d.groupBy(key, "_seg")
             .agg(F.max_by(F.struct(F.col(value).alias("v")),
                           F.struct(*[F.col(o) for o in order])).alias("_last")))
    carry = last.select(key, "_seg", F.lag(F.col("_last.v")).over(
        Window.partitionBy(key).orderBy("_seg")).alias("_carry"))
    return (inner.join(carry, on=[key, "_seg"], how="left")
                 .withColumn(out, F.when(F.col("_pos") == 1, F.col("_carry"))
                                   .otherwise(F.col("_lag")))
                 .drop("_seg", "_lag", "_pos", "_carry"))


def segmented_backfill(df: DataFrame, key: str, seg: Column, order: Sequence[str],
                       value: str, out: str) -> DataFrame:
    """NULLs take the next non-NULL ``value`` of the same key in ``order``."""
    d = df.withColumn("_seg", seg)
    w = _seg_window(key, "_seg", order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    inner = d.withColumn("_fill", F.first(value, ignorenulls=True).over(w))
    firsts = (d.where(F.col(value).isNotNull()).groupBy(key, "_seg")
               .agg(F.min_by(F.col(value), F.struct(*[F.col(o) for o in order])).alias("_first")))
    segs = d.select(key, "_seg").distinct().join(firsts, on=[key, "_seg"], how="left")
    ahead = Window.partitionBy(key).orderBy("_seg").rowsBetween(1, Window.unboundedFollowing)
    carry = segs.select(key, "_seg", F.first("_first", ignorenulls=True).over(ahead).alias("_carry"))
    return (inner.join(carry, on=[key, "_seg"], how="left")
                 .withColumn(out, F.coalesce(F.col("_fill"), F.col("_carry")))
                 .drop("_seg", "_fill", "_carry"))


def segmented_trailing_sum(df: DataFrame, key: str, seg: Column, order: Sequence[str],
                           value: str, out: str, rows: int) -> DataFrame:
    """Sum of ``value`` over this row and the ``rows`` before it (per key).

    Inside a segment a bounded frame does the work; the first ``rows`` rows
    of a segment also need the tail of earlier segments, which comes from a
    per-segment table holding each segment's last ``rows`` values (only those
    rows are collected, so the table stays ``rows`` values per segment however
    busy a segment is).  Every segment holds at least one row, so the needed
    tail lies within the previous ``rows`` segments.  NULLs are ignored;
    all-NULL gives NULL.
    """
    d = df.withColumn("_seg", seg)
    ordered = _seg_window(key, "_seg", order)
    frame = ordered.rowsBetween(-rows, Window.currentRow)
    boxed = F.struct(F.col(value).cast("bigint").alias("v"))
    inner = d.withColumns({"_own": F.sum(F.col(value).cast("bigint")).over(frame),
                           "_place": F.row_number().over(ordered)})
    from_end = Window.partitionBy(key, "_seg").orderBy(*[F.col(o).desc() for o in order])
    last_rows = d.withColumn("_from_end", F.row_number().over(from_end)).where(
        F.col("_from_end") <= rows)
    tails = (last_rows.groupBy(key, "_seg")
              .agg(F.sort_array(F.collect_list(F.struct(*[F.col(o) for o in order], boxed.alias("b"))),
                                asc=False).alias("_desc"))
              .select(key, "_seg",
                      F.reverse(F.transform("_desc", lambda x: x["b"])).alias("_tail")))
    prev = Window.partitionBy(key).orderBy("_seg").rowsBetween(-rows, -1)
    carry = tails.select(key, "_seg", F.flatten(F.collect_list("_tail").over(prev)).alias("_before"))
    joined = inner.join(carry, on=[key, "_seg"], how="left")
    # Only the first rows of a segment reach back; their number of missing rows is taken from the end.
    missing = F.slice(F.reverse("_before"), 1, F.greatest(rows + 1 - F.col("_place"), F.lit(0)))
    known = F.filter(F.transform(missing, lambda x: x["v"]), lambda v: v.isNotNull())
    reached = F.when((F.col("_place") <= rows) & (F.size(known) > 0),
                     F.aggregate(known, F.lit(0).cast("bigint"), lambda total, v: total + v))
    return joined.withColumn(out, F.coalesce(F.col("_own") + reached, "_own", reached)).drop(
        "_seg", "_own", "_place", "_before")
