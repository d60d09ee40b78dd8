"""Relational building blocks: projections, filters, joins, aggregates,
windows, ordering and set operations over DataFrames.

These are thin, composable helpers around the DataFrame API.  They exist so
that pipelines state *what* they compute (dedupe by key, rows at an extreme,
positional slice, ...) while Catalyst chooses how; nothing here collects
rows to the driver or forces a single-partition plan.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DecimalType, DoubleType, FloatType,
                               IntegerType, LongType, NumericType, ShortType)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- projections and predicates -------------------------------------------

def case_bands(value: Column, rules: Sequence[tuple[Column, object]],
               default: object) -> Column:
    """First matching (condition, label) wins; NULL conditions fall through."""
    out = None
    for cond, label in rules:
        lab = label if isinstance(label, Column) else F.lit(label)
        out = F.when(cond, lab) if out is None else out.when(cond, lab)
    dflt = default if isinstance(default, Column) else F.lit(default)
    return dflt if out is None else out.otherwise(dflt)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Bulk cast; unparseable values become NULL instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def fill_nulls(df: DataFrame, values: Mapping[str, object],
               blank_as_null: Iterable[str] = ()) -> DataFrame:
    """Empty strings to NULL for ``blank_as_null``, then constant fills."""
    blanks = {c: F.when(F.trim(F.col(c)) == "", None).otherwise(F.col(c))
              for c in blank_as_null}
    if blanks:
        df = df.withColumns(blanks)
    return df.fillna(dict(values)) if values else df


def filter_period(df: DataFrame, ts: str, period: str) -> DataFrame:
    """Rows whose ``ts`` lies in the calendar unit named by a partial date.

    ``'2024'`` selects the year, ``'2024-03'`` the month, ``'2024-03-05'`` the
    day and ``'2024-03-05 07'`` the hour; the range is half-open
    ``[start, next start)`` so the predicate pushes down to the scan.
    """
    start, end = period_bounds(period)
    return df.where((F.col(ts) >= F.lit(start).cast("timestamp"))
                    & (F.col(ts) < F.lit(end).cast("timestamp")))


def period_bounds(period: str) -> tuple[str, str]:
    import datetime as dt
    p = period.strip().replace("T", " ")
    if len(p) == 4:
        y = int(p)
        return f"{y:04d}-01-01 00:00:00", f"{y + 1:04d}-01-01 00:00:00"
    if len(p) == 7:
        y, m = int(p[:4]), int(p[5:7])
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        return f"{y:04d}-{m:02d}-01 00:00:00", f"{ny:04d}-{nm:02d}-01 00:00:00"
    if len(p) == 10:
        d = dt.date.fromisoformat(p)
        return f"{d} 00:00:00", f"{d + dt.timedelta(days=1)} 00:00:00"
    if len(p) == 13:
        h = dt.datetime.fromisoformat(p + ":00")
        return str(h), str(h + dt.timedelta(hours=1))
    raise ValueError(f"not a partial date: {period!r}")


def filter_time_of_day(df: DataFrame, ts: str, clock_from: str,
                       clock_to: str) -> DataFrame:
    """Rows whose clock time lies in ``[clock_from, clock_to]`` on any date."""
    def secs(t: str) -> int:
        h, m, s = (t.split(":") + ["0", "0"])[:3]
        return int(h) * 3600 + int(m) * 60 + int(float(s))
    micros_of_day = (F.unix_micros(F.col(ts))
                     - F.unix_micros(F.date_trunc("day", F.col(ts))))
    return df.where(micros_of_day.between(secs(clock_from) * 1_000_000,
                                          secs(clock_to) * 1_000_000))


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` row occurrences, uniformly, repeatable by seed.

    Equal rows are counted and numbered, and the ``n`` occurrences with the
    smallest hashes of row, number and seed are taken.  So the sample depends
    on the rows alone, not on how they are split into files or partitions.
    Only hashes are counted; whole rows move only if they are chosen.
    """
    hashed = df.withColumn("_row", F.xxhash64(*df.columns))
    copies = hashed.groupBy("_row").count().select("_row", F.explode(F.sequence(F.lit(1), "count")).alias("_number"))
    chosen = (copies.orderBy(F.xxhash64(F.lit(seed), "_number", "_row"), "_row").limit(n)
              .groupBy("_row").agg(F.count("*").alias("_wanted")))
    place = F.row_number().over(Window.partitionBy("_row").orderBy(*df.columns))
    return (hashed.join(chosen, "_row").withColumn("_place", place)
            .where(F.col("_place") <= F.col("_wanted")).select(*df.columns))


def impute_mean(df: DataFrame, col: str, out: str, places: int = 2) -> DataFrame:
    """NULLs in ``col`` become its mean rounded half-up to ``places``.

    The mean is a one-row global aggregate cross-joined back (a broadcast of
    exactly one row), so the table is scanned twice but never shuffled.
    """
    mean = df.agg(F.round(F.avg(col), places).alias("_mean"))
    return (df.crossJoin(F.broadcast(mean))
              .withColumn(out, F.coalesce(F.col(col), F.col("_mean")))
              .drop("_mean"))


# --- joins ------------------------------------------------------------------

def lookup(df: DataFrame, small: DataFrame, on: str | Sequence[str],
           value: str, default: object = None) -> DataFrame:
    """Dictionary lookup with a default (left join to a code table)."""
    out = df.join(small, on=on, how="left")
    if default is None:
        return out
    return out.withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def align_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Side-by-side alignment on a label; a missing label gives NULLs."""
    return left.join(right, on=key, how="full")


# --- aggregation --------------------------------------------------------------

def dedupe_latest(df: DataFrame, keys: Sequence[str],
                  order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Runs as an aggregate of ``max_by(struct(row), struct(order))`` so the
    map side already collapses repeats before the shuffle on ``keys``.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*order)
    return (df.groupBy(*keys)
              .agg(F.max_by(row, ordering).alias("_row"))
              .select("_row.*"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-NULL value, most frequent first."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).count()
              .orderBy(F.desc("count"), F.asc(col)))


def rows_at_extremes(df: DataFrame, col: str, label_col: str = "extreme",
                     keys: Sequence[str] = ()) -> DataFrame:
    """Rows holding the max and the min of ``col`` (per ``keys`` if given)."""
    if keys:
        w = Window.partitionBy(*keys)
        marked = df.withColumns({"_mx": F.max(col).over(w), "_mn": F.min(col).over(w)})
        mx = marked.where(F.col(col) == F.col("_mx")).withColumn(label_col, F.lit("max"))
        mn = marked.where(F.col(col) == F.col("_mn")).withColumn(label_col, F.lit("min"))
        return mx.unionByName(mn).drop("_mx", "_mn")
    ext = df.agg(F.max(col).alias("_mx"), F.min(col).alias("_mn"))
    j = df.crossJoin(F.broadcast(ext))
    mx = j.where(F.col(col) == F.col("_mx")).withColumn(label_col, F.lit("max"))
    mn = j.where(F.col(col) == F.col("_mn")).withColumn(label_col, F.lit("min"))
    return mx.unionByName(mn).drop("_mx", "_mn")


_NUMERIC = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType,
            DecimalType)


def exact_quantiles(long: DataFrame, group: str, value: str, probs: Sequence[float],
                    stats: DataFrame | None = None, buckets: int = 1024) -> DataFrame:
    """Exact quantiles per group by linear interpolation between order statistics.

    For each group with n non-NULL values, quantile p is the value at 0-based
    position p x (n - 1), interpolated between its floor and ceiling
    positions.  No group is collected in one task:

    1. a frequency table of (group, value) is built with a partial
       aggregate, so repeated values collapse before any shuffle;
    2. distinct values fall into equal-width buckets between the group's
       min and max (plain arithmetic per row); per-bucket counts give each
       bucket's offset and so the few buckets that hold needed positions;
    3. only those buckets' distinct values get running counts, and each
       needed position is matched to the value whose run covers it.

    ``stats`` may supply (group, _n, _min, _max) computed elsewhere.  The
    per-group tables hold a few rows per group; joins to them are left to
    adaptive execution, which broadcasts them only when they are small.
    Returns (group, p, quantile).
    """
    vals = long.where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("_v"))
    if stats is None:
        stats = vals.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"),
                                        F.max("_v").alias("_max"))
    freq = vals.groupBy(group, "_v").agg(F.count(F.lit(1)).alias("_c"))
    width = (F.col("_max") - F.col("_min")) / buckets
    bucket = F.when(width > 0, F.least(F.floor((F.col("_v") - F.col("_min")) / width),
                                       F.lit(buckets - 1))).otherwise(F.lit(0))
    keyed = (freq.join(stats.select(group, "_min", "_max"), on=group)
                 .withColumn("_bucket", bucket.cast("int")).drop("_min", "_max"))
    sizes = keyed.groupBy(group, "_bucket").agg(F.sum("_c").alias("_size"))
    offsets = sizes.select(
        group, "_bucket", "_size",
        (F.sum("_size").over(Window.partitionBy(group).orderBy("_bucket")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_size")).alias("_offset"))
    targets = (stats.select(group, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
                    .withColumn("_at", F.col("p") * (F.col("_n") - 1)))
    positions = (targets.select(group, F.floor("_at").alias("_pos"))
                        .union(targets.select(group, F.ceil("_at").alias("_pos"))).distinct())
    located = positions.join(offsets, on=group).where(
        (F.col("_pos") >= F.col("_offset")) & (F.col("_pos") < F.col("_offset") + F.col("_size")))
    runs = (keyed.join(located.select(group, "_bucket", "_offset").distinct(),
                       on=[group, "_bucket"])
                 .withColumn("_end", F.col("_offset") + F.sum("_c").over(
                     Window.partitionBy(group, "_bucket").orderBy("_v")
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                 .withColumn("_start", F.col("_end") - F.col("_c")))
    at_pos = (located.select(group, "_bucket", "_pos")
              .join(runs, on=[group, "_bucket"])
              .where((F.col("_pos") >= F.col("_start")) & (F.col("_pos") < F.col("_end")))
              .select(group, "_pos", "_v"))
    lo = at_pos.select(group, F.col("_pos").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = at_pos.select(group, F.col("_pos").alias("_hi"), F.col("_v").alias("_vhi"))
    picked = targets.withColumns({"_lo": F.floor("_at"), "_hi": F.ceil("_at")})
    return (picked.join(lo, on=[group, "_lo"]).join(hi, on=[group, "_hi"])
                  .select(group, "p", (F.col("_vlo") + (F.col("_at") - F.col("_lo"))
                                       * (F.col("_vhi") - F.col("_vlo"))).alias("quantile")))


#: Approximate quantiles are off by well under this share of the rows.
NEAR = 0.001
QUARTILES = (0.25, 0.5, 0.75)


def exact_quartiles(numbers: DataFrame, around: Mapping[str, tuple[int, Sequence[float]]]) -> dict[str, list[float]]:
    """Exact quartiles (interpolated) of the double columns of ``numbers``.

    ``around`` gives each column's number of values and, per quartile, values
    just below and above it.  One pass counts what lies below each of these
    narrow ranges; only values inside are then sorted, and a quartile's values
    are found by their position.  Short columns are sorted whole.
    """
    ranges = [(name, p, *(near[2 * n:2 * n + 2] if count * NEAR > 2 else (-math.inf, math.inf)))
              for name, (count, near) in around.items() for n, p in enumerate(QUARTILES)]
    if not ranges:
        return {}
    below = numbers.agg(*(F.count_if(F.col(name) < low).alias(str(n)) for n, (name, _, low, _) in enumerate(ranges))).first()
    inside = F.array_compact(F.array(*(F.when(F.col(name).between(low, high), F.struct(F.lit(n).alias("n"), F.col(name).alias("v")))
                                       for n, (name, _, low, high) in enumerate(ranges))))
    at = [p * (around[name][0] - 1) for name, p, _, _ in ranges]
    sought = F.array(*(F.array(*(F.lit(int(place(at[n])) - below[n]) for place in (math.floor, math.ceil)))
                       for n in range(len(ranges))))
    until = F.sum("times").over(Window.partitionBy("n").orderBy("v"))
    found = (numbers.select(F.explode(inside).alias("x")).groupBy("x.n", "x.v").agg(F.count("*").alias("times"))
             .withColumn("until", until).withColumn("place", F.explode(sought[F.col("n")]))
             .where((F.col("place") < F.col("until")) & (F.col("place") >= F.col("until") - F.col("times"))))
    values = {(r["n"], r["place"]): r["v"] for r in found.collect()}
    quartiles: dict[str, list[float]] = {}
    for n, (name, *_) in enumerate(ranges):
        low, high = (values[n, int(place(at[n])) - below[n]] for place in (math.floor, math.ceil))
        quartiles.setdefault(name, []).append(low + (at[n] - math.floor(at[n])) * (high - low))
    return quartiles


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, nulls, mean, sample stddev, min, exact quartiles, max per column.

    One aggregate gives the moments and narrows down the quartiles, which
    ``exact_quartiles`` then finds; no row is multiplied and no column is sorted whole.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, NumericType) and (cols is None or f.name in cols)]
    if cols is not None:
        fields.sort(key=lambda f: list(cols).index(f.name))
    numbers = df.select(*(F.col(f.name).cast("double").alias(f.name) for f in fields))
    near = [share for p in QUARTILES for share in (p - NEAR, p + NEAR)]
    summary = numbers.agg(*(F.struct(
        F.count(f.name), F.count_if(F.col(f.name).isNull()), F.avg(f.name), F.stddev_samp(f.name), F.min(f.name),
        F.max(f.name), F.percentile_approx(f.name, near, 10_000)).alias(f.name) for f in fields)).first()
    quartiles = exact_quartiles(numbers, {f.name: (summary[f.name][0], summary[f.name][6]) for f in fields if summary[f.name][0]})
    rows = [(f.name, f.dataType.simpleString(), *summary[f.name][:5], *quartiles.get(f.name, [None] * 3), summary[f.name][5])
            for f in fields]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, data_type string, count bigint, nulls bigint, mean double, stddev double, "
              "min double, q25 double, q50 double, q75 double, max double")


def pivot_sum(df: DataFrame, index: str | Sequence[str], col: str, value: str,
              values: Sequence[object], names: Sequence[str]) -> DataFrame:
    """Long to wide: one output column per listed value, summing ``value``.

    The value list is fixed up front so Spark needs no extra pass to discover
    it; unlisted values fall in no column and empty cells are NULL.
    """
    idx = [index] if isinstance(index, str) else list(index)
    return (df.groupBy(*idx)
              .agg(*[F.sum(F.when(F.col(col) == F.lit(v), F.col(value))).alias(n)
                     for v, n in zip(values, names)]))


# --- windows ------------------------------------------------------------------

def positional_slice(df: DataFrame, order: Sequence[Column], start: int,
                     stop: int, step: int = 1, pos_col: str = "position") -> DataFrame:
    """Rows at positions ``start, start+step, ... < stop`` of a total order.

    Only the first ``stop`` rows can qualify, so a top-``stop`` runs first
    (per-partition bounded heaps, no global sort of the table) and the
    row numbers are assigned over that bounded remainder.
    """
    head = df.orderBy(*order).limit(stop)
    w = Window.orderBy(*order)
    numbered = head.withColumn(pos_col, F.row_number().over(w) - 1)
    return numbered.where((F.col(pos_col) >= start)
                          & ((F.col(pos_col) - start) % step == 0)).withColumn(
        pos_col, F.col(pos_col).cast("long"))


# --- ordering and sets --------------------------------------------------------

def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a total order (TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames; columns missing in one frame become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Positional UNION (duplicates removed)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out.distinct()


def global_row_number(df: DataFrame, order_col: str, out: str = "position",
                      bucket_rows: int = 1_000_000) -> DataFrame:
    """1-based row numbers in ascending ``order_col`` without a global window.

    Rows are bucketed by value ranges of about ``bucket_rows`` rows (boundaries
    from one approximate quantile pass), numbered within their bucket,
    and shifted by the rows of all earlier buckets.  Every step is either
    partitioned by bucket or works on one row per bucket, so no task ever
    holds the whole table.  Equal values share a bucket, so ties are numbered
    consecutively in arbitrary order.
    """
    buckets = max(8, math.ceil(df.count() / bucket_rows))
    fracs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(order_col, fracs, max(10_000, 10 * buckets)).alias("_b"))
    bucketed = (df.crossJoin(F.broadcast(bounds))
                  .withColumn("_bucket", F.size(F.filter("_b", lambda b: b < F.col(order_col))))
                  .drop("_b"))
    in_bucket = bucketed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col)))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_n")).alias("_offset"))
    return (in_bucket.join(F.broadcast(offsets), on="_bucket")
                     .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("long"))
                     .drop("_bucket", "_rn", "_offset"))
