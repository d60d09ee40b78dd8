"""Column functions for strings, numbers, dates, structs, arrays, maps and
JSON documents.

Every helper returns a built-in Spark Column expression, so it runs inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- strings --------------------------------------------------------------------------

def py_slice(c: str | Column, start: int, stop: int | None = None) -> Column:
    """Python-style ``text[start:stop]`` (0-based, end excluded, non-negative)."""
    length = 1 << 30 if stop is None else max(stop - start, 0)
    return F.substring(_c(c), start + 1, length)


def last_path_segment(url: str | Column) -> Column:
    """The last path segment of a URL, without query string or fragment."""
    path = F.regexp_replace(_c(url), r"[?#].*$", "")
    return F.substring_index(F.regexp_replace(path, "/+$", ""), "/", -1)


def strip_percent(c: str | Column) -> Column:
    """'-0.42%' or '-0.42' to -0.42; NULL when not a number."""
    return F.regexp_replace(_c(c), "%$", "").try_cast("double")


def extract_named(c: str | Column, pattern: str, names: Sequence[str]) -> Column:
    """A struct of the numbered groups of ``pattern``, named by ``names``."""
    return F.struct(*[F.regexp_extract(_c(c), pattern, i + 1).alias(n)
                      for i, n in enumerate(names)])


def digest(c: str | Column, bits: int = 256) -> Column:
    """Lower-case hex SHA-2 of the UTF-8 text."""
    return F.sha2(_c(c), bits)


# --- numbers --------------------------------------------------------------------------

def round_half_up(c: str | Column, places: int = 0) -> Column:
    return F.round(_c(c), places)


def round_half_even(c: str | Column, places: int = 0) -> Column:
    return F.bround(_c(c), places)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_c(num), _c(den))


# --- dates ------------------------------------------------------------------------------

def parse_date(c: str | Column, fmt: str, errors: str = "coerce") -> Column:
    return F.to_date(_c(c), fmt) if errors == "raise" else F.try_to_date(_c(c), fmt)


def make_date(y: str | Column, m: str | Column, d: str | Column) -> Column:
    return F.make_date(_c(y), _c(m), _c(d))


def date_parts(ts: str | Column) -> dict[str, Column]:
    """Calendar parts: ISO week, weekday with Monday = 0, full day name, leap year."""
    t = _c(ts)
    y = F.year(t)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return {"year": y, "month": F.month(t), "day": F.dayofmonth(t), "hour": F.hour(t),
            "iso_week": F.weekofyear(t), "weekday": F.weekday(t),
            "day_name": F.date_format(t, "EEEE"), "is_leap_year": leap}


def date_key(ts: str | Column) -> Column:
    """The ``yyyyMMdd`` integer key of a date or timestamp."""
    return F.date_format(_c(ts), "yyyyMMdd").cast("int")


def years_between(born: str | Column, as_of: str | Column, completed: bool = True) -> Column:
    """Completed years (birthday reached) or the plain calendar-year difference."""
    if completed:
        return F.floor(F.months_between(_c(as_of), _c(born)) / 12).cast("int")
    return F.year(_c(as_of)) - F.year(_c(born))


def clock_micros(ts: str | Column) -> Column:
    """Microseconds since midnight of the timestamp's own day."""
    t = _c(ts)
    return F.unix_micros(t) - F.unix_micros(F.date_trunc("day", t))


# --- structs, arrays, maps ---------------------------------------------------------------

def safe_get(arr: str | Column, index: int) -> Column:
    """0-based element, NULL when out of range (``[i]`` would fail under ANSI)."""
    return F.get(_c(arr), index)


def linspace(spark: SparkSession, start: float, stop: float, n: int) -> DataFrame:
    """``n`` evenly spaced values from ``start`` to ``stop`` inclusive, one per row."""
    step = (stop - start) / (n - 1) if n > 1 else 0.0
    return spark.range(n).select((F.lit(start) + F.col("id") * step).alias("value"))


def map_of_records_to_rows(df: DataFrame, col: str, key: str = "key") -> DataFrame:
    """A map<string, struct> column to one row per entry, struct fields flattened."""
    exploded = df.select("*", F.explode(F.col(col)).alias(key, "_rec")).drop(col)
    return exploded.select("*", "_rec.*").drop("_rec")


# --- JSON ---------------------------------------------------------------------------------

def json_path(doc: str | Column, path: str, typ: str) -> Column:
    """A typed value at ``path`` ('$.a.b[0]') of JSON text; NULL if absent or mistyped."""
    return F.try_variant_get(F.try_parse_json(_c(doc)), path, typ)


def json_flatten(df: DataFrame, doc: str, path: str, typ: str, out: str = "value") -> DataFrame:
    """One row per element of the array at ``path``; empty or missing arrays drop out."""
    arr = F.try_variant_get(F.try_parse_json(F.col(doc)), path, f"array<{typ}>")
    return df.select("*", F.explode(arr).alias(out))
