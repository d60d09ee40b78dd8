"""Portable surrogate keys.

A surrogate key here is a pure function of the natural key: the first 60 bits
of the MD5 of a canonical text form of the key columns.  Being a function of
the values alone it is stable across reruns and partitionings, it can be
computed on fact rows without a join back to the dimension, and any SQL
engine with ``md5`` can recompute it.  Collisions among n distinct keys have
probability about n^2 / 2^61 (under 1e-6 for a million keys); ``check_unique``
verifies it on a written dimension.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between key columns and the marker for a NULL column value.
SEPARATOR = "\u0001"
NULL_MARK = "\u0000"


def surrogate_key(*cols: str | Column) -> Column:
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"),
                        F.lit(NULL_MARK)) for c in cols]
    digest = F.md5(F.concat_ws(SEPARATOR, *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def surrogate_key_sql(*cols: str) -> str:
    """The same key as a SQL expression (DuckDB dialect), for oracles."""
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), chr(0))" for c in cols)
    return f"CAST(('0x' || substr(md5(concat_ws(chr(1), {parts})), 1, 15)) AS BIGINT)"
