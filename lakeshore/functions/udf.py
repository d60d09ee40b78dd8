"""User-defined logic, for the cases built-in expressions cannot express.

Scalar functions run as Arrow-batched pandas UDFs with a declared return
type; row-wise maps run per partition with ``mapInPandas``; custom
reducers run per group with a grouped-aggregate pandas UDF; named SQL
expressions become temporary SQL functions.  Pipelines in this library use
built-in expressions instead and keep these off their hot paths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def vectorized(fn: Callable[[pd.Series], pd.Series], return_type: str | DataType):
    """A column function applying ``fn`` to Arrow batches as pandas Series."""
    def batch(values: pd.Series) -> pd.Series:
        return fn(values)
    return F.pandas_udf(batch, return_type)


def map_partitions(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                   schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of each partition (map, filter, flatMap)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)
    return df.mapInPandas(run, schema)


def grouped_reducer(fn: Callable[[pd.Series], object], return_type: str | DataType):
    """A grouped-aggregate function reducing each group's values with ``fn``."""
    def reduce(values: pd.Series) -> float:
        return fn(values)
    return F.pandas_udf(reduce, return_type)


def sql_function(spark: SparkSession, name: str, args: str, returns: str, body: str) -> None:
    """Register ``name(args) RETURNS returns RETURN body`` as a temporary SQL function."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) "
              f"RETURNS {returns} RETURN {body}")


def call(name: str, *cols: str | Column) -> Column:
    """Call a registered SQL function on columns."""
    return F.call_function(name, *[F.col(c) if isinstance(c, str) else c for c in cols])
