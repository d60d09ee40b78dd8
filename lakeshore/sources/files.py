"""File sources and sinks: CSV, JSON, Parquet, ORC and text scans, fully
quoted CSV export, partitioned writes, chunked writes and file inventories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import map_of_records_to_rows

# CSV options that make a text round trip exact: every field quoted, quotes
# doubled, NULL as an empty unquoted field, "" as a quoted empty string,
# timestamps with microseconds and an offset.
EXACT_CSV = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def scan_csv(spark: SparkSession, path: str | Sequence[str], schema: str | None = None,
             header: bool = True, sep: str = ",", mode: str = "PERMISSIVE",
             **options: str) -> DataFrame:
    """Read delimited text with a declared schema (inference only if none)."""
    reader = spark.read.option("header", str(header).lower()).option("sep", sep) \
        .option("mode", mode).options(**options)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str, schema: str | None = None,
              multiline: bool = False) -> DataFrame:
    reader = spark.read.option("multiLine", str(multiline).lower())
    return (reader.schema(schema) if schema else reader).json(path)


def scan_json_keyed(spark: SparkSession, path: str, record: str, key: str = "key") -> DataFrame:
    """Files that hold one JSON object each, keyed by row label: a row per label, fields by ``record`` (a schema)."""
    texts = spark.read.text(path, wholetext=True)
    return map_of_records_to_rows(texts.select(F.from_json("value", f"map<string, struct<{record}>>").alias("rows")), "rows", key)


def csv_field(c: str) -> Column:
    """One fully quoted CSV field; NULL becomes an empty unquoted field."""
    text = F.col(c).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(F.col(c).isNull(), F.lit("")).otherwise(quoted)


def write_csv_exact(df: DataFrame, path: str, n_files: int | None = None) -> None:
    """Fully quoted CSV with one header line per file.

    Writes ``n_files`` files, or as many as the size of the data asks for.

    Every field is quoted and embedded quotes are doubled; NULL is an empty
    unquoted field, so it stays distinct from a quoted empty string (Spark's
    CSV writer quotes NULLs under ``quoteAll``).  Lines are formatted by
    built-in expressions; a round-robin repartition gives exactly
    ``n_files`` partitions, and a pass over each partition's Arrow batches
    puts the header first.
    """
    import pyarrow as pa

    header = ",".join(f'"{c}"' for c in df.columns)
    lines = df.select(F.concat_ws(",", *[csv_field(c) for c in df.columns]).alias("value"))

    def with_header(batches):
        first = next(batches, None)
        schema = first.schema if first is not None else pa.schema([("value", pa.string())])
        yield pa.RecordBatch.from_arrays([pa.array([header], schema.field(0).type)],
                                         schema=schema)
        if first is not None:
            yield first
        yield from batches

    spread = lines.repartition(n_files) if n_files else lines.hint("rebalance")
    (spread.mapInArrow(with_header, "value string")
          .write.text(path))


def read_csv_exact(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by ``write_csv_exact`` back to the same rows."""
    return (spark.read.schema(schema)
            .options(header="true", quote='"', escape='"', multiLine="true",
                     nullValue=NULL_SENTINEL, emptyValue="")
            .csv(path))


# Read-side marker for an unquoted empty field; it can never appear in a
# written file, so only unquoted empties (NULLs) map to it.
NULL_SENTINEL = "\u0000null"


def scan_orc(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.orc(path)


def write_files(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                n_files: int | None = None, **options: str) -> None:
    """CSV, JSON or Parquet output, optionally into exactly ``n_files`` files."""
    out = df.repartition(n_files) if n_files else df
    out.write.mode(mode).format(fmt).options(**options).save(path)


def copy_into(spark: SparkSession, root: str, schema: str, pattern: str = ".*",
              null_if: tuple[str, ...] = ("", "NULL", "null"), header: bool = True,
              **options: str) -> DataFrame:
    """Load the delimited files under ``root`` whose path matches ``pattern``.

    The file filter uses the hidden ``_metadata.file_path`` column, so only
    matching files are read.  Every text in ``null_if`` becomes NULL (a list,
    unlike the reader's single ``nullValue``).
    """
    raw = (spark.read.schema(schema).option("header", str(header).lower())
           .option("recursiveFileLookup", "true").options(**options).csv(root)
           .where(F.col("_metadata.file_path").rlike(pattern)))
    nulls = [F.when(F.trim(F.col(c)).isin(list(null_if)), None).otherwise(F.col(c)).alias(c)
             if t == "string" else F.col(c)
             for c, t in raw.dtypes]
    return raw.select(*nulls)


def landed_files(spark: SparkSession, landing: str, schema: str, fmt: str = "csv",
                 archive: str | None = None, **options: str) -> DataFrame:
    """A stream over the files that land under ``landing``.

    With ``archive``, Spark moves the files of a finished trigger there when
    the next one starts.
    """
    reader = spark.readStream.schema(schema).format(fmt).options(**options)
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    return reader.load(landing)


def new_files_only(rows: DataFrame, loaded: DataFrame | None, name: str) -> DataFrame:
    """``rows`` of files whose ``name`` is not among the ``loaded`` ones."""
    if loaded is None:
        return rows
    seen = loaded.select(F.col(name).alias("_seen")).distinct()
    return rows.join(seen, rows[name].eqNullSafe(seen["_seen"]), "left_anti")


def ingest_new_files(stream: DataFrame, base: str, checkpoint: str, name: str = "file_name") -> DataFrame:
    """Load each landed file of ``stream`` once, whatever path it arrives under.

    Column ``name`` names a row's file.  The rows and the names of loaded
    files are committed together, so a file that is delivered again adds
    nothing, and a restart neither loses nor repeats one.  Returns all rows
    loaded so far.
    """
    from ..streaming.commits import TableGroup
    from ..streaming.core import run_foreach_batch

    group = TableGroup(stream.sparkSession, base)

    def load(batch: DataFrame) -> dict[str, DataFrame]:
        new = new_files_only(batch, group.appended("loaded_files"), name)
        return {"rows": new, "loaded_files": new.select(name).distinct()}

    run_foreach_batch(stream, checkpoint, group.batch_handler(load))
    return group.appended("rows")
