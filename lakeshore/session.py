"""Session setup, table loading and the shared output folder.

Every job in this library reads its inputs from a folder of Parquet tables
(one ``<name>.parquet`` per table) and, when it persists something, writes
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder
must be shared storage on a real cluster; jobs never fall back to a
machine-local temporary directory.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "lakeshore") -> SparkSession:
    """A session configured the way the jobs expect it (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """All jobs interpret timestamps, dates and hours in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext).  Raises if neither is set: a job must not invent a
    machine-local location on a cluster.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that persist tables need a "
        "shared folder named by the cluster")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for a named job output."""
    return "/".join([shared_dir(spark), "lakeshore", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never-used path under the shared folder (one per run)."""
    return output_path(spark, *parts, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, not local)."""
    return df.checkpoint(eager=True)


def dataset_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """An output path private to one input dataset.

    Tables that accumulate state across runs (merges, insert-only loads,
    histories) must never mix rows derived from different input datasets,
    so their folders are keyed by a digest of the input folder.
    """
    import hashlib

    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return output_path(spark, "datasets", tag, *parts)


def new_version_path(base: str) -> str:
    """A version folder under ``base`` that no earlier run has used."""
    import time

    return f"{base}/version={time.time_ns() // 1000:020d}"


def write_version(df: DataFrame, base: str, partition_by: tuple[str, ...] | list[str] = (),
                  fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` as a new version folder under ``base`` and return its path.

    Versions are never overwritten or deleted, so a job may read the current
    version while writing the next one, a rerun replaces the output by adding
    a newer version, and readers pick the greatest version.
    """
    path = new_version_path(base)
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any file system Spark can read; an error if it is missing."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(target).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any file system Spark can read."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def complete_versions(spark: SparkSession, base: str, column: str = "version") -> dict[int, str]:
    """Paths of the finished ``column=<number>`` folders under ``base``, by number.

    Only names are listed, so old versions cost nothing.  There are none if
    ``base`` does not exist; any other problem is raised.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(base).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path(base)):
        return {}
    names = [status.getPath().getName() for status in files.listStatus(path(base))]
    return {int(name.split("=")[1]): f"{base}/{name}" for name in names
            if name.startswith(f"{column}=") and files.exists(path(f"{base}/{name}/_SUCCESS"))}


def read_latest(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest finished version under ``base``, which may be empty, or None if there is none."""
    versions = complete_versions(spark, base)
    return spark.read.parquet(versions[max(versions)]) if versions else None
