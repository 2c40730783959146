"""Writing result tables and reading them back (cuts lineage, survives lost executors)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def save_table(df: DataFrame, path: str, mode: str = "errorifexists",
               partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return a DataFrame reading it back.

    The path must not exist: outputs always go to fresh folders, so nothing
    written earlier is ever replaced or removed.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file (used as a commit marker for complete outputs)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


COMPLETE_MARKER = "_COMPLETE"


def version_dir(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:010d}"


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The committed attempt folder below ``folder`` (the first by name), or None.

    Every write goes to its own ``attempt=...`` folder and is committed by a
    marker file named after it, so a replayed write never touches an earlier
    one and readers only see complete attempts.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(jpath))
    done = [n[len(COMPLETE_MARKER) + 1:] for n in names if n.startswith(COMPLETE_MARKER + "_")]
    return f"{folder}/{done[0]}" if done else None


def write_attempt(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write tables to a fresh attempt folder below ``folder`` and commit it; return readers.

    If an attempt is already committed (a replay), nothing is written and its tables are returned.
    """
    done = committed_attempt(spark, folder)
    if done is None:
        attempt = f"attempt={uuid.uuid4().hex}"
        for name, df in tables.items():
            save_table(df, f"{folder}/{attempt}/{name}")
        write_marker(spark, f"{folder}/{COMPLETE_MARKER}_{attempt}", attempt)
        done = f"{folder}/{attempt}"
    return {name: spark.read.parquet(f"{done}/{name}") for name in tables}


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions below ``root`` with a committed attempt, oldest first."""
    out = []
    for name in list_dirs(spark, root):
        if name.startswith("version=") and committed_attempt(spark, f"{root}/{name}") is not None:
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def write_version(spark: SparkSession, root: str, version: int, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write a complete, immutable version of several tables (a replay returns the committed one)."""
    return write_attempt(spark, version_dir(root, version), tables)


def read_latest(spark: SparkSession, root: str, names: list[str]) -> tuple[int, dict[str, DataFrame]] | None:
    """The newest complete version's tables, or None if there is none."""
    versions = complete_versions(spark, root)
    if not versions:
        return None
    done = committed_attempt(spark, version_dir(root, versions[-1]))
    return versions[-1], {n: spark.read.parquet(f"{done}/{n}") for n in names}
