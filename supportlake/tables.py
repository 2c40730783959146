"""Reading the input tables (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_glob(base_dir: str, name: str) -> str:
    """A path pattern that a streaming file source accepts for one table.

    A file source needs a folder or a glob; a one-character class turns the
    table's own path into a glob that matches only that table.
    """
    return f"{base_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"
