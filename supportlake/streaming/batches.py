"""Per-batch output folders: the building block of the exactly-once stream jobs.

Which keys a stream has met is kept in Spark's state store, as part of its
checkpoint. Every micro-batch writes its results to a fresh attempt folder below
``{root}/batch={stream}-{id}`` and commits all of its tables at once with a marker.
The stream is named after its checkpoint. A replayed batch (same id after a
restart) finds the committed attempt and writes nothing, or, if the earlier
attempt never committed, writes a new attempt beside it; readers only see
committed attempts. A stream with a new checkpoint has an empty state, so it also
leaves out what other streams have written to the same root.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from supportlake.storage import committed_attempt, list_dirs, write_attempt


class Batch(NamedTuple):
    """A complete batch: its stream, its number there, and the folder of its tables."""

    stream: str
    number: int
    folder: str


def stream_name(checkpoint: str) -> str:
    """The name that a stream's batches carry, from the path of its checkpoint."""
    return sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def batch_dir(root: str, stream: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={stream}-{batch_id:010d}"


def complete_batches(spark: SparkSession, root: str) -> list[Batch]:
    """All complete batches below ``root``, those of a stream in order."""
    found = []
    for name in list_dirs(spark, root):
        stream, _, number = name.removeprefix("batch=").rpartition("-")
        done = committed_attempt(spark, f"{root.rstrip('/')}/{name}") if name.startswith("batch=") else None
        if done is not None:
            found.append(Batch(stream, int(number), done))
    return found


def read_batches(spark: SparkSession, batches: list[Batch], schema: str, table: str = "rows") -> DataFrame:
    """The rows that ``batches`` have in ``table`` (empty if there are none)."""
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{b.folder}/{table}" for b in batches))


def write_batch(df: DataFrame, root: str, stream: str, batch_id: int) -> DataFrame:
    return write_attempt(df.sparkSession, batch_dir(root, stream, batch_id), {"rows": df})["rows"]


def read_all(spark: SparkSession, root: str, schema: str, table: str = "rows") -> DataFrame:
    """Everything written so far by completed batches."""
    return read_batches(spark, complete_batches(spark, root), schema, table)
