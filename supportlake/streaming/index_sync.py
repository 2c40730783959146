"""Keeping the product index in step with its change feed as changes arrive.

Each micro-batch reads the newest complete index version (with the applied
version per product), applies its changes under the highest-version-wins
rule and writes the next version with a commit marker. A version names the stream (by
its checkpoint) and the batch that it holds, so a replayed batch is skipped and
a stream with a new checkpoint goes on from where the last one ended; readers
only ever see complete versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlake.operators import changes
from supportlake.storage import complete_versions, read_latest, write_version
from supportlake.streaming.batches import stream_name

CHANGE_SCHEMA = ("product_id string, product_name string, category string, brand string, "
                 "price_inr decimal(12,2), stock_qty int, rating double, description string, "
                 "change_type string, version bigint, committed_at timestamp")
TABLES = ["index", "state"]


def ensure_initial(spark: SparkSession, root: str, start_index: DataFrame) -> None:
    """Write version 0 (the index over the starting products) if no version exists."""
    if not complete_versions(spark, root):
        write_version(spark, root, 0, {"index": start_index, "state": changes.initial_state(start_index)})


def run_sync(spark: SparkSession, source: str, root: str, checkpoint: str,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the change stream to the index below ``root``; returns the newest complete index."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        version, current = read_latest(spark, root, TABLES)
        if version > 0:
            origin = read_latest(spark, root, ["origin"])[1]["origin"].first()
            if (origin["stream"], origin["batch"]) == (stream_name(checkpoint), batch_id):
                return
        new_index, new_state = changes.sync_product_index(current["index"], current["state"], batch)
        origin = spark.createDataFrame([(stream_name(checkpoint), batch_id)], "stream string, batch long")
        write_version(spark, root, version + 1, {"index": new_index, "state": new_state, "origin": origin})

    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    q = (reader.parquet(source).writeStream.foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_latest(spark, root, TABLES)[1]["index"]
