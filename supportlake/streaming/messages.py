"""Message intake as a stream: watermark-bounded de-duplication and hourly counts.

Copies of a request arrive within an hour and rows arrive up to two days
late, so a three-day watermark on ``ts`` bounds the de-duplication state
without dropping any row. Outputs are committed per micro-batch with a
checkpoint, so a stopped run resumes without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.streaming.batches import read_all, stream_name, write_batch

MESSAGE_SCHEMA = ("request_id string, ts timestamp, channel string, customer_email string, "
                  "text string, intent_label string")
WATERMARK = "3 days"


def read_messages(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages from a folder (or one-file glob) of Parquet files, as a stream in arrival order."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def deduplicated(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies of a request; state is kept only within the watermark."""
    return stream.withWatermark("ts", WATERMARK).dropDuplicatesWithinWatermark(["request_id"])


def run_dedupe(spark: SparkSession, source: str, out: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each request once to the Parquet table at ``out``; returns the table."""
    q = (deduplicated(read_messages(spark, source, max_files_per_trigger))
         .writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(out)


def run_hourly_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct messages per channel and UTC hour, late rows included.

    Each micro-batch writes the counts of its newly seen requests to its own
    folder (overwritten if the batch is replayed); the result sums all batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.groupBy(F.window("ts", "1 hour").alias("w"), "channel")
                  .agg(F.count(F.lit(1)).alias("messages"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "channel", "messages"))
        write_batch(counts, out, stream_name(checkpoint), batch_id)

    q = (deduplicated(read_messages(spark, source, max_files_per_trigger))
         .writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return hourly_totals(spark, out)


def hourly_totals(spark: SparkSession, out: str) -> DataFrame:
    """Sum the per-batch counts written by :func:`run_hourly_counts`."""
    schema = "window_start timestamp, window_end timestamp, channel string, messages bigint"
    parts = read_all(spark, out, schema)
    return (parts.groupBy("window_start", "window_end", "channel")
            .agg(F.sum("messages").cast("bigint").alias("messages")))
