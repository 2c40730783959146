"""Tool calls and escalation tickets answered as the calls arrive.

Calls are read as a stream of Parquet files. Spark's state store remembers the
calls met so far, so replayed ones go before a micro-batch begins; the batch
operators answer the rest, and each batch writes to its own folder. After any
number of stopped and restarted runs, the union of the folders equals the batch job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.operators import escalation, tools
from supportlake.streaming.batches import complete_batches, read_all, read_batches, stream_name, write_batch

CALL_SCHEMA = "request_id string, call_seq int, tool string, args string, called_at timestamp"
ANSWER_SCHEMA = "request_id string, call_seq int, tool string, ok boolean, error string, answer string"
OUTBOX_SCHEMA = ("ticket_id string, customer_email string, order_id string, urgency string, "
                 "response_minutes int, loyalty_tier string, order_status string, policy_doc_id string")
KEYS = ["request_id", "call_seq"]


def read_calls(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CALL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _write_once(calls: DataFrame, answer: Callable[[DataFrame], DataFrame], keys: list[str], schema: str, out: str,
                checkpoint: str) -> DataFrame:
    """Write ``answer`` of every different call of a stream to ``out``, once across runs; returns all rows there.

    Rows whose ``keys`` another stream wrote to ``out`` before this run are left out.
    """
    spark, stream = calls.sparkSession, stream_name(checkpoint)
    others = [b for b in complete_batches(spark, out) if b.stream != stream]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read several times, but the state store is asked once
        rows = answer(batch)
        if others:
            rows = rows.join(read_batches(spark, others, schema).select(*keys), keys, "left_anti").select(*rows.columns)
        write_batch(rows, out, stream, batch_id)
        batch.unpersist()

    query = (calls.dropDuplicates(KEYS).writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_all(spark, out, schema)


def run_answers(spark: SparkSession, source: str, out: str, checkpoint: str, orders: DataFrame,
                customers: DataFrame, products: DataFrame, product_index: DataFrame, kb_index: DataFrame,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer every call once across runs; returns all answers written so far."""
    return _write_once(read_calls(spark, source, max_files_per_trigger),
                       lambda calls: tools.answer_calls(calls, orders, customers, products, product_index, kb_index),
                       KEYS, ANSWER_SCHEMA, out, checkpoint)


def outbox_rows(calls: DataFrame, customers: DataFrame, orders: DataFrame, kb_index: DataFrame) -> DataFrame:
    """Enriched outbox rows for the escalation calls in ``calls``."""
    tickets = escalation.create_tickets(calls)
    enriched = escalation.enrich_tickets(tickets, customers, orders, kb_index)
    return (tickets.join(enriched, "ticket_id")
            .select("ticket_id", "customer_email", "order_id", "urgency", "response_minutes", "loyalty_tier",
                    "order_status", "policy_doc_id"))


def run_outbox(spark: SparkSession, source: str, out: str, checkpoint: str, customers: DataFrame,
               orders: DataFrame, kb_index: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Write each escalation ticket to the outbox exactly once across runs and replays."""
    calls = read_calls(spark, source, max_files_per_trigger).where(F.col("tool") == escalation.ESCALATION_TOOL)
    return _write_once(calls, lambda calls: outbox_rows(calls, customers, orders, kb_index), ["ticket_id"],
                       OUTBOX_SCHEMA, out, checkpoint)
