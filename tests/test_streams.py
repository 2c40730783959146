"""Streams over several input files and runs equal the batch jobs; replays change nothing.

Messages, emails and tool calls are made up for the tests.
"""

import datetime as dt
import json

from decimal import Decimal

from supportlake.operators import changes, indexes, kb_sync
from supportlake.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS, struct_of
from supportlake.streaming import index_sync
from supportlake.streaming import messages as message_streams
from supportlake.streaming import tool_calls as call_streams

T = dt.datetime(2026, 3, 1, 10, 0, 0)


def _write_parts(spark, rows, schema, folder, parts, first=0):
    """Write each part as its own Parquet folder ``p###`` below ``folder`` (a new file for the stream)."""
    for i, part in enumerate(parts, start=first):
        spark.createDataFrame([rows[j] for j in part], schema).coalesce(1).write.parquet(f"{folder}/p{i:03d}")


def test_message_dedupe_and_hourly_counts_across_runs(spark, scratch):
    rows = [("m1", T, "chat", "a@x.in", "hi", None), ("m2", T + dt.timedelta(minutes=30), "app", None, "x", None),
            ("m1", T, "chat", "a@x.in", "hi", None),                                   # redelivered copy
            ("m3", T + dt.timedelta(days=2), "chat", "b@x.in", "later", None),
            ("m4", T + dt.timedelta(minutes=5), "chat", "c@x.in", "two days late", None)]  # arrives after m3
    src = f"{scratch}/src"
    schema = message_streams.MESSAGE_SCHEMA
    _write_parts(spark, rows, schema, src, [[0, 1], [2], [3]])
    out, ck = f"{scratch}/dedupe", f"{scratch}/ck"
    message_streams.run_dedupe(spark, f"{src}/*/*.parquet", out, ck, max_files_per_trigger=1)
    _write_parts(spark, rows, schema, src, [[4]], first=100)
    got = message_streams.run_dedupe(spark, f"{src}/*/*.parquet", out, ck, max_files_per_trigger=1)
    assert sorted(r.request_id for r in got.collect()) == ["m1", "m2", "m3", "m4"]
    counts = message_streams.run_hourly_counts(spark, f"{src}/*/*.parquet", f"{scratch}/h", f"{scratch}/hck", 1)
    per = {(r.window_start, r.channel): r.messages for r in counts.collect()}
    assert per[(T, "chat")] == 2 and per[(T, "app")] == 1 and sum(per.values()) == 4


def _shop(spark):
    orders = spark.createDataFrame([("O1", "a@x.in", "P1", "Buds", 1, Decimal("1.00"), Decimal("1.00"),
                                     dt.date(2026, 2, 1), "Delivered", "2026-02-25", "T", "Pune", "UPI")],
                                   struct_of(ORDER_COLUMNS))
    customers = spark.createDataFrame([("C1", "Asha", "a@x.in", None, "Gold", "Pune", None, 1, Decimal("1.00"))],
                                      struct_of(CUSTOMER_COLUMNS))
    products = spark.createDataFrame([("P1", "Buds", "Audio", "B", Decimal("1.00"), 3, 4.0, "wireless earbuds")],
                                     struct_of(PRODUCT_COLUMNS))
    return orders, customers, products


def _calls():
    def call(rid, seq, tool, args):
        return (rid, seq, tool, args if args is None or isinstance(args, str) else json.dumps(args), T)
    return [call("r1", 0, "get_order_status", {"order_id_input": "O1"}),
            call("r1", 1, "check_return_eligibility", {"order_id_input": "O1"}),
            call("r2", 0, "search_products", {"query": "earbuds"}),
            call("r3", 0, "escalate_to_human", {"customer_email": "a@x.in", "issue_summary": "broken", "urgency": "URGENT"}),
            call("r4", 0, "get_recent_orders", {"email_input": "a@x.in", "max_orders": "2"}),
            call("r5", 0, "cancel_order", {"order_id_input": "O1"}),
            call("r6", 0, "get_customer_profile", '{"email_input": '),
            call("r7", 0, "escalate_to_human", {"customer_email": "a@x.in"}),
            call("r8", 0, "check_product_stock", None),
            call("r1", 0, "get_order_status", {"order_id_input": "O1"})]                 # replay


def test_ticket_outbox_once_per_escalation(spark, scratch):
    orders, customers, _ = _shop(spark)
    rows = _calls()
    kidx, _ = kb_sync.empty_index(spark)
    src = f"{scratch}/calls"
    _write_parts(spark, rows, call_streams.CALL_SCHEMA, src, [[3], [3, 7], [3]])
    out = call_streams.run_outbox(spark, f"{src}/*/*.parquet", f"{scratch}/outbox", f"{scratch}/ck", customers, orders, kidx, 1)
    got = out.collect()
    assert len(got) == 1 and got[0].loyalty_tier == "Gold" and got[0].response_minutes == 120


def test_index_sync_stream_equals_batch_after_restarts(spark, scratch):
    products = spark.createDataFrame([("P1", "A", "Audio", "B", Decimal("1.00"), 1, 4.0, "red earbuds"),
                                      ("P2", "B", "Audio", "B", Decimal("2.00"), 1, 4.0, "blue speaker")],
                                     struct_of(PRODUCT_COLUMNS))
    schema = index_sync.CHANGE_SCHEMA
    feed = [("P1", "A", "Audio", "B", Decimal("1.50"), 1, 4.0, "red earbuds", "update", 3, T),
            ("P2", "B", "Audio", "B", Decimal("2.00"), 1, 4.0, "blue speaker", "delete", 2, T),
            ("P1", "A", "Audio", "B", Decimal("9.00"), 1, 4.0, "stale", "update", 1, T),          # late, lower version
            ("P3", "C", "Audio", "B", Decimal("3.00"), 1, 4.0, "green cable", "insert", 1, T),
            ("P2", "B", "Audio", "B", Decimal("2.00"), 1, 4.0, "blue speaker", "update", 1, T)]   # late after delete
    src, root, ck = f"{scratch}/feed", f"{scratch}/index", f"{scratch}/ck"
    index_sync.ensure_initial(spark, root, indexes.build_product_index(changes.starting_products(products)))
    _write_parts(spark, feed, schema, src, [[0, 1]])
    index_sync.run_sync(spark, f"{src}/*/*.parquet", root, ck, 1)
    _write_parts(spark, feed, schema, src, [[2], [3, 4]], first=100)
    streamed = index_sync.run_sync(spark, f"{src}/*/*.parquet", root, ck, 1)
    batch = indexes.build_product_index(changes.apply_changes(products, spark.createDataFrame(feed, schema)))
    assert _index_rows(streamed) == _index_rows(batch)


def _index_rows(df):
    return sorted((r.product_id, r.text_sha256, str(r.price_inr), tuple(r.vector)) for r in df.collect())


def test_attempts_commit_once_and_never_replace(spark, scratch):
    import os

    import pytest

    from supportlake.storage import committed_attempt, save_table, write_attempt
    folder = f"{scratch}/v1"
    first = write_attempt(spark, folder, {"t": spark.range(3)})
    again = write_attempt(spark, folder, {"t": spark.range(10)})          # a replay: nothing is written
    assert first["t"].count() == 3 and again["t"].count() == 3
    assert len([n for n in os.listdir(folder) if n.startswith("attempt=")]) == 1
    os.makedirs(f"{scratch}/v2/attempt=zzz/t")                             # a crashed, uncommitted attempt
    assert committed_attempt(spark, f"{scratch}/v2") is None
    assert write_attempt(spark, f"{scratch}/v2", {"t": spark.range(2)})["t"].count() == 2
    with pytest.raises(Exception):
        save_table(spark.range(1), f"{scratch}/v1")
