"""Landed CSV parsing, header drift, upserts and the exactly-once ingest stream.

All rows are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from supportlake.sources import landed_csv
from supportlake.streaming import ingest

T0 = dt.datetime(2026, 1, 1, 10, 0, 0)
ORDER_HEADER = ("order_id,customer_email,product_id,product_name,quantity,unit_price_inr,total_amount_inr,"
                "order_date,status,expected_delivery,tracking_number,shipping_address_city,payment_method")


def _lines(spark, files):
    rows = []
    for i, (path, lines) in enumerate(files):
        for n, line in enumerate(lines, start=1):
            rows.append((path, n, line, T0 + dt.timedelta(hours=i)))
    return spark.createDataFrame(rows, "file_path string, line_no int, line string, landed_at timestamp")


def test_orders_parse_by_header_with_quotes_and_rejects(spark):
    files = [("/landing/orders/a.csv", [
        "﻿" + ORDER_HEADER + "\r",
        'O1,a@x.in,P1,"Hub, 4 ""port""",2,10.5,21,2026-01-02,Shipped,NA,,Pune,UPI\r',
        "",
        "O2,b@x.in,P2,Mouse,two,10,20,2026-01-02,Shipped,2026-01-05,T,Pune,UPI",
        "O3,,P3,Cable,1,\"1,299\",1299,02-01-2026,Shipped,2026-01-05,T,Pune,UPI",
        "O4,c@x.in,P4,Cable,1,10",
        "O5,d@x.in,P5,Cable,+3,10.123,30,2026-02-30,Shipped,2026-01-05,T,Pune,UPI",
    ]), ("/landing/orders/b.csv", [
        "customer_email,order_id,coupon_code,quantity,order_date",
        "e@x.in,O6,SAVE10,1,2026-03-01",
    ])]
    accepted, rejects = landed_csv.load_csv(_lines(spark, files), "orders")
    acc = {r.order_id: r for r in accepted.collect()}
    assert set(acc) == {"O1", "O6"}
    assert acc["O1"].product_name == 'Hub, 4 "port"' and acc["O1"].tracking_number is None
    assert acc["O1"].expected_delivery == "NA" and str(acc["O1"].unit_price_inr) == "10.50"
    assert acc["O6"].customer_email == "e@x.in" and acc["O6"].status is None and acc["O6"].quantity == 1
    rej = {r.line_no: r.reasons for r in rejects.collect()}
    assert rej == {4: ["bad_int"], 5: ["bad_date", "bad_decimal", "null_key"], 6: ["field_count"],
                   7: ["bad_date", "bad_decimal"]}
    quarantined = landed_csv.quarantine(_lines(spark, files)).where(F.col("line_no") == 6).first()
    assert quarantined.kind == "orders" and quarantined.raw == "O4,c@x.in,P4,Cable,1,10"


def test_header_drift(spark):
    files = [("/landing/orders/a.csv", [ORDER_HEADER]),
             ("/landing/customers/c.csv", ["email,customer_id,source_system,full_name"]),
             ("/landing/products/p.csv", ["﻿product_id,product_name,category,brand,price_inr,stock_qty,rating,"
                                          "description\r"])]
    out = {r.file_path: r for r in landed_csv.header_drift(_lines(spark, files)).collect()}
    assert out["/landing/orders/a.csv"].missing_columns == [] and not out["/landing/orders/a.csv"].reordered
    c = out["/landing/customers/c.csv"]
    assert c.missing_columns == ["phone", "loyalty_tier", "city", "signup_date", "total_orders", "lifetime_value_inr"]
    assert c.extra_columns == ["source_system"] and c.reordered
    p = out["/landing/products/p.csv"]
    assert p.missing_columns == [] and p.extra_columns == [] and not p.reordered


def test_upsert_newest_line_wins_and_is_idempotent(spark):
    from supportlake.schemas import ORDER_COLUMNS, struct_of
    current = spark.createDataFrame([
        ("O1", "a@x.in", None, "Old", 1, None, None, None, "Processing", None, None, None, None),
        ("O1", "a@x.in", None, "Old", 1, None, None, None, "Processing", None, None, None, None),
        ("O9", "z@x.in", None, "Keep", 1, None, None, None, "Shipped", None, None, None, None)],
        struct_of(ORDER_COLUMNS))
    files = [("/landing/orders/a.csv", ["order_id,customer_email,status", "O1,a@x.in,Shipped",
                                        "O1,a@x.in,In Transit"]),
             ("/landing/orders/b.csv", ["order_id,customer_email,status", "O1,a@x.in,Delivered", "O2,b@x.in,"])]
    lines = _lines(spark, files)
    once = landed_csv.upsert(current, lines, "orders", "order_id")
    rows = sorted((r.order_id, r.status, r.product_name) for r in once.collect())
    assert rows == [("O1", "Delivered", None), ("O2", None, None), ("O9", "Shipped", "Keep")]
    twice = landed_csv.upsert(once, lines, "orders", "order_id")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def _write_csv(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_ingest_stream_loads_each_file_once_across_runs(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _write_csv(f"{landing}/orders", "o1.csv", [ORDER_HEADER,
                                               "O1,a@x.in,P1,Hub,1,10,10,2026-01-02,Shipped,NA,T,Pune,UPI",
                                               "O2,a@x.in,P1,Hub,x,10,10,2026-01-02,Shipped,NA,T,Pune,UPI"])
    _write_csv(f"{landing}/customers", "c1.csv", ["customer_id,email,total_orders", "C1,a@x.in,3", "C2,b@x.in,"])
    first = ingest.run_ingest(ingest.file_lines_stream(spark, landing, 1), out, ckpt)
    assert sorted((r.kind, r.rows_loaded, r.rows_rejected) for r in first.collect()) == [
        ("customers", 2, 0), ("orders", 1, 1)]
    again = ingest.run_ingest(ingest.file_lines_stream(spark, landing, 1), out, ckpt)
    assert again.count() == 2 and ingest.loaded_table(spark, out, "orders").count() == 1
    _write_csv(f"{landing}/orders", "o2.csv", ["order_id,customer_email", "O3,c@x.in", "O4,d@x.in"])
    third = ingest.run_ingest(ingest.file_lines_stream(spark, landing, 1), out, ckpt)
    assert third.count() == 3
    assert sorted(r.order_id for r in ingest.loaded_table(spark, out, "orders").collect()) == ["O1", "O3", "O4"]
    assert ingest.loaded_table(spark, out, "customers").count() == 2


def test_field_split_keeps_empty_leading_and_trailing_fields(spark):
    cases = {"": [None], ",": [None, None], ",a": [None, "a"], ",,": [None, None, None], "a,": ["a", None],
             '"q,1",': ["q,1", None], ',"x"': [None, "x"], '"a""b"': ['a"b'], '""': [None]}
    df = spark.createDataFrame([(k,) for k in cases], "l string")
    got = {r.l: r.f for r in df.select("l", landed_csv.split_fields(F.col("l")).alias("f")).collect()}
    assert got == cases


def test_empty_first_field_is_a_null_key_not_a_field_count(spark):
    files = [("/landing/customers/c.csv", ["customer_id,email,total_orders", ",a@x.in,3", "C2,,1,extra"])]
    _, rejects = landed_csv.load_csv(_lines(spark, files), "customers")
    assert {r.line_no: r.reasons for r in rejects.collect()} == {2: ["null_key"], 3: ["field_count"]}


def test_lines_and_documents_from_real_files(spark, scratch):
    from supportlake.sources import knowledge_base
    _write_csv(f"{scratch}/landing/orders", "a.csv", ["order_id,customer_email", "O1,a@x.in", "", "O2,b@x.in"])
    with open(f"{scratch}/landing/orders/b.csv", "w", encoding="utf-8", newline="") as f:
        f.write("order_id,customer_email\r\nO3,c@x.in\r\n")
    lines = landed_csv.lines_from_files(spark, f"{scratch}/landing")
    got = sorted((r.file_path.rsplit("/", 1)[1], r.line_no, r.line) for r in lines.collect())
    assert got == [("a.csv", 1, "order_id,customer_email"), ("a.csv", 2, "O1,a@x.in"), ("a.csv", 3, ""),
                   ("a.csv", 4, "O2,b@x.in"), ("b.csv", 1, "order_id,customer_email\r"), ("b.csv", 2, "O3,c@x.in\r")]
    accepted, _ = landed_csv.load_csv(lines, "orders")
    assert sorted(r.order_id for r in accepted.collect()) == ["O1", "O2", "O3"]
    os.makedirs(f"{scratch}/kb")
    with open(f"{scratch}/kb/faq.md", "w", encoding="utf-8", newline="") as f:
        f.write("# FAQ\r\n\r\nReturns take 10 days.\r")
    files = knowledge_base.files_from_folder(spark, f"{scratch}/kb")
    path = files.first().path
    manifest = spark.createDataFrame([("KB-1", "FAQ", "faq", path), ("KB-2", "Gone", "policy", "/nowhere.md")],
                                     "doc_id string, doc_title string, doc_type string, path string")
    docs, missing = knowledge_base.load_documents(manifest, files)
    assert docs.first().content == "# FAQ\n\nReturns take 10 days.\n"
    assert [r.doc_id for r in missing.collect()] == ["KB-2"]
    assert files.first().size_bytes == len("# FAQ\r\n\r\nReturns take 10 days.\r".encode("utf-8"))


def test_lines_of_a_file_read_in_pieces(spark, scratch):
    want = [f"{i},{'x' * (i % 50)}" + "\r" * (i % 2) for i in range(4000)]
    _write_csv(f"{scratch}/landing/orders", "large.csv", want)
    _write_csv(f"{scratch}/landing/orders", "small.csv", ["a", "", "b"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = landed_csv.lines_from_files(spark, f"{scratch}/landing").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    large = sorted((r.line_no, r.line) for r in lines if r.file_path.endswith("large.csv"))
    assert large == list(enumerate(want, 1))
    assert sorted((r.line_no, r.line) for r in lines if r.file_path.endswith("small.csv")) == [(1, "a"), (2, ""), (3, "b")]
