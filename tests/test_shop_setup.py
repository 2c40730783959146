"""Named tables, evolving CSV schemas, late headers, product history, request logs and masking.

All rows, names and messages are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from supportlake.operators import changes, evaluation, identities
from supportlake.operators.chunking import chunk_documents
from supportlake.functions.encoder import encode_text
from supportlake.plans import jobs
from supportlake.session import new_run_dir
from supportlake.schemas import PRODUCT_COLUMNS, struct_of
from supportlake.sources import knowledge_base, landed_csv
from supportlake.streaming import ingest

LANDED = dt.datetime(2026, 1, 1)


def lines(spark, files):
    rows = [(path, n, line, LANDED) for path, text in files.items() for n, line in enumerate(text, 1)]
    return spark.createDataFrame(rows, ingest.LINE_SCHEMA)


def test_shop_tables_are_replaced_not_doubled(spark, data_root):
    base = f"{data_root}/sf0.01"
    first = {r["table_name"]: r for r in jobs.set_up_shop_tables_job(spark, base, "test_shop").collect()}
    again = {r["table_name"]: r for r in jobs.set_up_shop_tables_job(spark, base, "test_shop").collect()}
    assert first == again and len(first) == 5
    for name, r in first.items():
        table = spark.table(f"test_shop.{name}")
        assert table.count() == r["row_count"] and table.columns == r["columns"]
    assert first["orders"]["row_count"] == jobs.load_orders_csv_job(spark, base).count()
    assert first["knowledge_base_chunks"]["columns"] == ["chunk_id", "doc_id", "doc_title", "doc_type", "chunk"]
    comments = {r["col_name"]: r["comment"] for r in spark.sql("DESCRIBE test_shop.customers").collect()}
    assert "Platinum" in comments["loyalty_tier"]


def test_columns_of_later_files_are_kept(spark):
    table = lines(spark, {
        "/landing/customers/a.csv": ["customer_id,email", "C1,a@x.in", ",b@x.in"],
        "/landing/customers/b.csv": ["source,customer_id,email,Source,,source", 'web,C2,c@x.in,"a,b",x,later', ",C3,d@x.in,,,"],
        "/landing/customers/c.csv": ["customer_id,email,coupon"]})
    rows, names = landed_csv.merge_schemas(table, "customers")
    assert names == ["Source", "coupon", "source"]
    found = {r["customer_id"]: r for r in landed_csv.with_added_columns(rows, names).collect()}
    assert [found["C1"][c] for c in ("Source", "coupon", "source_2")] == [None] * 3
    assert [found["C2"][c] for c in ("Source", "coupon", "source_2")] == ["a,b", None, "web"]
    assert sorted(found) == ["C1", "C2", "C3"] and found["C3"]["source_2"] is None
    assert landed_csv.merge_schemas(table, "orders")[1] == []


def test_kind_is_the_folder_below_landing(spark):
    paths = spark.createDataFrame([("/data/products/landing/orders/a.csv",), ("/landing/customers/x/b.csv",), ("/orders/c.csv",)], "p string")
    assert [r[0] for r in paths.select(landed_csv.kind_of(F.col("p"))).collect()] == ["orders", "customers", ""]


def test_lines_wait_for_their_header(spark, scratch):
    every = lines(spark, {"/landing/customers/a.csv": ["customer_id,email", "C1,a@x.in", "C2,b@x.in", ",c@x.in"]}).coalesce(1)
    source, out, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint"
    for i, part in enumerate(("line_no in (3, 4)", "line_no in (3, 1)", "line_no in (1, 2)")):
        every.where(part).write.parquet(f"{source}/{i}")
        found = ingest.run_ingest(ingest.line_table_stream(spark, f"{source}/*/*.parquet", 1), out, checkpoint)
        if i == 0:
            assert found.count() == 0
    assert [(r["rows_loaded"], r["rows_rejected"]) for r in found.collect()] == [(2, 1)]
    assert sorted(r["customer_id"] for r in ingest.loaded_table(spark, out, "customers").collect()) == ["C1", "C2"]


def test_every_entry_without_a_file_is_reported(spark):
    manifest = spark.createDataFrame([("KB-1", "A", "faq", "a.md"), ("KB-1", "B", "faq", "gone.md"), ("KB-2", "C", None, "lost.md")],
                                     "doc_id string, doc_title string, doc_type string, path string")
    files = spark.createDataFrame([("a.md", "x\r\ny")], "path string, content string")
    docs, missing = knowledge_base.load_documents(manifest, files)
    assert [r["content"] for r in docs.collect()] == ["x\ny"]
    assert sorted(r["path"] for r in missing.collect()) == ["gone.md", "lost.md"]


def test_passages_keep_their_ids_when_a_section_is_inserted(spark):
    def ids(text):
        docs = spark.createDataFrame([("KB-1", "T", "faq", text)], "doc_id string, doc_title string, doc_type string, content string")
        return [(r["chunk"], r["chunk_id"]) for r in chunk_documents(docs).orderBy("position").collect()]

    before = ids("## A\none\n## B\ntwo\n## B\ntwo")
    after = ids("## New\nzero\n## A\none\n## B\ntwo\n## B\ntwo")
    assert after[1:] == before and len({i for _, i in after}) == 4


def test_history_ignores_late_old_changes(spark):
    def product(name, *rest):
        return ("P1", name, "Audio", "B", Decimal("1.00"), 1, 4.0, "d", *rest)

    schema = struct_of(PRODUCT_COLUMNS).simpleString()[7:-1].replace(":", " ")
    products = spark.createDataFrame([product("start")], struct_of(PRODUCT_COLUMNS))
    day = dt.datetime(2026, 1, 10)
    feed = spark.createDataFrame(
        [product("three", "update", 3, day), product("two", "update", 2, day + dt.timedelta(days=1)),
         product("three", "update", 3, day), product("gone", "delete", 4, day + dt.timedelta(days=5, hours=23))],
        f"{schema}, change_type string, version bigint, committed_at timestamp")
    history = changes.product_history(products, feed)
    assert [r["product_name"] for r in history.orderBy(F.col("valid_from").asc_nulls_first()).collect()] == ["start", "three", "gone"]
    orders = spark.createDataFrame([(str(d), p, dt.date(2026, 1, d) if d else None) for d, p in
                                    ((9, "P1"), (10, "P1"), (12, "P1"), (15, "P1"), (0, "P1"), (12, "P9"), (13, None))],
                                   "order_id string, product_id string, order_date date")
    found = {(r["order_id"], r["product_id"]): (r["state"], r["product_name"]) for r in changes.products_as_ordered(orders, history).collect()}
    assert found == {("9", "P1"): ("listed", "start"), ("10", "P1"): ("listed", "three"), ("12", "P1"): ("listed", "three"),
                     ("15", "P1"): ("deleted", None), ("0", "P1"): ("unknown", None), ("12", "P9"): ("unknown", None),
                     ("13", None): ("unknown", None)}


def test_recall_counts_relevant_products(spark):
    judged = spark.createDataFrame([("q", "products", "x", ["P1", "P1", "P2", None]), ("none", "products", None, ["P9"]),
                                    ("k", "knowledge", "x", ["P1"]), ("e", "products", "x", [])],
                                   "query_id string, target string, query_text string, product_ids array<string>")
    found = spark.createDataFrame([("q", 1, "P3"), ("q", 2, "P2"), ("q", 4, "P1")], "query_id string, rank int, product_id string")
    recall = evaluation.product_recall(evaluation.judged_products(judged), found)
    assert sorted((r["query_id"], r["k"], r["relevant"], r["hits"]) for r in recall.collect()) == [
        ("none", 1, 1, 0), ("none", 3, 1, 0), ("none", 5, 1, 0), ("q", 1, 2, 0), ("q", 3, 2, 1), ("q", 5, 2, 2)]
    means = {r["k"]: r["recall"] for r in evaluation.mean_recall(recall).collect()}
    assert means == {1: 0, 3: 0.25, 5: 0.5}


def test_accounts_linked_by_any_chain_are_one_customer(spark):
    chain = [(f"C{i:02}", f" M{i // 2}@x.in ") for i in range(1, 41)] + [(f"C{i:02}", f"m{(i + 1) // 2}@X.IN") for i in range(1, 41)]
    customers = spark.createDataFrame([*chain, ("D1", "  "), ("D2", ""), ("E1", "e@x.in"), ("E1", "f@x.in")], "customer_id string, email string")
    orders = spark.createDataFrame([("O1", "M7@x.in"), ("O1", "m8@x.in"), ("O2", "e@x.in "), ("O3", "nobody@x.in"), ("O4", " ")],
                                   "order_id string, customer_email string")
    found = {r["customer_key"]: r for r in identities.unify_customers(customers, orders, new_run_dir(spark, "test-accounts")).collect()}
    assert {k: (len(r["customer_ids"]), len(r["emails"]), r["orders"]) for k, r in found.items()} == {
        "C01": (40, 21, 1), "D1": (1, 0, 0), "D2": (1, 0, 0), "E1": (1, 2, 1)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_account_and_email_has_one_customer(spark, data_root, tables):
    found = jobs.unify_customers_job(spark, f"{data_root}/{tables}").collect()
    stored = spark.read.parquet(f"{data_root}/{tables}/shop_customers.parquet").select("customer_id", "email").collect()
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for customer_id, email in stored:
        if email.strip():
            parent[root(("email", email.strip().lower()))] = root(("id", customer_id))
    groups = {}
    for customer_id, email in stored:
        groups.setdefault(root(("id", customer_id)), set()).add(customer_id)
    assert sorted(r["customer_ids"] for r in found) == sorted(map(sorted, groups.values()))
    emails = [e for r in found for e in r["emails"]]
    assert len(emails) == len(set(emails)) == len({r["email"].strip().lower() for r in stored} - {""})


def test_knowledge_search_matches_brute_force(spark, data_root):
    base = f"{data_root}/sf0.001"
    passages = [(r["doc_id"], r["position"], encode_text(r["chunk"]).astype(float)) for r in jobs.chunk_kb_documents_job(spark, base).collect()]
    queries = spark.read.parquet(f"{base}/search_queries.parquet").where("target = 'knowledge'").collect()
    want = set()
    for q in queries:
        v = encode_text(q["query_text"]).astype(float)
        if v.any():
            scored = sorted((-round(v @ p / np.linalg.norm(v) / np.linalg.norm(p), 6), d, n) for d, n, p in passages if p.any())
            want |= {(q["query_id"], rank, d, n) for rank, (_, d, n) in enumerate(scored[:3], 1)}
    found = {(r["query_id"], r["rank"], r["doc_id"], r["position"]) for r in jobs.search_knowledge_job(spark, base).collect()}
    assert found == want and found
