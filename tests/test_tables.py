"""Checks on the shared test tables that have no reference SQL: SQL functions, recall, held-out accuracy."""

import pytest
from pyspark.sql import functions as F

from supportlake.operators import intent
from supportlake.plans import jobs


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sql_functions_equal_batch_answers(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    via_sql = jobs.sql_tool_functions_job(spark, folder)
    batch = jobs.answer_lookup_requests_job(spark, folder)
    j = via_sql.alias("s").join(batch.alias("b"), "request_id", "full_outer")
    assert j.where(~F.col("s.message").eqNullSafe(F.col("b.message"))).count() == 0
    assert via_sql.count() == batch.count()


def _recall(approx, exact, key):
    kth = exact.groupBy(key).agg(F.min("score").alias("kth"), F.count("*").alias("k"))
    hits = approx.join(kth, key).groupBy(key, "k").agg(F.sum((F.col("score") >= F.col("kth")).cast("int")).alias("h"))
    return hits.select(F.avg(F.col("h") / F.col("k"))).first()[0]


def test_ann_recall_and_shape(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = jobs.knn_embeddings_job(spark, folder)
    approx = jobs.ann_embeddings_job(spark, folder)
    assert approx.count() == exact.count()
    assert approx.where(F.col("vec_id") == F.col("neighbor_id")).count() == 0
    assert _recall(approx, exact, "vec_id") >= 0.9
    exact_p = jobs.search_products_job(spark, folder)
    approx_p = jobs.ann_search_products_job(spark, folder)
    assert approx_p.count() == exact_p.count()
    assert _recall(approx_p, exact_p, "query_id") >= 0.9


def test_intent_model_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    preds = jobs.train_intent_classifier_job(spark, folder)
    msgs = spark.read.parquet(f"{folder}/support_messages.parquet")
    assert preds.count() == msgs.select("request_id").distinct().count()
    assert preds.where(~F.col("predicted_intent").isin(*intent.INTENTS)).count() == 0
    assert intent.held_out_accuracy(preds, msgs).first()["accuracy"] >= 0.85


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_passages_keep_the_text_in_order_and_start_at_headings(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    visible = lambda text: "".join(text.split())
    passages = {}
    for r in jobs.chunk_kb_documents_job(spark, folder).orderBy("position").collect():
        passages.setdefault(r.doc_id, []).append(r.chunk)
    for doc in jobs.documents(spark, folder).collect():
        found = passages.get(doc.doc_id, [])
        assert visible("".join(found)) == visible(doc.content), doc.doc_id
        assert all("\n## " not in p for p in found)
        # A passage is over-long only if it is a single paragraph.
        assert all(len(p) <= 1200 or "\n\n" not in p for p in found)


def test_cells_are_a_fixed_point(spark, data_root):
    import numpy as np
    folder = f"{data_root}/sf0.01"
    cells = jobs.train_ann_cells_job(spark, folder).orderBy("cell_id").collect()
    vecs = [np.asarray(r.embedding, dtype=np.float64) for r in
            spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if r.embedding is not None and all(x is not None for x in r.embedding)]
    units = np.array([v / np.linalg.norm(v) for v in vecs if np.linalg.norm(v) > 0])
    cents = np.array([r.centroid for r in cells], dtype=np.float64)
    assign = np.argmin(((units[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2), axis=1)
    counts = np.bincount(assign, minlength=len(cells))
    assert list(counts) == [r.members for r in cells] and counts.min() >= 1 and counts.sum() == len(units)
    for c in range(len(cells)):
        assert np.allclose(units[assign == c].mean(axis=0), cents[c], atol=1e-5)


def test_sql_table_function_under_lateral_equals_bulk_search(spark, data_root):
    folder = f"{data_root}/sf0.01"
    jobs.sql_tool_functions_job(spark, folder)
    q = spark.read.parquet(f"{folder}/search_queries.parquet").where("target = 'products'").orderBy("query_id").limit(25)
    q.createOrReplaceTempView("support_test_queries")
    via_sql = spark.sql("SELECT q.query_id, s.rank, s.product_id, s.score "
                        "FROM support_test_queries q, LATERAL search_products(q.query_text) s").collect()
    bulk = jobs.search.search(q, jobs.product_index(spark, folder), 5, "query_id", "query_text", ["product_id"], [])
    assert sorted(map(tuple, via_sql)) == sorted(tuple(r) for r in bulk.select("query_id", "rank", "product_id",
                                                                                  "score").collect())


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_streams_equal_batch_jobs_on_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cols = ["request_id", "call_seq", "tool", "ok", "error", "answer"]
    assert _rows(jobs.answer_calls_stream_job(spark, folder), cols) == _rows(jobs.answer_calls_job(spark, folder), cols)
    tickets = jobs.create_tickets_job(spark, folder)
    enriched = jobs.enrich_tickets_job(spark, folder)
    out_cols = ["ticket_id", "customer_email", "order_id", "urgency", "response_minutes", "loyalty_tier",
                "order_status", "policy_doc_id"]
    assert _rows(jobs.ticket_outbox_stream_job(spark, folder), out_cols) == \
        _rows(tickets.join(enriched, "ticket_id"), out_cols)
    idx_cols = ["product_id", "text_sha256", "norm", "product_name", "price_inr", "rating"]
    assert _rows(jobs.sync_product_index_stream_job(spark, folder), idx_cols) == \
        _rows(jobs.sync_product_index_job(spark, folder), idx_cols)


def test_ingest_counts_equal_the_batch_loads(spark, data_root):
    folder = f"{data_root}/sf0.01"
    files = {r.file_path: r for r in jobs.ingest_new_csv_files_job(spark, folder).collect()}
    for kind in ("orders", "customers", "products"):
        loaded = getattr(jobs, f"load_{kind}_csv_job")(spark, folder).groupBy("file_path").count().collect()
        for r in loaded:
            assert files[r.file_path].rows_loaded == r["count"] and files[r.file_path].kind == kind
    rejected = jobs.quarantine_csv_rejects_job(spark, folder).groupBy("file_path").count().collect()
    for r in rejected:
        assert files[r.file_path].rows_rejected == r["count"]


def test_enrich_tickets_against_brute_force(spark, data_root):
    import numpy as np
    from supportlake.functions.encoder import encode_text
    folder = f"{data_root}/sf0.01"
    tickets = {r.ticket_id: r for r in jobs.create_tickets_job(spark, folder).collect()}
    got = {r.ticket_id: r for r in jobs.enrich_tickets_job(spark, folder).collect()}
    assert set(got) == set(tickets)
    index = [r for r in jobs.kb_index(spark, folder).collect() if r.norm > 0]
    mat = np.array([r.vector for r in index], dtype=np.float64)
    norms = np.array([r.norm for r in index])
    keys = [(r.doc_id, r.position) for r in index]
    customers = spark.read.parquet(f"{folder}/shop_customers.parquet").collect()
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet").collect()
    for tid, t in tickets.items():
        tiers = sorted(c.loyalty_tier for c in customers if c.email == t.customer_email and c.loyalty_tier is not None)
        assert got[tid].loyalty_tier == (tiers[0] if tiers else None)
        rows = sorted(((o.status is None, o.status or "", o.product_name is None, o.product_name or "")
                       for o in orders if o.order_id == t.order_id))
        assert got[tid].order_status == (None if not rows or rows[0][0] else rows[0][1])
        q = encode_text(t.issue_summary).astype(np.float64)
        if not q.any():
            assert got[tid].policy_doc_id is None
            continue
        scores = np.round(mat @ q / (norms * np.linalg.norm(q)), 6)
        best = min(range(len(keys)), key=lambda i: (-scores[i], keys[i]))
        assert (got[tid].policy_doc_id, got[tid].policy_position) == keys[best]


def test_intent_predictions_do_not_depend_on_row_order(spark, data_root):
    from pyspark.sql import functions as F
    msgs = spark.read.parquet(f"{data_root}/sf0.01/support_messages.parquet")
    shuffled = msgs.withColumn("_r", F.rand(7)).orderBy("_r").drop("_r").repartition(5)
    a = intent.predict(intent.train(msgs), msgs)
    b = intent.predict(intent.train(shuffled), msgs)
    assert a.join(b.withColumnRenamed("predicted_intent", "other"), "request_id") \
        .where(F.col("predicted_intent") != F.col("other")).count() == 0


def test_sql_recent_orders_answers_for_any_number(spark, data_root):
    from supportlake.operators import lookups
    folder = f"{data_root}/sf0.01"
    jobs.sql_tool_functions_job(spark, folder)
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet")
    most = orders.groupBy("customer_email").count().orderBy(F.desc("count")).first()
    requests = spark.createDataFrame([("one", most[0], 1), ("all", most[0], 2**31 - 1)], "request_id string, email string, max_orders int")
    want = {r.request_id: r.message for r in lookups.recent_orders(requests, orders).collect()}
    for name, email, n in requests.collect():
        assert spark.sql(f"SELECT get_recent_orders('{email}', {n}) AS m").first().m == want[name]
        # only the lines asked for meet the request
        lines = spark.sql(f"SELECT size(coalesce(support_recent_lines('{email}', 1), array())) AS n").first().n
        assert lines <= 1
    assert want["all"].count(" || ") > 100 and " || " not in want["one"]


def test_plans_push_filters_and_prune_columns(spark, data_root):
    folder = f"{data_root}/sf0.01"
    df = jobs.order_status_job(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(question,order_status)" in plan                  # the question filter reaches the scan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "shop_orders" in line]
    assert scans and all("payment_method" not in s and "customer_email" not in s for s in scans)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan
