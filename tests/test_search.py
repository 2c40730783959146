"""Search, neighbours, cells and index upkeep against brute force and rebuilds."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from supportlake.functions import encoder
from supportlake.functions.encoder import encode_text
from supportlake.operators import changes, indexes, kb_sync, neighbours, search
from supportlake.operators.chunking import chunk_documents
from supportlake.schemas import PRODUCT_COLUMNS, struct_of
from supportlake.sql import functions as sql_functions


def _brute(vectors, k, exclude_self):
    ids = sorted(vectors)
    out = {}
    for q in ids:
        scored = []
        for c in ids:
            if exclude_self and c == q:
                continue
            a, b = np.asarray(vectors[q], float), np.asarray(vectors[c], float)
            scored.append((-round(float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b))), 6), c))
        out[q] = [c for _, c in sorted(scored)[:k]]
    return out


@pytest.mark.parametrize("n,dim", [(7, 3), (300, 8)])
def test_knn_equals_brute_force_with_ties(spark, monkeypatch, n, dim):
    rng = np.random.default_rng(n)
    # integer vectors give many exactly tied scores
    vecs = {i: [float(x) for x in rng.integers(-2, 3, dim)] for i in range(n)}
    vecs = {i: v for i, v in vecs.items() if any(v)}
    monkeypatch.setattr(search, "MIN_BLOCK", 16)
    monkeypatch.setattr(search, "MAX_CAND_BLOCK", 32)
    df = spark.createDataFrame([(i, v, 0) for i, v in vecs.items()] + [(9999, None, 0), (9998, [0.0] * dim, 0)],
                               "vec_id bigint, embedding array<float>, label int")
    got = neighbours.knn(df)
    k = min(10, len(vecs) - 1)
    expected = _brute(vecs, k, True)
    rows = got.orderBy("vec_id", "rank").collect()
    actual = {}
    for r in rows:
        actual.setdefault(r.vec_id, []).append(r.neighbor_id)
    assert actual == expected


@pytest.mark.parametrize("sparse", [False, True])
def test_search_of_counts_equals_brute_force(spark, monkeypatch, sparse):
    rng = np.random.default_rng(5)
    counts = {i: [float(x) for x in rng.integers(-1, 3, 40) * (rng.random(40) < 0.2)] for i in range(900)}
    counts = {i: v for i, v in counts.items() if any(v)}
    monkeypatch.setattr(search, "SPREAD", 4)
    df = spark.createDataFrame([(i, v, float(np.linalg.norm(v))) for i, v in counts.items()], "id bigint, vector array<float>, norm double")
    found = search.top_k(df, df.withColumnRenamed("id", "other"), 3, "id", ["other"], exclude_self=True, sparse=sparse)
    actual = {}
    for r in found.orderBy("id", "rank").collect():
        actual.setdefault(r.id, []).append(r.other)
    assert actual == _brute(counts, 3, True)


def test_blocks_of_full_candidates_give_the_same_result(spark, monkeypatch):
    rng = np.random.default_rng(6)
    vectors = {i: [float(x) for x in rng.integers(1, 9, 6)] for i in range(600)}
    df = spark.createDataFrame([(i, v, float(np.linalg.norm(v))) for i, v in vectors.items()], "id bigint, vector array<float>, norm double")
    monkeypatch.setattr(search, "MAX_FULL_BLOCK", 100)
    whole, dealt = (search.top_k(df, df.withColumnRenamed("id", "other"), 2, "id", ["other"], sparse=True, full_cands=full)
                    .orderBy("id", "rank").collect() for full in (False, True))
    assert dealt == whole and len(whole) == 1200


def test_word_counts_travel_without_their_zeros(spark):
    df = spark.createDataFrame([(1, [0.0, 2.0, 0.0, -1.0], 5.0 ** 0.5)], "id bigint, vector array<float>, norm double")
    assert search.packed(df, ["id"], True).drop("norm").first().asDict() == {"id": 1, "slots": [1, 3], "values": [2.0, -1.0]}


def test_vectors_leave_the_encoder_in_small_pieces():
    texts = pd.Series(["one word", None] * 3000)
    pieces = list(encoder._encode_udf.func(iter([texts])))
    assert max(map(len, pieces)) <= encoder.PIECE and sum(map(len, pieces)) == len(texts)


def test_mismatched_lengths_fail(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [1.0], 0)], "vec_id bigint, embedding array<float>, label int")
    with pytest.raises(neighbours.VectorLengthError):
        neighbours.knn(df)


# made-up products for the tests
PRODUCTS = [("P1", "Quiet Buds", "Audio", "B", 2999.0, 5, 4.5, "Wireless earbuds with noise cancelling"),
            ("P2", "Book Pro", "Laptops", "B", 99999.0, 3, 4.8, "Thin laptop for students, long battery"),
            ("P3", "Slate", "Tablets", "B", 30000.0, 9, 4.1, "Tablet with a stylus for students"),
            ("P4", "Empty", "Audio", "B", 10.0, 1, 3.0, ""),
            ("P5", "Hindi", "Audio", "B", 10.0, 1, 3.0, "शोर रद्द करने वाले ईयरबड्स")]


def _products(spark, rows=PRODUCTS):
    from decimal import Decimal
    return spark.createDataFrame([(a, b, c, d, Decimal(str(e)), f, g, h) for a, b, c, d, e, f, g, h in rows],
                                 struct_of(PRODUCT_COLUMNS))


def test_product_search_ranks_ties_and_empty_queries(spark):
    index = indexes.build_product_index(_products(spark))
    queries = spark.createDataFrame([("q1", "NOISE cancelling earbuds"), ("q2", None), ("q3", "!!!"),
                                     ("q4", "ईयरबड्स"), ("q5", "laptop for students")], "query_id string, query_text string")
    out = search.search(queries, index, 5, "query_id", "query_text", ["product_id"], indexes.PRODUCT_PAYLOAD)
    res = {}
    for r in out.orderBy("query_id", "rank").collect():
        res.setdefault(r.query_id, []).append((r.product_id, r.score))
    assert "q2" not in res and "q3" not in res
    assert res["q1"][0][0] == "P1" and len(res["q1"]) == 4          # P4 has a zero vector and never appears
    assert res["q4"][0][0] == "P5"
    assert res["q5"][0][0] == "P2" and [p for p, _ in res["q5"][2:]] == sorted(p for p, _ in res["q5"][2:])


def test_sql_encoder_matches_batch_encoder(spark):
    texts = ["Noise cancelling EARBUDS, 40h!", "शोर रद्द करने वाले", "naïve café 12ab", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(F.expr(sql_functions._encoder_sql("t")).alias("v")).collect()
    for t, r in zip(texts, got):
        assert np.array_equal(np.asarray(r.v), encode_text(t).astype(np.float64))


def _index_rows(df):
    return sorted((r.product_id, r.text_sha256, tuple(r.vector), r.product_name, str(r.price_inr))
                  for r in df.collect())


def _kb_rows(df):
    return sorted((r.doc_id, r.position, r.chunk_id, r.chunk, tuple(r.vector)) for r in df.collect())


def test_product_index_sync_equals_rebuild_and_ignores_replays(spark):
    from decimal import Decimal
    products = _products(spark)
    change_rows = [
        ("P1", "Quiet Buds", "Audio", "B", Decimal("2499.00"), 5, 4.5, "Wireless earbuds with noise cancelling",
         "update", 2),
        ("P2", "Book Pro", "Laptops", "B", Decimal("1.00"), 3, 4.8, "x", "delete", 3),
        ("P2", "Book Pro", "Laptops", "B", Decimal("1.00"), 3, 4.8, "late older text", "update", 1),
        ("P3", "Slate", "Tablets", "B", Decimal("30000.00"), 9, 4.1, "Tablet with a pen", "update", 5),
        ("P6", "New", "Wearables", "B", Decimal("5.00"), 1, 4.0, "Smart ring", "insert", 1),
        ("P6", "New", "Wearables", "B", Decimal("5.00"), 1, 4.0, "Smart ring", "insert", 1),
    ]
    feed = spark.createDataFrame([r + (None,) for r in change_rows],
                                 struct_of(PRODUCT_COLUMNS).simpleString()[7:-1].replace(":", " ")
                                 + ", change_type string, version bigint, committed_at timestamp")
    start = indexes.build_product_index(changes.starting_products(products))
    synced, state = changes.sync_product_index(start, changes.initial_state(start), feed)
    rebuilt = indexes.build_product_index(changes.apply_changes(products, feed))
    assert _index_rows(synced) == _index_rows(rebuilt)
    replayed, _ = changes.sync_product_index(synced, state, feed)
    assert _index_rows(replayed) == _index_rows(synced)
    diff = {r.product_id: (r.change_type, r.text_changed) for r in changes.snapshot_diff(products, feed).collect()}
    assert diff == {"P1": ("update", False), "P2": ("delete", True), "P3": ("update", True), "P6": ("insert", True)}


def test_kb_sync_equals_rebuild_and_keeps_unchanged_passages(spark):
    schema = "doc_id string, doc_title string, doc_type string, content string"
    v1 = spark.createDataFrame([("D1", "T1", "faq", "a\n## B\nbee"), ("D2", "T2", "policy", "keep me"),
                                ("D3", "T3", "faq", "gone")], schema)
    v2 = spark.createDataFrame([("D1", "T1", "faq", "a\n## B\nbee\n## C\nsea"), ("D2", "T2", "policy", "keep me"),
                                ("D4", "T4", "shipping", "new doc")], schema)
    idx0, docs0 = kb_sync.empty_index(spark)
    idx1, docs1 = kb_sync.sync_kb_index(idx0, docs0, v1)
    idx2, docs2 = kb_sync.sync_kb_index(idx1, docs1, v2)
    rebuilt = indexes.build_kb_index(chunk_documents(v2))
    assert _kb_rows(idx2) == _kb_rows(rebuilt)
    idx3, _ = kb_sync.sync_kb_index(idx2, docs2, v2)
    assert _kb_rows(idx3) == _kb_rows(idx2)


def test_index_refuses_another_encoder(spark):
    from supportlake.functions.encoder import TextEncoder
    index = indexes.build_product_index(_products(spark))
    other = TextEncoder("other", 3, lambda c: F.array(F.lit(1.0), F.lit(0.0), F.lit(0.0)).cast("array<float>"))
    queries = spark.createDataFrame([("q", "earbuds")], "query_id string, query_text string")
    with pytest.raises(ValueError):
        search.search(queries, index, 5, "query_id", "query_text", ["product_id"], [], encoder=other)


def test_published_tables_are_readable_by_name(spark, scratch):
    from supportlake.sources.catalog import publish_tables
    products = _products(spark)
    out = publish_tables(spark, "support_test_db", {"products": products}, location=f"{scratch}/catalog")
    assert out["products"].count() == len(PRODUCTS)
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES support_test_db.products").collect()}
    assert props["supportlake.key"] == "product_id"
    meta = spark.table("support_test_db.products").schema["description"].metadata
    assert meta.get("comment") == "the text that product search embeds"


def test_table_changes_names_changed_columns(spark):
    old = spark.createDataFrame([("a", 1, "x"), ("b", 2, None), ("c", 3, "z")], "k string, n int, t string")
    new = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("d", 4, "w")], "k string, n int, t string")
    got = {r.k: (r.change_type, r.changed) for r in changes.table_changes(old, new, "k", ["n", "t"]).collect()}
    assert got == {"b": ("update", ["t"]), "c": ("delete", ["n", "t"]), "d": ("insert", ["n", "t"])}


def test_strict_csv_load_fails_on_rejects(spark, data_root):
    from supportlake.operators.quality import RejectedRowsError
    from supportlake.plans import jobs
    with pytest.raises(RejectedRowsError):
        jobs.load_orders_csv_job(spark, f"{data_root}/sf0.01", strict=True)


def test_each_text_is_searched_once(spark, monkeypatch):
    index = search.with_vectors(spark.createDataFrame([("P1", "red lamp", 5), ("P2", "blue lamp", 9)], "product_id string, text string, price int"), "text")
    queries = spark.createDataFrame([("a", "lamp", None), ("b", "lamp", None), ("c", "lamp", 6), ("d", "red", None), ("e", None, None)],
                                    "query_id string, words string, most int")
    top_k, searched = search.top_k, []
    monkeypatch.setattr(search, "top_k", lambda q, *args, **kwargs: searched.append(q.count()) or top_k(q, *args, **kwargs))
    found = search.search(queries, index, 2, "query_id", "words", ["product_id"], [], cap=("most", "price"))
    assert searched == [3]
    assert [(r["query_id"], r["product_id"]) for r in found.orderBy("query_id", "rank").collect()] == [
        ("a", "P1"), ("a", "P2"), ("b", "P1"), ("b", "P2"), ("c", "P1"), ("d", "P1"), ("d", "P2")]


def test_large_sparse_blocks_are_scored_in_pieces(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in rng.integers(-1, 3, 12) * (rng.random(12) < 0.4)]) for i in range(700)]
    rows = [(i, v, float(np.linalg.norm(v))) for i, v in rows if any(v)]
    df = spark.createDataFrame(rows, "id bigint, vector array<float>, norm double")
    monkeypatch.setattr(search, "CELLS", 12 * 128)  # candidates are laid out 128 at a time
    monkeypatch.setattr(search, "SPREAD", 4)
    table = search.packed(df, ["id"], True).toArrow()
    cands = table.rename_columns(["other", *table.column_names[1:]])
    found = search.block_scorer(3, "id", ["other"], exclude_self=True, sparse=True)(table, cands).to_pandas()
    actual = found.sort_values(["id", "score", "other"], ascending=[True, False, True]).groupby("id")["other"].apply(list).to_dict()
    assert actual == _brute({i: v for i, v, _ in rows}, 3, True)


def test_limits_hold_while_few_candidates_are_unpacked_at_once(monkeypatch):
    monkeypatch.setattr(search, "CELLS", 2**18)
    rng, n = np.random.default_rng(3), 20_000
    counts = rng.integers(1, 4, (n, 20)).astype(np.float32)
    price = np.where(rng.random(n) < 0.2, np.nan, rng.integers(1, 100, n))
    slots = np.sort(rng.permuted(np.tile(np.arange(64, dtype=np.int32), (n, 1)), axis=1)[:, :20], axis=1)
    cands = pa.table({"item": pa.array(range(n)), "price": pa.array(price, from_pandas=True), "norm": np.sqrt((counts.astype(float)**2).sum(axis=1)),
                      "slots": pa.array(list(slots)), "values": pa.array(list(counts))})
    queries = pa.table({"id": [0, 1], "budget": pa.array([30.0, None]), "norm": [2**0.5] * 2, "slots": pa.array([[3, 9]] * 2, pa.list_(pa.int32())),
                        "values": pa.array([[1, 1]] * 2, pa.list_(pa.float32()))})
    tracemalloc.start()
    found = search.block_scorer(3, "id", ["item"], cap=("budget", "price"), sparse=True)(queries, cands).to_pandas()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6e6
    products = np.where((slots == 3) | (slots == 9), counts, 0).sum(axis=1)
    score = np.rint(products / (cands["norm"].to_numpy() * 2**0.5) * 1e6)
    for query, allowed in ((0, price <= 30), (1, np.full(n, True))):
        best = np.lexsort((np.arange(n), -np.where(allowed, score, -np.inf)))[:3]
        assert found.loc[found["id"] == query, "item"].tolist() == best.tolist()
