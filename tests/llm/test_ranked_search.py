"""Ranked search against scoring every document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from supportlake.llm import ranked_search
from supportlake.llm.ranked_search import build_text_index, search_text_index
from supportlake.session import new_run_dir
from supportlake.storage import save_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    """Every document's score for every item, term by term."""
    held = [(doc_id, Counter(t)) for doc_id, text in docs if (t := terms(text))]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    for item, text in items:
        found = []
        for doc_id, c in held:
            m = 25 + 75 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                found.append((-score, doc_id))
        yield from ((item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1))


@pytest.mark.parametrize(("shard_bytes", "block", "query_chars"), [(16_000_000, 128, 4_000_000), (3000, 4, 200)])
def test_ranking_matches_brute_force(spark, monkeypatch, shard_bytes, block, query_chars):
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", query_chars)
    draw = random.Random(1)
    vocabulary = [f"w{int(draw.paretovariate(0.4)) % 3000}" for _ in range(4000)] + ["Été", "Ünï-x", "A_b"]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([3, 30, 30, 200]))) for _ in range(900)]
    texts += [None, "", "!?", "x" * 9, "word " * 50_000, *texts[:40]]
    docs = list(zip(draw.sample(range(5000), len(texts)), texts, strict=True))
    items = [(i, " ".join(draw.choices(vocabulary, k=25))) for i in range(20)] + [(20, None), (21, ""), (22, "w1 W1 w1"), (23, "unseen")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string").repartition(3)
    index = save_table(build_text_index(table, shard_bytes, block), new_run_dir(spark, "test-index"))
    found = search_text_index(index, spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(docs, items, 10))


def test_ranking_of_odd_rows(spark):
    rows = [(None, "apple pie"), (5, "apple pie"), (5, "apple pie"), (3, "pear")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, "apple"), (1, "apple"), (None, "pear")], "item_id long, text string")
    found = search_text_index(save_table(build_text_index(docs), new_run_dir(spark, "test-index")), items)
    assert sorted((r["item_id"] or 0, r["rank"], r["doc_id"]) for r in found.collect()) == [(0, 1, 3), (1, 1, 5), (1, 2, 5), (1, 3, None)]
    nothing = save_table(build_text_index(docs.limit(0)), new_run_dir(spark, "test-index"))
    assert search_text_index(nothing, items).count() == 0 and search_text_index(nothing, items.limit(0)).count() == 0
