"""Repeated passages against comparing every string, on texts made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from supportlake.llm import repeated_passages as passages
from supportlake.llm.repeated_passages import repeated_passages


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        yield len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def found(docs, **options):
    rows = repeated_passages(docs, **options).orderBy("doc_id").collect()
    for r in rows:
        assert r["kept"] is None or hashlib.sha256(r["kept"]).hexdigest() == r["kept_sha256"]
    return [(r["n_bytes"], sum(s["end"] - s["begin"] for s in r["spans"]), len(r["spans"]), r["kept_sha256"]) for r in rows]


@pytest.mark.parametrize(("length", "batches", "piece"), [(20, 5, 1 << 20), (60, 1, 50), (400, 3, 1 << 20)])
def test_spans_match_brute_force(spark, monkeypatch, length, batches, piece):
    monkeypatch.setattr(passages, "SLICE", piece)
    draw = random.Random(length)

    def text(n):
        return "".join(draw.choices("abcdé ", k=n))

    shared = [text(n) for n in (length - 1, length, length + 1, 2 * length, 5 * length)]
    texts = [None, "", "a" * (length - 1), "b" * length, "c" * (length + 1), "ab" * length, "d" * 5 * length]
    texts += ["".join(draw.choice([draw.choice(shared), text(draw.randrange(2 * length))]) for _ in range(6)) for _ in range(60)]
    for base in texts[-3:]:  # near copies with an edit each
        for _ in range(6):
            at = draw.randrange(len(base) + 1)
            texts.append(base[:at] + "#" + base[at + 1:])
    texts += texts[-4:] + [shared[3] + text(9), shared[3][1:], shared[0], shared[0]]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, begin int, text_id string")
    assert found(docs.repartition(3), length=length, batches=batches) == list(brute_force(texts, length))


def test_spans_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "xy" * 300), (7, "z" * 300), (7, "z" * 300)], "doc_id long, text string")
    assert [(n, gone, spans) for n, gone, spans, _ in found(docs)] == [(600, 600, 1), (300, 0, 0), (300, 0, 0)]
    assert repeated_passages(docs.limit(0)).count() == 0
    assert repeated_passages(docs.select(F.lit(None).cast("string").alias("text"), "doc_id")).select("n_bytes").distinct().collect() == [(0,)]
