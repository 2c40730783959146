"""Importance resampling against plain Python, on texts made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from supportlake.llm.resampling import resample


def grams(text, longest):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)], len(found)


def brute_force(docs, target, longest, buckets, percent):
    def bucket(gram):
        return crc32(gram.encode()) % buckets

    ours = Counter(bucket(g) for _, t in docs for g in grams(t, longest)[0])
    theirs = Counter(bucket(g) for t in target for g in grams(t, longest)[0])
    rows = []
    for doc_id, text in docs:
        found, n_words = grams(text, longest)
        gains = [math.floor(1000 * math.log((theirs[b] + 1) * (ours.total() + buckets) / ((ours[b] + 1) * (theirs.total() + buckets))))
                 for b in map(bucket, found)]
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    order = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(order[:percent * len(order) // 100], 1)}
    return [(*r[:4], ranks.get(r[0])) for r in rows]


@pytest.mark.parametrize(("longest", "buckets"), [(1, 10_000), (3, 50)])
def test_resampling_matches_brute_force(spark, longest, buckets):
    draw = random.Random(longest)
    words = [f"{w}{i}" for w in ("Stein", "río", "Über", "x") for i in range(40)]
    docs = [(i, draw.choice([" ", "-", "\n\t"]).join(draw.choices(words, k=draw.randrange(60)))) for i in range(700)]
    docs += [(700, None), (701, ""), (702, "?!"), (703, "long " * 40_000)]
    target = [" ".join(draw.choices(words[:30], k=25)) for _ in range(30)] + [None]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(5)
    found = resample(table, spark.createDataFrame([(t,) for t in target], "text string"), 10, longest, buckets)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(docs, target, longest, buckets, 10))


def test_resampling_of_odd_rows(spark):
    rows = [(None, "a " * 30), (None, "a " * 30), (4, "a " * 30), (4, "b " * 30), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = resample(docs, docs.where("doc_id = 4"), percent=50).collect()
    assert len(found) == 5 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert resample(docs.limit(0), docs).count() == 0
    alone = resample(docs, docs.limit(0), percent=100)
    assert alone.agg(F.max("rank")).first()[0] == 4
