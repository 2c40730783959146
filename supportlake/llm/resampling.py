"""Drawing documents that look like a target collection, by importance weights of their word n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.llm.ordering import running_total, sorted_blocks
from supportlake.session import new_run_dir
from supportlake.storage import save_table

_SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ORDER = ["late", "down", "no_id", "doc_id", "n_features", "weight"]


def ngram_buckets(text: str | None, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """The bucket of every run of 1 to ``longest`` words, repeats included, and the number of words.

    Separators are first collapsed to single spaces. An overlapped scan then
    finds each run of words as one span of that text, which is hashed as it is.
    """
    plain = _SEPARATORS.sub(b" ", (text or "").encode().lower()).strip(b" ")
    found = [np.fromiter((crc32(m[0]) % buckets for m in _runs(n).finditer(plain, overlapped=True)), np.int64)
             for n in range(1, longest + 1)]
    return np.concatenate(found), len(found[0])


def _runs(n: int) -> regex.Pattern:
    """Matches ``n`` whole words; the lookarounds keep an overlapped scan from starting or ending inside a word."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (n - 1))


def _counts(longest: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(ngram_buckets(text.as_py(), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    return run


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int, buckets: int) -> list[int]:
    """How much likelier each bucket is in ``target`` than in ``docs``: 1000 times the log ratio, one added to each count."""
    def counted(texts: DataFrame, name: str) -> DataFrame:
        return (texts.select("text").mapInArrow(_counts(longest, buckets), "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias(name)))

    both = (docs.sparkSession.range(buckets).select(F.col("id").alias("bucket"))
            .join(counted(docs, "s"), "bucket", "left").join(counted(target, "t"), "bucket", "left").fillna(0, ["s", "t"])
            .orderBy("bucket").collect())
    ours, theirs = (np.array([r[c] for r in both], np.float64) for c in "st")
    ratio = (theirs + 1) * (ours.sum() + buckets) / ((ours + 1) * (theirs.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64).tolist()


def _weigh(gains: list[int], longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.array(gains)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found, n_words = ngram_buckets(text.as_py(), longest, len(gain))
                rows.append((n_words, len(found), int(gain[found].sum()) // max(len(found), 1)))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_words", "n_features", "weight"])

    return run


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Rank the ``percent`` of ``docs`` drawn to look like ``target``; both have a ``text``.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of
    ``docs``. ``weight`` is the mean gain of the text's n-grams. ``score`` adds
    noise that follows from ``seed`` and ``doc_id``, so the highest scores are a
    sample without replacement with odds by weight (the Gumbel top-k trick), and
    reruns agree. Only documents of ``least_words`` words or more are drawn;
    the others, and those not drawn, have a null ``rank``.

    A null or empty text has no n-grams and weight 0. A null ``doc_id`` gets the
    noise of an empty id and comes last among equal scores; repeated rows are
    drawn each. Other columns are ignored. The driver and the tasks hold one
    number for each of the ``buckets``.
    """
    folder = new_run_dir(docs.sparkSession, "resample")
    kind = docs.schema["doc_id"].dataType.simpleString()
    gains = bucket_gains(docs, target, longest, buckets)
    weighed = docs.select("doc_id", "text").mapInArrow(
        _weigh(gains, longest), f"doc_id {kind}, n_words long, n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                              1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = save_table(weighed.withColumn("score", F.col("weight") + noise).select(
        "*", (F.col("n_words") < least_words).alias("late"), (-F.col("score")).alias("down"),
        F.col("doc_id").isNull().alias("no_id")), f"{folder}/scored")
    wanted = percent * scored.where("not late").count() // 100
    placed = running_total(sorted_blocks(scored, _ORDER, f"{folder}/sorted").withColumn("one", F.lit(1)),
                           "one", [], "block", _ORDER, "place")
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(~F.col("late") & (F.col("place") <= wanted), F.col("place")).cast("long").alias("rank"))
