"""Scoring texts with a word-pair language model and stupid backoff, by joining texts to the counts of their n-grams."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.llm.hashing import mix

BACKOFF = 0.4
LEAST_SEEN = 2
BLOCK_CHARS = 8_000_000
_START = np.uint64(1)  # stands before the first word of a text
_ALL_WORDS = np.uint64(2)  # the key of the number of all words
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _word_pairs(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word of ``texts``: the keys of it, of the word before it and of both; and the words in each text."""
    found, sizes = [], []
    for text in texts:
        words = (text.as_py() or "").lower().encode().split()
        found.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
        sizes.append(len(words))
    sizes = np.array(sizes, np.int64)
    words = np.concatenate(found)
    before = np.concatenate([[_START], words[:-1]])[:len(words)]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = _START
    return words, before, mix(before * _ODD + words), sizes


def _ask(counted: bool, asking: bool, parts: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Turns a block of texts into its distinct n-grams and their counts, one row for each part of the key space."""

    def run(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        words, _, pairs, sizes = _word_pairs(block["text"])
        starts = np.full(int((sizes > 0).sum()), _START)
        keys, times = np.unique(np.concatenate([words, starts, pairs, [_ALL_WORDS]]), return_counts=True)
        times[keys == _ALL_WORDS] = len(words)
        ends = np.searchsorted(_part(keys, parts), np.arange(parts + 1))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v))
                 for v in (keys.view(np.int64), times if counted else np.zeros_like(times))]
        block_id = pa.array([key[0].as_py() if asking else None] * parts, pa.int64())
        return pa.table([block_id, pa.array(np.arange(parts)), *lists], names=["block", "part", "keys", "times"])

    return run


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of the key space, of ``parts`` equal ones in ascending order, that holds each key."""
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _answer(part: pa.Table) -> pa.Table:
    """Add up the counts of one part of the key space and give every block those of the n-grams it holds."""
    keys = pc.list_flatten(part["keys"]).to_numpy()
    _, places = np.unique(keys, return_inverse=True)
    totals = np.bincount(places, pc.list_flatten(part["times"]).to_numpy()).astype(np.int64)[places]
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(part["keys"]).to_numpy())])
    found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(totals))
    return pa.table([part["block"], part["part"], found], names=["block", "part", "totals"]).filter(
        pc.is_valid(part["block"]))


def _scorer(least_seen: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda block, answers: _score(block, answers, least_seen)


def _score(block: pa.Table, answers: pa.Table, least_seen: int) -> pa.Table:
    """Score the texts of a block, whose distinct n-grams in ascending order have the counts in ``answers``."""
    words, before, pairs, sizes = _word_pairs(block["text"])
    keys = np.unique(np.concatenate([words, before, pairs, [_ALL_WORDS]]))
    totals = pc.list_flatten(answers.sort_by("part")["totals"]).to_numpy()
    seen, known, context, everything = (
        totals[np.searchsorted(keys, k)] for k in (pairs, words, before, np.array([_ALL_WORDS])))
    share = np.where(seen >= least_seen, seen / np.maximum(context, 1),
                     BACKOFF * np.maximum(known, 1) / np.maximum(everything, 1))
    sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), np.log(share), len(sizes))
    score = pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0)
    return pa.table([block["doc_id"], pa.array(sizes), score], names=["doc_id", "n_words", "score"])


def score_texts(docs: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """``doc_id, n_words, score`` for every row of ``docs``: the mean log score of the whole text's words.

    The model is counted over all of ``corpus`` (by default ``docs`` itself). A
    word scores the share of its predecessor's followers that it makes up. A
    pair that is not in ``corpus`` backs off, and so does one seen fewer than
    ``LEAST_SEEN`` times if ``corpus`` is ``docs`` itself, as it may be the text's own:
    its word scores ``BACKOFF`` times its own share of all words, an unknown word
    as if seen once. A null text, or one without words, has 0 words and a null
    score. Repeated rows are scored (and counted) each; other columns are ignored.

    Texts are dealt into blocks of about ``BLOCK_CHARS`` characters. A block sends
    each of its distinct n-grams once, to the part of the count table that holds
    its hash, and gets the total back. So the most frequent n-gram costs a part
    one entry a block, and the count table is never in one place.
    """
    own = corpus is None
    size = F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("size")
    parts = 1 + (docs if own else corpus).agg(size).first()["size"] // BLOCK_CHARS
    blocks = 1 + docs.agg(size).first()["size"] // BLOCK_CHARS if not own else parts

    def dealt(rows: DataFrame, n: int) -> DataFrame:
        return rows.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).alias("block"), "doc_id", "text")

    def grams(texts: DataFrame, **kind: bool) -> DataFrame:
        return texts.groupBy("block").applyInArrow(
            _ask(parts=parts, **kind), "block long, part long, keys array<long>, times array<long>")

    texts = dealt(docs, blocks)
    asked = grams(texts, counted=own, asking=True)
    if not own:
        asked = asked.union(grams(dealt(corpus.select(F.lit(None).alias("doc_id"), "text"), parts),
                                  counted=True, asking=False))
    answers = asked.groupBy("part").applyInArrow(_answer, "block long, part long, totals array<long>")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(_scorer(LEAST_SEEN if own else 1), f"doc_id {kind}, n_words long, score double"))
