"""Finding every passage that occurs more than once, with a family of suffix arrays that grows batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.llm.hashing import mix
from supportlake.session import new_run_dir
from supportlake.storage import save_table

SLICE = 1 << 20
_BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_TOP = np.uint64(2**64 - 1)
_SUFFIXES = "text_id binary, begin int, end int, prefix long, whole long, places int"
_RANGE = "array<struct<begin: int, end: int>>"


class Fingerprints:
    """Fingerprints of any pieces of one text, from sums over its beginnings."""

    def __init__(self, base: int, longest: int):
        self.up, self.down = (np.multiply.accumulate(np.append(np.uint64(1), np.full(longest, b, np.uint64)))
                              for b in (base, pow(base, -1, 2**64)))

    def read(self, text: np.ndarray) -> None:
        self.sums = np.append(np.uint64(0), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * self.up[:len(text)]))

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.down[begin] + (end - begin).astype(np.uint64))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from running minima of blocks of that width."""
    n = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, _TOP)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def sparse_suffixes(text: np.ndarray, length: int, prefix: int, prints: list[Fingerprints]) -> list[np.ndarray]:
    """Runs of starts of ``length``-byte strings that share their sampled suffix.

    Each such string is represented by the suffix in it whose first ``prefix``
    bytes have the least fingerprint. Equal strings so have equal suffixes,
    wherever they stand, though only a small share of all suffixes is taken.
    Returns for each run ``begin, end`` (of the starts), the fingerprint of the
    suffix's first bytes, a second one of all bytes the run covers, and how many
    places in ``text`` have these first bytes. If ``prefix`` is the whole
    ``length``, each string is a run of its own and 32 bits do for the second.
    """
    for p in prints:
        p.read(text)
    places = np.arange(len(text) - prefix + 1)
    first = prints[0].of(places, places + prefix)
    if prefix == length:
        return [places, places + 1, first, prints[1].of(places, places + length) >> np.uint64(32), np.ones(len(places), np.int64)]
    width = length - prefix + 1
    least = _least(first, width)
    begin = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    end = np.append(begin[1:], len(least))
    whole = prints[1].of(begin, end - 1 + length)
    edge = np.full(width - 1, _TOP)
    taken = first[first == ~_least(np.concatenate([edge, ~least, edge]), width)]
    values, places = np.unique(taken, return_counts=True)
    return [begin, end, least[begin], whole, places[np.searchsorted(values, least[begin])]]


def _suffix_batches(length: int, prefix: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sparse suffixes of ``text_id, text, ranges``; a null ``ranges`` means the whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = [Fingerprints(base, SLICE + length) for base in _BASES]
        for batch in batches:
            found, owner, size = [], [], 0
            for i, (text, ranges) in enumerate(zip(batch.column(1), batch.column(2), strict=True)):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                todo = _joined(ranges) if ranges.is_valid else [(0, len(data) - length + 1)]
                for begin, end in todo:
                    for at in range(begin, end, SLICE):
                        part = sparse_suffixes(data[at:min(end, at + SLICE) + length - 1], length, prefix, prints)
                        found.append([part[0] + at, part[1] + at, *part[2:]])
                        owner.append(np.full(len(part[0]), i))
                        size += len(part[0])
                if size > 200_000:
                    yield _suffix_rows(batch.column(0), owner, found)
                    found, owner, size = [], [], 0
            if found:
                yield _suffix_rows(batch.column(0), owner, found)

    return run


def _suffix_rows(ids: pa.Array, owner: list[np.ndarray], found: list[list[np.ndarray]]) -> pa.RecordBatch:
    begin, end, prefix, whole, places = (np.concatenate(c) for c in zip(*found, strict=True))
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(np.concatenate(owner))), pa.array(begin, pa.int32()), pa.array(end, pa.int32()),
         pa.array(prefix.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(places, pa.int32())],
        names=["text_id", "begin", "end", "prefix", "whole", "places"])


class Level(NamedTuple):
    """A saved suffix array: suffixes in the order of their fingerprints, with how often each occurs."""

    height: int
    array: DataFrame


def _array(suffixes: DataFrame) -> DataFrame:
    return suffixes.groupBy("prefix", "whole").agg(F.sum("n").alias("n"), F.sum("places").alias("places"))


def add_batch(levels: list[Level], suffixes: DataFrame, folder: str) -> tuple[list[Level], DataFrame]:
    """Add a batch's sparse suffixes to the family; returns the new levels and what the batch shares.

    The batch's array is merged with those of all levels, which brings equal
    suffixes together. Those whose first bytes occur at least twice, one of them
    in the batch, are returned as ``prefix, whole, often``, the latter telling
    whether the whole run occurs twice. Then levels of equal height merge into a
    higher one, so a family of n batches has at most log2(n) + 1 levels and
    each suffix is written as many times.
    """
    new = save_table(_array(suffixes).sortWithinPartitions("prefix", "whole"), f"{folder}/batch")
    merged = reduce(DataFrame.unionByName, [level.array.withColumn("new", F.lit(False)) for level in levels],
                    new.withColumn("new", F.lit(True)))
    again = merged.groupBy("prefix").agg(F.sum("places").alias("places"), F.max("new").alias("new")).where("new and places > 1")
    shared = save_table(merged.join(again.select("prefix"), "prefix").groupBy("prefix", "whole")
                        .agg((F.sum("n") > 1).alias("often")), f"{folder}/shared")
    levels = [*levels, Level(0, new)]
    while len(levels) > 1 and levels[-1].height == levels[-2].height:
        height, both = levels[-1].height + 1, levels[-2].array.unionByName(levels[-1].array)
        levels = [*levels[:-2], Level(height, save_table(_array(both).sortWithinPartitions("prefix", "whole"),
                                                         f"{folder}/level-{height}"))]
    return levels, shared


def _ranges(rows: DataFrame) -> DataFrame:
    """The runs of each text."""
    return rows.groupBy("text_id").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))


def _joined(ranges: pa.Scalar, reach: int = 0) -> list[tuple[int, int]]:
    """Ascending ranges without those that touch or overlap, after adding ``reach`` to every end."""
    joined: list[tuple[int, int]] = []
    for begin, end in sorted((r["begin"], r["end"] + reach) for r in ranges.as_py()):
        if joined and begin <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((begin, end))
    return joined


def _resolve(suffixes: DataFrame, shared: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Runs that occur again as a whole, and runs to look at more closely.

    A run that is unique but whose suffix occurs elsewhere may hold strings that
    repeat. To tell, it is compared with its likes: of equal runs, one is enough.
    """
    open_prefixes = shared.groupBy("prefix").agg(F.bool_or(~F.col("often")).alias("open"))
    found = save_table(suffixes.join(shared.join(open_prefixes, "prefix"), ["prefix", "whole"])
                       .select("text_id", "begin", "end", "prefix", "whole", "often", "open"), folder)
    likes = (found.where("often and open").groupBy("prefix", "whole").agg(F.min(F.struct("text_id", "begin", "end")).alias("r"))
             .select("r.*"))
    return found.where("often").select("text_id", "begin", "end"), found.where("not often").select(likes.columns).union(likes)


def _cut_batches(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns the starts of repeated strings in ``text_id, text, ranges`` into byte spans, and cuts these out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, ranges in zip(batch.column(1), batch.column(2), strict=True):
                data, own, rest, at = text.as_py(), _joined(ranges, length - 1), [], 0
                for begin, end in own:
                    rest.append(data[at:begin])
                    at = end
                spans.append([{"begin": begin, "end": end} for begin, end in own])
                kept.append(b"".join([*rest, data[at:]]))
            kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind), pa.array(kept, pa.binary())],
                                             names=["text_id", "spans", "kept"])

    return run


def repeated_passages(docs: DataFrame, length: int = 400, batches: int = 3) -> DataFrame:
    """The bytes of each text that are covered by a ``length``-byte string which also starts anywhere else.

    Returns ``doc_id, n_bytes, spans, kept, kept_sha256`` for every row of
    ``docs``: the maximal spans of such bytes (from ``begin`` up to ``end``), what
    is left of the text without them (null if that is the whole text), and the
    hash of what is left. Texts are compared as UTF-8, in whole and with
    themselves; strings never reach from one text into another. Null texts are
    empty. Repeated rows are copies of each other. Other columns are ignored.

    The texts are dealt into ``batches``, whose suffix arrays are compared as
    they join the family (``add_batch``). As suffixes are sampled, this settles
    all but the edges of a repeated passage; those are sampled again more
    densely, and in the end string by string. Two strings count as equal if both of their
    fingerprints are, 96 bits or more.
    """
    folder = new_run_dir(docs.sparkSession, "repeated_passages")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).withColumn("sha256", F.sha2("text", 256))
    key: Column = F.substring(F.unhex("sha256"), 1, 16)
    every = texts.where(F.octet_length("text") >= length).select(key.alias("text_id"), "text")
    fine = length - max(1, length // 40)

    first = _suffix_batches(length, max(1, length // 2))
    suffixes = save_table(every.withColumn("ranges", F.lit(None).cast(_RANGE)).mapInArrow(first, _SUFFIXES)
                          .withColumn("batch", F.pmod(F.xxhash64("text_id"), F.lit(batches))), f"{folder}/suffixes")
    levels, shared = [], []
    for batch in range(batches):
        levels, found = add_batch(levels, suffixes.where(F.col("batch") == batch).withColumn("n", F.lit(1)), f"{folder}/{batch}")
        shared.append(found)
    known = reduce(DataFrame.union, shared).groupBy("prefix", "whole").agg(F.bool_or("often").alias("often"))
    again, unsure = _resolve(suffixes, known, f"{folder}/runs")

    asked = again.union(unsure).select("text_id").distinct()
    likely = save_table(every.groupBy("text_id").agg(F.first("text").alias("text")).join(asked, "text_id"), f"{folder}/texts")

    def closer(prefix: int) -> tuple[DataFrame, DataFrame]:
        """Denser suffixes of the unsure runs, and which of them occur again."""
        found = save_table(likely.join(_ranges(unsure), "text_id").select("text_id", "text", "ranges")
                           .mapInArrow(_suffix_batches(length, prefix), _SUFFIXES), f"{folder}/suffixes-{prefix}")
        array = _array(found.withColumn("n", F.lit(1)))
        twice = array.groupBy("prefix").agg(F.sum("places").alias("places")).where("places > 1").select("prefix")
        return found, array.join(twice, "prefix").select("prefix", "whole", (F.col("n") > 1).alias("often"))

    more, unsure = _resolve(*closer(fine), f"{folder}/runs-{fine}")
    strings, known = closer(length)
    again = again.union(more).union(strings.join(known.where("often"), ["prefix", "whole"]).select("text_id", "begin", "end"))
    cut = (likely.join(_ranges(again), "text_id").select("text_id", "text", "ranges")
           .mapInArrow(_cut_batches(length), "text_id binary, spans array<struct<begin: int, end: int>>, kept binary")
           .withColumn("kept_sha256", F.sha2("kept", 256)))
    return (texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "sha256", key.alias("text_id"))
            .join(cut, "text_id", "left")
            .select("doc_id", "n_bytes", F.coalesce("spans", F.array().cast(_RANGE)).alias("spans"), "kept",
                    F.coalesce("kept_sha256", "sha256").alias("kept_sha256")))
