"""Ranked full-text search: an inverted index in shards of documents, searched with block-max MaxScore."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

QUERY_CHARS = 4_000_000
LENGTH_SHARE = 75
_FOLD = bytes(c if chr(c).isalnum() else 32 for c in range(128)).lower() + bytes(range(128, 256))
_INDEX = ("shard long, doc_ids array<{kind}>, sizes array<int>, terms array<long>, first_blocks array<int>, held array<int>, "
          "last_docs array<int>, most array<int>, shortest array<int>, ends array<int>, postings binary")


def text_terms(text: str | None) -> list[bytes]:
    """The text's terms: runs of digits, letters A-Z (lower-cased) and all characters beyond ASCII."""
    return (text or "").encode().translate(_FOLD).split()


def _varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values`` as variable-length integers, seven bits a byte, and where each one ends."""
    width = 1 + sum((values >> 7 * i > 0).astype(np.int64) for i in range(1, 5))
    ends = np.cumsum(width)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for i in range(5):
        has = width > i
        out[ends[has] - width[has] + i] = (values[has] >> 7 * i & 127) | np.where(width[has] > i + 1, 128, 0)
    return out, ends


def _read_varints(data: np.ndarray) -> np.ndarray:
    last = np.flatnonzero(data < 128)
    starts = np.concatenate([[0], last[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(starts, last - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


def _shard(number: int, ids: pa.Array, texts: list[list[bytes]], block: int) -> pa.RecordBatch:
    """Index documents in the order of their ids; every list of postings is cut into blocks of ``block``.

    A block states its last document, the most occurrences and the shortest
    document in it, which bound its scores whatever the statistics are later.
    """
    order = pa.compute.sort_indices(ids).to_numpy()
    ids, texts = ids.take(pa.array(order)), [texts[i] for i in order]
    sizes = np.array([len(t) for t in texts], np.int64)
    words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in words.dictionary.to_pylist()], np.uint64).astype(np.int64)
    by_hash = np.argsort(hashes)
    place = np.empty_like(by_hash)
    place[by_hash] = np.arange(len(by_hash))
    pairs, times = np.unique(place[words.indices.to_numpy()] * len(texts) + np.repeat(np.arange(len(texts)), sizes),
                             return_counts=True)
    term, doc = pairs // len(texts), pairs % len(texts)
    held = np.bincount(term, minlength=len(hashes))
    in_list = np.arange(len(term)) - np.repeat(np.cumsum(held) - held, held)
    starts = np.flatnonzero(in_list % block == 0)
    gaps = np.diff(doc, prepend=0)
    gaps[starts] = doc[starts]
    data, ends = _varints(np.stack([gaps, times], 1).ravel())
    after = np.append(starts[1:], len(term))
    columns = {
        "terms": hashes[by_hash], "first_blocks": np.concatenate([[0], np.cumsum(-(-held // block))]), "held": held,
        "last_docs": doc[after - 1], "most": np.maximum.reduceat(times, starts), "shortest": np.minimum.reduceat(sizes[doc], starts),
        "ends": ends[2 * after - 1]}
    lists = [pa.array([c], pa.list_(pa.int64() if name == "terms" else pa.int32())) for name, c in columns.items()]
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
         pa.array([sizes], pa.list_(pa.int32())), *lists, pa.array([data.tobytes()], pa.binary())],
        names=["shard", "doc_ids", "sizes", *columns, "postings"])


def _index_batches(shard_bytes: int, block: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size, kind = TaskContext.get().partitionId() << 32, [], [], 0, pa.null()
        for batch in batches:
            kind = batch.column(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                terms = text_terms(text.as_py())
                if terms:
                    ids.append(doc_id.as_py())
                    texts.append(terms)
                    size += sum(map(len, terms))
                if size >= shard_bytes:
                    yield _shard(number, pa.array(ids, kind), texts, block)
                    number, ids, texts, size = number + 1, [], [], 0
        if texts:
            yield _shard(number, pa.array(ids, kind), texts, block)

    return run


def build_text_index(docs: DataFrame, shard_bytes: int = 16_000_000, block: int = 128) -> DataFrame:
    """An inverted index of ``doc_id, text``: one row per shard of about ``shard_bytes`` bytes of terms.

    Save it, and search it any number of times. Documents are indexed where they
    are read, without a shuffle. A null text, or one without terms, is in no shard.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_index_batches(shard_bytes, block), _INDEX.format(kind=kind))


class _Shard:
    """One shard's postings and the scores they give under the statistics of the whole index."""

    def __init__(self, row: dict[str, Any], n_docs: int, n_terms: int):
        self.__dict__.update(row)
        self.postings = np.frombuffer(self.postings, np.uint8)
        self.starts = np.append(0, self.ends[:-1])
        self.norms = self._norm(self.sizes, n_docs, n_terms)
        self.bounds = self._gain(self.most, self._norm(self.shortest, n_docs, n_terms))
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def _norm(sizes: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        return 100 - LENGTH_SHARE + LENGTH_SHARE * sizes.astype(np.int64) * n_docs // n_terms

    @staticmethod
    def _gain(times: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 8 * norms)

    def find(self, term: int) -> np.ndarray | None:
        """The numbers of the term's blocks."""
        i = np.searchsorted(self.terms, term)
        if i == len(self.terms) or self.terms[i] != term:
            return None
        return np.arange(self.first_blocks[i], self.first_blocks[i + 1])

    def decompress(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and gains of some blocks of one term."""
        new = [b for b in blocks.tolist() if b not in self.read]
        if new:
            begin, end = self.starts[new], self.ends[new]
            values = _read_varints(np.concatenate([self.postings[a:b] for a, b in zip(begin, end, strict=True)]))
            gaps, times = values[::2], values[1::2]
            sizes = np.array([np.count_nonzero(self.postings[a:b] < 128) // 2 for a, b in zip(begin, end, strict=True)])
            cuts, docs = np.cumsum(sizes) - sizes, np.cumsum(gaps)
            docs -= np.repeat(docs[cuts] - gaps[cuts], sizes)
            gains = self._gain(times, self.norms[docs])
            for b, at, n in zip(new, cuts, sizes, strict=True):
                self.read[b] = docs[at:at + n], gains[at:at + n]
        found = [self.read[b] for b in blocks.tolist()]
        return np.concatenate([d for d, _ in found]), np.concatenate([g for _, g in found])

    def best(self, weights: dict[int, int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents scoring ``least`` or more, and their scores.

        Lists are taken from the highest bound down. Once the bounds of those
        left add up to less than the k-th best score so far, only documents seen
        already can win: the lists left are no longer essential. From then on
        the bound of the block that would hold a document decides whether the
        block is worth decompressing.
        """
        lists = [(int(w * self.bounds[b].max()), w, b) for t, w in weights.items() if w and (b := self.find(t)) is not None]
        lists.sort(key=lambda x: (-x[0], x[2][0]))
        left = sum(bound for bound, _, _ in lists)
        scores, alive = np.zeros(len(self.sizes), np.int64), None
        for bound, weight, blocks in lists:
            left -= bound
            if alive is None and left + bound < least:
                alive = np.flatnonzero(scores)
            if alive is not None:
                at = np.searchsorted(self.last_docs[blocks], alive)
                inside = at < len(blocks)
                tops = np.where(inside, weight * self.bounds[blocks[np.minimum(at, len(blocks) - 1)]], 0)
                keep = scores[alive] + tops + left >= least
                alive, blocks = alive[keep], blocks[np.unique(at[keep & inside])]
                if not len(blocks):
                    continue
            docs, gains = self.decompress(blocks)
            scores[docs] += weight * gains
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        found = np.flatnonzero(scores >= max(least, 1)) if alive is None else alive[scores[alive] >= max(least, 1)]
        found = found[np.lexsort((found, -scores[found]))[:k]]
        return found, scores[found]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            yield {name: v if name == "doc_ids" else v.as_py() if name in ("shard", "postings") else v.values.to_numpy()
                   for name, v in row.items()}


def _count_holders(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up, over a task's shards, the documents that hold each of ``terms``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for shard in _shards(batches):
            at = np.minimum(np.searchsorted(shard["terms"], terms), len(shard["terms"]) - 1)
            total += np.where(shard["terms"][at] == terms, shard["held"][at], 0)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total)], names=["term", "held"])

    return run


def _search(queries: list[dict[int, int]], k: int, n_docs: int, n_terms: int, id_type: DataType
            ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Searches a task's shards one after the other; each query's k-th best score so far is the next one's threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        for row in _shards(batches):
            shard = _Shard(row, n_docs, n_terms)
            for q, weights in enumerate(queries):
                least = best[q][k - 1][0] if len(best[q]) == k else 1
                docs, scores = shard.best(weights, k, least)
                ids = shard.doc_ids.values.take(pa.array(docs)).to_pylist()
                best[q] = sorted([*best[q], *zip(scores.tolist(), ids, strict=True)],
                                 key=lambda x: (-x[0], x[1] is None, x[1]))[:k]
        rows = [(q, doc_id, score) for q, found in enumerate(best) for score, doc_id in found]
        columns, kinds = zip(*rows, strict=True) if rows else [()] * 3, (pa.int64(), to_arrow_type(id_type), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                         names=["query", "doc_id", "score"])

    return run


def search_text_index(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of a saved ``index`` that score highest for each row of ``queries(item_id, text)``.

    Returns ``item_id, rank, doc_id, score``, the highest score first and equal
    scores by ascending ``doc_id``. A score adds up, over the query's terms with
    repeats, the term's weight by rarity times a share that grows with its
    occurrences in the document and falls with the document's length, all in
    whole numbers. Documents without a positive score are not returned, so a
    null text finds nothing. Queries equal in id and text are answered once;
    those that share only their id are each answered.

    Queries go to the tasks in blocks of about ``QUERY_CHARS`` characters, each
    block against all shards. A task returns its ``k`` best for each query, and
    these are merged.
    """
    spark, asked = index.sparkSession, queries.select("item_id", "text").distinct()
    all_docs = index.select(F.sum(F.size("sizes")).alias("docs"), F.sum(
        F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("terms")).first()
    n_docs, n_terms = all_docs["docs"] or 0, all_docs["terms"] or 1
    item_type, id_type = queries.schema["item_id"].dataType, index.schema["doc_ids"].dataType.elementType
    answer = f"item_id {item_type.simpleString()}, rank int, doc_id {id_type.simpleString()}, score long"
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    found = spark.createDataFrame([], answer)
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        counts = [Counter(np.uint64(xxhash.xxh3_64_intdigest(t)).astype(np.int64).item() for t in text_terms(r["text"])) for r in rows]
        terms = np.array(sorted(set().union(*counts)), np.int64)
        held = dict(index.select("terms", "held").mapInArrow(_count_holders(terms), "term long, held long")
                    .groupBy("term").agg(F.sum("held")).collect())
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in held.items() if n}
        weighted = [{t: n * weight[t] for t, n in c.items() if t in weight} for c in counts]
        best = index.mapInArrow(_search(weighted, k, n_docs, n_terms, id_type),
                                f"query long, doc_id {id_type.simpleString()}, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                      f"query long, item_id {item_type.simpleString()}")
        found = found.union(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                            .join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return found
