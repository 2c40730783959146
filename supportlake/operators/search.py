"""Nearest-neighbour search as a blocked, distributed top-k join.

Queries and candidates are hashed into blocks. Each query row is sent to every
candidate block and each candidate row to every query block, and every pair of
blocks is scored in one task. The task keeps only the k best candidates per
query (score rounded to six decimals, ties by candidate key); a final ranking
per query merges them. No task ever holds more than one block of each side, and
all pairs are scored but never materialised as rows.

Vectors of word counts are mostly zeros. They travel as their other slots
only, and a query is scored by adding up the candidates' values in its own few
slots, as 16-bit numbers where they fit. Other vectors are multiplied as dense matrices.

Exact search costs queries x candidates scores; :mod:`supportlake.operators.ann`
probes a few cells instead when that is too much.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlake.functions.encoder import HASHED_ENCODER, TextEncoder, is_nonzero, norm_of

MAX_QUERY_BLOCK = 16_384
MAX_CAND_BLOCK = 16_384
# Blocks of vectors that are mostly zeros: a row is some hundred bytes.
MAX_SPARSE_BLOCK = 131_072
# Blocks of candidates with few zeros that are scored by the few slots of their queries.
MAX_FULL_BLOCK = 8_192
MIN_BLOCK = 256
SCORE_SCALE = 1_000_000
# Pairs of dense vectors scored at once.
PAIRS = 4_000_000
# One of so many scores is compared to find a bound for the k best.
SPREAD = 64
# Numbers in the table that sparse candidates are laid out in, and queries that are scored against it at once.
CELLS = 2**25
QUERIES = 32


def _block_count(n: int, parallelism: int, max_block: int) -> int:
    """Blocks of one side, so that the pairs of blocks keep every core busy."""
    size = min(max_block, max(MIN_BLOCK, math.ceil(max(n, 1) / math.ceil(math.sqrt(2 * max(parallelism, 1))))))
    return max(1, math.ceil(max(n, 1) / size))


def _spark_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def top_k(queries: DataFrame, cands: DataFrame, k: int, query_key: str, cand_keys: list[str],
          exclude_self: bool = False, n_queries: int | None = None, n_cands: int | None = None,
          cap: tuple[str, str] | None = None, sparse: bool = False, full_cands: bool = False) -> DataFrame:
    """The k best candidates per query by cosine, as ``query_key, rank, *cand_keys, score``.

    ``queries`` has ``query_key, vector, norm``; ``cands`` has ``*cand_keys,
    vector, norm``; both hold only non-zero vectors. Score is the cosine in
    double precision rounded to six decimals; ties go to the smaller candidate
    key. With ``exclude_self`` a candidate whose (single) key equals the query
    key is skipped. ``n_queries`` and ``n_cands`` (upper bounds are fine) size the
    blocks; when absent the inputs are counted. With ``cap = (query_col,
    cand_col)`` a query with a non-NULL cap only gets candidates whose value is
    known and at most the cap. ``sparse`` suits vectors that are mostly zeros; with
    ``full_cands`` only those of the queries are, and the far larger candidates are
    not copied for each block of queries. The result is the same.
    """
    spark = queries.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    nq = queries.count() if n_queries is None else n_queries
    nc = cands.count() if n_cands is None else n_cands
    if nq == 0 or nc == 0 or k <= 0:
        schema = T.StructType([T.StructField(query_key, _spark_type(queries, query_key)),
                               T.StructField("rank", T.IntegerType())]
                              + [T.StructField(c, _spark_type(cands, c)) for c in cand_keys]
                              + [T.StructField("score", T.DoubleType())])
        return spark.createDataFrame([], schema)
    out_schema = block_schema(queries, cands, query_key, cand_keys)
    n_qb = _block_count(nq, parallelism, MAX_SPARSE_BLOCK if sparse else MAX_QUERY_BLOCK)
    n_cb = _block_count(nc, parallelism, MAX_SPARSE_BLOCK if sparse else MAX_CAND_BLOCK)
    if full_cands:
        n_qb = math.ceil(nq / MAX_SPARSE_BLOCK)
        n_cb = max(math.ceil(nc / MAX_FULL_BLOCK), min(math.ceil(nc / MIN_BLOCK), math.ceil(2 * parallelism / n_qb)))
    q = (packed(queries, [query_key] + ([cap[0]] if cap else []), sparse)
         .withColumn("qb", F.pmod(F.xxhash64(query_key), F.lit(n_qb)).cast("int"))
         .withColumn("cb", F.explode(F.sequence(F.lit(0), F.lit(n_cb - 1)))))
    c = (packed(cands, cand_keys + ([cap[1]] if cap else []), sparse)
         .withColumn("cb", F.pmod(F.xxhash64(*cand_keys), F.lit(n_cb)).cast("int"))
         .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(n_qb - 1)))))
    score_block = block_scorer(k, query_key, cand_keys, exclude_self, cap, sparse)
    partial = (q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb"))
               .applyInArrow(score_block, schema=out_schema))
    return merge_top_k(partial, k, query_key, cand_keys)


def packed(df: DataFrame, columns: list[str], sparse: bool) -> DataFrame:
    """``*columns, norm`` with the vector as ``block_scorer`` takes it: whole, or as its non-zero ``slots`` and ``values``."""
    v = F.col("vector")
    parts = [v.alias("vector")] if not sparse else [
        F.filter(F.sequence(F.lit(0), F.size(v) - 1), lambda i: F.get(v, i) != 0).alias("slots"),
        F.filter(v, lambda x: x != 0).alias("values")]
    return df.select(*columns, F.col("norm").alias("norm"), *parts)


def merge_top_k(partial: DataFrame, k: int, query_key: str, cand_keys: list[str]) -> DataFrame:
    """Rank per-block candidates per query (score descending, ties by key) and keep k."""
    order = [F.col("score").desc()] + [F.col(ck).asc() for ck in cand_keys]
    ranked = (partial
              .withColumn("rank", F.row_number().over(Window.partitionBy(query_key).orderBy(*order))))
    return ranked.where(F.col("rank") <= k).select(query_key, F.col("rank").cast("int").alias("rank"),
                                                   *cand_keys, "score")


def block_schema(queries: DataFrame, cands: DataFrame, query_key: str, cand_keys: list[str]) -> T.StructType:
    return T.StructType([T.StructField(query_key, _spark_type(queries, query_key))]
                        + [T.StructField(ck, _spark_type(cands, ck)) for ck in cand_keys]
                        + [T.StructField("score", T.DoubleType())])


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _lists(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All slots, all values, and where each row's begin."""
    slots, values = (table.column(c).combine_chunks() for c in ("slots", "values"))
    ends = np.concatenate([[0], np.cumsum(slots.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return slots.flatten().to_numpy(zero_copy_only=False), values.flatten().to_numpy(zero_copy_only=False).astype(np.float64), ends


def _sparse_contenders(queries: pa.Table, cands: pa.Table, k: int, own, limit: np.ndarray | None, value: np.ndarray | None):
    """For some queries and candidates at a time: row, column and inner product of every pair that may be among its row's k best.

    Candidates are laid out as a table with a line for each slot, so that a query
    adds up its own lines. Only as many as fit one table are unpacked at once. Those of
    similar norms form groups, and only groups whose best product may still matter are
    looked into. A query may not have the candidates that ``own(row)`` gives (or None),
    nor, if its ``limit`` is known, those whose ``value`` isn't known to be within it.
    """
    asked, weights, asked_ends = _lists(queries)
    q_norm, c_norm = (t.column("norm").to_numpy() for t in (queries, cands))
    size, n = pc.max(cands.column("slots").combine_chunks().flatten()).as_py() + 1, len(cands)
    by_norm, lists = np.argsort(c_norm, kind="stable"), cands.select(["slots", "values"])
    width = max(SPREAD, CELLS // size // SPREAD * SPREAD)
    for start in range(0, n, width):
        members = by_norm[start:start + width]
        slots, values, ends = _lists(lists.take(pa.array(members)))
        whole = bool((values == np.rint(values)).all() and (weights == np.rint(weights)).all()) and q_norm.max() * c_norm[members[-1]] < 2**15 - 1
        kind, low = (np.int16, -2**15) if whole else (np.float32, -np.inf)
        margin = 2 / SCORE_SCALE + (0 if whole else 2.5e-7 * np.diff(asked_ends).max())
        groups = -(-len(members) // SPREAD)
        place = np.full(groups * SPREAD, -1)
        place[:len(members)] = members
        place = place.reshape(groups, SPREAD).T.ravel()  # the members of a group are ``groups`` columns apart
        filled = np.flatnonzero(place >= 0)
        at = np.full(n, -1)
        at[place[filled]] = filled
        table = np.zeros((size, len(place)), kind)
        table[slots, np.repeat(at[members], np.diff(ends))] = values
        del slots, values
        worth = None if value is None else value[place]
        norms = np.where(place >= 0, c_norm[place], 1)
        ends_of = np.minimum(np.arange(1, groups + 1) * SPREAD, len(members)) - 1
        most, least = 1 / c_norm[members[::SPREAD]], 1 / c_norm[members[ends_of]]
        for first in range(0, len(queries), QUERIES):
            rows = np.arange(first, min(first + QUERIES, len(queries)))
            sums = np.zeros((len(rows), len(place)), kind)
            sums[:, place < 0] = low
            for line, row in zip(sums, rows.tolist(), strict=True):
                part = slice(asked_ends[row], asked_ends[row + 1])
                for slot, weight in zip(asked[part].tolist(), weights[part].tolist(), strict=True):
                    if slot < size:
                        line += table[slot] if weight == 1 else table[slot] * kind(weight)
                if worth is not None and not np.isnan(limit[row]):
                    np.putmask(line, ~(worth <= limit[row]), low)
                hidden = own(row)
                if hidden is not None:
                    spots = at[hidden]
                    line[spots[spots >= 0]] = low
            heads = sums.reshape(len(rows), SPREAD, groups).max(axis=1)
            bounds = heads * most, heads * least
            reach = np.full(len(rows), -np.inf)
            if groups >= k:
                reach = np.partition(np.minimum(*bounds), groups - k, axis=1)[:, groups - k] - margin * q_norm[rows]
            row, group = np.nonzero((np.maximum(*bounds) >= reach[:, None]) & (heads > low))
            spots = group[:, None] + groups * np.arange(SPREAD)
            products = sums[row[:, None], spots]
            near, member = np.nonzero((products / norms[spots] >= reach[row][:, None]) & (products > low))
            row, spots, products = row[near], spots[near, member], products[near, member].astype(np.float64)
            if not whole:
                for i, begin in enumerate(np.searchsorted(row, np.arange(len(rows)))):
                    mine = slice(begin, np.searchsorted(row, i, "right"))
                    part = slice(asked_ends[first + i], asked_ends[first + i + 1])
                    known = asked[part] < size
                    products[mine] = weights[part][known] @ table[np.ix_(asked[part][known], spots[mine])].astype(np.float64)
            yield row + first, place[spots], products


def _best(row: np.ndarray, column: np.ndarray, score: np.ndarray, k: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores (whole numbers) of each row, equal ones by column; there are ``n`` columns."""
    span = 2 * SCORE_SCALE + 3
    order = np.sort((row * span + (SCORE_SCALE + 1 - score)) * n + column)
    order, column = np.divmod(order, n)
    row, score = np.divmod(order, span)
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept], SCORE_SCALE + 1 - score[kept]


def _contenders(scores: np.ndarray, k: int, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every score that may be among its row's k best, off by at most ``margin``.

    The columns are dealt into groups. The k-th best of the groups' best scores is no more than the k-th best score.
    """
    groups = scores.shape[1] // SPREAD
    if groups < k:
        return np.nonzero(scores > -np.inf)
    heads = scores[:, :groups * SPREAD].reshape(len(scores), SPREAD, groups).max(axis=1)
    bound = np.partition(heads, groups - k, axis=1)[:, groups - k] - margin
    return np.nonzero(scores >= np.maximum(bound, np.finfo(scores.dtype).min)[:, None])


def _dense_contenders(queries: pa.Table, cands: pa.Table, k: int, own, limit: np.ndarray | None, value: np.ndarray | None):
    """As ``_sparse_contenders``, for whole vectors."""
    q_norm, c_norm = (t.column("norm").to_numpy() for t in (queries, cands))
    qv, cv = _matrix(queries.column("vector")), _matrix(cands.column("vector"))
    q_unit, c_unit = ((v / m[:, None]).astype(np.float32) for v, m in ((qv, q_norm), (cv, c_norm)))
    n, margin = len(cands), 2 / SCORE_SCALE + 2.5e-7 * cv.shape[1]
    step = max(1, PAIRS // n)
    for start in range(0, len(queries), step):
        scores = q_unit[start:start + step] @ c_unit.T
        for i in range(len(scores)):
            if value is not None and not np.isnan(limit[start + i]):
                np.putmask(scores[i], ~(value <= limit[start + i]), -np.inf)
            hidden = own(start + i)
            if hidden is not None:
                scores[i, hidden] = -np.inf
        row, column = _contenders(scores, k, margin)
        yield row + start, column, np.concatenate([
            np.einsum("ij,ij->i", qv[row[at:at + n] + start].astype(np.float64), cv[column[at:at + n]].astype(np.float64))
            for at in range(0, len(row), n)] or [np.zeros(0)])


def block_scorer(k: int, query_key: str, cand_keys: list[str], exclude_self: bool = False,
                 cap: tuple[str, str] | None = None, sparse: bool = False):
    """A cogroup function scoring one block of ``packed`` queries against one block of ``packed`` candidates.

    Returns the k best candidates per query (cosine rounded to six decimals,
    ties by candidate key) as rows of ``block_schema``.
    """

    def score_block(queries: pa.Table, cands: pa.Table) -> pa.Table:
        # in the order of their keys, as the first of equal scores counts
        keys = cands.select(cand_keys).to_pandas(use_threads=False)
        cands = cands.combine_chunks().take(pa.array(keys.sort_values(cand_keys, kind="stable").index.to_numpy()))
        n, found = len(cands), [(np.zeros(0, np.int64),) * 3]
        if n and len(queries):
            q_norm, c_norm = (t.column("norm").to_numpy() for t in (queries, cands))
            if exclude_self:
                ids, asking = (t.column(c).to_numpy() for t, c in ((cands, cand_keys[0]), (queries, query_key)))
                first, last = np.searchsorted(ids, asking), np.searchsorted(ids, asking, "right")
            limit, value = (t.column(c).cast(pa.float64()).to_numpy() for t, c in zip((queries, cands), cap, strict=True)) if cap else (None, None)

            def own(row: int) -> np.ndarray | None:
                """The candidates that are the query itself."""
                return np.arange(first[row], last[row]) if exclude_self else None

            pairs = (_sparse_contenders if sparse else _dense_contenders)(queries, cands, k, own, limit, value)
            for row, column, products in pairs:
                exact = np.rint(products / (q_norm[row] * c_norm[column]) * SCORE_SCALE).astype(np.int64)
                found.append(_best(row, column, exact, k, n))
        rows, columns, best = _best(*(np.concatenate(x) for x in zip(*found, strict=True)), k, max(n, 1))
        return pa.table({query_key: queries.column(query_key).take(pa.array(rows)),
                         **{key: cands.column(key).take(pa.array(columns)) for key in cand_keys},
                         "score": pa.array(best / SCORE_SCALE)})

    return score_block


def with_vectors(df: DataFrame, text_col: str, encoder: TextEncoder = HASHED_ENCODER) -> DataFrame:
    """Add ``vector`` (tagged with encoder name and dimension) and ``norm``."""
    return (df.withColumn("vector", encoder(F.col(text_col)).alias("vector", metadata=encoder.metadata))
            .withColumn("norm", norm_of(F.col("vector"))))


def check_encoder(index: DataFrame, encoder: TextEncoder = HASHED_ENCODER) -> None:
    """Refuse an index whose recorded encoder or dimension differs from the query encoder."""
    meta = index.schema["vector"].metadata or {}
    if meta and (meta.get("encoder") != encoder.name or meta.get("dimension") != encoder.dimension):
        raise ValueError(f"index was built with {meta}, queries use {encoder.metadata}")


def search(queries: DataFrame, index: DataFrame, k: int, query_key: str, text_col: str,
           cand_keys: list[str], payload: list[str], cap: tuple[str, str] | None = None,
           encoder: TextEncoder = HASHED_ENCODER) -> DataFrame:
    """Top-k index rows per query text with rank, cosine score and payload columns.

    Queries with NULL text or a zero vector give no rows; index rows with a
    zero vector are never returned.
    """
    check_encoder(index, encoder)
    # Many searches have the same text: each different one is searched once.
    limit = F.col(cap[0]).cast("string") if cap else F.lit(None).cast("string")
    texts = (queries.select(query_key, text_col, *([cap[0]] if cap else [])).where(F.col(text_col).isNotNull())
             .withColumn("_asked", F.sha2(F.concat(F.coalesce(limit, F.lit("")), F.lit("#"), F.col(text_col)), 256)))
    different = texts.drop(query_key).dropDuplicates(["_asked"])
    qv = with_vectors(different, text_col, encoder).where(is_nonzero(F.col("vector")))
    cands = index.select(*cand_keys, "vector", "norm", *([cap[1]] if cap else [])) \
        .where(is_nonzero(F.col("vector")))
    # block sizes from the rows before encoding (an upper bound), so the encoder runs once
    best = top_k(qv.drop(text_col), cands, k, "_asked", cand_keys,
                 n_queries=different.count(), n_cands=index.count(), cap=cap, sparse=encoder.sparse)
    return (best.join(index.select(*cand_keys, *payload), cand_keys, "left")
            .join(texts.select("_asked", query_key), "_asked")
            .select(query_key, "rank", *cand_keys, *payload, "score"))
