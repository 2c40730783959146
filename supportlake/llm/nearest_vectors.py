"""Approximate nearest neighbours by inner product, with a permutation index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 128
PREFIX = 32
SHARE = 0.25
LEAST = 1_000
BLOCK_VECTORS = 16_000
BLOCK_QUERIES = 4_000
_SEARCHED = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of the rows that can be searched, once per id.

    Left out: null ids, vectors that are null or all zero, that hold null or
    non-finite components, or whose length is not the most common one. Of rows
    that repeat an id the least vector counts.
    """
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("vector"))
            .where("vec_id is not null and vector is not null")
            .where(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)))
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual:
        rows = rows.where(F.size("vector") == usual["length"])
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def vector_classes(rows: DataFrame, most: int) -> DataFrame:
    """``vec_id, vector, ids`` once per different vector: its smallest id, and its ``most`` smallest ids in order."""
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    return (rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= most)
            .groupBy(F.xxhash64("vector"), "vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
            .select(F.col("ids")[0].alias("vec_id"), "vector", "ids"))


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _ranked(closeness: np.ndarray) -> np.ndarray:
    """The ``PREFIX`` nearest pivots of each row, nearest first."""
    return np.argsort(-closeness, axis=1, kind="stable")[:, :PREFIX]


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, members: list[np.ndarray],
                 pivots: np.ndarray, length: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of one block of vectors for every query: query ids, vector ids and scores.

    The vectors are all different; ``members`` are the ids that have each, in order.

    Each vector is posted, with its rank, in the inverted files of its nearest
    pivots. The files of a query's own nearest pivots then give Spearman's
    footrule between both orders: a pivot ranked ``a`` and ``b`` takes
    ``2 * (PREFIX - max(a, b))`` off the largest distance. The nearest share by
    footrule is scored exactly.
    """
    ids = np.array([m[0] for m in members])
    order = np.argsort(ids)
    vectors, ids, members = vectors[order], ids[order], [members[i] for i in order]
    # One more coordinate gives all vectors the same length, so that the nearest have the largest products.
    lifts = [np.sqrt(np.maximum(length**2 - (v**2).sum(axis=1), 0)) for v in (vectors, pivots)]
    nearest = _ranked(vectors @ pivots.T + np.outer(*lifts))
    width = nearest.shape[1]
    posts = np.argsort(nearest.ravel(), kind="stable")
    ends = np.searchsorted(nearest.ravel()[posts], np.arange(len(pivots) + 1))
    owners, ranks = posts // width, (posts % width).astype(np.int16)
    quick, wanted = vectors.astype(np.float32), min(len(ids), max(LEAST, int(SHARE * len(ids))))
    out = []
    for query, query_id, near in zip(queries, query_ids, _ranked(queries @ pivots.T), strict=True):
        shared = np.zeros(len(ids), np.int16)
        for rank, pivot in enumerate(near):
            lo, hi = ends[pivot], ends[pivot + 1]
            shared[owners[lo:hi]] += width - np.maximum(ranks[lo:hi], rank)
        chosen = np.flatnonzero(shared >= np.partition(shared, len(ids) - wanted)[len(ids) - wanted])
        rough = quick[chosen] @ query.astype(np.float32)
        if len(chosen) > k + 1:  # the query itself may be among them
            margin = 1e-5 * length * np.linalg.norm(query)
            chosen = chosen[rough >= np.partition(rough, -k - 1)[-k - 1] - margin]
        scores = (vectors[chosen] * query).sum(axis=1)
        best = np.lexsort((ids[chosen], -scores))[:k + 1]
        found = [members[i] for i in chosen[best]]
        scores, found = np.repeat(scores[best], [len(m) for m in found]), np.concatenate(found)
        scores, found = scores[found != query_id], found[found != query_id]
        best = np.lexsort((found, -scores))[:k]
        out.append((np.full(len(best), query_id), found[best], scores[best]))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, never the query's own row.

    Both tables have ``vec_id, embedding``; see ``usable_vectors`` for the rows
    that take part. Returns ``query_id, rank, vec_id, score``, best first, ties to
    the smaller ``vec_id``; a query gets fewer than ``k`` only if there are fewer
    other vectors. Without usable rows the result is empty.

    Equal vectors are searched as one, and stand in the result with their smallest
    ids. The pivots are ``PIVOTS`` different vectors drawn by a hash of their ids;
    every vector is indexed. Vectors and queries meet in blocks, so no task holds more than
    one block of each, and each block passes on its ``k`` best.
    """
    spark, asked = vectors.sparkSession, usable_vectors(queries)
    rows = vector_classes(usable_vectors(vectors), k + 1)  # a query's own row may be among them
    facts = rows.agg(F.count("*").alias("n"), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x * x)).alias("longest")).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not facts["n"]:
        return spark.createDataFrame([], result)
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").collect()
    pivots, length = np.array([r["vector"] for r in drawn]), float(np.sqrt(facts["longest"]))
    blocks = -(-facts["n"] // BLOCK_VECTORS)
    groups = max(1, -(-asked.count() // BLOCK_QUERIES))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(asked) and len(block):
            found = search_block(_matrix(asked), asked.column("vec_id").to_numpy(), _matrix(block),
                                 [m.values.to_numpy() for m in block.column("ids")], pivots, length, k)
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], pa.float64())})

    def dealt(df: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_n - 1)))))

    found = (dealt(asked, "query_group", groups, "block", blocks).groupBy("query_group", "block")
             .cogroup(dealt(rows, "block", blocks, "query_group", groups).groupBy("query_group", "block"))
             .applyInArrow(search, _SEARCHED))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
