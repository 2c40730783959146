"""Nearest neighbours among stored vectors (exact), and the vector checks shared with ANN."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.functions.encoder import norm_of
from supportlake.operators.search import top_k

NEIGHBOURS = 10


class VectorLengthError(ValueError):
    """Raised when kept vectors do not all have the same length."""


def kept_vectors(embeddings: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """Vectors usable for search: not NULL, no NULL element, non-zero norm; one shared length.

    Returns ``vec_id, vector, norm``. Fails if the kept vectors differ in length.
    """
    v = F.col(vec_col)
    kept = (embeddings.select(F.col(id_col).alias("vec_id"), v.alias("vector"))
            .where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
            .withColumn("norm", norm_of(F.col("vector")))
            .where(F.col("norm") > 0))
    sizes = kept.agg(F.min(F.size("vector")).alias("lo"), F.max(F.size("vector")).alias("hi")).first()
    if sizes is not None and sizes["lo"] is not None and sizes["lo"] != sizes["hi"]:
        raise VectorLengthError(f"kept vectors differ in length ({sizes['lo']} to {sizes['hi']})")
    return kept


def knn(embeddings: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For every kept vector its ``min(k, m - 1)`` most similar other vectors by cosine."""
    kept = kept_vectors(embeddings)
    m = kept.count()
    kk = min(k, m - 1)
    best = top_k(kept, kept.withColumnRenamed("vec_id", "neighbor_id"), kk, "vec_id", ["neighbor_id"],
                 exclude_self=True)
    return best.select("vec_id", "rank", "neighbor_id", "score")
