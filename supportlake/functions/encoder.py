"""Signed feature-hashing text encoder (Weinberger et al., 2009).

Text is lower-cased; every maximal run of Unicode letters, combining marks
and decimal digits is a token. For each occurrence, ``h`` is the first eight
hex digits of the MD5 of the token's UTF-8 bytes read as an unsigned number;
slot ``h mod 1024`` gets +1 if ``floor(h / 1024)`` is even, else -1. Vectors
are integer-valued, so dot products are exact, and a text's vector never
depends on other rows (an index can be updated incrementally and still equal
a rebuild). It matches words, not meanings.

The per-row work is a small Arrow-batched pandas UDF (tokenise, hash,
bincount); everything around it stays in Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENCODER_NAME = "md5-signed-hash"
DIMENSION = 1024
VECTOR_METADATA = {"encoder": ENCODER_NAME, "dimension": DIMENSION}

_TOKEN = None


def _token_pattern():
    global _TOKEN
    if _TOKEN is None:
        import regex
        _TOKEN = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")
    return _TOKEN


def token_slot(token: str, dim: int = DIMENSION) -> tuple[int, float]:
    """(slot, sign) of one token."""
    h = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16)
    return h % dim, (1.0 if (h // dim) % 2 == 0 else -1.0)


def encode_text(text: str | None, dim: int = DIMENSION, cache: dict | None = None) -> np.ndarray:
    """The hashed vector of one text (zero vector for NULL or empty text)."""
    vec = np.zeros(dim, dtype=np.float32)
    if not text:
        return vec
    slots, signs = [], []
    for tok in _token_pattern().findall(text.lower()):
        hit = cache.get(tok) if cache is not None else None
        if hit is None:
            hit = token_slot(tok, dim)
            if cache is not None and len(cache) < 200_000:
                cache[tok] = hit
        slots.append(hit[0])
        signs.append(hit[1])
    if slots:
        vec += np.bincount(np.asarray(slots), weights=np.asarray(signs), minlength=dim).astype(np.float32)
    return vec


_CACHE: dict = {}


# Vectors are handed on in pieces of so many rows, as they take far more memory than the texts.
PIECE = 500


@F.pandas_udf(T.ArrayType(T.FloatType()))
def _encode_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        for start in range(0, len(texts), PIECE):
            yield pd.Series([encode_text(t, DIMENSION, _CACHE) for t in texts.iloc[start:start + PIECE]])


def encode(text: Column) -> Column:
    """Column of 1,024-slot float vectors for a text column."""
    return _encode_udf(text)


def norm_of(vector: Column) -> Column:
    """Euclidean length of an array column, in double precision."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def is_nonzero(vector: Column) -> Column:
    return F.exists(vector, lambda x: x != 0)


class TextEncoder:
    """A named text encoder: a function from a text column to a fixed-length float-array column.

    Indexes record the encoder's name and dimension; searching an index with
    a different encoder is refused. Any Spark expression or Arrow-batched
    UDF (for example one that runs a neural model per task) can be wrapped.
    ``sparse`` says that its vectors are mostly zeros.
    """

    def __init__(self, name: str, dimension: int, column_fn, sparse: bool = False):
        self.name = name
        self.sparse = sparse
        self.dimension = dimension
        self.column_fn = column_fn

    @property
    def metadata(self) -> dict:
        return {"encoder": self.name, "dimension": self.dimension}

    def __call__(self, text: Column) -> Column:
        return self.column_fn(text)


HASHED_ENCODER = TextEncoder(ENCODER_NAME, DIMENSION, encode, sparse=True)
