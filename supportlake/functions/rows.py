"""Choosing one row per key without a window over the whole key.

``least_row_per_key`` is a grouped ``min`` over a struct whose fields are the
ordering columns (each preceded by an is-null flag, so NULLs sort last) and
then every other column. Spark aggregates it partially on the map side, so a
key that holds a third of all rows is reduced in every task before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last_struct(cols: Sequence[str], prefix: str = "_o",
                      descending: bool = False) -> list[Column]:
    """Struct fields that order by ``cols`` with NULLs last under ``min`` (or ``max`` if descending)."""
    fields = []
    for i, c in enumerate(cols):
        flag = F.col(c).isNotNull() if descending else F.col(c).isNull()
        fields.append(flag.alias(f"{prefix}{i}n"))
        fields.append(F.col(c).alias(f"{prefix}{i}v"))
    return fields


def least_row_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                      descending: bool = False) -> DataFrame:
    """One row per ``keys``: the least (or greatest) by ``order_cols``, NULLs last.

    Remaining columns break any tie, so the choice is deterministic.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    order = list(order_cols) + rest
    packed = F.struct(*nulls_last_struct(order, descending=descending), *[F.col(c).alias(f"_p_{c}") for c in df.columns
                                                     if c not in keys])
    agg = F.max(packed) if descending else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_best"))
    return out.select(*keys, *[F.col(f"_best._p_{c}").alias(c) for c in df.columns if c not in keys]) \
        .select(*df.columns)
