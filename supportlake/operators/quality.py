"""Row checks for the loaded tables: every broken rule is named, rows are kept.

``validate_*`` return ``(valid, rejects)``; rejects carry all columns plus a
``reasons`` array in rule order. :func:`write_checked` stores both and, in
strict mode, fails when anything was rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.functions.text import strict_date, strip_ws
from supportlake.schemas import CATEGORIES, ORDER_STATUSES, TIERS
from supportlake.storage import save_table


def _with_reasons(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                       lambda x: x.isNotNull())
    tagged = df.withColumn("reasons", reasons)
    bad = F.size("reasons") > 0
    return tagged.where(~bad).drop("reasons"), tagged.where(bad)


def validate_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    ed = F.col("expected_delivery")
    return _with_reasons(orders, [
        ("null_order_id", F.col("order_id").isNull()),
        ("null_email", F.col("customer_email").isNull()),
        ("bad_status", F.col("status").isNull() | ~F.col("status").isin(*ORDER_STATUSES)),
        ("bad_expected_delivery", ed.isNotNull() & (ed != "NA") & strict_date(ed).isNull()),
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") < 1)),
    ])


def validate_customers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    email = F.col("email")
    return _with_reasons(customers, [
        ("null_customer_id", F.col("customer_id").isNull()),
        ("null_email", email.isNull()),
        ("padded_email", email.isNotNull() & (email != strip_ws(email))),
        ("bad_tier", F.col("loyalty_tier").isNotNull() & ~F.col("loyalty_tier").isin(*TIERS)),
    ])


def validate_products(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    r = F.col("rating")
    return _with_reasons(products, [
        ("null_product_id", F.col("product_id").isNull()),
        ("bad_category", F.col("category").isNotNull() & ~F.col("category").isin(*CATEGORIES)),
        ("bad_price", F.col("price_inr").isNull() | (F.col("price_inr") < 0)),
        ("bad_rating", r.isNotNull() & ((r < 0) | (r > 5) | F.isnan(r))),
    ])


class RejectedRowsError(ValueError):
    """Raised in strict mode when a check rejects rows."""


def write_checked(valid: DataFrame, rejects: DataFrame, valid_path: str, rejects_path: str,
                  strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write valid and rejected rows to two tables; strict mode fails on any reject."""
    rejects_saved = save_table(rejects, rejects_path)
    if strict:
        n = rejects_saved.count()
        if n:
            raise RejectedRowsError(f"{n} rows rejected; see {rejects_path}")
    return save_table(valid, valid_path), rejects_saved
