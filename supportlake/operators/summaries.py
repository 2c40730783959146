"""Summaries and reports over the loaded shop tables.

All are grouped aggregates or one-pass joins; Spark aggregates partially on
the map side before each shuffle, so skewed keys (a corporate email, a
best-selling product) are reduced in every task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supportlake.operators.escalation import flag_escalations
from supportlake.operators.routing import extract_ids
from supportlake.functions.rows import least_row_per_key
from supportlake.functions.text import strict_date
from supportlake.operators.lookups import (RETURN_ORDER, STOCK_ORDER, product_categories,
                                           return_verdict)

OPEN_STATUSES = ["Processing", "Shipped", "In Transit"]
CLOSED_STATUSES = ["Delivered", "Cancelled"]


def table_counts(customers: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Stored row counts of the three shop tables, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"),
                                                                    "row_count")
             for name, df in (("shop_customers", customers), ("shop_orders", orders),
                              ("shop_products", products))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Stored orders per status as stored (case matters, NULL is a group), largest first."""
    return (orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.col("order_count").desc(), F.col("status").asc_nulls_last()))


def category_summary(products: DataFrame) -> DataFrame:
    """Products per category and their mean price, exact decimal, six decimals half up."""
    return products.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        # avg of DECIMAL(12,2) is exact decimal arithmetic, DECIMAL(16,6), rounded half up
        F.avg("price_inr").cast("decimal(16,6)").alias("avg_price_inr"))


def orphan_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order keys whose email has no customer or whose product_id has no product."""
    o = orders.select("order_id", "customer_email", "product_id").distinct()
    emails = customers.select(F.col("email").alias("customer_email")).where(
        F.col("customer_email").isNotNull()).distinct().withColumn("_c", F.lit(True))
    pids = products.select("product_id").where(F.col("product_id").isNotNull()).distinct() \
        .withColumn("_p", F.lit(True))
    j = o.join(emails, "customer_email", "left").join(pids, "product_id", "left")
    out = j.select("order_id", "customer_email", "product_id",
                   F.col("_c").isNull().alias("missing_customer"),
                   F.col("_p").isNull().alias("missing_product"))
    return out.where(F.col("missing_customer") | F.col("missing_product"))


def _dupes(df: DataFrame, table_name: str, key: str) -> DataFrame:
    # Keys held twice are found from the key column alone; only their rows are then
    # shuffled whole to count distinct rows, so a mostly clean table moves little data.
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2).select(key))
    candidates = df.join(repeated, key, "left_semi")
    packed = F.struct(*[F.col(c) for c in df.columns])
    per_row = candidates.groupBy(F.col(key).alias("key_value"), packed.alias("_row")).agg(
        F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("key_value")
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") >= 2)
            .select(F.lit(table_name).alias("table_name"), "key_value", "row_count", "distinct_rows"))


def duplicate_keys_report(customers: DataFrame, orders: DataFrame, products: DataFrame,
                          manifest: DataFrame) -> DataFrame:
    """Keys held by two or more rows, with the number of distinct whole rows among them."""
    return (_dupes(customers, "shop_customers", "customer_id")
            .unionByName(_dupes(orders, "shop_orders", "order_id"))
            .unionByName(_dupes(products, "shop_products", "product_id"))
            .unionByName(_dupes(manifest, "kb_manifest", "doc_id")))


def stock_alerts(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Products out of stock or low, with their count of distinct processing orders."""
    chosen = least_row_per_key(products.select("product_id", *STOCK_ORDER), ["product_id"],
                               STOCK_ORDER)
    low = chosen.where(F.col("stock_qty").isNotNull() & (F.col("stock_qty") < 10))
    open_orders = (orders.where(F.col("status") == "Processing")
                   .select("product_id", "order_id").distinct()
                   .groupBy("product_id").agg(F.count(F.lit(1)).alias("open_orders")))
    return (low.join(open_orders, "product_id", "left")
            .select("product_id", "product_name", "stock_qty",
                    F.when(F.col("stock_qty") <= 0, "out_of_stock").otherwise("low").alias("level"),
                    F.coalesce(F.col("open_orders"), F.lit(0)).cast("bigint").alias("open_orders")))


def overdue_deliveries(orders: DataFrame, as_of) -> DataFrame:
    """Open orders whose expected delivery date is before ``as_of``."""
    s = F.col("status")
    per_order = orders.groupBy("order_id").agg(
        F.max(s.isin(*CLOSED_STATUSES)).alias("_closed"),
        F.max(s.isin(*OPEN_STATUSES)).alias("_open"),
        F.min(strict_date(F.col("expected_delivery"))).alias("expected"),
        F.min("customer_email").alias("customer_email"))
    asof = F.lit(as_of).cast("date")
    return (per_order.where(~F.coalesce(F.col("_closed"), F.lit(False))
                            & F.coalesce(F.col("_open"), F.lit(False))
                            & (F.col("expected") < asof))
            .select("order_id", "customer_email", "expected",
                    F.datediff(asof, F.col("expected")).cast("int").alias("days_overdue")))


def return_window_report(orders: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """Return verdict for every delivered order on one date."""
    chosen = least_row_per_key(orders.select("order_id", *RETURN_ORDER), ["order_id"], RETURN_ORDER)
    delivered = chosen.where(F.col("status") == "Delivered")
    cats = product_categories(products)
    j = delivered.join(cats, "product_id", "left")
    on = strict_date(F.col("expected_delivery"))
    age = F.datediff(F.lit(as_of).cast("date"), on)
    verdict, _, days_left = return_verdict(F.col("status"), F.col("category"), age, on, F.lit(True))
    return j.select("order_id", "category", on.alias("delivered_on"), verdict.alias("verdict"),
                    days_left.alias("days_left"))


RECENT_ROWS_SHOWN = 5


def recent_orders_table(orders: DataFrame, per_email: int = RECENT_ROWS_SHOWN) -> DataFrame:
    """The five newest distinct order rows per customer email, as ranked rows.

    The order ends with every column, so identical rows tie and distinct rows
    never do: a ``dense_rank`` bound (a literal, which Spark pre-limits in each
    task before the shuffle, so a hot email arrives already cut to a few rows)
    keeps exactly the rows of the first five distinct ones, and repeats are
    collapsed only among those survivors.
    """
    rest = [c for c in orders.columns if c not in ("order_date", "order_id", "status")]
    order = ([F.col("order_date").desc_nulls_last(), F.col("order_id").desc_nulls_last(),
              F.col("status").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest])
    ranked = (orders.withColumn("rank", F.dense_rank().over(Window.partitionBy("customer_email").orderBy(*order)))
              .where(F.col("rank") <= per_email)
              .distinct())
    return ranked.select("customer_email", F.col("rank").cast("int").alias("rank"), "order_id",
                         "order_date", "product_name", "status", "total_amount_inr")


def complaints_by_product(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product with complaints: its orders, how many of them frustrated customers name, and their share.

    Returns ``product_id, orders, complained, urgent, complaint_rate``; each order counts once.
    """
    named = (flag_escalations(messages).join(extract_ids(messages), "request_id")
             .select(F.explode("order_ids").alias("order_id"), (F.col("urgency") == "urgent").alias("urgent"))
             .groupBy("order_id").agg(F.bool_or("urgent").alias("urgent")))
    sold = orders.where("product_id is not null").select("product_id", "order_id").distinct()
    return (sold.join(named, "order_id", "left").groupBy("product_id")
            .agg(F.count("*").alias("orders"), F.count("urgent").alias("complained"), F.count_if("urgent").alias("urgent"))
            .where("complained > 0").withColumn("complaint_rate", F.col("complained") / F.col("orders")))
