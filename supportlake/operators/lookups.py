"""Keyed support questions answered for a whole table of requests.

Each operator takes a requests DataFrame and the shop table(s) and returns
exactly one row per distinct ``request_id`` with ``found``, typed answer
columns and the customer-facing ``message``. Keys match exactly (no trimming
or case folding; NULL matches nothing). When a table holds a key more than
once, the least row by the columns the answer reads is used, NULLs last.

Plan shape: the shop table is first semi-joined to the requested keys and
then reduced to one row per key; both steps and the final left join are
hash-partitioned on the same key, so Spark shuffles each side once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlake.functions.rows import least_row_per_key
from supportlake.functions.text import strict_date

ORDER_STATUS_ORDER = ["product_name", "total_amount_inr", "status", "expected_delivery",
                      "tracking_number", "shipping_address_city"]
PROFILE_ORDER = ["full_name", "loyalty_tier", "city", "signup_date", "total_orders",
                 "lifetime_value_inr"]
STOCK_ORDER = ["product_name", "price_inr", "stock_qty", "rating"]
RETURN_ORDER = ["product_id", "status", "expected_delivery"]

# Categories with the longer (15-day) return window; all others get 10 days.
PREMIUM_CATEGORIES = ["Laptops", "Tablets"]
PREMIUM_WINDOW_DAYS = 15
STANDARD_WINDOW_DAYS = 10


def _s(col: Column) -> Column:
    return col.cast("string")


def _requests(requests: DataFrame, key: str, extra: list[str] | None = None) -> DataFrame:
    cols = ["request_id", key] + (extra or [])
    return requests.select(*cols).dropDuplicates(["request_id"])


def _matched(table: DataFrame, reqs: DataFrame, key: str, order: list[str],
             needed: list[str]) -> DataFrame:
    keys = reqs.select(key).where(F.col(key).isNotNull()).distinct()
    cand = table.select(key, *needed).join(keys, key, "left_semi")
    return least_row_per_key(cand, [key], order).withColumn("_hit", F.lit(True))


def rows_asked_for(table: DataFrame, key: str, *wanted: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``key`` is in one of ``wanted``, each of one column.

    They are checkpointed, so that several questions about the same key read the table once.
    """
    keys = reduce(DataFrame.union, wanted).toDF(key).distinct()
    return table.join(keys, key, "left_semi").checkpoint()


def order_status(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Order status answers: product, status, delivery date, tracking, city and amount."""
    reqs = _requests(requests, "order_id")
    needed = ORDER_STATUS_ORDER
    chosen = _matched(orders, reqs, "order_id", ORDER_STATUS_ORDER, needed)
    j = reqs.join(chosen, "order_id", "left")
    found = F.coalesce(F.col("_hit"), F.lit(False))
    not_found_msg = F.concat(F.lit("No order found with ID: "), F.col("order_id"),
                             F.lit(". Please verify the order ID and try again."))
    msg = F.concat(
        F.lit("Order "), F.col("order_id"),
        F.lit(" | Product: "), F.col("product_name"),
        F.lit(" | Status: "), F.col("status"),
        F.lit(" | Expected delivery: "), F.coalesce(F.col("expected_delivery"), F.lit("N/A")),
        F.lit(" | Tracking: "), F.coalesce(F.col("tracking_number"), F.lit("Not yet assigned")),
        F.lit(" | Ship to: "), F.coalesce(F.col("shipping_address_city"), F.lit("N/A")),
        F.lit(" | Amount: INR "), _s(F.col("total_amount_inr")))
    message = F.when(~found | F.col("status").isNull(), not_found_msg).otherwise(msg)
    return j.select("request_id", "order_id", found.alias("found"), "status",
                    "expected_delivery", "tracking_number", "total_amount_inr",
                    message.alias("message"))


def customer_profile(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer profile answers by email, with the stored order count and lifetime value."""
    reqs = _requests(requests, "email")
    chosen = _matched(customers, reqs, "email", PROFILE_ORDER, PROFILE_ORDER)
    j = reqs.join(chosen, "email", "left")
    found = F.coalesce(F.col("_hit"), F.lit(False))
    msg = F.concat(
        F.lit("Customer: "), F.col("full_name"),
        F.lit(" | Tier: "), F.col("loyalty_tier"),
        F.lit(" | City: "), F.col("city"),
        F.lit(" | Total orders: "), _s(F.col("total_orders")),
        F.lit(" | Lifetime value: INR "), _s(F.col("lifetime_value_inr")),
        F.lit(" | Member since: "), _s(F.col("signup_date")))
    message = F.when(~found | F.col("full_name").isNull(),
                     F.concat(F.lit("No customer found with email: "), F.col("email"))
                     ).otherwise(msg)
    return j.select("request_id", "email", found.alias("found"), "full_name", "loyalty_tier",
                    "total_orders", "lifetime_value_inr", message.alias("message"))


def order_line(prefix: str = "") -> Column:
    """One order as printed in a recent-orders answer; NULL if any part is NULL."""
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return F.concat(c("order_id"), F.lit(" ("), _s(c("order_date")), F.lit("): "),
                    c("product_name"), F.lit(" x"), _s(c("quantity")), F.lit(" - "),
                    c("status"), F.lit(" - INR "), _s(c("total_amount_inr")))


RECENT_SALT_BUCKETS = 16


def newest_orders(orders: DataFrame, wanted: DataFrame) -> DataFrame:
    """The newest ``n`` order rows per email, for the emails and counts in ``wanted``.

    ``wanted`` has ``email`` and ``n`` (one row per email). Order: order_date
    descending with NULLs last, then order_id descending, then the printed line.
    Ranking runs twice: first within (email, salt) buckets, keeping at most n
    rows each, then per email over the survivors. The wanted emails are repeated
    for every salt, so that the join deals out a hot email's orders by both
    columns too and they are never all in one task.
    """
    # A salt drawn from the row itself, so a re-run task buckets rows the same way.
    salt = F.pmod(F.xxhash64("order_id", "order_date", "product_name"), F.lit(RECENT_SALT_BUCKETS)).cast("int")
    salted = (wanted.where(F.col("n") > 0)
              .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(RECENT_SALT_BUCKETS - 1)))))
    cand = (orders.select(F.col("customer_email").alias("email"), "order_id", "order_date",
                          "product_name", "quantity", "status", "total_amount_inr", salt.alias("_salt"))
            .join(salted, ["email", "_salt"])
            .withColumn("line", order_line()))
    order = [F.col("order_date").desc_nulls_last(), F.col("order_id").desc_nulls_last(),
             F.col("line").asc_nulls_last()]
    first = (cand.withColumn("_r1", F.row_number().over(Window.partitionBy("email", "_salt").orderBy(*order)))
             .where(F.col("_r1") <= F.col("n")).drop("_salt", "_r1"))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("email").orderBy(*order)))
            .where(F.col("rank") <= F.col("n")))


def recent_orders(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Recent-orders answers: the newest N orders of the email as one ' || '-joined message."""
    reqs = (_requests(requests, "email", ["max_orders"])
            .withColumn("n", F.greatest(F.coalesce(F.col("max_orders"), F.lit(0)), F.lit(0))))
    wanted = (reqs.where(F.col("email").isNotNull()).groupBy("email")
              .agg(F.max("n").alias("n")))
    ranked = newest_orders(orders, wanted).select("email", "rank", "line")
    per_req = (reqs.select("request_id", "email", "n").where(F.col("email").isNotNull())
               .join(ranked, "email", "inner")
               .where(F.col("rank") <= F.col("n"))
               .groupBy("request_id")
               .agg(F.count("*").cast("int").alias("n_orders"),
                    F.array_sort(F.collect_list(F.struct("rank", "line"))).alias("_lines")))
    j = reqs.join(per_req, "request_id", "left")
    n_orders = F.coalesce(F.col("n_orders"), F.lit(0))
    joined = F.array_join(F.transform(F.col("_lines"), lambda x: x["line"]), " || ")
    message = F.when(n_orders == 0, F.concat(F.lit("No orders found for "), F.col("email"))) \
        .otherwise(joined)
    return j.select("request_id", "email", n_orders.alias("n_orders"), message.alias("message"))


def product_stock(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Stock answers: out of stock (<= 0), low (1-9) or in stock, with price and rating."""
    reqs = _requests(requests, "product_id")
    chosen = _matched(products, reqs, "product_id", STOCK_ORDER, STOCK_ORDER)
    j = reqs.join(chosen, "product_id", "left")
    found = F.coalesce(F.col("_hit"), F.lit(False))
    name, qty, price, rating = (F.col("product_name"), F.col("stock_qty"),
                                _s(F.col("price_inr")), _s(F.col("rating")))
    level = (F.when(~found | name.isNull(), "not_found")
             .when(qty.isNull(), "unknown")
             .when(qty <= 0, "out_of_stock")
             .when(qty < 10, "low")
             .otherwise("in_stock"))
    message = (F.when(~found | name.isNull(), F.concat(F.lit("Product not found: "), F.col("product_id")))
               .when(qty.isNull(), F.lit(None).cast("string"))
               .when(qty <= 0, F.concat(name, F.lit(" is currently OUT OF STOCK. Price was INR "), price))
               .when(qty < 10, F.concat(name, F.lit(" is LOW IN STOCK - only "), _s(qty),
                                        F.lit(" units left. Price: INR "), price,
                                        F.lit(". Rating: "), rating, F.lit("/5")))
               .otherwise(F.concat(name, F.lit(" is IN STOCK ("), _s(qty),
                                   F.lit(" units available). Price: INR "), price,
                                   F.lit(". Rating: "), rating, F.lit("/5"))))
    return j.select("request_id", "product_id", found.alias("found"), level.alias("stock_level"),
                    "stock_qty", message.alias("message"))


def product_categories(products: DataFrame) -> DataFrame:
    """The least non-NULL category per product_id (NULL if all are NULL)."""
    return products.groupBy("product_id").agg(F.min("category").alias("category"))


def return_verdict(status: Column, category: Column, age: Column, delivered: Column,
                   found: Column) -> tuple[Column, Column, Column]:
    """(verdict, window, days_left) from the return rules."""
    window = F.when(category.isin(*PREMIUM_CATEGORIES), F.lit(PREMIUM_WINDOW_DAYS)) \
        .otherwise(F.lit(STANDARD_WINDOW_DAYS))
    verdict = (F.when(~found | status.isNull(), "not_found")
               .when(status != "Delivered", "not_delivered")
               .when(category.isNull() | delivered.isNull(), "undetermined")
               .when(age <= window, "eligible")
               .otherwise("expired"))
    days_left = F.when(verdict == "eligible", (window - age).cast("int"))
    return verdict, window, days_left


def return_eligibility(requests: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return-eligibility answers on each request's ``as_of`` date."""
    reqs = _requests(requests, "order_id", ["as_of"])
    chosen = _matched(orders, reqs, "order_id", RETURN_ORDER, RETURN_ORDER)
    cats = product_categories(products.join(chosen.select("product_id").distinct(),
                                            "product_id", "left_semi"))
    j = (reqs.join(chosen, "order_id", "left")
         .join(cats, "product_id", "left"))
    found = F.coalesce(F.col("_hit"), F.lit(False))
    delivered = strict_date(F.col("expected_delivery"))
    age = F.datediff(F.col("as_of"), delivered)
    verdict, window, days_left = return_verdict(F.col("status"), F.col("category"), age,
                                                delivered, found)
    oid = F.col("order_id")
    message = (F.when(verdict == "not_found", F.concat(F.lit("Order "), oid, F.lit(" not found.")))
               .when(verdict == "not_delivered",
                     F.concat(F.lit("Order "), oid, F.lit(" is currently "), F.col("status"),
                              F.lit(". Return window only starts after delivery.")))
               .when(verdict == "eligible",
                     F.concat(F.lit("ELIGIBLE for return. "), _s(window - age),
                              F.when(window == PREMIUM_WINDOW_DAYS,
                                     F.lit(" days remaining in the 15-day premium electronics return window."))
                              .otherwise(F.lit(" days remaining in the standard 10-day return window."))))
               .otherwise(F.concat(F.lit("NOT ELIGIBLE for return. Order delivered on "),
                                   F.col("expected_delivery"), F.lit(". Return window has expired."))))
    return j.select("request_id", "order_id", verdict.alias("verdict"), days_left.alias("days_left"),
                    message.alias("message"))


LOOKUP_QUESTIONS = ["order_status", "customer_profile", "recent_orders", "product_stock",
                    "return_eligibility"]


def answer_lookup_requests(requests: DataFrame, orders: DataFrame, customers: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Answer a mixed table of keyed questions: one row per request, whatever the question.

    Repeated requests are copies. Orders are read once by their ids and once by
    email, products once.
    """
    q = F.col("question")

    def of(name: str) -> DataFrame:
        return requests.where(q == name)

    def tagged(df: DataFrame, name: str, found: Column) -> DataFrame:
        return df.select("request_id", F.lit(name).alias("question"), found.alias("found"), "message")

    known = rows_asked_for(orders, "order_id", requests.where(q.isin("order_status", "return_eligibility")).select("order_id"))
    stock = rows_asked_for(products, "product_id", of("product_stock").select("product_id"), known.select("product_id"))
    return reduce(DataFrame.unionByName, [
        tagged(order_status(of("order_status"), known), "order_status", F.col("found")),
        tagged(customer_profile(of("customer_profile"), customers), "customer_profile", F.col("found")),
        tagged(recent_orders(of("recent_orders"), orders), "recent_orders", F.col("n_orders") > 0),
        tagged(product_stock(of("product_stock"), stock), "product_stock", F.col("found")),
        tagged(return_eligibility(of("return_eligibility"), known, stock), "return_eligibility",
               F.col("verdict") != "not_found"),
        requests.where(q.isNull() | ~q.isin(*LOOKUP_QUESTIONS)).dropDuplicates(["request_id"])
        .select("request_id", "question", F.lit(False).alias("found"), F.lit(None).cast("string").alias("message")),
    ])
