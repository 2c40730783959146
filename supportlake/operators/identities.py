"""Which accounts belong to one customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.functions.text import strip_ws
from supportlake.storage import save_table


def compared_email(email: Column) -> Column:
    """An email as it is compared: without white space at either end, in lower case; null if nothing is left."""
    return F.nullif(F.lower(strip_ws(email)), F.lit(""))


def linked_accounts(accounts: DataFrame, folder: str) -> DataFrame:
    """``customer_id, customer_key`` for ``customer_id, email`` pairs: the smallest ID among all accounts linked by emails.

    In each pass every ID takes the smallest key that any of its emails has seen,
    then the key of that key, so that chains shorten by half. Each pass is a saved
    table below the new ``folder``; the driver sees only whether a key changed.
    """
    shared = accounts.where("email is not null").select("customer_id", "email").distinct()
    shared = save_table(shared, f"{folder}/shared")
    keys, step, changed = save_table(accounts.select("customer_id").distinct().withColumn("customer_key", F.col("customer_id")),
                                     f"{folder}/keys-0"), 0, True
    while changed:
        step += 1
        by_email = shared.join(keys, "customer_id").groupBy("email").agg(F.min("customer_key").alias("least"))
        nearest = shared.join(by_email, "email").groupBy("customer_id").agg(F.min("least").alias("least"))
        closer = keys.join(nearest, "customer_id", "left").select(
            "customer_id", F.col("customer_key").alias("before"), F.least("customer_key", "least").alias("via"))
        jump = closer.select(F.col("customer_id").alias("via"), F.col("via").alias("next"))
        new = save_table(closer.join(jump, "via").select("customer_id", "before", F.least("via", "next").alias("customer_key")),
                         f"{folder}/keys-{step}")
        changed, keys = not new.where("customer_key <> before").isEmpty(), new.drop("before")
    return keys


def unify_customers(customers: DataFrame, orders: DataFrame, folder: str) -> DataFrame:
    """One row per customer: ``customer_key, customer_ids, emails, orders``, over all accounts linked by ID or email.

    IDs match exactly, emails as ``compared_email`` has them. ``orders`` counts the
    customer's different order IDs under any of the emails. Names and phones link nothing.
    """
    accounts = customers.where("customer_id is not null").select("customer_id", compared_email(F.col("email")).alias("email"))
    known = accounts.join(linked_accounts(accounts, folder), "customer_id")
    emails = known.where("email is not null").select("customer_key", "email").distinct()
    bought = (orders.select(compared_email(F.col("customer_email")).alias("email"), "order_id").distinct().join(emails, "email")
              .select("customer_key", "order_id").distinct().groupBy("customer_key").agg(F.count("order_id").alias("orders")))
    return (known.groupBy("customer_key").agg(F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
                                              F.array_sort(F.collect_set("email")).alias("emails"))
            .join(bought, "customer_key", "left").withColumn("orders", F.coalesce("orders", F.lit(0))))
