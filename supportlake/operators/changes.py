"""Change feeds: compaction, applying changes, snapshot diffs and index sync.

A change row carries the product columns as after the change (a delete
carries the last values), ``change_type`` (insert, update, delete), a
``version`` (higher is newer for a product) and ``committed_at``. Replayed
rows are identical copies, and rows may arrive after newer versions; only
the highest version of a product counts, so results never depend on arrival
order. Everything is a grouped max over a struct (partially aggregated before
the shuffle) plus joins on ``product_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlake.functions.rows import least_row_per_key
from supportlake.operators.indexes import PRODUCT_INDEX_COLUMNS, text_hash
from supportlake.operators.search import with_vectors

PRODUCT_FIELDS = ["product_name", "category", "brand", "price_inr", "stock_qty", "rating", "description"]


def starting_products(products: DataFrame) -> DataFrame:
    """One row per product_id: the least by all other columns in table order, NULLs last."""
    return least_row_per_key(products.select("product_id", *PRODUCT_FIELDS), ["product_id"], PRODUCT_FIELDS)


def latest_changes(changes: DataFrame) -> DataFrame:
    """The highest-version change per product with all its columns, plus ``versions`` seen."""
    cols = ["product_id", *PRODUCT_FIELDS, "change_type", "version", "committed_at"]
    best = changes.select(*cols).groupBy("product_id").agg(
        F.max(F.struct("version", *[F.col(c) for c in cols if c not in ("product_id", "version")])).alias("_b"),
        F.count_distinct("version").alias("versions"))
    return best.select("product_id", *[F.col(f"_b.{c}").alias(c) for c in cols if c != "product_id"], "versions")


def compact_changes(changes: DataFrame) -> DataFrame:
    """Newest change per product: change_type, version, committed_at and versions seen."""
    return latest_changes(changes).select("product_id", "change_type", "version", "committed_at", "versions")


def apply_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Product table after the feed: latest version per product wins, deletes remove."""
    start = starting_products(products)
    latest = latest_changes(changes)
    untouched = start.join(latest.select("product_id"), "product_id", "left_anti")
    upserted = latest.where(F.col("change_type") != "delete").select("product_id", *PRODUCT_FIELDS)
    return untouched.unionByName(upserted)


def product_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of each product with the time span in which it held.

    Returns ``product_id, valid_from, valid_to, version, change_type`` and the
    product's other columns. The starting state has neither a version nor a
    ``valid_from``; the state that still holds has no ``valid_to``. A change that
    is committed after one of a higher version never held, nor did one replaced
    in the same instant.
    """
    seen = Window.partitionBy("product_id").orderBy("committed_at", F.desc("version"))
    before, following = seen.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("product_id").orderBy(F.col("valid_from").asc_nulls_first())
    held = (changes.select("product_id", *PRODUCT_FIELDS, "change_type", "version", "committed_at")
            .dropDuplicates(["product_id", "version"])
            .withColumn("highest", F.max("version").over(before))
            .where("highest is null or version > highest")
            .select("product_id", F.col("committed_at").alias("valid_from"), "version", "change_type", *PRODUCT_FIELDS))
    start = starting_products(products).select(
        "product_id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("bigint").alias("version"),
        F.lit(None).cast("string").alias("change_type"), *PRODUCT_FIELDS)
    return start.unionByName(held).select(
        "product_id", "valid_from", F.lead("valid_from").over(following).alias("valid_to"), "version", "change_type", *PRODUCT_FIELDS)


def products_as_ordered(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with its product as it was at the end of the order date (UTC).

    Returns ``order_id, product_id, order_date, state, version, product_name,
    category, price_inr`` for each distinct order, product and date. ``state`` is
    listed, deleted or, without a product, a date or any state by then, unknown.
    The history is searched once per product and date, so a best-seller's orders
    only meet one row per day.
    """
    keys = ["product_id", "order_date"]
    rows = orders.select("order_id", *keys).distinct()
    days = rows.select(*keys).distinct().where("product_id is not null and order_date is not null")
    midnight = F.date_add("order_date", 1).cast("timestamp")
    then = (days.join(history, "product_id")
            .where((F.col("valid_from").isNull() | (F.col("valid_from") < midnight))
                   & (F.col("valid_to").isNull() | (F.col("valid_to") >= midnight))))
    listed = ~F.col("change_type").eqNullSafe("delete")
    states = then.select(*keys, F.when(listed, "listed").otherwise("deleted").alias("state"), "version",
                         *[F.when(listed, F.col(c)).alias(c) for c in ("product_name", "category", "price_inr")])
    return rows.join(states, keys, "left").select(
        "order_id", *keys, F.coalesce("state", F.lit("unknown")).alias("state"), "version", "product_name", "category", "price_inr")


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def table_changes(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys inserted, deleted or updated between two versions of a table (one row per key in each).

    Returns ``key, change_type`` plus ``changed``: the sorted names of the
    columns that differ (NULL equals NULL; all of them for inserts and
    deletes). Unchanged keys are left out.
    """
    o = old.select(key, F.struct(*columns).alias("o"))
    n = new.select(key, F.struct(*columns).alias("n"))
    j = o.join(n, key, "full_outer")
    diffs = F.filter(F.array(*[F.when(_differs(F.col(f"o.{c}"), F.col(f"n.{c}")), F.lit(c)) for c in columns]),
                     lambda x: x.isNotNull())
    change = (F.when(F.col("o").isNull(), "insert").when(F.col("n").isNull(), "delete")
              .when(F.size(diffs) > 0, "update"))
    return (j.select(key, change.alias("change_type"), F.array_sort(diffs).alias("changed"))
            .where(F.col("change_type").isNotNull()))


def snapshot_diff(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Products inserted, updated or deleted between the stored table and its state after the feed."""
    diff = table_changes(starting_products(products), apply_changes(products, changes), "product_id",
                         PRODUCT_FIELDS)
    text_changed = (F.col("change_type") != "update") | F.array_contains("changed", "description")
    return diff.select("product_id", "change_type", text_changed.alias("text_changed"))


def sync_product_index(index: DataFrame, state: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring a product index up to date from a batch of changes.

    ``index`` has the index columns; ``state`` holds the applied version per
    product (``product_id, version, deleted``), empty at first. Returns the
    new (index, state). A change applies only if its version is higher than
    the one already applied, so replays and late lower versions change
    nothing, and a delete is remembered with its version. Vectors are reused
    whenever the description's hash is already in the index; only new texts
    are encoded. Payload-only changes keep the vector.
    """
    latest = latest_changes(changes)
    applied = latest.join(state.select("product_id", F.col("version").alias("_seen")), "product_id", "left") \
        .where(F.col("_seen").isNull() | (F.col("version") > F.col("_seen"))).drop("_seen")
    touched = applied.select("product_id")
    kept = index.join(touched, "product_id", "left_anti")
    live = applied.where(F.col("change_type") != "delete") \
        .withColumn("text_sha256", text_hash(F.col("description")))
    known = index.select("text_sha256", "vector", "norm").where(F.col("text_sha256").isNotNull()) \
        .dropDuplicates(["text_sha256"])
    reuse = live.join(known, "text_sha256", "inner")
    fresh = with_vectors(live.join(known.select("text_sha256"), "text_sha256", "left_anti"), "description")
    new_rows = reuse.select(*PRODUCT_INDEX_COLUMNS).unionByName(fresh.select(*PRODUCT_INDEX_COLUMNS))
    new_index = kept.select(*PRODUCT_INDEX_COLUMNS).unionByName(new_rows)
    new_state = (state.join(touched, "product_id", "left_anti")
                 .unionByName(applied.select("product_id", "version",
                                             (F.col("change_type") == "delete").alias("deleted"))))
    return new_index, new_state


def initial_state(index: DataFrame) -> DataFrame:
    """An empty applied-version state with the right schema."""
    spark = index.sparkSession
    return spark.createDataFrame([], "product_id string, version bigint, deleted boolean")

