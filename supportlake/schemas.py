"""Declared columns, types and value sets of the shop tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

ORDER_COLUMNS = [
    ("order_id", T.StringType()), ("customer_email", T.StringType()),
    ("product_id", T.StringType()), ("product_name", T.StringType()),
    ("quantity", T.IntegerType()), ("unit_price_inr", MONEY), ("total_amount_inr", MONEY),
    ("order_date", T.DateType()), ("status", T.StringType()),
    ("expected_delivery", T.StringType()), ("tracking_number", T.StringType()),
    ("shipping_address_city", T.StringType()), ("payment_method", T.StringType()),
]
CUSTOMER_COLUMNS = [
    ("customer_id", T.StringType()), ("full_name", T.StringType()), ("email", T.StringType()),
    ("phone", T.StringType()), ("loyalty_tier", T.StringType()), ("city", T.StringType()),
    ("signup_date", T.DateType()), ("total_orders", T.IntegerType()),
    ("lifetime_value_inr", MONEY),
]
PRODUCT_COLUMNS = [
    ("product_id", T.StringType()), ("product_name", T.StringType()),
    ("category", T.StringType()), ("brand", T.StringType()), ("price_inr", MONEY),
    ("stock_qty", T.IntegerType()), ("rating", T.DoubleType()), ("description", T.StringType()),
]

TABLE_COLUMNS = {"orders": ORDER_COLUMNS, "customers": CUSTOMER_COLUMNS,
                 "products": PRODUCT_COLUMNS}
REQUIRED = {"orders": ["order_id", "customer_email"], "customers": ["customer_id", "email"],
            "products": ["product_id"]}


def struct_of(columns) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


# Order statuses, loyalty tiers and product categories as declared for the shop tables.
ORDER_STATUSES = ["Processing", "Shipped", "In Transit", "Delivered", "Cancelled"]
TIERS = ["Bronze", "Silver", "Gold", "Platinum"]
CATEGORIES = ["Laptops", "Tablets", "Audio", "Accessories", "Monitors", "Wearables"]
