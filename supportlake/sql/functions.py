"""The support lookups and searches as SQL functions.

Five scalar functions answer one key each and two table functions search
the indexes; they give the same answers as the batch operators. Bodies are
correlated aggregate subqueries, which Spark rewrites into joins, so calling
a function once per row of a large table is planned as one join, not as
one lookup per row. Tables are referenced through the views registered by
:func:`register_views`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.operators.lookups import newest_orders, product_categories

VIEWS = {"orders": "support_orders", "customers": "support_customers", "products": "support_products",
         "product_index": "support_product_index", "kb_index": "support_kb_index",
         "recent_lines": "support_recent_lines", "order_returns": "support_order_returns"}
ALL_ORDERS = 2**31 - 1


def _nl(cols: list[str]) -> str:
    """Struct fields ordering by ``cols`` with NULLs last, then the columns themselves."""
    parts = []
    for i, c in enumerate(cols):
        parts.append(f"'o{i}n', {c} IS NULL, 'o{i}v', {c}")
    return ", ".join(parts)


ORDER_ROW = ("STRUCT<o0n: BOOLEAN, o0v: STRING, o1n: BOOLEAN, o1v: DECIMAL(12,2), o2n: BOOLEAN, o2v: STRING, "
             "o3n: BOOLEAN, o3v: STRING, o4n: BOOLEAN, o4v: STRING, o5n: BOOLEAN, o5v: STRING, "
             "product_name: STRING, total_amount_inr: DECIMAL(12,2), status: STRING, expected_delivery: STRING, "
             "tracking_number: STRING, shipping_address_city: STRING>")
CUSTOMER_ROW = ("STRUCT<o0n: BOOLEAN, o0v: STRING, o1n: BOOLEAN, o1v: STRING, o2n: BOOLEAN, o2v: STRING, "
                "o3n: BOOLEAN, o3v: DATE, o4n: BOOLEAN, o4v: INT, o5n: BOOLEAN, o5v: DECIMAL(12,2), "
                "full_name: STRING, loyalty_tier: STRING, city: STRING, signup_date: DATE, total_orders: INT, "
                "lifetime_value_inr: DECIMAL(12,2)>")
PRODUCT_ROW = ("STRUCT<o0n: BOOLEAN, o0v: STRING, o1n: BOOLEAN, o1v: DECIMAL(12,2), o2n: BOOLEAN, o2v: INT, "
               "o3n: BOOLEAN, o3v: DOUBLE, product_name: STRING, price_inr: DECIMAL(12,2), stock_qty: INT, "
               "rating: DOUBLE>")
RETURN_ROW = ("STRUCT<o0n: BOOLEAN, o0v: STRING, o1n: BOOLEAN, o1v: STRING, o2n: BOOLEAN, o2v: STRING, "
              "status: STRING, expected_delivery: STRING, delivered: DATE, category: STRING>")
LINES = "ARRAY<STRUCT<rank: INT, line: STRING>>"

ORDER_STATUS_FNS = [f"""
CREATE OR REPLACE TEMPORARY FUNCTION support_order_row(order_id_input STRING) RETURNS {ORDER_ROW}
RETURN (SELECT min(named_struct({_nl(['product_name', 'total_amount_inr', 'status', 'expected_delivery',
                                       'tracking_number', 'shipping_address_city'])},
                                'product_name', product_name, 'total_amount_inr', total_amount_inr,
                                'status', status, 'expected_delivery', expected_delivery,
                                'tracking_number', tracking_number, 'shipping_address_city', shipping_address_city))
        FROM {VIEWS['orders']} o WHERE o.order_id = order_id_input)
""", f"""
CREATE OR REPLACE TEMPORARY FUNCTION support_order_message(order_id_input STRING, r {ORDER_ROW}) RETURNS STRING
RETURN CASE WHEN r IS NULL OR r.status IS NULL
    THEN concat('No order found with ID: ', order_id_input, '. Please verify the order ID and try again.')
    ELSE concat('Order ', order_id_input, ' | Product: ', r.product_name, ' | Status: ', r.status,
                ' | Expected delivery: ', coalesce(r.expected_delivery, 'N/A'),
                ' | Tracking: ', coalesce(r.tracking_number, 'Not yet assigned'),
                ' | Ship to: ', coalesce(r.shipping_address_city, 'N/A'),
                ' | Amount: INR ', cast(r.total_amount_inr AS STRING)) END
""", """
CREATE OR REPLACE TEMPORARY FUNCTION get_order_status(order_id_input STRING COMMENT 'The order ID, exactly as stored, such as ORD-1000150') RETURNS STRING
COMMENT 'Status of one order: product, status, expected delivery, tracking, city and amount.'
RETURN support_order_message(order_id_input, support_order_row(order_id_input))
"""]

CUSTOMER_PROFILE_FNS = [f"""
CREATE OR REPLACE TEMPORARY FUNCTION support_customer_row(email_input STRING) RETURNS {CUSTOMER_ROW}
RETURN (SELECT min(named_struct({_nl(['full_name', 'loyalty_tier', 'city', 'signup_date', 'total_orders',
                                       'lifetime_value_inr'])},
                                'full_name', full_name, 'loyalty_tier', loyalty_tier, 'city', city,
                                'signup_date', signup_date, 'total_orders', total_orders,
                                'lifetime_value_inr', lifetime_value_inr))
        FROM {VIEWS['customers']} c WHERE c.email = email_input)
""", f"""
CREATE OR REPLACE TEMPORARY FUNCTION support_customer_message(email_input STRING, r {CUSTOMER_ROW}) RETURNS STRING
RETURN CASE WHEN r IS NULL OR r.full_name IS NULL THEN concat('No customer found with email: ', email_input)
    ELSE concat('Customer: ', r.full_name, ' | Tier: ', r.loyalty_tier, ' | City: ', r.city,
                ' | Total orders: ', cast(r.total_orders AS STRING),
                ' | Lifetime value: INR ', cast(r.lifetime_value_inr AS STRING),
                ' | Member since: ', cast(r.signup_date AS STRING)) END
""", """
CREATE OR REPLACE TEMPORARY FUNCTION get_customer_profile(email_input STRING COMMENT 'The customer email, exactly as stored') RETURNS STRING
COMMENT 'Profile of the customer with this exact email: name, tier, city, stored order count, value, signup.'
RETURN support_customer_message(email_input, support_customer_row(email_input))
"""]


RECENT_ORDERS_FNS = [f"""
CREATE OR REPLACE TEMPORARY FUNCTION support_recent_lines(email_input STRING, n INT) RETURNS {LINES}
RETURN (SELECT array_sort(collect_list(named_struct('rank', rank, 'line', line)))
        FROM {VIEWS['recent_lines']} r WHERE r.email = email_input AND r.rank <= n)
""", f"""
CREATE OR REPLACE TEMPORARY FUNCTION support_recent_message(email_input STRING, r {LINES}) RETURNS STRING
RETURN CASE
    WHEN size(coalesce(r, array())) = 0 THEN concat('No orders found for ', email_input)
    ELSE array_join(transform(r, x -> x.line), ' || ') END
""", f"""
CREATE OR REPLACE TEMPORARY FUNCTION get_recent_orders(email_input STRING COMMENT 'The customer email, exactly as stored', max_orders INT COMMENT 'How many of the newest orders to list') RETURNS STRING
COMMENT 'The newest max_orders orders of a customer email , newest first, joined by double pipes.'
RETURN support_recent_message(email_input, support_recent_lines(email_input, greatest(coalesce(max_orders, 0), 0)))
"""]


PRODUCT_STOCK_FNS = [f"""
CREATE OR REPLACE TEMPORARY FUNCTION support_product_row(product_id_input STRING) RETURNS {PRODUCT_ROW}
RETURN (SELECT min(named_struct({_nl(['product_name', 'price_inr', 'stock_qty', 'rating'])},
                                'product_name', product_name, 'price_inr', price_inr, 'stock_qty', stock_qty,
                                'rating', rating))
        FROM {VIEWS['products']} p WHERE p.product_id = product_id_input)
""", f"""
CREATE OR REPLACE TEMPORARY FUNCTION support_stock_message(product_id_input STRING, r {PRODUCT_ROW}) RETURNS STRING
RETURN CASE
    WHEN r IS NULL OR r.product_name IS NULL THEN concat('Product not found: ', product_id_input)
    WHEN r.stock_qty IS NULL THEN CAST(NULL AS STRING)
    WHEN r.stock_qty <= 0 THEN concat(r.product_name, ' is currently OUT OF STOCK. Price was INR ',
                                      cast(r.price_inr AS STRING))
    WHEN r.stock_qty < 10 THEN concat(r.product_name, ' is LOW IN STOCK - only ', cast(r.stock_qty AS STRING),
                                      ' units left. Price: INR ', cast(r.price_inr AS STRING), '. Rating: ',
                                      cast(r.rating AS STRING), '/5')
    ELSE concat(r.product_name, ' is IN STOCK (', cast(r.stock_qty AS STRING), ' units available). Price: INR ',
                cast(r.price_inr AS STRING), '. Rating: ', cast(r.rating AS STRING), '/5') END
""", """
CREATE OR REPLACE TEMPORARY FUNCTION check_product_stock(product_id_input STRING COMMENT 'The product ID, exactly as stored, such as PROD-1001') RETURNS STRING
COMMENT 'Stock level of one product (out of stock, low, in stock) with price and rating.'
RETURN support_stock_message(product_id_input, support_product_row(product_id_input))
"""]

RETURN_FNS = [f"""
CREATE OR REPLACE TEMPORARY FUNCTION support_return_row(order_id_input STRING) RETURNS {RETURN_ROW}
RETURN (SELECT min(named_struct({_nl(['product_id', 'status', 'expected_delivery'])},
                                'status', status, 'expected_delivery', expected_delivery,
                                'delivered', CASE WHEN expected_delivery RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'
                                                  THEN try_to_date(expected_delivery, 'yyyy-MM-dd') END,
                                'category', category))
        FROM {VIEWS['order_returns']} x WHERE x.order_id = order_id_input)
""", f"""
CREATE OR REPLACE TEMPORARY FUNCTION support_return_message(order_id_input STRING, as_of DATE, r {RETURN_ROW})
RETURNS STRING
RETURN CASE
    WHEN r IS NULL OR r.status IS NULL THEN concat('Order ', order_id_input, ' not found.')
    WHEN r.status != 'Delivered' THEN concat('Order ', order_id_input, ' is currently ', r.status,
                                             '. Return window only starts after delivery.')
    WHEN r.category IS NOT NULL AND r.delivered IS NOT NULL
         AND datediff(as_of, r.delivered) <= CASE WHEN r.category IN ('Laptops', 'Tablets') THEN 15 ELSE 10 END
      THEN concat('ELIGIBLE for return. ',
                  cast((CASE WHEN r.category IN ('Laptops', 'Tablets') THEN 15 ELSE 10 END)
                       - datediff(as_of, r.delivered) AS STRING),
                  CASE WHEN r.category IN ('Laptops', 'Tablets')
                       THEN ' days remaining in the 15-day premium electronics return window.'
                       ELSE ' days remaining in the standard 10-day return window.' END)
    ELSE concat('NOT ELIGIBLE for return. Order delivered on ', r.expected_delivery,
                '. Return window has expired.') END
""", """
CREATE OR REPLACE TEMPORARY FUNCTION check_return_eligibility(order_id_input STRING COMMENT 'The order ID, exactly as stored, such as ORD-1000150', as_of DATE COMMENT 'The day on which the return is asked for') RETURNS STRING
COMMENT 'Whether a delivered order can still be returned on as_of: 15 days for laptops and tablets, else 10.'
RETURN support_return_message(order_id_input, as_of, support_return_row(order_id_input))
"""]


def _encoder_sql(text: str) -> str:
    """SQL expression for the signed hashed vector of ``text`` (same as the batch encoder)."""
    tokens = f"regexp_extract_all(lower({text}), '[\\\\p{{L}}\\\\p{{M}}\\\\p{{Nd}}]+', 0)"
    hashed = f"transform({tokens}, t -> CAST(conv(substr(md5(t), 1, 8), 16, 10) AS BIGINT))"
    signed = f"transform({hashed}, h -> named_struct('slot', CAST(h % 1024 AS INT), " \
             f"'sign', CASE WHEN (h DIV 1024) % 2 = 0 THEN 1 ELSE -1 END))"
    return (f"transform(sequence(0, 1023), i -> CAST(aggregate({signed}, 0, "
            f"(acc, x) -> acc + CASE WHEN x.slot = i THEN x.sign ELSE 0 END) AS DOUBLE))")


def _score_sql(qv: str) -> str:
    return (f"round(aggregate(zip_with({qv}, vector, (a, b) -> a * CAST(b AS DOUBLE)), 0D, (s, x) -> s + x)"
            f" / (sqrt(aggregate({qv}, 0D, (s, x) -> s + x * x)) * norm), 6)")


SEARCH_PRODUCTS_FN = f"""
CREATE OR REPLACE TEMPORARY FUNCTION search_products(query STRING COMMENT 'What to look for, in plain words')
RETURNS TABLE (rank INT, product_id STRING, product_name STRING, price_inr DECIMAL(12,2), rating DOUBLE,
               score DOUBLE)
COMMENT 'The five products whose descriptions are most similar to the query text.'
RETURN
  SELECT CAST(row_number() OVER (ORDER BY score DESC, product_id) AS INT) AS rank,
         product_id, product_name, price_inr, rating, score
  FROM (SELECT product_id, product_name, price_inr, rating, {_score_sql('q.qv')} AS score
        FROM {VIEWS['product_index']}
        CROSS JOIN (SELECT {_encoder_sql('query')} AS qv) q
        WHERE exists(vector, x -> x != 0) AND exists(q.qv, x -> x != 0)
        ORDER BY score DESC, product_id
        LIMIT 5)
  ORDER BY rank
"""

SEARCH_KNOWLEDGE_FN = f"""
CREATE OR REPLACE TEMPORARY FUNCTION search_knowledge_base(query STRING COMMENT 'What to look for, in plain words')
RETURNS TABLE (rank INT, doc_id STRING, position INT, doc_title STRING, doc_type STRING, chunk STRING,
               score DOUBLE)
COMMENT 'The three knowledge-base passages most similar to the query text.'
RETURN
  SELECT CAST(row_number() OVER (ORDER BY score DESC, doc_id, position) AS INT) AS rank,
         doc_id, position, doc_title, doc_type, chunk, score
  FROM (SELECT doc_id, position, doc_title, doc_type, chunk, {_score_sql('q.qv')} AS score
        FROM {VIEWS['kb_index']}
        CROSS JOIN (SELECT {_encoder_sql('query')} AS qv) q
        WHERE exists(vector, x -> x != 0) AND exists(q.qv, x -> x != 0)
        ORDER BY score DESC, doc_id, position
        LIMIT 3)
  ORDER BY rank
"""

TABLE_FUNCTIONS = [SEARCH_PRODUCTS_FN, SEARCH_KNOWLEDGE_FN]


def register_views(orders: DataFrame, customers: DataFrame, products: DataFrame,
                   product_index: DataFrame, kb_index: DataFrame) -> None:
    """Register the views the functions read.

    Recent orders are served from each email's order lines, all of them, ranked
    by the batch operator.
    """
    emails = orders.select(F.col("customer_email").alias("email")).where(F.col("email").isNotNull()) \
        .distinct().withColumn("n", F.lit(ALL_ORDERS))
    recent = newest_orders(orders, emails).select("email", F.col("rank").cast("int").alias("rank"), "line")
    returns = orders.select("order_id", "product_id", "status", "expected_delivery").join(
        product_categories(products), "product_id", "left")
    for name, df in (("orders", orders), ("customers", customers), ("products", products),
                     ("product_index", product_index), ("kb_index", kb_index), ("recent_lines", recent),
                     ("order_returns", returns)):
        df.createOrReplaceTempView(VIEWS[name])


def register_functions(spark: SparkSession) -> None:
    """Register the five scalar and two table functions (views must be registered first)."""
    statements = (ORDER_STATUS_FNS + CUSTOMER_PROFILE_FNS + RECENT_ORDERS_FNS + PRODUCT_STOCK_FNS
                  + RETURN_FNS + TABLE_FUNCTIONS)
    for statement in statements:
        spark.sql(statement)


ANSWER_SQL = """
SELECT request_id, question,
       CASE question
         WHEN 'order_status' THEN get_order_status(order_id)
         WHEN 'customer_profile' THEN get_customer_profile(email)
         WHEN 'recent_orders' THEN get_recent_orders(email, max_orders)
         WHEN 'product_stock' THEN check_product_stock(product_id)
         WHEN 'return_eligibility' THEN check_return_eligibility(order_id, as_of)
       END AS message
FROM (SELECT request_id, first(question) AS question, first(order_id) AS order_id, first(email) AS email,
             first(product_id) AS product_id, first(max_orders) AS max_orders, first(as_of) AS as_of
      FROM support_lookup_requests GROUP BY request_id)
"""


def answer_with_functions(spark: SparkSession, requests: DataFrame) -> DataFrame:
    """Answer every request by calling the registered SQL functions."""
    requests.createOrReplaceTempView("support_lookup_requests")
    return spark.sql(ANSWER_SQL)

