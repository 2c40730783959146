"""Search indexes over product descriptions and knowledge-base passages.

An index row holds the key, the SHA-256 of the embedded text, the vector
(tagged with the encoder's name and dimension), its norm and the payload
columns that searches return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.functions.rows import least_row_per_key
from supportlake.operators.search import with_vectors

PRODUCT_INDEX_ORDER = ["description", "product_name", "price_inr", "rating"]
PRODUCT_PAYLOAD = ["product_name", "price_inr", "rating"]
PRODUCT_INDEX_COLUMNS = ["product_id", "text_sha256", "vector", "norm", *PRODUCT_PAYLOAD]
KB_INDEX_COLUMNS = ["doc_id", "position", "chunk_id", "doc_title", "doc_type", "chunk", "text_sha256",
                    "vector", "norm"]


def text_hash(col):
    """Lower-case hex SHA-256 of the text's UTF-8 bytes (NULL for NULL)."""
    return F.sha2(col, 256)


def product_rows(products: DataFrame) -> DataFrame:
    """One product row per product_id: the least by (description, name, price, rating)."""
    return least_row_per_key(products.select("product_id", *PRODUCT_INDEX_ORDER), ["product_id"],
                             PRODUCT_INDEX_ORDER)


def build_product_index(products: DataFrame) -> DataFrame:
    """Product index: one vector per product from its description only."""
    rows = product_rows(products)
    return (with_vectors(rows, "description")
            .withColumn("text_sha256", text_hash(F.col("description")))
            .select(*PRODUCT_INDEX_COLUMNS))


def build_kb_index(chunks: DataFrame) -> DataFrame:
    """Knowledge index: one vector per passage, with its document title and type."""
    return (with_vectors(chunks, "chunk")
            .withColumn("text_sha256", text_hash(F.col("chunk")))
            .select(*KB_INDEX_COLUMNS))


# A budget in a search text: "under 60000", "below Rs 1,299.50", "within ₹45k", "up to 1.5 lakh".
BUDGET_PATTERN = (r"(?i)\b(?:under|below|less than|up to|upto|within|max)\s*(?:rs\.?|inr|₹)?\s*"
                  r"([0-9][0-9,]*(?:\.[0-9]+)?)\s*([a-z]*)")
MULTIPLES = {"k": 1_000, "lakh": 100_000, "lakhs": 100_000, "lac": 100_000}
# A number before one of these is a size, weight, time or power, not a price.
MEASURES = ["kg", "g", "gm", "gb", "tb", "mb", "mm", "cm", "m", "inch", "inches", "mah", "w", "watt", "watts", "v", "hz",
            "ghz", "ml", "l", "mp", "hours", "hour", "days", "day", "weeks", "months", "years", "year", "stars"]


def budget_of(text):
    """The rupee budget a query states, or NULL if there is none or it has more than 16 digits."""
    digits = F.replace(F.regexp_extract(text, BUDGET_PATTERN, 1), F.lit(","), F.lit(""))
    unit = F.lower(F.regexp_extract(text, BUDGET_PATTERN, 2))
    times = F.lit(1)
    for word, multiple in MULTIPLES.items():
        times = F.when(unit == word, multiple).otherwise(times)
    return F.when(~unit.isin(MEASURES), (digits.try_cast("decimal(18,2)") * times).try_cast("decimal(18,2)"))
