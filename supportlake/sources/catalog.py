"""Publishing tables as named catalog tables with comments, keys and properties.

Tables are external Parquet tables whose files live below the shared work
folder (or a given location), so any session on the cluster can read them
with ``spark.table``. Each publish writes a new folder, then repoints the
table, so earlier files are left in place and a table can be republished
from a plan that reads it.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.session import work_root

# What each shop table holds, its logical key and what its columns mean.
TABLE_NOTES = {
    "customers": ("Customer accounts as loaded; looked up by email.", "customer_id"),
    "orders": ("Orders as loaded, one product per order.", "order_id"),
    "products": ("Product catalogue as loaded.", "product_id"),
    "knowledge_base": ("Knowledge-base documents, one row per manifest entry with a file.", "doc_id"),
    "knowledge_base_chunks": ("Passages of the knowledge-base documents.", "chunk_id"),
}
COLUMN_NOTES = {
    "loyalty_tier": "Bronze, Silver, Gold or Platinum",
    "total_orders": "stored order count; not derived from orders",
    "lifetime_value_inr": "stored lifetime value in rupees",
    "status": "Processing, Shipped, In Transit, Delivered or Cancelled",
    "expected_delivery": "yyyy-MM-dd or the text NA",
    "doc_type": "policy, faq, warranty or shipping",
    "description": "the text that product search embeds",
}


def _with_column_comments(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(c, metadata={"comment": COLUMN_NOTES[c]}) if c in COLUMN_NOTES
                       else F.col(c) for c in df.columns])


def _same_columns(a: DataFrame, b: DataFrame) -> bool:
    return a.dtypes == b.dtypes


def _sql_text(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def publish_tables(spark: SparkSession, database: str, tables: dict[str, DataFrame],
                   location: str | None = None) -> dict[str, DataFrame]:
    """Create ``database`` if needed, replace each table, and return readers of the published tables."""
    root = (location or f"{work_root(spark)}/supportlake/catalog/{database}").rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` COMMENT 'customer-support tables' "
              f"LOCATION '{_sql_text(root)}'")
    out = {}
    for name, df in tables.items():
        full, path, df = f"`{database}`.`{name}`", f"{root}/{name}/{uuid.uuid4().hex}", _with_column_comments(df)
        if spark.catalog.tableExists(f"{database}.{name}") and _same_columns(spark.table(f"{database}.{name}"), df):
            # The new files are complete before the table points to them, so readers never miss it.
            df.write.parquet(path)
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{_sql_text(path)}'")
            spark.catalog.refreshTable(f"{database}.{name}")
        else:
            df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(f"{database}.{name}")
        note, key = TABLE_NOTES.get(name, ("", None))
        if note:
            spark.sql(f"COMMENT ON TABLE {full} IS '{_sql_text(note)}'")
        if key:
            spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ('supportlake.key' = '{_sql_text(key)}')")
        out[name] = spark.table(f"{database}.{name}")
    return out


def describe_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count, columns``: one row per table, also if it is empty."""
    rows = [df.agg(F.count("*").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.array(*[F.lit(c) for c in df.columns]).alias("columns"))
        for name, df in tables.items()]
    return reduce(DataFrame.union, rows)
