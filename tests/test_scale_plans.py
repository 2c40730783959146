"""Plans that keep hot keys apart and repeat no work, and the budgets that searches state."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from supportlake.operators.indexes import budget_of
from supportlake.operators.lookups import newest_orders
from supportlake.plans import jobs
from supportlake.sources.landed_csv import load_csv


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_email_is_dealt_out_by_salt(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        orders = spark.read.parquet(f"{data_root}/sf0.01/shop_orders.parquet")
        wanted = orders.groupBy(F.col("customer_email").alias("email")).agg(F.lit(3).alias("n"))
        plan = plan_of(newest_orders(orders, wanted))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("_salt" in line for line in exchanges) == 2, plan


def test_lines_are_split_once(spark):
    lines = spark.createDataFrame([("/landing/orders/a.csv", 1, "order_id", None)],
                                  "file_path string, line_no int, line string, landed_at timestamp")
    for part in load_csv(lines, "orders"):
        assert plan_of(part).count("regexp_extract_all") == 1


@pytest.mark.parametrize("function", ["search_products", "search_knowledge_base"])
def test_sql_search_numbers_only_its_best_rows(spark, data_root, function):
    jobs.sql_tool_functions_job(spark, f"{data_root}/sf0.001")
    plan = plan_of(spark.sql(f"SELECT * FROM {function}('wireless headphones')"))
    assert 0 < plan.index("Window [") < plan.index("TakeOrderedAndProject(")  # the index is cut before it is ranked


@pytest.mark.parametrize(("text", "budget"), [
    ("phone under 60000", 60000), ("below Rs 1,299.50 please", "1299.50"), ("within ₹45k", 45000), ("under 2.5k", 2500),
    ("laptop under 1.5 lakh", 150000), ("bag under 2 kg", None), ("Pro Max 256 GB", None), ("climax 300", None),
    ("under 20000 for gaming", 20000), ("under 12345678901234567890", None), ("headphones", None), (None, None)])
def test_budgets(spark, text, budget):
    found = spark.createDataFrame([(text,)], "t string").select(budget_of(F.col("t"))).first()[0]
    assert found == (None if budget is None else Decimal(budget))
