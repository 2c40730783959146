"""Measuring search against what people judged relevant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUTOFFS = (1, 3, 5)


def judged_products(judged: DataFrame) -> DataFrame:
    """``query_id, query_text, wanted``: product searches with at least one product judged relevant."""
    return (judged.where("target = 'products'")
            .select("query_id", "query_text", F.array_distinct(F.array_compact("product_ids")).alias("wanted"))
            .where(F.size("wanted") > 0))


def product_recall(queries: DataFrame, found: DataFrame) -> DataFrame:
    """``query_id, k, relevant, hits, recall`` of each query of ``judged_products`` at every cutoff.

    ``found`` has ``query_id, rank, product_id``. A query that found nothing keeps its rows, with no hits.
    """
    ranked = found.groupBy("query_id").agg(F.collect_list(F.struct("rank", "product_id")).alias("found"))
    hits = F.size(F.filter("found", lambda f: (f["rank"] <= F.col("k")) & F.array_contains("wanted", f["product_id"])))
    return (queries.join(ranked, "query_id", "left").withColumn("k", F.explode(F.array(*[F.lit(k) for k in CUTOFFS])))
            .select("query_id", "k", F.size("wanted").cast("bigint").alias("relevant"),
                    F.coalesce(F.when(F.col("found").isNotNull(), hits), F.lit(0)).cast("bigint").alias("hits"))
            .withColumn("recall", F.col("hits") / F.col("relevant")))


def mean_recall(recall: DataFrame) -> DataFrame:
    """``k, queries, recall``: the mean over all queries."""
    return recall.groupBy("k").agg(F.count("*").alias("queries"), F.avg("recall").alias("recall"))
