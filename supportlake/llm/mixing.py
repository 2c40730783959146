"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlake.llm.ordering import running_total, sorted_blocks
from supportlake.session import new_run_dir
from supportlake.storage import save_table

BLOCK_ROWS = 2_000


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source, weight``: sources by code point (null last) get the weights in turn, again and again."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    return sources.select("source").distinct().select("source", turn.alias("weight"))


def source_targets(sizes: DataFrame, share: float, copies: int) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: each source's share of the mix in tokens.

    All targets come to ``share`` times all sizes, in proportion to the weights;
    none exceeds ``copies`` times its source's size, and what a full source
    leaves goes to the others by weight. The fullest sources come first in the
    order of capacity by weight, so one pass finds the water level. The table
    has a row per source, whatever the number of documents.
    """
    limit = F.col("source_size") * F.lit(float(copies))
    by_level = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (sizes.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= limit / F.col("weight"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit))).drop("level"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                copies: int = 2) -> DataFrame:
    """Choose how often the mix takes each document, so that every source comes near its target.

    ``docs`` needs ``doc_id, source`` and what ``size`` reads; other columns are
    ignored. Returns a row per input row: ``doc_id, source, size, row_hash,
    weight, source_size, target, copies, taken`` (``copies`` times ``size``).

    Each source queues its documents in a shuffled order, ``copies`` times over.
    A document's virtual finish time is the number of tokens its source has sent
    when the document's middle token leaves, divided by the source's weight. All
    queues are sorted by that time and cut where the total budget is spent.
    Counting to the middle makes whole documents miss a target by half a document
    at most, to either side.

    The shuffled order follows from hashes of the rows, so reruns agree. Rows
    with equal id, source and text are taken together. Null ids and null sources
    are values like others; a document without tokens is in the mix with 0 of
    them. An empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "mixing")
    sized = save_table(docs.select("doc_id", "source", size.alias("size"), row_hash(docs).alias("row_hash"))
                       .groupBy("doc_id", "source", "size", "row_hash").agg(F.count("*").alias("rows"))
                       .withColumn("tokens", F.col("size") * F.col("rows")), f"{folder}/sizes")
    sources = sized.groupBy("source").agg(F.sum("tokens").alias("source_size"), F.count("*").alias("documents"))
    weighed = sources.join(cycled_weights(sources, weights).withColumnRenamed("source", "name"),
                           F.col("source").eqNullSafe(F.col("name"))).drop("name")
    plan = save_table(source_targets(weighed, share, copies), f"{folder}/sources")

    known = plan.withColumnRenamed("source", "name")
    queued = (sized.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name")
              .withColumn("draw", F.xxhash64("row_hash", "doc_id", F.lit("queue")))
              .withColumn("part", F.pmod(F.shiftright("draw", 20), F.ceil(F.col("documents") / BLOCK_ROWS))))
    queued = running_total(queued, "tokens", ["source"], "part", ["draw", "doc_id", "row_hash"], "sent")
    served = (queued.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
              .select("doc_id", "source", "row_hash", "tokens", "copy", "draw",
                      ((F.col("copy") * F.col("source_size") + F.col("sent") - F.col("tokens") / 2)
                       / F.col("weight")).alias("finish")))
    order = ["finish", "draw", "doc_id", "row_hash", "copy"]
    line = running_total(sorted_blocks(served, order, f"{folder}/order"), "tokens", [], "block", order, "total")
    budget = plan.agg((F.sum("source_size") * share).alias("budget"))
    taken = (line.where(F.col("total") <= budget.scalar())
             .groupBy("doc_id", "source", "row_hash").agg(F.count("*").alias("copies")))
    taken = taken.select(*[F.col(c).alias(f"taken_{c}") for c in ("doc_id", "source", "row_hash")], "copies")
    same = [F.col(c).eqNullSafe(F.col(f"taken_{c}")) for c in ("doc_id", "source", "row_hash")]
    return (sized.join(taken, same, "left").join(known, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("copy_of_row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
            .select("doc_id", "source", "size", "row_hash", "weight", "source_size", "target",
                    F.coalesce("copies", F.lit(0)).alias("copies"),
                    (F.coalesce("copies", F.lit(0)) * F.col("size")).alias("taken")))


def row_hash(docs: DataFrame) -> Column:
    """Tells apart rows that share an id; equal for rows with equal id, source and text."""
    return F.xxhash64("doc_id", "source", "text")


def mixed_documents(docs: DataFrame, size: Column, **options: object) -> DataFrame:
    """The rows of ``docs`` that ``mix_sources`` takes, repeated as often as it takes them."""
    plan = (mix_sources(docs, size, **options).where("copies > 0").select("row_hash", "copies").distinct()
            .select(F.col("row_hash").alias("_taken"), F.col("copies").alias("_copies")))
    rows = docs.join(plan, row_hash(docs) == F.col("_taken"))
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(
        *[docs[c] for c in docs.columns])
