"""Running totals and neighbours in one global order, without bringing all rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlake.storage import save_table


def sorted_blocks(df: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Save ``df`` in the global order of ``order``, cut into blocks numbered in that order by ``block``.

    The table is written once: later reads see the same blocks, even if a task
    or an executor is lost meanwhile.
    """
    return save_table(df.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
                      .sortWithinPartitions(*order), folder)


def running_total(df: DataFrame, value: str, within: list[str], block: str, order: list[Column | str],
                  name: str) -> DataFrame:
    """Add ``name``: the total of ``value`` up to and with each row, in the order of ``block``, then ``order``.

    Blocks are added up on their own and each starts from the total of those
    before it, so a group in ``within`` may hold any share of the rows.
    """
    keys = [*within, block]
    totals = df.groupBy(*keys).agg(F.sum(value).alias("block_total"))
    before = Window.partitionBy(*within).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = (totals.withColumn("start", F.coalesce(F.sum("block_total").over(before), F.lit(0)))
              .select(*[F.col(k).alias(f"start_{k}") for k in keys], "start"))
    same = [F.col(k).eqNullSafe(F.col(f"start_{k}")) for k in keys]
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (df.join(starts, same).withColumn(name, F.col("start") + F.sum(value).over(upto))
            .drop("start", *[f"start_{k}" for k in keys]))
