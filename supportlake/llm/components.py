"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.storage import save_table


def drawn(node: str, step: int) -> Column:
    """A node with its place in the random order of a pass."""
    return F.struct(F.xxhash64(F.lit(step), node).alias("draw"), F.col(node).alias("id"))


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its smallest node.

    Each pass merges every node into the neighbour (or itself) that comes first
    in a random order, and carries the links over to the merged nodes. A
    constant share of the nodes goes in each pass, whatever the graph's shape,
    so the number of passes grows with the logarithm of its size. Links and
    merges stay in tables below ``folder``; the driver sees only counts.
    Links with a null end and links of a node to itself are ignored.
    """
    spark = links.sparkSession
    left = save_table(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .distinct(), f"{folder}/links-0")
    nodes = left.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    step = 0
    while not left.isEmpty():
        step += 1
        merged = save_table(
            left.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("l")).select("l.*")
            .groupBy(F.col("a").alias("root")).agg(F.min(drawn("b", step)).alias("other"))
            .select("root", F.least("other", drawn("root", step))["id"].alias("into")), f"{folder}/merged-{step}")
        ends = (left.join(merged.select(F.col("root").alias("a"), F.col("into").alias("into_a")), "a")
                .join(merged.select(F.col("root").alias("b"), F.col("into").alias("into_b")), "b"))
        left = save_table(ends.where("into_a <> into_b")
                          .select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b"))
                          .distinct(), f"{folder}/links-{step}")
        nodes = (nodes.join(merged, "root", "left")
                 .select("node", F.coalesce("into", "root").alias("root")))
    nodes = save_table(nodes, f"{folder}/roots")
    smallest = nodes.groupBy("root").agg(F.min("node").alias("component"))
    return save_table(nodes.join(smallest, "root").select("node", "component"), f"{folder}/components")
