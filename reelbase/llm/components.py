"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.operators.common import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node with a link.

    ``links`` has two columns of ids; direction, repeats and self-links don't matter. Each
    round hangs every node's larger neighbours, then its smaller ones, on the smallest; the
    rounds end when all nodes hang on a root, after a few for groups of near copies. Every
    round is written to the shared checkpoint folder, and nothing but the question whether
    to go on reaches the driver.
    """
    left, right = links.columns
    edges = cut_lineage(links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
                        .where("a <> b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        hung = (both.join(least, "a").where("b > a")
                .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        hung = cut_lineage(hung)
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        rest = hung.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(rest.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        hanging = edges.select(F.col("a").alias("b")).distinct()
        if edges.join(hanging, "b", "left_semi").isEmpty():
            roots = edges.select(F.col("b").alias("a"), "b").distinct()
            return edges.unionByName(roots).select(
                F.col("a").alias("node"), F.col("b").alias("component"))
