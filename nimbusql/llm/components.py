"""Connected components of an edge table by joins, in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every end of an edge.

    ``edges`` has the columns ``a`` and ``b``. Every round points each node to
    the smallest of its neighbours, follows the pointers once more and joins
    the nodes that met; so long chains shrink fast, and a node with very many
    neighbours is only ever summed up or matched with a single row. Rounds are
    written to ``folder``, which must be new and shared by all executors.
    """
    spark = edges.sparkSession
    edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).write.parquet(f"{folder}/edges-0")
    left, steps = spark.read.parquet(f"{folder}/edges-0"), []
    while not left.isEmpty():
        n = len(steps)
        both = left.select(F.col("a").alias("node"), F.col("b").alias("other")).union(left.select("b", "a"))
        both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("up")).write.parquet(f"{folder}/ups-{n}")
        up = spark.read.parquet(f"{folder}/ups-{n}")
        top = up.join(up.select(F.col("node").alias("up"), F.col("up").alias("top")), "up").select("node", "top")
        steps.append(top)
        met = left.join(top.select(F.col("node").alias("a"), F.col("top").alias("x")), "a").join(top.select(F.col("node").alias("b"), F.col("top").alias("y")), "b")
        met = met.filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        met.write.parquet(f"{folder}/edges-{n + 1}")
        left = spark.read.parquet(f"{folder}/edges-{n + 1}")
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps[0].withColumnRenamed("top", "root")
    for top in steps[1:]:
        roots = roots.join(top.select(F.col("node").alias("root"), "top"), "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    return roots
