"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapforge.sources.storage import scratch_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    This cuts the lineage: a lost executor repeats only what follows.
    """
    spark = frame.sparkSession
    path = scratch_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each node can reach: columns ``node`` and ``component``.

    Edges are rewritten until they form stars: every node's larger neighbours are
    tied to its smallest neighbour, then its smaller ones are. Each step keeps the
    components, never adds edges and takes a number of rounds logarithmic in a
    component's size. The smallest neighbour comes from an aggregation joined back,
    so a node with very many edges is never gathered in one task.
    """
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct()
    pairs, before = saved(pairs, "edges"), None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = saved(small.filter("u <> v").union(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
        state = pairs.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
