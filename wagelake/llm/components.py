"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelake.llm.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """The component of each node that has an edge: (node, component), its smallest node.

    ``edges`` holds (u, v). Two steps alternate until nothing changes: every node
    ties its larger neighbours to the smallest node it knows, then its smaller
    ones. The number of edges never grows and the number of rounds is
    logarithmic in practice, also for long chains. Each round is stored, so that
    a lost executor costs one round at most.
    """
    pairs = stored(edges.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(stored(least, "least"), "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        large = stored(large, "edges")
        # Each node now points to smaller ones only.
        least = stored(large.groupBy("u").agg(F.min("v").alias("m")), "least")
        small = large.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        pairs = stored(small.select("e.*").where("u <> v").distinct(), "edges")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
