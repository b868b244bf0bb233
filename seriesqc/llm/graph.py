"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesqc.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, whole numbers): the smallest node it reaches.

    Nodes without links to others are left out.  In turn, each node links its
    larger neighbours and then its smaller ones to its smallest, until every
    component is a star.  The number of steps grows with the logarithm of the
    longest path; a node with many links is spread over tasks by the joins.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = stored(edges.distinct(), "graph-links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        roots = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        larger = both.join(stored(roots, "graph-roots"), "node").where("other > node").select(F.col("other").alias("high"), F.col("root").alias("low"))
        larger = stored(larger.distinct(), "graph-larger")
        roots = stored(larger.groupBy("high").agg(F.min("low").alias("root")), "graph-roots")
        smaller = larger.join(roots, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        hooked = smaller.where("high != low").unionByName(roots.select("high", F.col("root").alias("low")))
        edges = stored(hooked.distinct(), "graph-links")
