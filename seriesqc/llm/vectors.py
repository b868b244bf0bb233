"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors of a label again and again: along a random
direction, at the decile with the fewest vectors around it, with the vectors
close to the cut going to both sides.  Vectors are compared within leaves only.
Close vectors are rarely parted, and never by all trees.  A node that is narrow
in its direction holds one dense group and is a leaf whatever its size; large
leaves are compared in blocks.

Equal vectors are one point with a count.  A leaf reports how many links each
point has and a root for each group, not the pairs, so a dense group costs no
more rows than its members.  A pair that meets in several leaves is counted in
the one with the smallest number.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesqc.llm.common import read_table, stored
from seriesqc.llm.graph import components

TREES = 10
#: Points up to which a node is a leaf, and points of a block within a large leaf.
LEAF, BLOCK = 400, 2000
#: Distance from the cut within which a point goes to both sides.  Places of unit vectors
#: along a direction shrink with the root of their length, which is made up for.
SPILL = 0.12
#: Distance between the outer deciles below which a node is one dense group.
NARROW = 0.96


def usable(label: Column, vector: Column) -> Column:
    """Whether a vector can be linked: labelled, without null or non-finite components, and not zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    found = label.isNotNull() & vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)
    return F.coalesce(found, F.lit(False))


@cache
def _directions(level: int, size: int) -> np.ndarray:
    """One random unit direction for each tree at a level."""
    directions = np.random.default_rng([3, level, size]).standard_normal((TREES, size))
    return directions / np.linalg.norm(directions, axis=1, keepdims=True)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_list()).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _projected(points: DataFrame, nodes: DataFrame, level: int) -> DataFrame:
    """``nodes`` with the place of each point along its tree's direction."""

    @F.pandas_udf("double")
    def place(vector: pd.Series, tree: pd.Series) -> pd.Series:
        out = np.zeros(len(vector))
        for size in set(map(len, vector)):
            rows = np.flatnonzero([len(v) == size for v in vector])
            out[rows] = np.einsum("ij,ij->i", _unit(vector.iloc[rows]), _directions(level, size)[tree.iloc[rows]]) * size**0.5
        return pd.Series(out)

    joined = nodes.join(points.select("point", "vector"), "point")
    return joined.select("point", "tree", "node", place("vector", "tree").alias("place"))


def forest_leaves(points: DataFrame) -> DataFrame:
    """``point, leaf`` for every leaf of every tree that a point is in."""
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    nodes = points.select("point", trees, F.col("root").alias("node"))
    leaves = None
    level = 0
    while True:
        placed = stored(_projected(points, nodes, level), "forest-places")
        deciles = F.percentile_approx("place", [i / 10 for i in range(1, 10)], 1000).alias("deciles")
        facts = placed.groupBy("tree", "node").agg(F.count(F.lit(1)).alias("size"), deciles)
        decile = F.col("deciles").getItem
        gaps = F.array(*[F.struct((decile(i + 1) - decile(i - 1)).alias("gap"), decile(i).alias("cut")) for i in range(1, 8)])
        split = (F.col("size") > LEAF) & (decile(8) - decile(0) > NARROW)
        facts = facts.select("tree", "node", F.when(split, F.array_max(gaps)["cut"]).alias("cut"))
        placed = stored(placed.join(facts, ["tree", "node"]), "forest-nodes")
        done = placed.where("cut is null").select("point", F.xxhash64("tree", "node", F.lit(level)).alias("leaf"))
        leaves = done if leaves is None else leaves.unionByName(done)
        left, right = F.col("place") <= F.col("cut") + SPILL, F.col("place") >= F.col("cut") - SPILL
        sides = F.filter(F.array(F.when(left, 0), F.when(right, 1)), lambda side: side.isNotNull())
        nodes = placed.where("cut is not null").select("point", "tree", "node", F.explode(sides).alias("side"))
        if nodes.isEmpty():
            return leaves
        nodes = nodes.select("point", "tree", F.xxhash64("node", "side").alias("node"))
        level += 1


def _compare(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links that a leaf, or two of its blocks, is the first to hold: counts and a root for each point."""
    own, first, second = frame["leaf"].iloc[0], frame["first"].iloc[0], frame["second"].iloc[0]
    unit, counts = _unit(frame["vector"]), frame["count"].to_numpy()
    width = frame["leaves"].map(len).max()
    leaves = np.full((len(frame), width), own)
    for i, found in enumerate(frame["leaves"]):
        leaves[i, : len(found)] = found
    block = frame["block"].to_numpy()
    rows, columns = np.flatnonzero(block == first), np.flatnonzero(block == second)
    links, roots = np.zeros(len(frame), "int64"), np.arange(len(frame))
    found = []
    for start in range(0, len(rows), 256):
        part = rows[start : start + 256]
        a, b = np.nonzero(unit[part] @ unit[columns].T >= threshold)
        a, b = part[a], columns[b]
        a, b = (a[a < b], b[a < b]) if first == second else (a, b)
        found.append((a, b))
        earlier = np.zeros(len(a), bool)
        for i in range(width):
            earlier |= ((leaves[b] == leaves[a, i : i + 1]).any(axis=1)) & (leaves[a, i] < own)
        np.add.at(links, a[~earlier], counts[b[~earlier]])
        np.add.at(links, b[~earlier], counts[a[~earlier]])
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    while True:
        least = np.minimum(roots[a], roots[b])
        before = roots.copy()
        np.minimum.at(roots, a, least)
        np.minimum.at(roots, b, least)
        roots = roots[roots]
        if (roots == before).all():
            break
    point = frame["point"].to_numpy()
    linked = np.unique(np.concatenate([a, b]))
    return pd.DataFrame({"point": point[linked], "root": point[roots[linked]], "links": links[linked]})


def linked_points(points: DataFrame, threshold: float) -> DataFrame:
    """``point, root, links`` as each leaf sees them; links add up over the rows of a point."""
    leaves = stored(forest_leaves(points), "forest-leaves")
    sizes = leaves.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("size"))
    lists = leaves.groupBy("point").agg(F.collect_list("leaf").alias("leaves"))
    shared = leaves.join(sizes.where("size > 1"), "leaf").join(lists, "point").join(points, "point")
    block = F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int")
    blocks = shared.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocks = blocks.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    blocks = blocks.select("leaf", "first", "second", "block", "point", "count", "leaves", "vector")
    return blocks.groupBy("leaf", "first", "second").applyInPandas(
        lambda frame: _compare(frame, threshold), "point long, root long, links long"
    )


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links and components of ``vec_id, embedding, label`` by cosine within a label.

    Returns ``vec_id, n_links`` (other rows at ``threshold`` or above),
    ``component_id`` (the smallest id reached, the own one included) and
    ``kept``.  Unlabelled, null, zero and non-finite vectors have no links.
    Vectors of different lengths are never compared.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    rows = rows.withColumn("linkable", usable(F.col("label"), F.col("vector")))
    keys = [F.when(F.col("linkable"), F.xxhash64(F.lit(seed), "label", "vector")).alias(name) for seed, name in ((1, "key_a"), (2, "key_b"))]
    rows = rows.select("vec_id", *keys, F.xxhash64("label", F.size("vector")).alias("root"), "vector")
    points = rows.where("key_a is not null").groupBy("key_a", "key_b", "root", "vector").agg(F.count(F.lit(1)).alias("count"))
    known = stored(points.withColumn("point", F.monotonically_increasing_id()), "vector-points")
    points = known.drop("key_a", "key_b")
    rows = rows.select("vec_id", "key_a", "key_b").join(known.select("key_a", "key_b", "point"), ["key_a", "key_b"], "left")
    seen = stored(linked_points(points, threshold), "vector-links")
    links = seen.groupBy("point").agg(F.sum("links").alias("links"))
    labels = components(seen.select(F.col("point").alias("a"), F.col("root").alias("b")))
    known = points.select("point", "count").join(links, "point", "left")
    known = known.join(labels.withColumnRenamed("node", "point"), "point", "left").select(
        "point",
        (F.coalesce("links", F.lit(0)) + F.col("count") - 1).alias("n_links"),
        F.coalesce("component", "point").alias("component"),
    )
    placed = stored(rows.select("vec_id", "point").join(known, "point", "left"), "vector-groups")
    firsts = placed.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("first"))
    found = placed.join(stored(firsts, "vector-firsts"), "component", "left").withColumn("component_id", F.coalesce("first", "vec_id"))
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.93 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
