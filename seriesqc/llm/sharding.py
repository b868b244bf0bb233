"""Shards of near equal size by a k-d tree over document metadata.

All documents start in one node.  A node that is to hold several shards is
split along its widest metadata dimension at a weighted median: where the bytes
before the cut match the number of shards that go left.  Shards therefore hold
documents alike in length, language and source, and their sizes differ by about
one document per cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesqc.llm.common import read_table, running_totals, stored

#: Metadata dimensions of a document, as columns of :func:`document_metadata`.
DIMENSIONS = ("length", "language", "origin")


def with_rank(docs: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: the place of a text column's value among its distinct values; null counts as empty.

    The distinct values are numbered as a table of their own, however many there are.
    """
    values = docs.select(F.col(column).alias("_value")).distinct()
    ranked = running_totals(values, [F.col("_value")], {name: F.lit(1)}, "shard-values")
    ranked = stored(ranked.withColumn(name, F.col(name).cast("double")), "shard-ranks")
    return docs.join(ranked, F.col(column) == F.col("_value")).drop("_value", column)


def document_metadata(docs: DataFrame) -> DataFrame:
    """``doc_id, size`` (UTF-8 bytes and 8 more for the length), ``text_crc32``, ``text_key`` and the dimensions."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = (F.octet_length(data) + 8).cast("long")
    plain = docs.select(
        "doc_id",
        size.alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.xxhash64(data).alias("text_key"),
        F.log2(size).alias("length"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_{c}") for c in ("lang", "source")],
    )
    return with_rank(with_rank(plain, "_lang", "language"), "_source", "origin")


def kd_shards(rows: DataFrame, shards: int, dimensions: Sequence[str] = DIMENSIONS, ties: Sequence[str] = ("text_key", "doc_id")) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    ``rows`` has a positive ``size`` and non-null numeric ``dimensions``;
    ``ties`` order rows with equal metadata.  A node is described by its first
    shard and its number of shards, so there are never more nodes than shards.
    """
    tree = stored(rows.withColumns({"shard": F.lit(0), "_count": F.lit(shards)}), "shard-rows")
    ends = [f(d) for d in dimensions for f in (F.min, F.max)]
    root = tree.agg(*ends).first()
    scale = [(root[2 * i + 1] or 0) - (root[2 * i] or 0) or 1.0 for i in range(len(dimensions))]
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    order = [F.col("shard"), F.col("_place"), *map(F.col, ties)]
    left_shards = F.floor(F.col("_count") / 2).cast("int")

    for _ in range((shards - 1).bit_length()):
        widths = [((F.max(d) - F.min(d)) / F.lit(s)).alias(f"_width{i}") for i, (d, s) in enumerate(zip(dimensions, scale, strict=True))]
        nodes = tree.groupBy("shard").agg(F.sum("size").alias("_total"), *widths)
        width = F.array(*[F.col(f"_width{i}") for i in range(len(dimensions))])
        nodes = nodes.select(
            "shard",
            "_total",
            F.array_position(width, F.array_max(width)).cast("int").alias("_widest"),
            F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"),
        )
        placed = tree.join(F.broadcast(nodes), "shard").withColumn(
            "_place", F.element_at(F.array(*[F.col(d).cast("double") for d in dimensions]), F.col("_widest"))
        )
        placed = running_totals(placed, order, {"_before": F.col("size")}, "shard-order")
        middle = F.col("_before") - F.col("_start") + F.col("size") / 2
        right = (F.col("_count") > 1) & (middle * F.col("_count") > F.col("_total") * left_shards)
        tree = stored(
            placed.select(
                *rows.columns,
                F.when(right, F.col("shard") + left_shards).otherwise(F.col("shard")).alias("shard"),
                F.when(F.col("_count") == 1, 1)
                .when(right, F.col("_count") - left_shards)
                .otherwise(left_shards)
                .alias("_count"),
            ),
            "shard-tree",
        )
    numbered = running_totals(tree, [F.col("shard"), *map(F.col, ties)], {"_before": F.lit(1)}, "shard-slots")
    counts = tree.groupBy("shard").count()
    starts = counts.select("shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    slotted = numbered.join(F.broadcast(starts), "shard")
    return slotted.select(*rows.columns, "shard", (F.col("_before") - F.col("_start")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, of 24 with near equal bytes, and its place there."""
    placed = kd_shards(document_metadata(read_table(spark, data_dir, "documents")), 24)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
