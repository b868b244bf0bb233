"""Exact duplicates by naming text blocks with integers, then pairs of names, until a document is one name.

Every text loses its ASCII blanks and is cut into blocks of a fixed size.  The
distinct blocks are sorted and numbered; the number is the block's name.  Then
adjacent names are paired, the distinct pairs numbered, and so on: after as
many levels as the number of blocks has bits, each document has one name.  Two
documents have the same level and name exactly when their texts are equal.

A block's text crosses the network once, when blocks are numbered.  Documents
find the names through a 128-bit hash of the block; that no hash belongs to two
blocks is checked for the whole table, and other hashes are taken if one does.
All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesqc.llm.common import BLANKS, read_table, row_keys, stored, take_rows

BLOCK_BYTES = 4096


def without_blanks(text: Column) -> Column:
    """The text without its ASCII blanks; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{BLANKS}+", "")


def block_hash(block: Column, attempt: int) -> Column:
    """128 bits that stand for a block in joins."""
    return F.struct(
        F.xxhash64(F.lit(2 * attempt), block).alias("a"), F.xxhash64(F.lit(2 * attempt + 1), block).alias("b")
    )


def _blocks(plain: Column, size: int) -> Column:
    data = plain.cast("binary")
    last = F.greatest(F.ceil(F.octet_length(data) / F.lit(size)), F.lit(1)) - 1
    return F.transform(
        F.sequence(F.lit(0), last.cast("int")), lambda i: F.substring(data, i * F.lit(size) + F.lit(1), F.lit(size))
    )


def _numbered(distinct: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Sort distinct keys and give each a number of its own."""
    return distinct.sortWithinPartitions(*keys).withColumn(name, F.monotonically_increasing_id())


def text_names(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    hashed: Callable[[Column, int], Column] = block_hash,
) -> DataFrame:
    """One row per input row: ``row, doc_id, chars, text_sha256, key_a, key_b, level, name``.

    ``(level, name)`` are equal exactly for texts that are equal without ASCII
    blanks.  ``row`` numbers the input rows, ``chars`` counts the code points of
    the original text.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), without_blanks(F.col(text_col)).alias("plain")
    )
    for attempt in count():
        blocks = texts.select(F.explode(_blocks(F.col("plain"), block_bytes)).alias("block"))
        distinct = blocks.select(hashed(F.col("block"), attempt).alias("hash"), "block").distinct()
        names = stored(_numbered(distinct, ["block"], "name").drop("block"), "block-names")
        if names.groupBy("hash").count().where("count > 1").isEmpty():
            break

    rows = stored(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
            F.sha2("plain", 256).alias("text_sha256"),
            *row_keys(F.col("doc_id"), F.col("text")),
            F.transform(_blocks(F.col("plain"), block_bytes), lambda b: hashed(b, attempt)).alias("hashes"),
        ),
        "text-rows",
    )
    current = (
        rows.select("row", F.size("hashes").alias("blocks"), F.posexplode("hashes").alias("place", "hash"))
        .join(names, "hash")
        .drop("hash")
    )
    most = rows.agg(F.max(F.size("hashes"))).first()[0] or 1
    done = []
    for level in count():
        done.append(current.where("blocks = 1").select("row", F.lit(level).alias("level"), "name"))
        if most <= 1:
            break
        current, most = _paired(current.where("blocks > 1")), (most + 1) // 2
    named = done[0]
    for more in done[1:]:
        named = named.unionByName(more)
    return rows.drop("hashes").join(named, "row")


def _paired(current: DataFrame) -> DataFrame:
    """Name each pair of adjacent names; a name left over at the end is paired with nothing (-1)."""
    left, right = (F.max(F.when(F.col("place") % 2 == odd, F.col("name"))) for odd in (0, 1))
    pairs = stored(
        current.groupBy("row", "blocks", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            left.alias("left"), F.coalesce(right, F.lit(-1)).alias("right")
        ),
        "name-pairs",
    )
    names = stored(_numbered(pairs.select("left", "right").distinct(), ["left", "right"], "name"), "pair-names")
    halved = F.ceil(F.col("blocks") / 2).cast("int").alias("blocks")
    return pairs.join(names, ["left", "right"]).select("row", halved, "place", "name")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, the row that stays for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, key_a, key_b``.
    Of equal texts the row with the most code points stays, then the one with
    the smallest id (null last), then any one of the repeated rows.  A null
    text counts as empty; empty texts are equal to each other.
    """
    named = stored(text_names(docs, id_col, text_col), "named-rows")
    best = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "row")).alias("best")
    groups = named.groupBy("level", "name").agg(best, F.count(F.lit(1)).alias("group_size"))
    return named.join(stored(groups, "text-groups"), ["level", "name"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        "key_a",
        "key_b",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies, in their own columns."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept")
    return take_rows(docs, kept.select("key_a", "key_b", F.lit(1).alias("copies")), id_col, text_col)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which one stays."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
