"""Helpers the corpus operators share: stored tables, global running totals, row identities."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesqc.session import run_folder

#: The six ASCII blanks that separate words.
BLANKS = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read instead of a
    recomputation, and it fixes values such as partition numbers that a second
    evaluation could give differently.  Totals per key are stored before they
    are joined back: Spark splits a hot key's rows only if both sides of the join
    come straight from a shuffle.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def in_chunks(batches: Iterator[pa.RecordBatch], size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text``, so that a task holds few documents at once."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype="int64") // size)) + 1
        for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def row_keys(doc_id: Column, text: Column) -> list[Column]:
    """Two 64-bit hashes, ``key_a`` and ``key_b``, that identify a row by its id and text, nulls included."""
    parts = [doc_id.isNull(), doc_id, text.isNull(), text]
    return [F.xxhash64(F.lit(seed), *parts).alias(name) for seed, name in ((1, "key_a"), (2, "key_b"))]


def take_rows(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document ``copies`` times, with its own columns unchanged.

    ``decisions`` has ``key_a, key_b, copies`` (see :func:`row_keys`), one row
    per key; documents without a decision are left out.  Rows that repeat both
    id and text are one document: the first of them stands for all.  The text
    is shuffled once.
    """
    keyed = docs.select(F.struct("*").alias("doc"), *row_keys(F.col(id_col), F.col(text_col)))
    once = keyed.dropDuplicates(["key_a", "key_b"])
    taken = once.join(decisions.where("copies > 0"), ["key_a", "key_b"])
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def running_totals(df: DataFrame, order: Sequence[Column], sums: Mapping[str, Column], name: str) -> DataFrame:
    """Add, for each entry of ``sums``, its total over all rows before the row in a global order.

    The rows are range-partitioned by ``order`` and stored with their partition
    number.  Each partition sums its own rows and adds the totals of the
    partitions before it, of which there is one row per partition.  No key
    gathers in one task as long as ``order`` ends in columns that tell most
    rows apart.
    """
    values = {f"_value_{k}": v for k, v in sums.items()}
    ranged = stored(
        df.withColumns(values).repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), name
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part").agg(*[F.sum(v).alias(v) for v in values])
    offsets = totals.select("_part", *[F.sum(v).over(before).alias(f"_before{v}") for v in values])
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    running = {
        k: F.coalesce(F.sum(f"_value_{k}").over(within), zero) + F.coalesce(F.col(f"_before_value_{k}"), zero)
        for k in sums
    }
    summed = ranged.join(F.broadcast(offsets), "_part").withColumns(running)
    return summed.drop("_part", *values, *[f"_before{v}" for v in values])
