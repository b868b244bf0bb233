"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order, repeated up to
``most_passes`` times.  A document finishes at the words its source has sent up
to and including it, divided by the source's weight.  Sorting all documents by
that virtual finish time interleaves the sources by weight; cutting the order
at the total budget gives the mix.  A source that runs out leaves the rest of
the budget to the others, by their weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesqc.llm.common import BLANKS, read_table, row_keys, running_totals, stored, take_rows

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix, as a share of the words of all sources.
BUDGET = 1.5


def word_count(text: Column) -> Column:
    """Number of words between ASCII blanks; null has none."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), f"^{BLANKS}+|{BLANKS}+$", "")
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, f"{BLANKS}+"))).cast("long")


def water_level(sources: DataFrame, budget: float) -> float:
    """The virtual time at which sources that send ``weight`` words a unit, up to ``cap``, have sent the budget.

    Sources that are used up by the current estimate count with their cap, the
    rest share what is left; the estimate only rises and settles after a few
    passes over the table of sources.
    """
    level = 0.0
    while True:
        spent = F.col("cap") <= F.col("weight") * F.lit(level)
        capped, weights = sources.agg(
            F.sum(F.when(spent, F.col("cap")).otherwise(0.0)), F.sum(F.when(spent, 0.0).otherwise(F.col("weight")))
        ).first()
        if not weights:
            return level
        if (rise := (budget - capped) / weights) <= level:
            return level
        level = rise


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most_passes: int) -> DataFrame:
    """``source, source_size, weight, target`` from rows of ``source, size``.

    Sources are ordered by code point, null last, and take ``weights`` in turn.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = running_totals(totals, [F.col("source").asc_nulls_last()], {"place": F.lit(1)}, "mix-sources")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = stored(
        ranked.select(
            "source",
            "source_size",
            F.element_at(cycle, (F.col("place") % len(weights) + 1).cast("int")).alias("weight"),
            (F.col("source_size") * most_passes).cast("double").alias("cap"),
        ),
        "mix-weights",
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = F.lit(water_level(sources, budget * total))
    return sources.withColumn("target", F.least(F.col("weight") * level, F.col("cap"))).drop("cap")


def mix(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    most_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Decide how often each document goes into the mix.

    ``sizes`` has ``source, size, key_a, key_b`` (see ``row_keys``) and any
    other columns.  Adds ``source_size``, ``target`` (words the source should
    send) and ``copies`` (times the document is taken, 0 to ``most_passes``).
    Every source ends within one document of its share; sources may be null.
    Documents without words are never taken.  The same rows and seed give the
    same mix.
    """
    sizes = stored(sizes, "mix-sizes")
    sources = source_targets(sizes, weights, budget, most_passes)
    shuffled = [F.xxhash64(F.lit(seed), "key_a", "key_b"), F.col("key_a")]
    order = [F.col("source").asc_nulls_last(), *shuffled]
    sent = running_totals(sizes, order, {"_sent": F.col("size")}, "mix-queues")
    starts = sent.groupBy("source").agg(F.min("_sent").alias("_start")).withColumnRenamed("source", "_of")
    sources = sources.withColumnRenamed("source", "_source")
    facts = sources.join(starts, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of")
    queued = stored(
        sent.join(facts, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"),
        "mix-queued",
    )
    first = F.col("_sent") - F.col("_start") + F.col("size")
    finishes = F.array(*[(first + F.col("source_size") * k) / F.col("weight") for k in range(most_passes)])

    entries = queued.where("size > 0").select("size", "key_a", F.explode(finishes).alias("finish"))
    line = running_totals(entries, [F.col("finish"), F.col("key_a")], {"before": F.col("size")}, "mix-line")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    last = line.where(F.col("before") + F.col("size") <= F.lit(budget * total)).agg(F.max("finish")).first()[0]
    taken = F.size(F.filter(finishes, lambda finish: finish <= F.lit(last if last is not None else -1.0)))
    return queued.withColumn("copies", F.when(F.col("size") > 0, taken).otherwise(0)).drop("_sent", "_start", "weight")


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        *row_keys(F.col(id_col), F.col(text_col)),
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix in their own columns, each as often as it is taken."""
    decided = mix(document_sizes(docs), **options)
    copies = decided.groupBy("key_a", "key_b").agg(F.sum("copies").alias("copies"))
    return take_rows(docs, copies)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document gives to a mix of all sources at 150 % of their words."""
    mixed = mix(document_sizes(read_table(spark, data_dir, "documents")))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")
