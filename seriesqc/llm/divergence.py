"""How the sources of a language differ in the words they use.

Each task counts terms with Arrow's compute functions: texts are lower-cased and
split, terms dictionary-encoded and counted by hash.  Only these partial counts
are shuffled.  The merged counts of a language are then cut into shards by term.
A shard holds the share of each of its terms in each source as one matrix, so
the differences between sources are sums over columns that add up over shards.

Shares are whole billionths, smoothed so that no term has none, and all
arithmetic is exact: results don't depend on how rows or shards are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesqc.llm.common import in_chunks, read_table, stored

#: Everything but letters: terms are runs of A-Z, a-z and all characters beyond ASCII.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of a language that a term must be in to count.
LEAST_DOCUMENTS = 30
#: Added to each count.
SMOOTHING = 5
WHOLE = 1_000_000_000
#: Entries of a shard's matrix.
SHARD_CELLS = 1 << 17


def _counted(batch: pa.RecordBatch) -> pa.Table:
    """``lang, source, term, count, docs`` of one batch."""
    lists = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), pattern=BETWEEN_TERMS)
    terms = pc.list_flatten(lists).dictionary_encode()
    table = pa.table({"doc": pc.list_parent_indices(lists), "code": terms.indices})
    by_document = table.group_by(["doc", "code"], use_threads=False).aggregate([([], "count_all")])
    names = [batch[name].dictionary_encode() for name in ("lang", "source")]
    codes = [column.indices.take(by_document["doc"].combine_chunks()) for column in names]
    table = pa.table([*codes, by_document["code"], by_document["count_all"]], ["lang", "source", "code", "n"])
    found = table.group_by(["lang", "source", "code"], use_threads=False).aggregate([("n", "sum"), ([], "count_all")])
    words = terms.dictionary.take(found["code"].combine_chunks())
    columns = [column.dictionary.take(found[name].combine_chunks()) for column, name in zip(names, ("lang", "source"), strict=True)]
    merged = pa.table([*columns, words, found["n_sum"], found["count_all"]], ["lang", "source", "term", "count", "docs"])
    return merged.filter(pc.not_equal(merged["term"], ""))


def term_counts(docs: DataFrame) -> DataFrame:
    """Partial counts per ``lang, source, term``: occurrences ``count`` and documents ``docs``, to be summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0

        def merged() -> list[pa.RecordBatch]:
            table = pa.concat_tables(parts).group_by(["lang", "source", "term"], use_threads=False)
            table = table.aggregate([("count", "sum"), ("docs", "sum")])
            return table.rename_columns(["lang", "source", "term", "count", "docs"]).to_batches()

        for batch in in_chunks(batches):
            parts.append(_counted(batch))
            rows += len(parts[-1])
            if rows > 1 << 20:
                yield from merged()
                parts, rows = [], 0
        if parts:
            yield from merged()

    return docs.mapInArrow(count, "lang string, source string, term string, count long, docs long")


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a count in billionths, rounded down, and one more."""
    above = F.lit(WHOLE).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    return F.call_function("div", above, (total + terms * SMOOTHING).cast("decimal(20,0)")) + 1


def _differences(shard: pa.Table) -> pa.Table:
    """Sums of the differences between every two sources over the terms of a shard.

    A row without a term gives a source's share for the terms it lacks.
    """
    term = shard["term"].combine_chunks().dictionary_encode()
    source = shard["source"].combine_chunks().dictionary_encode()
    names, row = source.dictionary, source.indices.to_numpy()
    shares, known = shard["share"].to_numpy(), pc.is_valid(term.indices).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(names), len(term.dictionary)), "int64")
    matrix[row[~known]] = shares[~known][:, None]
    matrix[row[known], pc.fill_null(term.indices, 0).to_numpy()[known]] = shares[known]
    sums = np.stack([np.abs(matrix - own).sum(axis=1) for own in matrix])
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.repeat(shard["lang"][0], len(a))
    return pa.table([lang, names.take(pa.array(a)), names.take(pa.array(b)), sums[a, b]], ["lang", "source", "item", "value"])


def source_divergence(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = 50,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Differences between the sources of each language, and the terms that set a source apart.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair``, each
    other source of the language is an item, with the sum of the differences in
    all terms' shares as its value.  In part ``term``, the items are the terms
    that are more frequent in the source than in the language, by the difference,
    up to ``top_terms``.  Ranks go from the largest value, then by item.

    Terms in fewer than ``least_documents`` documents of a language don't count.
    Null texts, languages and sources are read as empty; a source without terms
    has equal shares of all of them.  Repeated rows count as often as they occur.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))]
    texts = docs.select(*named, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    merged = term_counts(texts).repartition("lang", "term").groupBy("lang", "source", "term")
    merged = merged.agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    in_language = Window.partitionBy("lang", "term")
    kept = merged.select("lang", "source", "term", "count", *[F.sum(c).over(in_language).alias(f"all_{c}") for c in ("count", "docs")])
    kept = stored(kept.where(F.col("all_docs") >= least_documents).drop("all_docs"), "divergence-terms")

    once = kept.groupBy("lang", "term").agg(F.first("all_count").alias("n"))
    languages = once.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("all_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    sources = stored(sources.fillna(0, ["total", "terms", "all_total"]), "divergence-sources")

    facts = kept.join(sources, ["lang", "source"])
    own = share(F.col("count"), F.col("total"), F.col("terms"))
    general = share(F.col("all_count"), F.col("all_total"), F.col("terms"))
    order = [F.col("value").desc(), F.col("item")]
    ranks = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)).alias("rank")
    terms = facts.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (own - general).alias("value"))
    terms = terms.where("value > 0").select("*", ranks).where(F.col("rank") <= top_terms)

    cells = F.col("terms") * F.count(F.lit(1)).over(Window.partitionBy("lang"))
    shards = F.greatest(F.ceil(cells / SHARD_CELLS), F.lit(1)).cast("int")
    numbered = sources.withColumn("shards", shards)
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    every = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    rows = numbered.select("lang", every, "source", F.lit(None).cast("string").alias("term"), absent.alias("share"))
    shard = F.pmod(F.xxhash64("term"), F.col("shards")).cast("int").alias("shard")
    rows = rows.unionByName(kept.join(numbered, ["lang", "source"]).select("lang", shard, "source", "term", own.alias("share")))
    sums = rows.groupBy("lang", "shard").applyInArrow(_differences, "lang string, source string, item string, value long")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").select("*", ranks)
    return pairs.unionByName(terms)


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their words, over all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"))
