"""Near duplicates by MinHash with sequential Bayesian verification.

Documents whose signatures agree on a band are candidates.  A candidate pair's
signatures are compared batch by batch; after each, the pair is dropped if the
posterior probability that its similarity reaches the threshold has fallen below
a chosen miss probability.  What survives is confirmed on the full shingle sets.

Documents with the same set are one node.  In each band bucket, all nodes are
first compared with two of them, one being the node that shares buckets with most
others: the likely original of a group of edited copies.  Linked nodes join components.  Only pairs
that share a bucket and are still in different components are compared after
that, so a large group of near copies costs a few comparisons per document, and
no pair that could join two components is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesqc.llm.common import in_chunks, read_table, row_keys, stored, take_rows
from seriesqc.llm.graph import components
from seriesqc.llm.hashing import range_hash, running_sums, word_hashes

#: Bands of a signature and hashes in each: a pair at 0.85 shares a band with probability 0.99999.
BANDS, ROWS = 20, 5
#: Hashes compared before each decision.
BATCH = 20
#: A pair is dropped when its similarity reaches the threshold with less than this probability.
MISS = 1e-7

#: Signatures and shingle sets that one side of a comparison within a bucket holds.
BLOCK_BYTES = 4 << 20

_SHINGLE_BASE = 0xC2B2AE3D27D4EB4F


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; A-Z count as a-z.

    A shorter text is one shingle, a text without words has none.
    """
    hashes = word_hashes((text or b"").lower())
    if not len(hashes):
        return np.zeros(0, "uint64")
    size = min(words, len(hashes))
    starts = np.arange(len(hashes) - size + 1)
    return np.unique(range_hash(running_sums(hashes, _SHINGLE_BASE), starts, starts + size) + np.uint64(size))


@cache
def _multipliers() -> np.ndarray:
    return np.random.default_rng(2).integers(1 << 62, 1 << 63, BANDS * ROWS, dtype="uint64") * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of each of 100 hashes over the set."""
    least = np.full(BANDS * ROWS, np.iinfo("uint64").max, "uint64")
    for start in range(0, len(shingles), 2048):
        hashed = shingles[start : start + 2048] * _multipliers()[:, None]
        np.minimum(least, (hashed ^ (hashed >> np.uint64(29))).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype("<u4")


@cache
def least_matches(threshold: float, compared: int, miss: float) -> int:
    """Matches among ``compared`` hashes below which a pair is dropped.

    With a uniform prior, the posterior probability of a similarity of at least
    ``threshold`` after ``m`` matches is that of at most ``m`` successes in
    ``compared + 1`` trials at the threshold.
    """
    total, trials = 0.0, compared + 1
    for m in range(compared + 1):
        total += comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        if total >= miss:
            return m
    return compared


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: its keys, set size, the set's digest of 128 bits, signature and band hashes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            sizes, nodes, signatures, bands = [], [], [], []
            for text in batch["text"].to_pylist():
                shingles = shingle_set(text, words)
                found = signature(shingles)
                sizes.append(len(shingles))
                nodes.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(found.tobytes())
                bands.append([hashlib.blake2b(b"%d " % i + x.tobytes(), digest_size=8).digest() for i, x in enumerate(found.reshape(BANDS, ROWS))])
            ends = np.arange(0, BANDS * len(bands) + 1, BANDS, dtype="int32")
            flat = np.frombuffer(b"".join(b for x in bands for b in x), "<i8")
            columns = [batch[c] for c in ("doc_id", "key_a", "key_b")]
            columns += [
                pa.array(sizes, "int64"),
                pa.array(nodes, pa.binary()),
                pa.array(signatures, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
            ]
            names = ["doc_id", "key_a", "key_b", "n_shingles", "digest", "signature", "bands"]
            yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select("doc_id", *row_keys(F.col("doc_id"), F.col("text")), F.col("text").cast("binary").alias("text"))
    kind = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, key_a long, key_b long"
    kind += ", n_shingles long, digest binary, signature binary, bands array<long>"
    return texts.mapInArrow(scan, kind)


def _likely(pairs: DataFrame, nodes: DataFrame, threshold: float, miss: float) -> DataFrame:
    """The pairs that sequential comparison of their signatures doesn't rule out."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch[c].to_pylist()), "<u4").reshape(-1, BANDS * ROWS) for c in ("left", "right")
            )
            alive = np.arange(batch.num_rows)
            matches = np.zeros(batch.num_rows, int)
            for start in range(0, BANDS * ROWS, BATCH):
                part = slice(start, start + BATCH)
                matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= least_matches(threshold, start + BATCH, miss)]
            yield pa.RecordBatch.from_arrays([batch[c].take(pa.array(alive)) for c in ("a", "b")], ["a", "b"])

    signed = nodes.select("node", "signature")
    for end, side in (("a", "left"), ("b", "right")):
        pairs = pairs.join(signed.toDF(end, side), end)
    return pairs.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full sets reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stay = []
            for i in range(batch.num_rows):
                left, right = (np.frombuffer(batch[c][i].as_buffer(), "<u8") for c in ("left", "right"))
                common = len(np.intersect1d(left, right, assume_unique=True))
                if 100 * common >= round(100 * threshold) * (len(left) + len(right) - common):
                    stay.append(i)
            yield pa.RecordBatch.from_arrays(
                [batch[c].take(pa.array(stay, "int64")) for c in ("a", "b")], ["a", "b"]
            )

    for end, side in (("a", "left"), ("b", "right")):
        pairs = pairs.join(sets.toDF(end, side), end)
    return pairs.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _block_links(frame: pd.DataFrame, threshold: float, miss: float) -> pd.DataFrame:
    """Links between nodes of different components in a bucket, or in two of its blocks."""
    band, first, second = (frame[c].iloc[0] for c in ("band", "first", "second"))
    signatures = np.frombuffer(b"".join(frame["signature"]), "<u4").reshape(-1, BANDS * ROWS)
    component, block = frame["component"].to_numpy(), frame["block"].to_numpy()
    bands, node = np.stack(frame["bands"].to_list()), frame["node"].to_numpy()
    sets = [np.frombuffer(x, "<u8") for x in frame["shingles"]]
    others = np.flatnonzero(block == second)
    found = []
    for a in np.flatnonzero(block == first):
        b = others[component[others] != component[a]]
        b = b[b > a] if first == second else b
        # A pair in several buckets is compared in the first they share.
        same = bands[b] == bands[a]
        b = b[bands[a][same.argmax(axis=1)] == band]
        matches = np.zeros(len(b), int)
        for start in range(0, BANDS * ROWS, BATCH):
            part = slice(start, start + BATCH)
            matches += (signatures[b, part] == signatures[a, part]).sum(axis=1)
            stay = matches >= least_matches(threshold, start + BATCH, miss)
            b, matches = b[stay], matches[stay]
        if not len(b):
            continue
        sizes = np.array([len(sets[i]) for i in b])
        flat = np.concatenate([sets[i] for i in b])
        at = np.minimum(np.searchsorted(sets[a], flat), len(sets[a]) - 1)
        common = np.add.reduceat(sets[a][at] == flat, np.cumsum(sizes) - sizes, dtype="int64")
        linked = 100 * common >= round(100 * threshold) * (sizes + len(sets[a]) - common)
        found += [(min(node[a], node[i]), max(node[a], node[i])) for i in b[linked]]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _links_between(placed: DataFrame, nodes: DataFrame, threshold: float, miss: float) -> DataFrame:
    """Links that join components within the buckets of ``placed`` (``node, band, component``).

    A task compares two blocks of a bucket, of about ``BLOCK_BYTES`` each, and
    returns links only, so the pairs themselves are never rows.
    """
    nodes = nodes.select("node", "signature", "bands", "shingles")
    weight = stored(nodes.select("node", (F.octet_length("shingles") + 600).alias("bytes")), "near-weights")
    sizes = placed.join(weight, "node").groupBy("band").agg(F.sum("bytes").alias("bytes"))
    blocks = sizes.select("band", F.ceil(F.col("bytes") / BLOCK_BYTES).cast("int").alias("blocks"))
    cut = placed.join(stored(blocks, "near-blocks"), "band").join(nodes, "node")
    cut = cut.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cut = cut.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    return cut.groupBy("band", "first", "second").applyInPandas(
        lambda frame: _block_links(frame, threshold, miss), "a long, b long"
    )


def _sets(docs: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    """``node, shingles`` for the documents that ``keys`` names."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            sets = [shingle_set(text, words).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sets, pa.binary())], ["node", "shingles"])

    texts = docs.select(*row_keys(F.col("doc_id"), F.col("text")), F.col("text").cast("binary").alias("text"))
    chosen = texts.join(keys, ["key_a", "key_b"]).select("node", "text")
    return chosen.mapInArrow(scan, "node long, shingles binary").dropDuplicates(["node"])


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, miss: float = MISS) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``threshold`` or more of their word shingles.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per document: ``doc_id,
    n_shingles, component_id`` (the smallest id it reaches, its own included),
    ``kept`` (true for one row of each component) and ``key_a, key_b``.  Texts
    without words are linked with nothing.  Null ids come last in the order.
    """
    sketches = stored(_sketches(docs, words), "near-sketches")
    nodes = sketches.where("n_shingles > 0").select("digest", "key_a", "key_b", "signature", "bands")
    nodes = nodes.dropDuplicates(["digest"]).withColumn("node", F.monotonically_increasing_id())
    nodes = stored(nodes, "near-nodes")
    buckets = nodes.select("node", F.explode("bands").alias("band"))
    sizes = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("low")).where("size > 1")
    shared = stored(buckets.join(stored(sizes, "near-bands"), "band"), "near-buckets")
    met = stored(shared.groupBy("node").agg(F.sum("size").alias("met")), "near-met")
    centres = shared.select("node", "band").join(met, "node").groupBy("band").agg(F.max(F.struct("met", "node")).alias("top"))
    centres = stored(centres.select("band", F.col("top.node").alias("centre")), "near-centres")

    pair = [F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")]
    first = shared.join(centres, "band").select("node", F.explode(F.array("centre", "low")).alias("other"))
    first = stored(first.where("node != other").select(*pair).distinct(), "near-first")
    likely = stored(_likely(first, nodes, threshold, miss), "near-likely")
    keys = nodes.select("node", "key_a", "key_b").join(shared.select("node").distinct(), "node")
    sets = stored(_sets(docs, keys, words), "near-sets")
    links = stored(_confirmed(likely, sets, threshold), "near-links")

    labels = components(links).select("node", "component")
    placed = shared.select("node", "band").join(labels, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = stored(placed.join(stored(mixed.where("low < high").select("band"), "near-bands"), "band"), "near-apart")
    more = stored(_links_between(placed, nodes.join(sets, "node"), threshold, miss), "near-links")
    if not more.isEmpty():
        labels = components(links.unionByName(more))

    alone = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    known = stored(nodes.select("digest", "node").join(labels, "node", "left"), "near-labels")
    grouped = sketches.select("doc_id", "key_a", "key_b", "n_shingles", "digest").join(known, "digest", "left")
    grouped = stored(grouped.withColumn("component", alone).drop("node", "digest"), "near-groups")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "key_a", "key_b")).alias("best")
    firsts = grouped.where("component is not null").groupBy("component").agg(best)
    chosen = grouped.join(stored(firsts, "near-firsts"), "component", "left")
    own = (F.col("key_a") == F.col("best.key_a")) & (F.col("key_b") == F.col("best.key_b"))
    return chosen.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("component_id"),
        F.coalesce(own, F.lit(True)).alias("kept"),
        "key_a",
        "key_b",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near duplicates, in its own columns."""
    kept = near_duplicates(docs, **options).where("kept").select("key_a", "key_b").distinct()
    return take_rows(docs, kept.withColumn("copies", F.lit(1)))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), words=3, threshold=0.85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
