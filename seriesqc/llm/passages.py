"""Repeated passages, found by windows that double in length while they repeat.

The lengths are 13, 25 and 50 words for passages of 50.  A window is compared at
the next length only if it repeats in another document, and only what repeats at
the last length is removed.  Each full window stands on one short window, the one
with the smallest hash inside it, and on the longer windows around that one.
Equal full windows choose the same ones, so two short windows in 39 are enough.

The full windows that stand on the same windows lie side by side.  Where the whole
stretch they cover repeats in an earlier document, they all do; single windows
are compared only where stretches differ, at the ends of passages.

Windows are compared by two independent 64-bit hashes of their words.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesqc.llm.common import in_chunks, read_table, row_keys, stored
from seriesqc.llm.hashing import mixed_bits, range_hash, running_sums, word_hashes

#: Words of a passage that may occur once only.
WINDOW = 50

#: The first windows are the longest ones of at most this many words that double up to the window.
FIRST_WINDOW = 16

#: Rows are known by 128 bits of their id and text.
KEY = "struct<key_a: bigint, key_b: bigint>"

_WORD_BASE, _STRETCH_BASE = 0xD6E8FEB86659FD95, 0xA0761D6478BD642D


def shorter_lengths(window: int) -> list[int]:
    """The lengths compared before the full one, in ascending order; each is about half of the next."""
    lengths = [(window + 1) // 2]
    while lengths[0] > FIRST_WINDOW:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The shorter windows on which the full windows of a document stand.

    Returns the first and last of the full windows that stand on the same ones,
    the hash of the stretch that these cover, and a hash for each shorter length.
    """
    lengths = shorter_lengths(window)
    if len(words) < window:
        return (np.zeros(0, "int64"),) * 2 + (np.zeros(0, "uint64"),) * (1 + len(lengths))
    sums = running_sums(words, _WORD_BASE)
    starts = np.arange(len(words) - lengths[0] + 1)
    inside = np.lib.stride_tricks.sliding_window_view(
        range_hash(sums, starts, starts + lengths[0]), window - lengths[0] + 1
    )
    full = np.arange(len(inside))
    begin = [inside.argmin(axis=1) + full]
    for length, double in itertools.pairwise(lengths):
        # A window grows to the right, or to the left where the full window ends.
        begin.append(np.where(begin[-1] + double <= full + window, begin[-1], begin[-1] + length - double))
    changes = np.any([np.diff(b, prepend=-1) != 0 for b in begin], axis=0)
    first = np.flatnonzero(changes)
    last = np.append(first[1:], len(full)) - 1
    stretch = range_hash(running_sums(words, _STRETCH_BASE), first, last + window)
    place = (begin[-1][first] - first) * window + last - first
    hashes = [range_hash(sums, b[first], b[first] + n) for b, n in zip(begin, lengths, strict=True)]
    return first, last, mixed_bits(stretch + place.astype("uint64")), *hashes


def window_hashes(words: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    return range_hash(running_sums(words, _STRETCH_BASE), starts, starts + window)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype("uint64").view("int64"))


def _anchor_rows(texts: DataFrame, window: int) -> DataFrame:
    """Per stretch of full windows: where it lies, its hash, and the hashes ``of_13``, ``of_25``... below it."""
    shorter = [f"of_{length}" for length in shorter_lengths(window)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            found = [anchors(word_hashes(text or b""), window) for text in batch["text"].to_pylist()]
            first, last, *hashes = (np.concatenate(x) for x in zip(*found, strict=True))
            of = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
            places = [pa.array(first.astype("int32")), pa.array((last - first).astype("int32"))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].take(of), batch["key"].take(of), *places, *[_long(h) for h in hashes]],
                ["doc", "key", "first", "more", "stretch", *shorter],
            )

    kind = f"doc long, key {KEY}, first int, more int, stretch long, {', '.join(f'{c} long' for c in shorter)}"
    return texts.select("doc", "key", "text").mapInArrow(scan, kind)


def _repeated(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose value in the column occurs in several documents."""
    values = rows.groupBy(column).agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    return rows.join(stored(values.select(column), "passage-lengths"), column)


def _single_windows(texts: DataFrame, window: int) -> DataFrame:
    """Hashes of the full windows listed in ``spans`` for each text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            halves, hashes, firsts, counts = [], [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                sizes = np.array([s["more"] + 1 for s in spans])
                starts = np.concatenate([np.arange(s["first"], s["first"] + s["more"] + 1) for s in spans])
                halves.append(np.repeat(np.array([s["half"] for s in spans], "int64"), sizes))
                hashes.append(window_hashes(word_hashes(text), starts, window).view("int64"))
                firsts.append(starts.astype("int32"))
                counts.append(len(starts))
            of = pa.array(np.repeat(np.arange(len(counts)), counts))
            found = [pa.array(np.concatenate(c)) for c in (halves, hashes, firsts)]
            names = ["doc", "key", "half", "hash", "first"]
            yield pa.RecordBatch.from_arrays([batch["doc"].take(of), batch["key"].take(of), *found], names)

    return texts.mapInArrow(scan, f"doc long, key {KEY}, half long, hash long, first int")


def repeated_spans(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``key, spans``: for each text the word ranges that repeat an earlier document.

    ``texts`` has ``doc`` (a number that orders documents), ``key`` (one per
    different row) and ``text`` in bytes.  ``spans`` lists ``start`` and ``end``.
    """
    repeated = stored(_anchor_rows(texts, window), "passage-anchors")
    *shorter, half = [f"of_{length}" for length in shorter_lengths(window)]
    for column in shorter:
        repeated = stored(_repeated(repeated, column).drop(column), "passage-repeats")
    repeated = stored(_repeated(repeated, half).withColumnRenamed(half, "half"), "passage-repeats")
    earliest = repeated.groupBy("half", "stretch").agg(F.min("doc").alias("earliest"))
    stretches = stored(repeated.join(stored(earliest, "passage-earliest"), ["half", "stretch"]), "passage-stretches")
    spans = stretches.where("doc > earliest").select(
        "key", F.col("first").alias("start"), (F.col("first") + F.col("more") + window).alias("end")
    )

    # The earliest document stands for all with the same stretch; its windows are compared with the other stretches'.
    stretches = stretches.where("doc = earliest")
    open_spans = _repeated(stretches, "half")
    by_text = open_spans.groupBy("key").agg(F.collect_list(F.struct("half", "first", "more")).alias("spans"))
    windows = stored(_single_windows(texts.join(by_text, "key"), window), "passage-windows")
    earliest = windows.groupBy("half", "hash").agg(F.min("doc").alias("earliest"))
    single = windows.join(stored(earliest, "passage-earliest"), ["half", "hash"]).where("doc > earliest")
    spans = spans.unionByName(
        single.select("key", F.col("first").alias("start"), (F.col("first") + window).alias("end"))
    )
    return spans.distinct().groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each document without the passages that an earlier one has.

    A word goes if a run of ``window`` words around it also starts in a document
    with a smaller id.  ``kept`` joins the other words by blanks.  Null ids come
    last in the order; rows with the same id don't affect each other; null texts
    have no words.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
        F.struct(*row_keys(F.col(id_col), F.col(text_col))).alias("key"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    spans = stored(repeated_spans(texts, window), "passage-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            counts, removed, kept = [], [], []
            for text, found in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                words = text.split()
                if found:
                    depth = np.zeros(len(words) + 1, int)
                    np.add.at(depth, [s["start"] for s in found], 1)
                    np.add.at(depth, [s["end"] for s in found], -1)
                    stay = [word for word, gone in zip(words, np.cumsum(depth), strict=False) if not gone]
                else:
                    stay = words
                counts.append(len(words))
                removed.append(len(words) - len(stay))
                kept.append(b" ".join(stay))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, "int64"), pa.array(removed, "int64"), pa.array(kept, pa.binary())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    joined = texts.select("doc_id", "key", "text").join(spans, "key", "left").select("doc_id", "text", "spans")
    kind = texts.schema["doc_id"].dataType.simpleString()
    cleaned = joined.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept binary")
    return cleaned.withColumn("kept", F.col("kept").cast("string"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of the rest."""
    cleaned = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
