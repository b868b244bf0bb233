"""Alignment of two tokenizers' tokens over the same texts.

A byte-level BPE tokenizer (A) and a piece tokenizer with byte fallback (B) cut
the same bytes differently.  Tokens that overlap are linked; where tokens of
both end at the same byte, the text is cut into groups.

All documents of a batch are merged in lockstep.  One vector holds where each
document stands in its A tokens and one where it stands in its B tokens.  Each
step links the two tokens at hand, notes a cut if they end together, and moves
on in whichever ends first; finished documents leave the vectors.  Long
documents take part as several stretches, so that none keeps the others waiting.

How well a link fits the corpus takes counts over all documents.  Each block of
documents lists its different id pairs once, gets their counts back, and scores
its own documents: only pairs of whole blocks are shuffled, and no table of all
pairs is held anywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesqc.llm.byte_level import ByteLevelTokenizer
from seriesqc.llm.common import in_chunks, read_table, stored
from seriesqc.llm.tokens import tokenizer_definition, tokenizer_path

#: A tokens that a document, or a stretch of a long one, has at most in the lockstep.
STRETCH = 128
#: Links after which a block ends with the document at hand.
BLOCK_LINKS = 1 << 21
#: Characters of the words whose tokens a task keeps; beyond them it starts anew.
KEPT_CHARACTERS = 1 << 23
#: Neither tokenizer has tokens that go on from a visible character to a blank, so words are encoded once each.
BLANK, WORD_ENDS = re.compile(" "), re.compile(r"(?<=\S) ")
#: Where white space comes before a blank, the two belong together.
WIDE_BLANK = re.compile(r"\s ")


class TokenPair:
    """Both tokenizers, with the number of bytes of each token."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        byte_level = ByteLevelTokenizer(byte_tokenizer)
        self._a = byte_level.encode
        self._b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("a piece tokenizer with blanks only at the start of its pieces is needed")
        self._bytes = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.a_sizes = byte_level.sizes
        self.b_sizes = np.array(list(map(len, self._bytes)), "int64")
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._characters = 0
        self._spelt = np.zeros(0, bool)
        #: For A and B: the ids of all words in a row, and where each word's begin.
        self._ids = [np.zeros(0, "int64")] * 2
        self._starts = [np.zeros(1, "int64")] * 2

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words, each after a blank, and whether the pieces spell the word."""
        found = [self._a(" " + word) for word in words], self._b.encode(words, num_threads=1)
        # An empty word is the blank before it.
        found[1][:] = [ids or [self._b.piece_to_id("▁")] for ids in found[1]]
        spelt = [b"".join(map(self._bytes.__getitem__, b)) == b" " + word.encode() for word, b in zip(words, found[1], strict=True)]
        self._spelt = np.append(self._spelt, spelt)
        for side, ids in enumerate(found):
            ends = self._starts[side][-1] + np.cumsum(list(map(len, ids)))
            self._starts[side] = np.append(self._starts[side], ends)
            self._ids[side] = np.append(self._ids[side], np.fromiter(chain.from_iterable(ids), "int64"))
        self._places.update(zip(words, range(len(self._places), len(self._spelt)), strict=True))
        self._characters += sum(map(len, words))

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """A's and B's ids of all texts in a row, each text after a blank, and how many are each text's.

        Empty texts and those that the pieces don't spell have none.
        """
        split = [(WORD_ENDS if WIDE_BLANK.search(" " + text) else BLANK).split(text) if text else [] for text in texts]
        if self._characters > KEPT_CHARACTERS:
            self._forget()
        if new := set().union(*split) - self._places.keys():
            self._learn(list(new))
        words = np.fromiter(map(self._places.__getitem__, chain.from_iterable(split)), "int64")
        of = np.repeat(np.arange(len(texts)), list(map(len, split)))
        unspelt = np.bincount(of[~self._spelt[words]], minlength=len(texts)) > 0
        words, of = words[~unspelt[of]], of[~unspelt[of]]
        out = []
        for ids, starts in zip(self._ids, self._starts, strict=True):
            counts = starts[words + 1] - starts[words]
            ends = np.cumsum(counts)
            places = np.arange(counts.sum()) + np.repeat(starts[words] - ends + counts, counts)
            out.append((ids[places], np.bincount(of, counts, len(texts)).astype("int64")))
        return out


@cache
def _token_pair(byte_tokenizer: str, piece_model: bytes) -> TokenPair:
    """One pair of tokenizers per worker process."""
    return TokenPair(byte_tokenizer, piece_model)


def merge(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links and cuts of texts that lie one after another.

    Takes the bytes at which tokens end, and the A token that each text starts
    with.  Returns the A and B tokens of all links, and those of all cuts.
    """
    if not len(a_ends):
        return (np.zeros(0, "int64"),) * 4
    counts = np.diff(starts, append=len(a_ends))
    pieces = -(-counts // STRETCH)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    a = np.repeat(starts, pieces) + nth * STRETCH
    stop = np.append(a[1:], len(a_ends))
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), side="right")
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        a_end, b_end = a_ends[a], b_ends[b]
        together = a_end == b_end
        cuts.append((a[together], b[together]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(np.concatenate(x) for found in (links, cuts) for x in zip(*found, strict=True))


@cache
def _numerals(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of 0 to ``count`` - 1 as the lowest bytes of an integer, and how many there are."""
    digits = np.arange(count).astype("S8")
    return digits.view("<u8"), np.char.str_len(digits).astype("uint64")


def written_groups(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``.

    ``a_last`` and ``b_last`` mark the tokens that end a group, ``ends`` counts
    the B tokens up to the end of each text.
    """
    a_before, b_before = (np.append(0, np.flatnonzero(last) + 1) for last in (a_last, b_last))
    a_place = np.arange(len(a)) + b_before[np.cumsum(a_last) - a_last]
    b_place = np.arange(len(b)) + a_before[np.cumsum(b_last) - b_last + 1]
    b_sign = np.where(b_last, ord(";"), ord(",")).astype("uint64")
    b_sign[ends[np.diff(ends, prepend=0) > 0] - 1] = 0
    digits, sizes = _numerals(1 << 17)
    written, lengths = np.empty(len(a) + len(b), "<u8"), np.empty(len(a) + len(b), "int64")
    for ids, place, sign in ((a, a_place, np.where(a_last, ord("|"), ord(",")).astype("uint64")), (b, b_place, b_sign)):
        written[place] = digits[ids] | sign << (sizes[ids] * np.uint64(8))
        lengths[place] = sizes[ids] + (sign > 0)
    signs = written.view(np.uint8)
    after = np.append(0, np.cumsum(lengths))[np.append(0, b_place + 1)[np.append(0, ends)]]
    return pa.StringArray.from_buffers(len(ends), pa.py_buffer(after.astype("int32")), pa.py_buffer(signs[signs != 0]))


class _Block:
    """Links of the documents at hand, by id pair."""

    def __init__(self):
        self.links: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []

    def packed(self) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """The different pairs, how many documents hold each, and each document's links as places in that list."""
        links, sizes = np.concatenate(self.links), np.concatenate(self.sizes)
        ends = np.cumsum(sizes)
        first = np.append(True, links[1:] != links[:-1])[: len(links)]
        first[(ends - sizes)[sizes > 0]] = True
        pairs, held = np.unique(links[first], return_counts=True)
        places = np.searchsorted(pairs, links).astype("<i4")
        steps = np.diff(places, prepend=np.int32(0)).astype("<i4")
        steps[(ends - sizes)[sizes > 0]] = places[(ends - sizes)[sizes > 0]]
        codec = pa.Codec("zstd")
        return pairs, held, [codec.compress(steps[e - s : e], asbytes=True) for e, s in zip(ends, sizes, strict=True)]


def _aligned(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, id_col: str, text_col: str) -> DataFrame:
    """One row per document, and after those of a block one with the block's pairs."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _token_pair(byte_tokenizer, piece_model)
        block, waiting, size, number = _Block(), [], 0, 0

        def finished() -> Iterator[pa.RecordBatch]:
            pairs, held, links = block.packed()
            at = 0
            for columns in waiting:
                count = len(columns[0])
                own = pa.array(links[at : at + count], pa.binary())
                nothing = [pa.nulls(count, t) for t in (pa.list_(pa.int64()), pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(count, number, "int32")), *columns, own, *nothing], names)
                at += count
            empty = [pa.nulls(1, column.type) for column in waiting[0]]
            lists = [pa.array([pairs]), pa.array([held.astype("int32")])]
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *empty, pa.nulls(1, pa.binary()), *lists], names)

        names = ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "pairs", "held"]
        for batch in in_chunks(batches, 1 << 20):
            (a, n_a), (b, n_b) = tokenizers.encode(batch["text"].to_pylist())
            starts = (np.cumsum(n_a) - n_a)[n_a > 0]
            link_a, link_b, cut_a, cut_b = merge(np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b]), starts)
            a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
            a_last[cut_a], b_last[cut_b] = True, True
            of = np.repeat(np.arange(len(n_a)), n_a)
            n_links, n_groups = (np.bincount(of[x], minlength=len(n_a)) for x in (link_a, cut_a))
            # One number for document, A id and B id sorts the links of all documents at once.
            keys = np.sort(of[link_a] << 42 | a[link_a] << 21 | b[link_b])
            block.links.append(keys & ((1 << 42) - 1))
            block.sizes.append(n_links)
            groups = written_groups(a, b, a_last, b_last, np.cumsum(n_b))
            waiting.append([batch["doc_id"], *map(pa.array, (n_a, n_b, n_groups, n_links)), groups])
            size += len(keys)
            if size >= BLOCK_LINKS:
                yield from finished()
                block, waiting, size, number = _Block(), [], 0, number + 1
        if waiting:
            yield from finished()

    columns = f"block int, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string"
    return texts.mapInArrow(align, f"{columns}, links binary, pairs array<long>, held array<int>")


def align_documents(
    docs: DataFrame,
    byte_tokenizer: str,
    piece_model: bytes,
    outputs: Mapping[str, Column] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer, given by their files' contents.

    Returns for every row ``doc_id``, its tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose id pair is in as many documents as any
    pair with the same A id) and ``count_sum`` (over the links, how many
    documents hold the pair linked), and the ``outputs``: expressions of the
    column ``groups``, which spells the groups as ``a1,a2|b1;a3|b2,b3``, by
    default that column itself.

    Texts that are null or empty, and those that the tokens don't spell byte by
    byte, have no tokens.  Repeated rows give repeated results, and each counts
    as a document.  Other columns of ``docs`` are not read.
    """
    outputs = outputs if outputs is not None else {"groups": F.col("groups")}
    aligned = _aligned(docs, byte_tokenizer, piece_model, id_col, text_col)
    numbers = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    block = F.struct(F.spark_partition_id().alias("part"), "block").alias("block")
    kept = [value.alias(name) for name, value in outputs.items()]
    aligned = stored(aligned.select(block, *numbers, *kept, "links", "pairs", "held"), "alignment")

    listed = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "found"))
    listed = listed.select("block", "place", F.col("found.pairs").alias("pair"), F.col("found.held").alias("held"))
    counts = stored(listed.groupBy("pair").agg(F.sum("held").alias("count")), "alignment-counts")
    first = F.shiftright("pair", 21)
    most = counts.groupBy(first.alias("a")).agg(F.max("count").alias("most"))
    counts = stored(counts.join(most, first == F.col("a")).select("pair", "count", (F.col("count") == F.col("most")).alias("best")), "alignment-best")
    facts = listed.join(counts, "pair").select(F.col("block").alias("home"), "place", "count", "best")

    rows = aligned.where("pairs is null").drop("pairs", "held")
    result = [*numbers, "n_best", "count_sum", *outputs]

    def score(documents: pa.Table, facts: pa.Table) -> pa.Table:
        """Look up the links of a block's documents."""
        order = np.argsort(facts["place"].to_numpy())
        count, best = facts["count"].to_numpy()[order], facts["best"].to_numpy()[order]
        codec = pa.Codec("zstd")
        n_best, count_sum = [], []
        for links, size in zip(documents["links"], documents["n_links"].to_pylist(), strict=True):
            steps = np.frombuffer(codec.decompress(links.as_buffer(), size * 4), "<i4") if size else np.zeros(0, "int32")
            places = np.cumsum(steps)
            n_best.append(int(best[places].sum()) if size else 0)
            count_sum.append(int(count[places].sum()) if size else 0)
        table = documents.append_column("n_best", pa.array(n_best, pa.int64()))
        return table.append_column("count_sum", pa.array(count_sum, pa.int64())).select(result)

    fields = {f.name: f.dataType.simpleString() for f in rows.schema.fields} | {"n_best": "bigint", "count_sum": "bigint"}
    kind = ", ".join(f"`{name}` {fields[name]}" for name in result)
    return rows.groupBy("block").cogroup(facts.groupBy("home")).applyInArrow(score, kind)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens match over every document, with a digest of the groups they form."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return align_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_definition(tokenizer_path("byte_bpe_50k.json")),
        read_model(tokenizer_path("piece_bpe_32k.model")),
        outputs={"groups_sha256": digest},
    )
