"""Token ids in files: fixed-width bit packing with block offsets.

A file holds blocks of whole documents in ascending order of their ids.  Each id
takes as many bits as the largest id of the vocabulary needs.  A block lists its
documents and where each begins, so one document is unpacked alone, and a block
in one NumPy step.  The blocks are rows of a Parquet dataset: Spark commits them
once whatever fails, and any store that Spark writes to can hold them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesqc.llm.byte_level import byte_symbols
from seriesqc.llm.common import in_chunks, read_table
from seriesqc.llm.tokens import PLAIN, WordIds, WordSplitter, splits_words, tokenizer_definition, tokenizer_path
from seriesqc.session import run_folder

#: Ids after which a block ends with the document at hand.
BLOCK_IDS = 1 << 18
#: Words of plain texts in lower case, one text a line.
WORDS_OF_LINES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\na-z0-9ß-öø-ÿ]+")


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids below ``2**bits`` in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` on, reading only their bytes."""
    first, last = start * bits, (start + count) * bits
    part = np.frombuffer(data, np.uint8)[first // 8 : -(-last // 8)]
    if bits in (8, 16, 32):
        return part.view(f"<u{bits // 8}").astype("<u4")
    cells = np.zeros((count, 32), np.uint8)
    cells[:, :bits] = np.unpackbits(part, bitorder="little")[first % 8 :][: count * bits].reshape(count, bits)
    return np.packbits(cells, axis=1, bitorder="little").view("<u4").ravel()


def id_bits(definition: str) -> int:
    """Bits that the largest id of a tokenizer needs."""
    config = json.loads(definition)
    return max([*config["model"]["vocab"].values(), *(t["id"] for t in config["added_tokens"])]).bit_length()


class JoinedWords(WordSplitter):
    """Encodes many plain pieces in one call, as lines of words with a blank after each.

    A blank stands for the end of a word, which no word holds itself.
    """

    def __init__(self, definition: str):
        from tiktoken import Encoding

        super().__init__(definition)
        model = self.config["model"]
        symbols, end = byte_symbols(), model.get("end_of_word_suffix") or ""
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        self._joined = self._plain and bool(end) and merged == sorted(merged)
        if not self._joined:
            return
        ranks = {}
        for token, i in model["vocab"].items():
            if token not in self.added:
                text = token.removesuffix(end)
                ranks[bytes(map(symbols.__getitem__, text)) + b" " * (text != token)] = i
        self._sizes = np.zeros(max(ranks.values()) + 1, "int64")
        self._sizes[list(ranks.values())] = list(map(len, ranks))
        self._encode_marked = Encoding("words", pat_str=r"[^ \n]+ ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        plain, others = [], []
        for piece in pieces:
            easy = self._joined and PLAIN.fullmatch(piece) and not self._added.search(piece)
            (plain if easy else others).append(piece)
        found = super().encode_pieces(others)
        if plain:
            marked = WORDS_OF_LINES.sub(r"\g<0> ", "\n".join(plain).lower() + "\n")
            ids = np.array(self._encode_marked(marked), "<i4")
            lines = np.flatnonzero(np.frombuffer(marked.encode(), np.uint8) == ord("\n"))
            ends = np.searchsorted(np.cumsum(self._sizes[ids]), lines - np.arange(len(lines))) + 1
            data, ends = ids.tobytes(), (ends * 4).tolist()
            found |= {piece: data[start:end] for piece, start, end in zip(plain, [0, *ends], ends)}
        return found


@cache
def _encode(definition: str):
    """A function from texts to their ids, one per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if splits_words(json.loads(definition)):
        return WordIds(JoinedWords(definition).encode_pieces).encode
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def whole(texts: list[bytes | None]) -> list[np.ndarray]:
        found = tokenizer.encode_batch([(t or b"").decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [np.array(encoding.ids, "<i4") for encoding in found]

    return whole


def write_token_ids(docs: DataFrame, path: str, definition: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Encode ``doc_id, text`` and write the ids, each document followed by ``end_id``, to the new folder ``path``.

    Documents without an id come first; null texts count as empty, repeated
    rows are written as often as they occur.
    """
    bits = max(id_bits(definition), end_id.bit_length())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encode(definition), np.array([end_id], "<i4")
        names, ids, size, before, part = [], [], 0, 0, None

        def packed() -> pa.RecordBatch:
            starts = np.cumsum([0, *map(len, ids)])
            row = {
                "part": part,
                "before": before,
                "doc_ids": names,
                "starts": starts.tolist(),
                "bits": bits,
                "data": pack_bits(np.concatenate(ids), bits),
            }
            return pa.RecordBatch.from_pylist([row], layout)

        for batch in in_chunks(batches):
            layout = pa.schema(
                [
                    ("part", pa.int32()),
                    ("before", pa.int64()),
                    ("doc_ids", pa.list_(batch.schema.field("doc_id").type)),
                    ("starts", pa.list_(pa.int32())),
                    ("bits", pa.int32()),
                    ("data", pa.binary()),
                ]
            )
            part = batch["part"][0].as_py()
            for name, found in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist()), strict=True):
                names.append(name)
                ids.append(np.concatenate([found, end]))
                size += len(ids[-1])
                if size >= block_ids:
                    yield packed()
                    names, ids, size, before = [], [], 0, before + size
        if ids:
            yield packed()

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    ordered = texts.repartitionByRange(F.col("doc_id"), F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(
        pack, f"part int, before long, doc_ids array<{kind}>, starts array<int>, bits int, data binary"
    ).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """Documents of a token file: ``doc_id``, ``start`` (ids of all documents before) and ``ids``.

    ``ids`` is an array, or with ``as_bytes`` the ids as little-endian unsigned
    32-bit integers in a row.  Blocks are unpacked where they are read.
    """
    blocks = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.groupBy("part").agg(F.sum(F.element_at("starts", -1).cast("long")).alias("size"))
    parts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before_part"))
    placed = blocks.join(F.broadcast(parts), "part").withColumn("before", F.col("before") + F.col("before_part"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(batch.num_rows):
                at = {name: batch[name][block] for name in batch.schema.names}
                starts = np.array(at["starts"].as_py(), "<i4")
                ids = unpack_bits(at["data"].as_py(), at["bits"].as_py(), 0, int(starts[-1]))
                if as_bytes:
                    buffers = [None, pa.py_buffer(starts * 4), pa.py_buffer(ids)]
                    lists = pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers)
                else:
                    lists = pa.ListArray.from_arrays(pa.array(starts), pa.array(ids.view("<i4")))
                yield pa.RecordBatch.from_arrays(
                    [
                        at["doc_ids"].values,
                        pa.array(starts[:-1].astype("int64") + at["before"].as_py()),
                        lists,
                    ],
                    ["doc_id", "start", "ids"],
                )

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return placed.drop("part", "before_part").mapInArrow(unpack, f"doc_id {kind}, start long, ids {'binary' if as_bytes else 'array<int>'}")


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to a token file and describe each document as read back from it."""
    path = run_folder(spark, "token-ids")
    definition = tokenizer_definition(tokenizer_path())
    write_token_ids(read_table(spark, data_dir, "documents"), path, definition, end_id=1)

    length = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read_token_ids(spark, path, as_bytes=True).select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"))
