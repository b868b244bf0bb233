r"""Conversations as training texts, with the tokens that a model should learn.

A conversation is rendered as one text, each turn between marks::

    <turn user>
    How warm was it?
    </turn>

The text is encoded once.  Token and turn spans are both in order, so a binary
search finds the tokens of each turn.

Texts can hold anything, marks included.  ``\|`` stands for nothing: it breaks
up marks within a text, and parts blanks at its ends from the line breaks around
it, so that no token belongs to a mark and a text at once.  A backslash is
doubled.  Both are undone when the conversation is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesqc.llm.byte_level import ByteLevelTokenizer
from seriesqc.llm.common import in_chunks

TURN_END = "\n</turn>\n"


def escaped(text: Column) -> Column:
    """Text that can stand between marks."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    broken = F.regexp_replace(doubled, "<(?=/?turn)", r"<\\|")
    edge = lambda pattern: F.when(broken.rlike(pattern), F.lit("\\|")).otherwise("")
    return F.concat(edge(r"(?U)\A\s"), broken, edge(r"(?U)\s\z"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(?:\||(.))", "$1")


@cache
def _tokenizer(definition: str) -> ByteLevelTokenizer:
    """One tokenizer per worker process."""
    return ByteLevelTokenizer(definition)


def format_conversations(turns: DataFrame, definition: str, learned_role: str = "assistant") -> DataFrame:
    """Render and encode the conversations of ``conv_id, turn, role, text``.

    ``definition`` is the content of a byte-level tokenizer's file.  Returns
    ``conv_id, text, ids, loss``: the rendered conversation, its token ids, and
    the ``start`` and ``end`` of the tokens of each text of ``learned_role``.

    Turns are in the order of ``turn``, then role and text; those without a
    number come last.  Null roles and texts count as empty, repeated rows are
    turns of their own.  Other columns are not read.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    row = F.struct(F.col("turn").isNull(), F.col("turn"), role.alias("role"), text.alias("text"))
    said = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    def parts(turn: Column) -> Column:
        # No line ends in ">" within a role.
        name = F.replace(escaped(turn["role"]), F.lit(">"), F.lit(">\\|"))
        start = F.concat(F.lit("<turn "), name, F.lit(">\n"))
        return F.struct(start.alias("start"), escaped(turn["text"]).alias("text"), (turn["role"] == learned_role).alias("learned"))

    marked = said.select("conv_id", F.transform("turns", parts).alias("turns"))
    whole = F.transform("turns", lambda t: F.concat(t["start"], t["text"], F.lit(TURN_END)))
    rendered = marked.select(
        "conv_id",
        F.array_join(whole, "").alias("text"),
        F.transform("turns", lambda t: F.octet_length(t["start"])).alias("starts"),
        F.transform("turns", lambda t: F.octet_length(t["text"])).alias("sizes"),
        F.transform("turns", lambda t: t["learned"]).alias("learned"),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in in_chunks(batches):
            found = [tokenizer.encode(text) for text in batch["text"].to_pylist()]
            ids = np.array([i for part in found for i in part], "int32")
            first = np.cumsum([0, *map(len, found)])
            token_ends = np.cumsum(tokenizer.sizes[ids])
            before, sizes, learned = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("starts", "sizes", "learned"))
            ends = np.cumsum(before + sizes + len(TURN_END)) - len(TURN_END)
            of = np.repeat(np.arange(batch.num_rows), np.diff(batch["sizes"].offsets.to_numpy()))
            spoken = learned & (sizes > 0)
            start = np.searchsorted(token_ends, (ends - sizes)[spoken], "right")
            end = np.searchsorted(token_ends, ends[spoken], "right")
            spans = pa.StructArray.from_arrays([pa.array((x - first[of[spoken]]).astype("int32")) for x in (start, end)], ["start", "end"])
            counts = np.append(0, np.cumsum(np.bincount(of[spoken], minlength=batch.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["conv_id"],
                    batch["text"],
                    pa.ListArray.from_arrays(pa.array(first.astype("int32")), pa.array(ids)),
                    pa.ListArray.from_arrays(pa.array(counts.astype("int32")), spans),
                ],
                ["conv_id", "text", "ids", "loss"],
            )

    kind = rendered.schema["conv_id"].dataType.simpleString()
    return rendered.mapInArrow(encode, f"conv_id {kind}, text string, ids array<int>, loss array<struct<start: int, end: int>>")


def read_turns(text: Column) -> Column:
    """``role`` and ``text`` of each turn of a rendered conversation."""
    turns = F.filter(F.split(text, TURN_END), lambda turn: turn != "")

    def read(turn: Column) -> Column:
        at = F.call_function("locate", F.lit(">\n"), turn)
        role = F.substring(turn, F.lit(len("<turn ") + 1), at - len("<turn ") - 1)
        return F.struct(unescaped(role).alias("role"), unescaped(F.substring(turn, at + 2, F.length(turn))).alias("text"))

    return F.transform(turns, read)


def learned_texts(formatted: DataFrame, definition: str) -> DataFrame:
    """Add ``learned``: what the tokens under the mask of each formatted conversation spell, all in a row."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokenizer(definition).tokens
        for batch in batches:
            texts = []
            for ids, spans in zip(batch["ids"], batch["loss"].to_pylist(), strict=True):
                ids = ids.values.to_numpy()
                texts.append(b"".join(tokens[i] for span in spans for i in ids[span["start"] : span["end"]].tolist()))
            yield batch.append_column("learned", pa.array(texts, pa.binary()).cast(pa.string()))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in formatted.schema.fields)
    return formatted.mapInArrow(decode, f"{columns}, learned string").withColumn("learned", unescaped(F.col("learned")))
