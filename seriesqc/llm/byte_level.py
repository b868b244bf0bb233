"""Byte-level BPE tokenizers whose tokens spell a text byte by byte."""

from __future__ import annotations

import json

import numpy as np

#: How byte-level tokenizers cut texts into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The visible character that stands for each byte in a vocabulary's entries."""
    visible = [b for b in range(256) if chr(b).isprintable() and b != 32]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelTokenizer:
    """Encodes texts by a tokenizer file's content; strings of special tokens count as plain text."""

    def __init__(self, definition: str):
        from tiktoken import Encoding

        config = json.loads(definition)
        vocabulary, merges = config["model"]["vocab"], config["model"]["merges"]
        made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        if config["normalizer"] or config["pre_tokenizer"]["type"] != "ByteLevel" or made != sorted(made):
            raise ValueError("a byte-level tokenizer with ids in the order of its merges is needed")
        symbols = byte_symbols()
        ranks = {bytes(map(symbols.__getitem__, token)): i for token, i in vocabulary.items()}
        #: Ids of a text.
        self.encode = Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        #: Bytes of each id, and how many they are.
        self.tokens = {i: token for token, i in ranks.items()}
        self.sizes = np.zeros(max(self.tokens) + 1, "int64")
        self.sizes[list(self.tokens)] = list(map(len, self.tokens.values()))
