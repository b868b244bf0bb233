"""Byte-pair encoding and decoding of documents, word by word.

For tokenizers that drop white space, a document's ids are those of its words
in turn.  Each task keeps the ids of the words it has met, so a word is encoded
once and a document costs one lookup per word.

:class:`TrieEncoder` encodes new words together.  They form a trie, which is
walked depth first.  Every node gets the last token of its prefix's
encoding; as two adjacent tokens that would stay apart on their own also stay
apart in a longer word, that token is the only one that ends at the node and
goes with the last token before it.  Words with a common prefix thus share the
work on it, and a word's ids are read off backwards.
"""

from __future__ import annotations

import json
import math
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesqc.llm.common import in_chunks, read_table

#: Words whose encodings a task keeps; beyond it the store starts anew.
KEPT_WORDS = 400_000
#: Token pairs a task remembers to go together or not.
KEPT_PAIRS = 400_000
#: A word pattern and the steps before it, and what they come to for plain texts: printable ASCII and accented Latin letters.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMAL_STEPS = ("NFC", "Replace", "Lowercase")
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]*")
PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_definition(path: str) -> str:
    """The content of a tokenizer file, which tasks get with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def splits_words(config: dict) -> bool:
    """Whether the tokenizer drops white space, so that blanks only separate words."""
    steps = (config.get("pre_tokenizer") or {}).get("pretokenizers") or []
    return bool(steps) and steps[0]["type"] == "Split" and steps[0]["behavior"] == "Removed" and steps[0]["invert"]


def id_bytes(ids: Sequence[int]) -> bytes:
    """Ids as 32-bit integers in a row, which take less memory than a list."""
    return array("i", ids).tobytes()


class WordSplitter:
    """Encodes texts without blanks by the words that a tokenizer file cuts them into.

    Subclasses say how words are encoded; this class uses the tokenizer's own model.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.config = json.loads(definition)
        if not splits_words(self.config):
            raise ValueError("a tokenizer that drops white space is needed")
        tokenizer = Tokenizer.from_str(definition)
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._tokenize = tokenizer.model.tokenize
        self.added = {t["content"]: t["id"] for t in self.config["added_tokens"]}
        self._added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")" if self.added else r"(?!)()")
        steps = tuple(step["type"] for step in self.config["normalizer"].get("normalizers", []))
        pattern = self.config["pre_tokenizer"]["pretokenizers"][0]["pattern"]
        self._plain = steps == NORMAL_STEPS and pattern == {"Regex": WORDS}
        #: Byte symbols of the accented letters.
        self._symbols = {i: self._split(chr(i))[0][0] for i in range(0xDF, 0x100) if i != 0xF7} if self._plain else {}

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct words, given in the tokenizer's byte symbols; see :func:`id_bytes`."""
        return {word: id_bytes([token.id for token in self._tokenize(word)]) for word in words}

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Ids of texts without blanks; a piece may hold several words and added tokens."""
        parts: dict[str, list] = {}
        for piece in pieces:
            if self._plain and PLAIN.fullmatch(piece) and not self._added.search(piece):
                lower = piece.lower()
                words = PLAIN_WORDS.findall(lower)
                parts[piece] = words if lower.isascii() else [word.translate(self._symbols) for word in words]
                continue
            parts[piece] = found = []
            for text in self._added.split(piece):
                if text in self.added:
                    found.append(self.added[text])
                elif text:
                    found += [word for word, _ in self._split(self._normalize(text))]
        words: dict = {i: id_bytes([i]) for i in self.added.values()}
        words |= self.encode_words({p for found in parts.values() for p in found if isinstance(p, str)})
        return {piece: b"".join(map(words.__getitem__, found)) for piece, found in parts.items()}


class TrieEncoder(WordSplitter):
    """Encodes words by a tokenizer file with byte-level symbols and word-end marks."""

    def __init__(self, definition: str):
        super().__init__(definition)
        model = self.config["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError("a BPE tokenizer with word-end marks is needed")
        self.end = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.tokens = {i: t for t, i in (self.ids | self.added).items()}
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._parts = {left + right: (left, right) for left, right in reversed(pairs)}
        self._made = {token: self._ranks[parts] for token, parts in self._parts.items()}
        self._longest = max(map(len, self.ids))
        self._together: dict[tuple[str, str], bool] = {}

    def _is_alone(self, token: str) -> bool:
        """Whether the token is the encoding of its own text: its two parts are, and nothing else merges them earlier."""
        if token not in self._parts:
            return len(token.removesuffix(self.end)) == 1
        left, right = self._parts[token]
        return self._go_together(left, right, self._ranks[left, right])

    def _go_together(self, left: str, right: str, bound: float = math.inf) -> bool:
        """Whether the encoding of both texts in a row is these two tokens.

        The merges that made the tokens are undone, latest first.  The tokens
        stay apart unless the symbols that then meet at the border have a merge
        that comes before the one undone.  Equal merges run from the left.
        """
        while True:
            if self._ranks.get((left, right), math.inf) < bound:
                return False
            made_left, made_right = self._made.get(left, -1), self._made.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                bound, left = made_left, self._parts[left][1]
            else:
                bound, right = made_right + 0.5, self._parts[right][0]

    def _apart(self, left: str, right: str) -> bool:
        """:meth:`_go_together`, remembered."""
        if len(self._together) >= KEPT_PAIRS:
            self._together.clear()
        known = self._together[left, right] = self._go_together(left, right)
        return known

    def _last_token(self, text: str, size: int, lasts: list[str]) -> str:
        """The last token of the encoding of ``text``, of ``size`` symbols, from those of its prefixes."""
        ids, together = self.ids, self._together
        for start in range(max(0, len(text) - self._longest), size):
            if (token := text[start:]) in ids:
                if not start:
                    fits = self._is_alone(token)
                elif (fits := together.get((lasts[start], token))) is None:
                    fits = self._apart(lasts[start], token)
                if fits:
                    return token
        raise ValueError(f"no encoding ends {text!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct words, given in the tokenizer's byte symbols.

        The sorted words are the trie, listed depth first: going from one word
        to the next means going up to the end of their common prefix, whose
        states stay, and down again.
        """
        found: dict[str, bytes] = {}
        lasts = [""]  # lasts[d]: last token of the first d symbols of the current path
        previous = ""
        for word in sorted(words):
            depth, most = 0, min(len(word), len(previous)) - 1
            while depth < most and word[depth] == previous[depth]:
                depth += 1
            del lasts[depth + 1 :]
            for end in range(depth + 1, len(word)):
                lasts.append(self._last_token(word[:end], end, lasts))
            token = self._last_token(word + self.end, len(word), lasts)
            ids, at = [self.ids[token]], len(word) - len(token) + len(self.end)
            while at:
                token = lasts[at]
                ids.append(self.ids[token])
                at -= len(token)
            found[word] = id_bytes(ids[::-1])
            previous = word
        return found

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens joined by blanks, as the tokenizer has no decoder of its own."""
        return " ".join(map(self.tokens.__getitem__, ids))


class WordIds:
    """Ids of whole texts, from ids kept for the words a task has met."""

    def __init__(self, encode_pieces: Callable[[list[str]], Mapping[str, bytes]]):
        self._encode_pieces = encode_pieces
        self._kept: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """Ids of each text; words that are new are encoded together."""
        split = [(text or b"").split() for text in texts]
        if missing := set().union(*split) - self._kept.keys():
            if len(self._kept) + len(missing) > KEPT_WORDS:
                self._kept.clear()
                missing = set().union(*split)
            pieces = {word: word.decode("utf-8", "replace") for word in missing}
            ids = self._encode_pieces(list(set(pieces.values())))
            self._kept |= {word: ids[piece] for word, piece in pieces.items()}
        return [np.frombuffer(b"".join(map(self._kept.__getitem__, words)), "<i4") for words in split]


@cache
def _trie_encoder(definition: str) -> tuple[TrieEncoder, WordIds]:
    """One encoder per worker process."""
    encoder = TrieEncoder(definition)
    return encoder, WordIds(encoder.encode_pieces)


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded`` of every document.

    ``definition`` is the tokenizer file's content.  Null and empty texts have
    no ids and decode to an empty text; repeated rows give repeated results.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, words = _trie_encoder(definition)
        for batch in in_chunks(batches):
            ids = words.encode(batch["text"].to_pylist())
            ends = np.cumsum([0, *map(len, ids)], dtype="int32")
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                    pa.array([encoder.decode(x.tolist()) for x in ids], pa.string()),
                ],
                ["doc_id", "ids", "decoded"],
            )

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, with digests of its ids and of the text they decode to."""
    definition = tokenizer_definition(tokenizer_path())
    encoded = encode_documents(read_table(spark, data_dir, "documents"), definition)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
