"""Finding secrets with regular expressions behind a trigram index.

A text can match a rule only if it holds certain trigrams; ``token\\s*=`` needs
``tok``, ``oke`` and ``ken``.  Each rule's Boolean trigram query is derived from
its regular expression.  A task indexes the trigrams of the documents at hand,
intersects and unites their postings as the query says, and runs the regular
expression on the documents that remain.  A rule without such trigrams is run on
every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesqc.llm.common import in_chunks, read_table

#: Literal texts that a query follows in parallel, and members of a character class it spells out.
MOST_TEXTS, MOST_MEMBERS = 64, 8


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    flags: int = re.ASCII


#: Assignments of secrets, access keys and long hexadecimal texts.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        group=2,
        flags=re.ASCII | re.IGNORECASE,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Published formats of keys and tokens.
FORMAT_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[sr]k_live_[A-Za-z0-9]{24,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + FORMAT_RULES

#: A query: alternatives of trigrams that must all occur, and all of these conditions must hold.
Query = tuple[frozenset[frozenset[str]], ...]


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that every text with a match of ``pattern`` holds."""
    texts, conditions = _walk(_parser.parse(pattern), [""])
    return tuple(dict.fromkeys(conditions + _condition(texts)))


def _condition(texts: list[str]) -> list[frozenset[frozenset[str]]]:
    """One of ``texts`` occurs; says nothing if one of them is shorter than a trigram."""
    if min(map(len, texts)) < 3:
        return []
    return [frozenset(frozenset(t[i : i + 3].lower() for i in range(len(t) - 2)) for t in texts)]


def _walk(nodes, texts: list[str]) -> tuple[list[str], list]:
    """Extend the literal ``texts`` that end here by the nodes; also the conditions met on the way."""
    conditions: list = []

    def end() -> None:
        nonlocal texts
        conditions.extend(_condition(texts))
        texts = [""]

    for kind, value in nodes:
        options = _literals(kind, value)
        if options is not None and len(texts) * len(options) <= MOST_TEXTS:
            texts = ["".join(p) for p in product(texts, options)]
            continue
        end()
        if options is not None:
            texts = options
        elif kind is op.SUBPATTERN:
            texts, more = _walk(value[-1], texts)
            conditions += more
        elif kind is op.MAX_REPEAT and value[0]:
            texts, more = _walk(value[-1], texts)
            conditions += more
            end()
    return texts, conditions


def _literals(kind, value) -> list[str] | None:
    """All texts that a node matches, if they are few."""
    if kind is op.LITERAL:
        return [chr(value)]
    if kind is op.AT:
        return [""]
    if kind is op.IN and len(value) <= MOST_MEMBERS and all(k is op.LITERAL for k, _ in value):
        return [chr(v) for _, v in value]
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])
    if kind is op.BRANCH:
        branches = [_sequence(branch) for branch in value[1]]
        found = None if None in branches else [t for branch in branches for t in branch]
        return found if found and len(found) <= MOST_TEXTS else None
    if kind is op.MAX_REPEAT and value[1] != op.MAXREPEAT and value[1] <= 8 and (once := _sequence(value[2])):
        if len(once) ** value[1] <= MOST_TEXTS:
            return ["".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)]
    return None


def _sequence(nodes) -> list[str] | None:
    texts = [""]
    for kind, value in nodes:
        options = _literals(kind, value)
        if options is None or len(texts) * len(options) > MOST_TEXTS:
            return None
        texts = ["".join(p) for p in product(texts, options)]
    return texts


class TrigramIndex:
    """Which of some texts hold each of the trigrams that queries ask for."""

    def __init__(self, queries: Sequence[Query]):
        wanted = {t for query in queries for condition in query for texts in condition for t in texts}
        self._rows = {t: i for i, t in enumerate(sorted(wanted))}
        self._row_of = np.full(1 << 24, -1, np.int16)
        for trigram, row in self._rows.items():
            self._row_of[int.from_bytes(trigram.encode("latin-1"), "big")] = row

    def postings(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row for each trigram, a column for each text: whether it occurs."""
        joined = np.frombuffer(b"\0\0".join([*texts, b""]).lower(), np.uint8)
        ends = np.cumsum([len(t) + 2 for t in texts])
        codes = joined[:-2].astype(np.int32) << 16
        codes |= joined[1:-1].astype(np.int32) << 8
        codes |= joined[2:]
        rows = self._row_of[codes]
        places = np.flatnonzero(rows >= 0)
        found = np.zeros((len(self._rows) or 1, len(texts)), bool)
        found[rows[places], np.searchsorted(ends, places, side="right")] = True
        return found

    def candidates(self, query: Query, postings: np.ndarray) -> np.ndarray:
        """The texts that meet a query; all of them if it asks for nothing."""
        chosen = np.ones(postings.shape[1], bool)
        for condition in query:
            chosen &= reduce(np.logical_or, (postings[[self._rows[t] for t in texts]].all(axis=0) for texts in condition))
        return np.flatnonzero(chosen)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, spans`` for every document; null texts count as empty.

    ``spans`` lists ``kind, start, end`` in code points, end exclusive, by start
    and then in the order of the rules.  Matches of one rule don't overlap,
    those of two rules may.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [trigram_query(rule.pattern) for rule in rules]
        patterns = [re.compile(rule.pattern, rule.flags) for rule in rules]
        index = TrigramIndex(queries)
        for batch in in_chunks(batches):
            data = [text or b"" for text in batch["text"].to_pylist()]
            postings = index.postings(data)
            texts = [text.decode("utf-8", "replace") for text in data]
            found: list[list] = [[] for _ in texts]
            for order, (rule, pattern, query) in enumerate(zip(rules, patterns, queries, strict=True)):
                for at in index.candidates(query, postings):
                    for match in pattern.finditer(texts[at]):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            found[at].append((match.start(), order, match.end()))
            spans = [[(rules[order].kind, start, end) for start, order, end in sorted(x)] for x in found]
            rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in x] for x in spans]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int>>")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    parts = ("kind", "start", "end")
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", *[s[p].cast("string") for p in parts])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, and where they are."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]
    return found.select(
        "doc_id",
        *[F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(_listed(_of_kinds(*kinds)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
