"""A quality classifier: a generalised additive model with pairwise interactions.

A document's score is a sum of table lookups, one per feature and one per chosen
pair of features, put through a logistic function.  The tables are learnt by
cyclic boosting: in turn, each feature gets a tree of two levels that fits what
the sum so far leaves over, and the tree is added to the feature's table.  Then
the pairs that explain most of the rest are boosted the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesqc.llm.common import read_table

#: Labelled documents the model is fitted on at most, taken by a hash of their ids.
MOST_LABELLED = 40_000
#: Documents at or above this score count as good.
THRESHOLD = 0.3

FEATURES = (
    "words",
    "word_length",
    "distinct_words",
    "repeated_words",
    "capitals",
    "digits",
    "pipes",
    "exclamations",
    "symbols",
    "punctuation",
    "line_length",
    "distinct_lines",
    "longest_word",
)
_KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "pipes": b"|",
    "exclamations": b"!",
    "symbols": b"#$%&*+<=>@\\^_`{}~",
    "punctuation": b".,;:?\"'()[]-/",
}


def text_features(text: bytes | None) -> list[float]:
    """The features of one text, all of them shares or logarithms; an empty text has zeros."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line]
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    share = {kind: float(counts[list(letters)].sum()) / n for kind, letters in _KINDS.items()}
    return [
        np.log1p(n),
        len(text) / n,
        len(set(words)) / n**0.9,
        repeated / n,
        *share.values(),
        np.log1p(n / max(len(lines), 1)),
        len(set(lines)) / max(len(lines), 1),
        np.log1p(max(map(len, words))),
    ]


def feature_matrix(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in texts], float).reshape(-1, len(FEATURES))


@dataclass
class AdditiveModel:
    """``edges[f]`` cut feature ``f`` into bins; ``tables[f]`` and ``pairs[f, g]`` hold what each bin adds."""

    edges: list[np.ndarray]
    intercept: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        b = self.bins(x)
        total = np.full(len(x), self.intercept)
        for f, table in enumerate(self.tables):
            total += table[b[:, f]]
        for (f, g), table in self.pairs.items():
            total += table[b[:, f], b[:, g]]
        return 1 / (1 + np.exp(-total))


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Where to cut a row of bins in two so that one value each fits best, and the gain."""
    left, left_weight = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1] + 1.0
    right, right_weight = gradient.sum() - left, weight.sum() - left_weight + 2.0
    gains = left**2 / left_weight + right**2 / right_weight
    return (float(gains.max()), int(gains.argmax()) + 1) if len(gains) else (0.0, 0)


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The values of a tree of two levels over a row of bins."""
    value = np.zeros(len(gradient))
    _, middle = _best_cut(gradient, weight)
    for start, end in ((0, middle), (middle, len(gradient))):
        _, cut = _best_cut(gradient[start:end], weight[start:end])
        for part in (slice(start, start + cut), slice(start + cut, end)):
            value[part] = gradient[part].sum() / (weight[part].sum() + 1.0)
    return value


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that cuts a table of bins by row and each side by column; also its gain."""
    value, gain = np.zeros_like(gradient), 0.0
    _, middle = _best_cut(gradient.sum(1), weight.sum(1))
    for rows in (slice(0, middle), slice(middle, None)):
        g, w = gradient[rows].sum(0), weight[rows].sum(0)
        _, cut = _best_cut(g, w)
        for columns in (slice(0, cut), slice(cut, None)):
            total, count = g[columns].sum(), w[columns].sum() + 1.0
            value[rows, columns] = total / count
            gain += total**2 / count
    return gain, value


def fit(
    x: np.ndarray, y: np.ndarray, bins: int = 48, rounds: int = 150, pairs: int = 4, rate: float = 0.15
) -> AdditiveModel:
    """Learn the tables from features and labels 0 or 1.

    Without rows every score is one half, with one label it stays near it.
    """
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(x[:, f], quantiles)) if len(x) else np.zeros(0) for f in range(x.shape[1])]
    model = AdditiveModel(edges, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    model.tables = [np.zeros(len(e) + 1) for e in edges]
    if not len(x):
        return model
    b = model.bins(x)
    total = np.full(len(x), model.intercept)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            step = rate * _tree(*(np.bincount(b[:, f], r, len(table)) for r in rest()))
            table += step
            total += step[b[:, f]]

    def grid(f: int, g: int) -> list[np.ndarray]:
        shape = len(model.tables[f]), len(model.tables[g])
        return [np.bincount(b[:, f] * shape[1] + b[:, g], r, shape[0] * shape[1]).reshape(shape) for r in rest()]

    gains = {pair: _pair_tree(*grid(*pair))[0] for pair in combinations(range(x.shape[1]), 2)}
    model.pairs = {p: np.zeros_like(grid(*p)[0]) for p in sorted(gains, key=gains.get, reverse=True)[:pairs]}
    for _ in range(rounds // 3):
        for (f, g), table in model.pairs.items():
            step = rate * _pair_tree(*grid(f, g))[1]
            table += step
            total += step[b[:, f], b[:, g]]
    return model


def held_out(doc_id: Column) -> Column:
    """One document in five, never used for fitting; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> AdditiveModel:
    """Fit on at most ``most`` labelled documents that aren't held out.

    ``labels`` has ``doc_id, quality``; null labels and ids are left out.  The
    features of the chosen documents, a few numbers each, come to the driver.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(most)

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = pd.DataFrame(feature_matrix(frame["text"]), columns=list(FEATURES))
            yield x.assign(quality=frame["quality"].to_numpy(float))

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    labelled = texts.join(F.broadcast(chosen), "doc_id").select("text", "quality")
    schema = ", ".join(f"{name} double" for name in (*FEATURES, "quality"))
    found = labelled.mapInPandas(features, schema).toPandas().sort_values([*FEATURES, "quality"]).to_numpy(float)
    return fit(found[:, :-1], found[:, -1])


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """The model's score of a text column; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(feature_matrix(texts)))

    return score(text.cast("binary"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that the model, fitted on those with labels, scores at ``threshold`` or above."""
    return docs.where(quality_score(fit_quality(docs, labels), F.col("text")) >= threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was kept out of the fit."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
