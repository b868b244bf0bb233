"""Day bitmaps: a series-year's days folded into six 64-bit words, and their decoding.

Bit ``i`` of word ``i // 64`` is set when day-of-year ``i`` (0 = January 1)
holds what is being tracked (a valid value, or any row).  The bitmaps are
built with Spark's ``bit_or`` aggregate; decoding them into runs of unset days
is a vectorised NumPy step run as an Arrow-batched pandas UDF over the small
aggregated table (one row per series-year or per series), never over
observation rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

WORDS = 6  # 6 x 64 bits cover the 366 days of a leap year

# The decoders are shipped to Python workers by value, so executors run them
# without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _is_leap(years: np.ndarray) -> np.ndarray:
    return ((years % 4 == 0) & (years % 100 != 0)) | (years % 400 == 0)


def _unpack(words: np.ndarray) -> np.ndarray:
    """(n, 6) int64 words -> (n, 384) bool bits, bit i of the year at column i."""
    as_bytes = words.astype("<i8").view(np.uint8).reshape(len(words), WORDS * 8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little").astype(bool)


def zero_runs(bits: np.ndarray, lengths: np.ndarray):
    """Runs of unset positions in each row's first ``lengths[r]`` positions.

    Returns row index, start position and length of every run, ordered by row
    then start.
    """
    n, width = bits.shape
    pos = np.arange(width)
    inside = pos[None, :] < lengths[:, None]
    free = (~bits) & inside
    padded = np.zeros((n, width + 2), dtype=np.int8)
    padded[:, 1:-1] = free
    edges = np.diff(padded, axis=1)
    r_start, c_start = np.nonzero(edges == 1)
    r_end, c_end = np.nonzero(edges == -1)
    return r_start, c_start, c_end - c_start


def _words_frame(ws: list[pd.Series]) -> np.ndarray:
    return np.stack([w.fillna(0).to_numpy(dtype=np.int64) for w in ws], axis=1)


_SUMMARY = T.StructType(
    [
        T.StructField("set_days", T.IntegerType()),
        T.StructField("max_gap", T.IntegerType()),
        T.StructField("gap_offset", T.IntegerType()),
    ]
)


@pandas_udf(_SUMMARY)
def _year_summary(year: pd.Series, w0: pd.Series, w1: pd.Series, w2: pd.Series, w3: pd.Series,
                  w4: pd.Series, w5: pd.Series) -> pd.DataFrame:
    # A null year has no dated rows, hence no bits; any year length decodes it.
    years = year.fillna(1).to_numpy(dtype=np.int64)
    bits = _unpack(_words_frame([w0, w1, w2, w3, w4, w5]))
    lengths = np.where(_is_leap(years), 366, 365)
    set_days = (bits & (np.arange(bits.shape[1])[None, :] < lengths[:, None])).sum(axis=1)
    rows, starts, runs = zero_runs(bits, lengths)
    best = np.zeros(len(years), dtype=np.int64)
    offset = np.full(len(years), -1, dtype=np.int64)
    if len(rows):
        # Longest run per row, earliest start on ties: sort by row, -length, start.
        order = np.lexsort((starts, -runs, rows))
        first = np.ones(len(order), dtype=bool)
        first[1:] = rows[order][1:] != rows[order][:-1]
        pick = order[first]
        best[rows[pick]] = runs[pick]
        offset[rows[pick]] = starts[pick]
    return pd.DataFrame(
        {
            "set_days": set_days.astype(np.int32),
            "max_gap": best.astype(np.int32),
            "gap_offset": offset.astype(np.int32),
        }
    )


_RUNS = T.StructType(
    [
        T.StructField("offsets", T.ArrayType(T.IntegerType())),
        T.StructField("lengths", T.ArrayType(T.IntegerType())),
    ]
)


def _split_runs(n: int, rows: np.ndarray, starts: np.ndarray, runs: np.ndarray) -> pd.DataFrame:
    counts = np.bincount(rows, minlength=n)
    cuts = np.cumsum(counts)[:-1]
    return pd.DataFrame(
        {
            "offsets": [a.astype(np.int32) for a in np.split(starts, cuts)],
            "lengths": [a.astype(np.int32) for a in np.split(runs, cuts)],
        }
    )


@pandas_udf(_RUNS)
def _year_runs(year: pd.Series, w0: pd.Series, w1: pd.Series, w2: pd.Series, w3: pd.Series,
               w4: pd.Series, w5: pd.Series) -> pd.DataFrame:
    years = year.fillna(1).to_numpy(dtype=np.int64)
    bits = _unpack(_words_frame([w0, w1, w2, w3, w4, w5]))
    lengths = np.where(_is_leap(years), 366, 365)
    rows, starts, runs = zero_runs(bits, lengths)
    return _split_runs(len(years), rows, starts, runs)


def year_summary(year: Column, words: list[Column]) -> Column:
    """Struct of set days, longest unset run and its first day offset (-1 without a run)."""
    return _year_summary(year, *words)


def year_runs(year: Column, words: list[Column]) -> Column:
    """Struct of arrays: first-day offsets and lengths of every unset run of the year."""
    return _year_runs(year, *words)


def runs_as_rows(runs: Column) -> Column:
    """Zip a runs struct into an array of (offset, length) structs for ``inline``."""
    return F.arrays_zip(runs["offsets"].alias("offset"), runs["lengths"].alias("length"))
