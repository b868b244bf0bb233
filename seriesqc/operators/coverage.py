"""How much of its operating life each registered station has reported."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from seriesqc.functions.bitmaps import WORDS
from seriesqc.operators.gaps import day_bitmap_aggs

# Shipped to Python workers by value, like the bitmap decoders.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reported_days(years: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Days since 1970 whose bits are set, in order; ``words`` has six for each of the ascending years."""
    starts = (years.astype("int64") - 1970).astype("datetime64[Y]").astype("datetime64[D]").astype("int64")
    bits = np.unpackbits(words.astype("<i8").view(np.uint8), bitorder="little").reshape(len(years), -1)
    row, offset = np.nonzero(bits)
    return starts[row] + offset


_COVERAGE = ["period_start", "n_reported", "n_outside", "longest_silence", "silence_start"]


@pandas_udf(T.StructType([T.StructField(name, T.IntegerType()) for name in _COVERAGE]))
def _period_coverage(years: pd.Series, words: pd.Series, opened: pd.Series, end: pd.Series) -> pd.DataFrame:
    """Reported days inside and outside each period, and its longest run of others; dates are days since 1970."""
    rows = []
    for y, w, first, last in zip(years, words, opened, end, strict=True):
        days = _reported_days(y, w) if y is not None else np.zeros(0, "int64")
        if pd.isna(first):
            first = days[0] if len(days) else None
        if first is None or pd.isna(last) or first > last:
            rows.append((first, 0, len(days), 0, None))
            continue
        inside = days[(days >= first) & (days <= last)]
        edges = np.concatenate([[first - 1], inside, [last + 1]]).astype("int64")
        silent = np.diff(edges) - 1
        at = silent.argmax()
        rows.append((first, len(inside), len(days) - len(inside), silent[at], edges[at] + 1 if silent[at] else None))
    return pd.DataFrame(rows, columns=_COVERAGE).astype("Int32")


def register_coverage(register: DataFrame, obs: DataFrame) -> DataFrame:
    """Per register row: the station's operating period, the days it reported and its longest silence.

    A day is reported if any element has a value under exactly the station's
    code.  The period goes from ``opened``, or else the first reported day, to
    ``closed``, or else the latest day that any station reported.  Years and
    stations without rows count, and silences cross year ends; of equally long
    ones the earliest is given.  Without a period, ``n_days`` is 0 and every
    reported day is outside.

    The observations are reduced to one bitmap per station and year before
    anything is gathered, so a station has one small row per year of its life.
    """
    reported = obs.where(F.col("value").isNotNull() & F.col("obs_date").isNotNull())
    bitmaps = reported.groupBy("gh_id", "year").agg(*day_bitmap_aggs(F.lit(True), "w"), F.max("obs_date").alias("last"))
    bitmaps = bitmaps.checkpoint(eager=True)
    latest = bitmaps.agg(F.max("last")).first()[0]
    words = F.array(*[F.col(f"w{i}") for i in range(WORDS)])
    lives = bitmaps.groupBy("gh_id").agg(F.array_sort(F.collect_list(F.struct("year", words.alias("words")))).alias("life"))
    lives = lives.select("gh_id", F.col("life.year").alias("years"), F.flatten("life.words").alias("words"))

    found = register.select("gh_id", "name", "opened", F.coalesce("closed", F.lit(latest).cast("date")).alias("period_end"))
    found = found.join(lives, "gh_id", "left")
    covered = _period_coverage("years", "words", F.unix_date("opened"), F.unix_date("period_end"))
    found = found.withColumn("c", covered).withColumn("period_start", F.date_from_unix_date("c.period_start"))
    n_days = F.coalesce(F.greatest(F.datediff("period_end", "period_start") + 1, F.lit(0)), F.lit(0))
    found = found.withColumn("n_days", F.when(F.col("period_start").isNull() | F.col("period_end").isNull(), 0).otherwise(n_days))
    silence_start = F.date_from_unix_date("c.silence_start")
    return found.select(
        "gh_id",
        "name",
        "period_start",
        "period_end",
        "n_days",
        "c.n_reported",
        "c.n_outside",
        F.when(F.col("n_days") > 0, (F.col("n_days") - F.col("c.n_reported")) / F.col("n_days")).alias("missing_rate"),
        "c.longest_silence",
        silence_start.alias("silence_start"),
        F.date_add(silence_start, F.col("c.longest_silence") - 1).alias("silence_end"),
    )
