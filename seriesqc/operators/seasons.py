"""Onset and end of the rainy season, with the range that missing days leave open."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesqc.functions import year_start

SEASON_DATES = ("onset_early", "onset_late", "end_early", "end_late")
#: Years that are worked out at once, which bounds the memory of a Python worker.
YEARS_TOGETHER = 250


def rainy_seasons(
    daily: DataFrame,
    element: str = "RR",
    wet: float = 1.0,
    onset_between: tuple[tuple[int, int], tuple[int, int]] = ((5, 1), (8, 31)),
    onset_amount: float = 20.0,
    onset_days: int = 3,
    onset_followed: int = 30,
    longest_dry: int = 7,
    end_between: tuple[tuple[int, int], tuple[int, int]] = ((9, 1), (11, 30)),
    end_followed: int = 20,
) -> DataFrame:
    """Per station code and year with rain values: the earliest and latest possible onset and end.

    ``daily`` has one value per station code, element and day; negative amounts
    count as 0, and a day below ``wet`` is dry.  Periods are given as (month,
    day).  The season starts on the first wet day of ``onset_between`` that
    brings ``onset_amount`` within ``onset_days`` and isn't followed, within
    ``onset_followed`` days, by more than ``longest_dry`` dry days in a row.  It
    ends on the first day of ``end_between`` followed by ``end_followed`` dry days.

    Days without a value count as 0 for the late onset and the early end, and as
    ``onset_amount`` for the other two.  So do the days after 31 December.  A
    date is null if no day qualifies.
    """
    together = YEARS_TOGETHER

    def found_days(days: pd.Series, amounts: pd.Series, periods: pd.Series) -> list[np.ndarray]:
        rows = np.repeat(np.arange(len(days)), days.map(len))
        width = 366 + max(onset_days, onset_followed + 1, end_followed + 1)
        rain = np.full((len(days), width), np.nan)
        rain[rows, np.concatenate(days.to_numpy())] = np.concatenate(amounts.to_numpy())
        limits = np.stack(periods.to_numpy())
        day = np.arange(366)

        def within(counts: np.ndarray, start: int, length: int) -> np.ndarray:
            """Sums over ``length`` days from ``start`` days after each day of the year."""
            sums = np.pad(np.cumsum(counts, axis=1), ((0, 0), (1, 0)))
            return sums[:, day + start + length] - sums[:, day + start]

        def first(qualifies: np.ndarray, period: int) -> np.ndarray:
            low, high = limits[:, 2 * period, None], limits[:, 2 * period + 1, None]
            qualifies = qualifies & (day >= low) & (day <= high)
            return np.where(qualifies.any(axis=1), qualifies.argmax(axis=1), -1)

        found = {}
        for missing, onset, end in ((onset_amount, 0, 3), (0.0, 1, 2)):
            filled = np.where(np.isnan(rain), missing, rain)
            is_wet = filled >= wet
            total = sum(filled[:, i : i + 366] for i in range(onset_days)).round(3)
            # Days that start a dry spell which is too long.
            spells = np.zeros_like(is_wet)
            wet_days = np.pad(np.cumsum(is_wet, axis=1), ((0, 0), (1, 0)))
            spells[:, : width - longest_dry] = wet_days[:, longest_dry + 1 :] == wet_days[:, : width - longest_dry]
            dried = within(spells, 1, max(onset_followed - longest_dry, 0)) > 0
            found[onset] = first(is_wet[:, :366] & (total >= onset_amount) & ~dried, 0)
            found[end] = first(within(is_wet, 1, end_followed) == 0, 1)
        return list(np.stack([found[i] for i in range(4)], axis=1).astype("int32"))

    @F.pandas_udf("array<int>")
    def season_days(days: pd.Series, amounts: pd.Series, periods: pd.Series) -> pd.Series:
        found = []
        for i in range(0, len(days), together):
            found += found_days(*(column.iloc[i : i + together] for column in (days, amounts, periods)))
        return pd.Series(found, dtype=object)

    new_year = year_start("year")
    rain = daily.where(F.col("parameter") == element).withColumn("year", F.year("obs_date"))
    amount = F.struct(F.datediff("obs_date", new_year).alias("day"), F.greatest("value", F.lit(0.0)).alias("amount"))
    years = rain.groupBy("gh_id", "year").agg(F.collect_list(amount).alias("rain"))
    limits = [F.datediff(F.make_date("year", F.lit(m), F.lit(d)), new_year) for m, d in (*onset_between, *end_between)]
    years = years.withColumn("_days", season_days("rain.day", "rain.amount", F.array(*limits)))
    dates = [
        F.when(F.col("_days")[i] >= 0, F.date_add(new_year, F.col("_days")[i])).alias(name)
        for i, name in enumerate(SEASON_DATES)
    ]
    return years.select("gh_id", "year", *dates)
