"""Pivots and melts of the monthly tables.

Every matrix always has twelve month columns: a month without rows is null,
never 0, so the schema does not depend on the data.  Pivots are written as
one conditional aggregate per month over a table that already has one row per
cell, which needs no pass to discover the pivot values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesqc import SERIES_KEY
from seriesqc.functions import cell_text, missing_rate_bin, month_label_fr, month_name_lower, tenths_of
from seriesqc.functions.numeric import mean_of_tenths_rounded

MONTHS = range(1, 13)


def _cell(month: int, measure: str):
    return F.max(F.when(F.col("month") == month, F.col(measure)))


def _month_matrix(monthly: DataFrame, keys: Sequence[str], with_mean: bool) -> DataFrame:
    in_year = F.col("month").between(1, 12)
    aggs = [_cell(m, "pct_miss").alias(f"m{m:02d}") for m in MONTHS]
    if with_mean:
        aggs += [
            F.sum(F.when(in_year, tenths_of("pct_miss"))).alias("_s"),
            F.count(F.when(in_year, F.col("pct_miss"))).alias("_n"),
        ]
    out = monthly.groupBy(*keys).agg(*aggs)
    if with_mean:
        mean = F.when(F.col("_n") > 0, mean_of_tenths_rounded("_s", "_n"))
        out = out.withColumn("row_mean", mean).drop("_s", "_n")
    return out


def heatmap_matrix(monthly: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Year-by-month matrix of ``pct_miss`` per series with the row mean (one decimal)."""
    return _month_matrix(monthly, [*keys, "year"], with_mean=True)


def comparison_matrix(comparison: DataFrame) -> DataFrame:
    """Station-by-month matrix per element and year, with the row mean."""
    return _month_matrix(comparison, ["parameter", "year", "station_type", "station_name"], with_mean=True)


def comparison_long(matrix: DataFrame) -> DataFrame:
    """Melt a comparison matrix into one row per station and month, keeping empty months."""
    ids = ["parameter", "year", "station_type", "station_name"]
    cells = F.array(*[F.struct(F.lit(m).alias("month"), F.col(f"m{m:02d}").alias("pct_miss")) for m in MONTHS])
    return matrix.select(*ids, F.inline(cells))


def export_wide(monthly: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """One row per series and year: ``pct_miss_MM``, then ``n_total_MM``, then ``n_missing_MM``."""
    aggs = []
    for measure in ("pct_miss", "n_total", "n_missing"):
        aggs += [_cell(m, measure).alias(f"{measure}_{m:02d}") for m in MONTHS]
    return monthly.groupBy(*keys, "year").agg(*aggs)


def missing_rate_matrix(rates: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Station and year by English month name: the two-decimal monthly rate, no row mean."""
    aggs = [F.max(F.when(F.col("month") == m, F.col("rate"))).alias(month_name_lower(m)) for m in MONTHS]
    return rates.groupBy(*keys, "year").agg(*aggs)


def heatmap_cells(monthly: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """The cells behind a heatmap: month label, percentage and its display text."""
    return monthly.select(
        *keys,
        "year",
        "month",
        month_label_fr("month").alias("month_label"),
        "pct_miss",
        cell_text("pct_miss").alias("cell_text"),
    )


def missing_rate_bins(rates: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Colour bin of each monthly two-decimal rate."""
    return rates.select(*keys, "year", "month", "rate", missing_rate_bin("rate").alias("bin"))
