"""Row-based completeness: counts of rows and null values and their percentages.

A row-based percentage counts rows present (repeats included) and null values
among them; a day without any row is invisible here.  Percentages are
``100 * n_missing / n_total`` rounded half-even to one decimal with exact
integer arithmetic.  Indicators derived from the monthly table weigh every
month the same and work on the rounded monthly figures, summed as integer
tenths so that the order of summation cannot change a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesqc import SERIES_KEY
from seriesqc.functions import (
    month_label_en,
    month_label_fr,
    pct_from_counts,
    quality_band,
    quality_colour,
    quality_grade,
    rate_from_counts,
    series_label,
    tenths_of,
)
from seriesqc.functions.numeric import half_even_ratio, mean_of_tenths, mean_of_tenths_rounded


def missing_counts(obs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, null values and the one-decimal missing percentage per group."""
    return (
        obs.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_total"), F.count_if(F.col("value").isNull()).alias("n_missing"))
        .withColumn("pct_miss", pct_from_counts("n_missing", "n_total"))
    )


def monthly_missing(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Monthly table: per series, year and month with rows, counts and ``pct_miss``.

    Rows with impossible dates count under their stored year and month.
    """
    return missing_counts(obs, [*keys, "year", "month"])


def annual_missing(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per series and year: counts, percentage and its quality grade."""
    return missing_counts(obs, [*keys, "year"]).withColumn("grade", quality_grade("pct_miss"))


def quality_bands(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per series-year: percentage, colour band, colour and whether text should be light."""
    annual = missing_counts(obs, [*keys, "year"])
    return annual.select(
        *keys,
        "year",
        "pct_miss",
        quality_band("pct_miss").alias("band"),
        quality_colour(quality_band("pct_miss")).alias("colour"),
        (F.col("pct_miss") >= 20).alias("light_text"),
    )


def type_year_missing(obs: DataFrame) -> DataFrame:
    """Per station type, element and year: counts and percentage."""
    return missing_counts(obs, ["station_type", "parameter", "year"])


def station_comparison(obs: DataFrame) -> DataFrame:
    """Per element, year, station type, station and month: counts and percentage."""
    return missing_counts(obs, ["parameter", "year", "station_type", "station_name", "month"])


def monthly_missing_rate(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Monthly missing rate as a 0-1 fraction at two decimals, with the English month name."""
    counts = obs.groupBy(*keys, "year", "month").agg(
        F.count(F.lit(1)).alias("n_total"), F.count_if(F.col("value").isNull()).alias("n_missing")
    )
    return counts.select(
        *keys,
        "year",
        "month",
        rate_from_counts("n_missing", "n_total").alias("rate"),
        month_label_en("month").alias("month_name"),
    )


def annual_missing_change(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Each series-year's percentage against the series' previous year with rows.

    The window is partitioned by series and holds one row per year, so its
    size is bounded by the number of years, not by the data volume.
    """
    annual = missing_counts(obs, [*keys, "year"]).withColumn("_t", tenths_of("pct_miss"))
    w = Window.partitionBy(*keys).orderBy("year")
    return annual.select(
        *keys,
        "year",
        "pct_miss",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("pct_miss").over(w).alias("prev_pct"),
        ((F.col("_t") - F.lag("_t").over(w)) / F.lit(10.0)).alias("change"),
    )


# Indicators computed from the monthly table -------------------------------------------------


def kpi_global_missing(monthly: DataFrame) -> DataFrame:
    """Unweighted mean of all monthly percentages, half-even to one decimal."""
    agg = monthly.agg(F.sum(tenths_of("pct_miss")).alias("s"), F.count("pct_miss").alias("n"))
    return agg.select(mean_of_tenths_rounded("s", "n").alias("pct_miss_global"))


def kpi_complete_months(monthly: DataFrame) -> DataFrame:
    """Number of series-months without any missing value."""
    return monthly.agg(F.count_if(F.col("pct_miss") == 0).alias("n_complete"))


def annual_trend(monthly: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Unrounded mean monthly percentage per series and year, labelled by the last two keys."""
    agg = monthly.groupBy(*keys, "year").agg(
        F.sum(tenths_of("pct_miss")).alias("s"), F.count("pct_miss").alias("n")
    )
    return agg.select(*keys, "year", mean_of_tenths("s", "n").alias("mean_pct"), series_label(*keys[-2:]).alias("label"))


def monthly_profile(monthly: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Unrounded mean percentage per series and calendar month across years, labelled by the last two keys."""
    agg = monthly.groupBy(*keys, "month").agg(
        F.sum(tenths_of("pct_miss")).alias("s"), F.count("pct_miss").alias("n")
    )
    return agg.select(
        *keys,
        "month",
        mean_of_tenths("s", "n").alias("mean_pct"),
        month_label_fr("month").alias("month_label"),
        series_label(*keys[-2:]).alias("label"),
    )


def quality_indicators(monthly: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per series: mean and worst month, counts of complete, good and critical months, grade.

    Good months are those under 10% (complete ones included); critical ones
    are at 50% or more.  Shares of complete and critical months are whole
    percentages, half-even.
    """
    p = F.col("pct_miss")
    agg = monthly.groupBy(*keys).agg(
        F.sum(tenths_of(p)).alias("_s"),
        F.max(p).alias("max_pct"),
        F.count(F.lit(1)).alias("n_months"),
        F.count_if(p == 0).alias("n_complete"),
        F.count_if(p < 10).alias("n_good"),
        F.count_if(p >= 50).alias("n_critical"),
    )
    mean = mean_of_tenths_rounded("_s", "n_months")
    return agg.select(
        *keys,
        mean.alias("mean_pct"),
        "max_pct",
        "n_months",
        "n_complete",
        "n_good",
        "n_critical",
        quality_grade(mean).alias("grade"),
        half_even_ratio("n_complete", "n_months", 100).cast("double").alias("pct_complete"),
        half_even_ratio("n_critical", "n_months", 100).cast("double").alias("pct_critical"),
    )


def quality_summary(monthly: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per series: mean and worst monthly percentage and the grade of the mean."""
    return quality_indicators(monthly, keys).select(*keys, "mean_pct", "max_pct", "grade")


def kpi_worst_month(monthly: DataFrame) -> DataFrame:
    """The calendar month with the highest mean percentage; lowest month on ties."""
    agg = monthly.groupBy("month").agg(F.sum(tenths_of("pct_miss")).alias("s"), F.count("pct_miss").alias("n"))
    ranked = agg.select("month", month_label_fr("month").alias("month_label"), mean_of_tenths("s", "n").alias("mean_pct"))
    # Ranking by the exact ratio s/n: compare as doubles, then month number for ties.
    return ranked.orderBy(F.desc("mean_pct"), F.asc("month")).limit(1)


def kpi_worst_year(monthly: DataFrame) -> DataFrame:
    """The year with the highest mean percentage; earliest year on ties."""
    agg = monthly.groupBy("year").agg(F.sum(tenths_of("pct_miss")).alias("s"), F.count("pct_miss").alias("n"))
    ranked = agg.select("year", mean_of_tenths("s", "n").alias("mean_pct"))
    return ranked.orderBy(F.desc("mean_pct"), F.asc("year")).limit(1)


def late_arrivals(obs: DataFrame, lag_days: int = 30, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per series-month: rows loaded after the month had closed, and the load span.

    A row is late when its load time falls more than ``lag_days`` days after
    the last day of its stored month, so a monthly figure published then has
    since changed.  Months outside 1-12 have no closing day and count no late
    rows.  One row per series-month with rows.
    """
    from seriesqc.functions.dates import days_in_month

    valid_month = F.col("month").between(1, 12)
    closes = F.when(
        valid_month,
        F.date_add(F.make_date(F.col("year"), F.col("month"), F.lit(1)), days_in_month("year", "month") - 1 + lag_days),
    )
    late = F.to_date(F.col("loaded_at")) > closes
    return obs.groupBy(*keys, "year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
