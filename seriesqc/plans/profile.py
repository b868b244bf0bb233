"""Per-series profile jobs over the observation export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesqc import SERIES_KEY
from seriesqc.operators import completeness as C
from seriesqc.operators import gaps as G
from seriesqc.operators import profile as P
from seriesqc.functions import days_in_year, quality_grade
from seriesqc.functions.bitmaps import WORDS, year_summary
from seriesqc.functions.numeric import half_even_ratio, mean_of_tenths_rounded
from seriesqc.operators.joins import null_safe_join
from seriesqc.plans.common import Selection, observation_rows, register_table


def series_span(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """First and last dated row of each series and its length in days."""
    return P.series_span(observation_rows(spark, data_dir, selection))


def first_last_observation(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """First and last date on which each series has a value."""
    return P.first_last_observation(observation_rows(spark, data_dir, selection))


def series_availability(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Rows present, valued and missing per series."""
    return P.series_availability(observation_rows(spark, data_dir, selection))


def value_statistics(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Minimum, maximum, mean and deviation of each series' values."""
    return P.value_statistics(observation_rows(spark, data_dir, selection))


def extreme_dates(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Dates of each series' lowest and highest value."""
    return P.extreme_dates(observation_rows(spark, data_dir, selection))


def station_profile(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Full profile card of every series."""
    return P.station_profile(observation_rows(spark, data_dir, selection))


def station_summary(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Per station, element and coordinates: missing rate and first and last valid date."""
    return P.station_summary(observation_rows(spark, data_dir, selection), register_table(spark, data_dir))


def series_quality_scorecard(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """One scorecard per series: monthly quality, longest null run and worst calendar year.

    The monthly table carries, besides its counts, a 31-bit mask of the days
    with a valid value; per series-year the masks fold into day-of-year words
    and the monthly percentages into sums, and per series both give the
    quality figures and the worst year.  So quality and calendar continuity
    come from one scan and one chain of aggregations; the null run has its own
    plan.
    """
    obs = observation_rows(spark, data_dir, selection)
    keys = list(SERIES_KEY)
    monthly = obs.groupBy(*keys, "year", "month").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        G.month_day_mask().alias("valid_mask"),
    )
    monthly = monthly.withColumn("_t", half_even_ratio("n_missing", "n_total", 1000))
    yearly = monthly.groupBy(*keys, "year").agg(
        *G.year_words_from_months("valid_mask"),
        F.sum("_t").alias("_s"),
        F.count(F.lit(1)).alias("_n"),
    )
    n_days = days_in_year("year")
    summary = year_summary(F.col("year"), [F.col(f"w{i}") for i in range(WORDS)])
    yearly = yearly.withColumn("_sum", summary).select(
        *keys,
        "_s",
        "_n",
        "year",
        ((n_days - F.col("_sum.set_days")) / n_days).cast("double").alias("missing_rate"),
        F.col("_sum.max_gap").alias("max_gap"),
    )
    series = yearly.groupBy(*keys).agg(
        F.sum("_s").alias("_s"),
        F.sum("_n").alias("_n"),
        F.min(F.struct((-F.col("missing_rate")).alias("neg"), F.col("year").alias("y"))).alias("_w"),
        F.max("max_gap").alias("longest_gap"),
    )
    mean = mean_of_tenths_rounded("_s", "_n")
    runs = G.longest_null_run(obs).select(*keys, "run_length")
    out = null_safe_join(series, runs, keys, "left")
    return out.select(
        *keys,
        mean.alias("mean_pct"),
        quality_grade(mean).alias("grade"),
        "run_length",
        F.col("_w.y").alias("worst_year"),
        (-F.col("_w.neg")).alias("worst_rate"),
        "longest_gap",
    )


def station_map(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Register stations with coordinates and their overall missing percentage, for a map."""
    return P.station_map(observation_rows(spark, data_dir, selection), register_table(spark, data_dir))
