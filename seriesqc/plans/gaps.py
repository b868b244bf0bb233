"""Gap and continuity jobs over the observation export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesqc.operators import gaps
from seriesqc.plans.common import Selection, observation_rows


def annual_continuity(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Per series-year: calendar missing rate and the longest outage with its dates."""
    return gaps.annual_continuity(observation_rows(spark, data_dir, selection))


def calendar_gaps(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Each run of days without a valid value within each series-year."""
    return gaps.calendar_gaps(observation_rows(spark, data_dir, selection))


def calendar_completeness(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Share of calendar days in each series-year without a valid value."""
    return gaps.calendar_completeness(observation_rows(spark, data_dir, selection))


def year_calendar(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Every calendar day of each series-year that has rows."""
    return gaps.year_calendar(observation_rows(spark, data_dir, selection))


def missing_calendar_days(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Every calendar day of each series-year with rows that has no valid value."""
    return gaps.missing_calendar_days(observation_rows(spark, data_dir, selection))


def missing_dates(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Dates absent from each series between its first and last dated row."""
    return gaps.missing_dates(observation_rows(spark, data_dir, selection))


def max_date_gap(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Length of the longest run of absent dates inside each series' span."""
    return gaps.max_date_gap(observation_rows(spark, data_dir, selection))


def longest_interior_gap(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Longest run of absent dates inside each series' span, with its days."""
    return gaps.longest_interior_gap(observation_rows(spark, data_dir, selection))


def null_runs(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Every run of consecutive null-valued rows per series, in date order."""
    return gaps.null_runs(observation_rows(spark, data_dir, selection))


def longest_null_run(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Longest run of consecutive null-valued rows per series, with its dates."""
    return gaps.longest_null_run(observation_rows(spark, data_dir, selection))


def gap_alerts(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Outage alerts: long null runs per series and long calendar gaps per series-year."""
    return gaps.gap_alerts(observation_rows(spark, data_dir, selection))
