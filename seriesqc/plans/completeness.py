"""Row-based completeness jobs over the observation export: the dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesqc.operators import completeness as C
from seriesqc.operators import reshape as R
from seriesqc.operators.ordering import with_position
from seriesqc.plans.common import Selection, observation_rows
from pyspark.sql import functions as F


def _monthly(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    return C.monthly_missing(observation_rows(spark, data_dir, selection))


def monthly_missing(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Rows, null values and missing percentage per series, year and month."""
    return _monthly(spark, data_dir, selection)


def annual_missing(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Rows, null values, percentage and grade per series and year."""
    return C.annual_missing(observation_rows(spark, data_dir, selection))


def quality_bands(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Colour band of each series-year's missing percentage."""
    return C.quality_bands(observation_rows(spark, data_dir, selection))


def type_year_missing(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Missing percentage per station type, element and year."""
    return C.type_year_missing(observation_rows(spark, data_dir, selection))


def station_comparison(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Monthly missing percentage per station, by element, year and station type."""
    return C.station_comparison(observation_rows(spark, data_dir, selection))


def monthly_missing_rate(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Monthly missing rate as a two-decimal fraction with English month names."""
    return C.monthly_missing_rate(observation_rows(spark, data_dir, selection))


def annual_missing_change(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Change of each series' yearly percentage against its previous year with rows."""
    return C.annual_missing_change(observation_rows(spark, data_dir, selection))


def kpi_global_missing(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Headline percentage: unweighted mean of all monthly percentages."""
    return C.kpi_global_missing(_monthly(spark, data_dir, selection))


def kpi_complete_months(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Number of series-months without any missing value."""
    return C.kpi_complete_months(_monthly(spark, data_dir, selection))


def kpi_worst_month(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Calendar month with the highest mean monthly percentage."""
    return C.kpi_worst_month(_monthly(spark, data_dir, selection))


def kpi_worst_year(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Year with the highest mean monthly percentage."""
    return C.kpi_worst_year(_monthly(spark, data_dir, selection))


def annual_trend(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Mean monthly percentage per series and year, for the trend chart."""
    return C.annual_trend(_monthly(spark, data_dir, selection))


def monthly_profile(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Mean percentage per series and calendar month, for the seasonal profile."""
    return C.monthly_profile(_monthly(spark, data_dir, selection))


def quality_indicators(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Per-series quality table."""
    return C.quality_indicators(_monthly(spark, data_dir, selection))


def quality_summary(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Per-series mean, worst month and grade, for export."""
    return C.quality_summary(_monthly(spark, data_dir, selection))


def quality_ranking(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Series ranked worst first by mean monthly percentage."""
    summary = C.quality_summary(_monthly(spark, data_dir, selection))
    order = [
        F.col("mean_pct").desc_nulls_last(),
        F.col("station_name").asc_nulls_last(),
        F.col("parameter").asc_nulls_last(),
    ]
    ranked = with_position(summary, order)
    return ranked.select("position", "station_name", "parameter", "mean_pct", "max_pct", "grade")


def heatmap_matrix(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Year-by-month matrix of missing percentages per series, with a row mean."""
    return R.heatmap_matrix(_monthly(spark, data_dir, selection))


def heatmap_cells(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Cells behind the heatmap image: month label, percentage and text."""
    return R.heatmap_cells(_monthly(spark, data_dir, selection))


def export_wide(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Wide export: per series and year, percentage, rows and nulls of each month."""
    return R.export_wide(_monthly(spark, data_dir, selection))


def comparison_matrix(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Station-by-month matrix per element and year, with a row mean."""
    return R.comparison_matrix(C.station_comparison(observation_rows(spark, data_dir, selection)))


def comparison_long(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """The comparison matrix melted to one row per station and month."""
    return R.comparison_long(comparison_matrix(spark, data_dir, selection))


def missing_rate_matrix(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Station and year by month name: two-decimal monthly missing rate."""
    return R.missing_rate_matrix(C.monthly_missing_rate(observation_rows(spark, data_dir, selection)))


def missing_rate_bins(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Colour bin of each two-decimal monthly missing rate."""
    return R.missing_rate_bins(C.monthly_missing_rate(observation_rows(spark, data_dir, selection)))


def late_arrivals(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """Per series-month: rows loaded more than 30 days after the month closed."""
    return C.late_arrivals(observation_rows(spark, data_dir, selection))
