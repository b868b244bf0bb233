"""Downloadable exports of the dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesqc import SERIES_KEY
from seriesqc.functions import days_in_year, pct_from_counts, year_start
from seriesqc.functions.bitmaps import WORDS, year_summary
from seriesqc.operators import completeness as C
from seriesqc.operators import gaps as G
from seriesqc.operators import reshape as R
from seriesqc.plans.common import observation_rows
from seriesqc.session import run_folder
from seriesqc.sources.sinks import dated_name, write_csv, write_parquet


def write_comparison_csv(matrix: DataFrame, out_dir: str) -> str:
    """Write a comparison matrix as headed CSV (null as NA), ordered by station type and station.

    The output folder carries the run date.  The global sort is a range
    partitioning, so part files follow each other in order.
    """
    path = f"{out_dir}/{dated_name('comparison')}"
    ordered = matrix.orderBy(
        F.col("station_type").asc_nulls_last(),
        F.col("station_name").asc_nulls_last(),
        "parameter",
        "year",
    )
    return write_csv(ordered, path)


def comparison_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cross-station comparison matrix as CSV; returns the rows written."""
    matrix = R.comparison_matrix(C.station_comparison(observation_rows(spark, data_dir)))
    write_comparison_csv(matrix, run_folder(spark, "comparison_export"))
    return matrix


def write_dashboard_bundle(monthly_source: DataFrame, spark: SparkSession, out_root: str) -> DataFrame:
    """Write the long, wide and quality tables under one folder.

    The monthly table is computed once and written as ``long``; the wide and
    quality tables are derived from that written table, which also cuts the
    lineage.  Returns one row per table with the number of rows written.
    """
    long_path = write_parquet(monthly_source, f"{out_root}/long")
    monthly = spark.read.parquet(long_path)
    wide_path = write_parquet(R.export_wide(monthly), f"{out_root}/wide")
    quality_path = write_parquet(C.quality_summary(monthly), f"{out_root}/quality")
    counts = [
        spark.read.parquet(p).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
        for name, p in (("wide", wide_path), ("long", long_path), ("quality", quality_path))
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def dashboard_export_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wide, long and quality tables together as one bundle."""
    monthly = C.monthly_missing(observation_rows(spark, data_dir))
    return write_dashboard_bundle(monthly, spark, run_folder(spark, "dashboard_export_bundle"))


def write_dashboard_tables(monthly_source: DataFrame, spark: SparkSession, out_root: str) -> DataFrame:
    """Write every dashboard table, computing the monthly table once.

    The monthly table is written first; the indicators, trend, seasonal
    profile, quality table, heatmap matrix and cells and the wide export are
    then derived from that written copy, one small job each.  When the source
    also carries ``valid_mask`` (days with a valid value, see
    :func:`monthly_with_day_masks`), the annual calendar continuity is derived
    from it as well.  Returns one row per table with the number of rows written.
    """
    masks_path = None
    if "valid_mask" in monthly_source.columns:
        masks_path = write_parquet(monthly_source, f"{out_root}/_monthly_masks")
        monthly_source = spark.read.parquet(masks_path).drop("valid_mask")
    monthly_path = write_parquet(monthly_source, f"{out_root}/monthly")
    monthly = spark.read.parquet(monthly_path)
    derived = {
        "kpi_global_missing": C.kpi_global_missing(monthly),
        "kpi_complete_months": C.kpi_complete_months(monthly),
        "kpi_worst_month": C.kpi_worst_month(monthly),
        "kpi_worst_year": C.kpi_worst_year(monthly),
        "annual_trend": C.annual_trend(monthly),
        "monthly_profile": C.monthly_profile(monthly),
        "quality": C.quality_indicators(monthly),
        "heatmap": R.heatmap_matrix(monthly),
        "heatmap_cells": R.heatmap_cells(monthly),
        "wide": R.export_wide(monthly),
    }
    if masks_path is not None:
        derived["annual_continuity"] = continuity_from_month_masks(spark.read.parquet(masks_path))
    paths = {"monthly": monthly_path}
    for name, df in derived.items():
        paths[name] = write_parquet(df, f"{out_root}/{name}")
    counts = [
        spark.read.parquet(p).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
        for name, p in paths.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def monthly_with_day_masks(obs: DataFrame) -> DataFrame:
    """The monthly missing table plus ``valid_mask``, the days of the month holding a valid value."""
    return obs.groupBy(*SERIES_KEY, "year", "month").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        G.month_day_mask().alias("valid_mask"),
    ).withColumn("pct_miss", pct_from_counts("n_missing", "n_total"))


def continuity_from_month_masks(months: DataFrame) -> DataFrame:
    """Annual calendar continuity from monthly day masks (same rows as the continuity job)."""
    years = months.groupBy(*SERIES_KEY, "year").agg(*G.year_words_from_months("valid_mask"))
    n_days = days_in_year("year")
    s = year_summary(F.col("year"), [F.col(f"w{i}") for i in range(WORDS)])
    start = F.when(F.col("_s.max_gap") > 0, F.date_add(year_start("year"), F.col("_s.gap_offset")))
    return years.withColumn("_s", s).select(
        *SERIES_KEY,
        "year",
        ((n_days - F.col("_s.set_days")) / n_days).cast("double").alias("missing_rate"),
        F.col("_s.max_gap").alias("max_gap"),
        start.alias("gap_start"),
        F.date_add(start, F.col("_s.max_gap") - 1).alias("gap_end"),
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all dashboard tables, and the annual continuity, from one pass over the export."""
    monthly = monthly_with_day_masks(observation_rows(spark, data_dir))
    return write_dashboard_tables(monthly, spark, run_folder(spark, "dashboard_refresh"))
