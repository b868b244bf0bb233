"""Loading helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from seriesqc.operators.observations import observations
from seriesqc.operators.selection import filter_selection
from seriesqc.sources import read_export, read_register, read_requests, table_path

Selection = Mapping[str, Any]


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, table_path(data_dir, "obs_export"))


def observation_rows(spark: SparkSession, data_dir: str, selection: Selection | None = None) -> DataFrame:
    """The observations, or those of a selection: any arguments of ``filter_selection`` by name."""
    return filter_selection(observations(export_table(spark, data_dir)), **(selection or {}))


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_register(spark, table_path(data_dir, "station_geography"))


def requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, table_path(data_dir, "report_requests"))
