"""Observation table laid out for pruning: Parquet partitioned by element and year.

Most questions name an element and a span of years (report requests, the
comparison tables, dashboard selections).  With the observations stored under
``parameter=<code>/year=<y>`` folders, a filter on those columns skips whole
folders, and a join with a small selection (such as resolved report
requests) prunes folders at run time through dynamic partition pruning.
Within each folder, rows are clustered by station so a station filter can use
Parquet row-group statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesqc.functions import build_date, station_type_from_id
from seriesqc.sources.sinks import grouped_by

PARTITION_COLUMNS = ["parameter", "year"]

# Stored columns followed by the partition columns; reading with this schema
# keeps element codes as text even when a code looks like a number.
LAKE_SCHEMA = T.StructType(
    [
        T.StructField("gh_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)


def write_lake(export: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write export rows as the partitioned observation table.

    An element-year that holds a large share of the rows is written by several
    tasks (see :func:`seriesqc.sources.sinks.grouped_by`).
    """
    rows = export.select(
        "gh_id",
        F.col("name").alias("station_name"),
        F.col("el_abbreviation").alias("parameter"),
        "year",
        "month",
        "day",
        F.nanvl("value", F.lit(None).cast("double")).alias("value"),
        "loaded_at",
    )
    # The partition columns lead the order, so that the writer keeps it.
    laid_out = grouped_by(rows, *PARTITION_COLUMNS).sortWithinPartitions(
        *PARTITION_COLUMNS, "station_name", "month", "day"
    )
    laid_out.write.mode(mode).partitionBy(*PARTITION_COLUMNS).parquet(path)
    return path


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Observation rows from the partitioned table, in the operators' canonical form."""
    lake = spark.read.schema(LAKE_SCHEMA).parquet(path)
    return lake.select(
        "gh_id",
        station_type_from_id("gh_id").alias("station_type"),
        "station_name",
        "parameter",
        "year",
        "month",
        "day",
        "value",
        build_date("year", "month", "day").alias("obs_date"),
        "loaded_at",
    )
