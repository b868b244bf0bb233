"""Explicit schemas and readers for the stored tables.

Every reader passes an explicit schema, so a scan never infers types and the
Parquet reader can prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw daily observation export: one row per station code, element and day as
# extracted, with the load time of the row.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("gh_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("el_abbreviation", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Station register: one row per station code.
REGISTER_SCHEMA = T.StructType(
    [
        T.StructField("gh_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("opened", T.DateType()),
        T.StructField("closed", T.DateType()),
        T.StructField("admin_area", T.StringType()),
    ]
)

# Completeness report requests.
REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("years", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("station_type", T.StringType()),
        T.StructField("show_map", T.BooleanType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

PARAMETER_CODES_SCHEMA = T.StructType(
    [
        T.StructField("el_abbreviation", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("unit", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).parquet(path)


def read_register(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REGISTER_SCHEMA).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REQUESTS_SCHEMA).parquet(path)


def read_parameter_codes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PARAMETER_CODES_SCHEMA).parquet(path)


def read_upload_table(spark: SparkSession, path: str) -> DataFrame:
    """An uploaded observation file already stored as text columns in Parquet.

    The columns are whatever the upload had; checking and typing them is the
    job of :func:`seriesqc.sources.upload.ingest_upload`.
    """
    return spark.read.parquet(path)


# Column names of a raw database export written as CSV, and their names in the export table.
RAW_EXPORT_COLUMNS = {
    "GH_ID": "gh_id",
    "NAME": "name",
    "EG_EL_ABBREVIATION": "el_abbreviation",
    "YEAR": "year",
    "MONTH": "month",
    "DAY": "day",
    "VALUE": "value",
}


def read_export_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """A raw export saved as headed CSV, in the export table's names and types.

    Columns other than the seven used are dropped; the load time is null.
    Text is read as is (no trimming); numbers that do not parse become null.
    """
    from pyspark.sql import functions as F

    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    cols = []
    for src, dst in RAW_EXPORT_COLUMNS.items():
        target = EXPORT_SCHEMA[dst].dataType
        c = F.col(src)
        cols.append((c.try_cast(target) if dst in ("year", "month", "day", "value") else c).alias(dst))
    cols.append(F.lit(None).cast(T.TimestampNTZType()).alias("loaded_at"))
    return raw.select(*cols)
