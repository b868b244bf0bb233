"""Uploaded observation files: column check, null tokens and type coercion.

An upload is a headed text file whose cells are all text.  The seven required
columns must all be present; otherwise the upload is rejected with one error
that names every absent column, before any Spark job runs.  In every column
the exact texts '', 'NA', 'N/A' and 'na' mean null.  Values must be decimal
numbers with a dot (an exponent is allowed); anything else, including 'NaN',
infinities and '1,5', becomes null.  Date parts are read as numbers and
truncated toward zero.  Extra columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesqc.sources.versions import VersionedTable

# Columns an upload must carry, as the upload names them, and their canonical names.
REQUIRED_COLUMNS = {
    "Station_type": "station_type",
    "Station_name": "station_name",
    "Year": "year",
    "Month": "month",
    "Day": "day",
    "Parameter": "parameter",
    "Value": "value",
}

# Cell texts that mean "no value", in every column.
NULL_TOKENS = ["", "NA", "N/A", "na"]

# A decimal number with a dot, an optional sign and exponent, and surrounding white space.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


class MissingColumnsError(ValueError):
    """The upload lacks required columns; ``missing`` names all of them."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


def read_upload_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read an uploaded CSV file with every column as text (no type inference).

    Cells are kept exactly as written (no trimming); an empty cell is read as
    null, like the empty null token.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def require_columns(df: DataFrame, required: Sequence[str] = tuple(REQUIRED_COLUMNS)) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing)


def null_tokens_to_null(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Exact null tokens become null in every text column (no trimming)."""
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.typeName() == "string":
            c = F.when(~c.isin(list(tokens)), c)
        out.append(c.alias(field.name))
    return df.select(*out)


def parse_decimal(text: Column) -> Column:
    """A finite double from decimal text, or null."""
    d = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != float("inf")), d)


def parse_truncated_int(text: Column) -> Column:
    """An integer from decimal text, truncated toward zero; null when unparsable or too large."""
    return parse_decimal(text).try_cast("int")


def coerce_types(df: DataFrame) -> DataFrame:
    """Canonical names and types for the required columns; extra columns unchanged."""
    out = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        target = REQUIRED_COLUMNS.get(name)
        if target is None:
            out.append(c.alias(name))
        elif target == "value":
            out.append(parse_decimal(c).alias(target))
        elif target in ("year", "month", "day"):
            out.append(parse_truncated_int(c).alias(target))
        else:
            out.append(c.cast("string").alias(target))
    ordered = [REQUIRED_COLUMNS[k] for k in REQUIRED_COLUMNS]
    extras = [n for n in df.columns if n not in REQUIRED_COLUMNS]
    return df.select(*out).select(*ordered, *[F.col(f"`{e}`") for e in extras])


def ingest_upload(df: DataFrame) -> DataFrame:
    """Check the columns, null the tokens and coerce the types of an upload."""
    require_columns(df)
    return coerce_types(null_tokens_to_null(df))


def upload_observations(ingested: DataFrame) -> DataFrame:
    """Ingested upload rows in the observation form the operators expect."""
    from seriesqc.functions import build_date

    return ingested.withColumn("obs_date", build_date("year", "month", "day"))


def activate_upload(spark: SparkSession, df: DataFrame, path: str, view_name: str = "observations") -> DataFrame:
    """Ingest an upload, store it at the new ``path`` and make it this session's active observation table.

    The temporary view is replaced only when all rows have been read and
    written; on any error the previous view stays as it was.
    """
    ingested = ingest_upload(df)
    ingested.write.parquet(path)
    stored = spark.read.schema(ingested.schema).parquet(path)
    stored.createOrReplaceTempView(view_name)
    return stored


def publish_upload(table: VersionedTable, df: DataFrame) -> int:
    """Ingest an upload and make it the active version of a table that all sessions share.

    If a column is missing or a row can't be read, the active version stays.
    """
    return table.publish(ingest_upload(df))
