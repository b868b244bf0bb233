"""Ingest jobs: normalising the export, quarantining bad dates, reading uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesqc.functions import is_real_day
from seriesqc.functions import station_type_from_id as type_from_id
from seriesqc.operators import observations as O
from seriesqc.operators import completeness as C
from seriesqc.operators import selection as S
from seriesqc.operators.masking import inject_missing as mask_values
from seriesqc.plans.common import export_table, observation_rows, register_table
from seriesqc.session import run_folder
from seriesqc.operators.observations import OBSERVATION_COLUMNS
from seriesqc.sources import read_export, read_upload_table, table_path
from seriesqc.sources.sinks import write_csv, write_parquet
from seriesqc.sources.upload import activate_upload, ingest_upload, upload_observations


def normalize_export_to(spark: SparkSession, export_path: str, out_path: str) -> DataFrame:
    """Normalise an export read with its explicit schema and write it as headed CSV (null as NA).

    Returns the normalised rows themselves: read back from CSV, the text NA
    would be null and a name with a line break could split a row.
    """
    normalized = O.normalize_export(read_export(spark, export_path))
    write_csv(normalized, out_path)
    return normalized.select(*OBSERVATION_COLUMNS)


def export_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the raw export into the seven-column observation table and write it."""
    out = run_folder(spark, "export_normalize") + "/observations_csv"
    return normalize_export_to(spark, table_path(data_dir, "obs_export"), out)


def station_type_from_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct station code of the export with its type."""
    codes = export_table(spark, data_dir).select("gh_id").distinct()
    return codes.select("gh_id", type_from_id("gh_id").alias("station_type"))


def quarantine_impossible_dates(spark: SparkSession, export_path: str, out_root: str) -> DataFrame:
    """Write export rows with impossible dates apart from the clean ones.

    ``out_root/quarantine`` receives the rows whose parts are not a real day,
    unchanged; ``out_root/clean`` the others.  Returns the quarantined rows.
    """
    export = read_export(spark, export_path)
    real = is_real_day("year", "month", "day")
    write_parquet(export.where(~real), f"{out_root}/quarantine")
    write_parquet(export.where(real), f"{out_root}/clean")
    return read_export(spark, f"{out_root}/quarantine")


def impossible_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine export rows whose parts do not form a real day."""
    return quarantine_impossible_dates(spark, table_path(data_dir, "obs_export"), run_folder(spark, "impossible_dates"))


def valid_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations that have a value and a real date."""
    return O.valid_observations(observation_rows(spark, data_dir))


def attach_station_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with the register's attributes, matched by station name."""
    return O.attach_station_metadata(O.normalize_export(export_table(spark, data_dir)), register_table(spark, data_dir))


def inject_missing(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Mask export values at random with the sample missingness model.

    The draw hashes the whole export row, load time included, so repeated
    loads of one day draw independently while a retried task draws the same.
    """
    export = export_table(spark, data_dir)
    rows = export.select(
        type_from_id("gh_id").alias("station_type"),
        F.col("name").alias("station_name"),
        "year",
        "month",
        "day",
        F.col("el_abbreviation").alias("parameter"),
        F.nanvl("value", F.lit(None).cast("double")).alias("value"),
        "gh_id",
        "loaded_at",
    )
    masked = mask_values(rows, seed=seed)
    return masked.select("station_type", "station_name", "year", "month", "day", "parameter", "value")


def _ingested_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_upload(read_upload_table(spark, table_path(data_dir, "obs_upload")))


ACTIVE_VIEW = "observations"


def upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an uploaded observation file, check its columns, null its tokens, type it.

    On success the result becomes the active observation table (the
    ``observations`` view); a rejected upload leaves the previous one in place.
    """
    upload = read_upload_table(spark, table_path(data_dir, "obs_upload"))
    return activate_upload(spark, upload, run_folder(spark, "upload_ingest") + "/observations", ACTIVE_VIEW)


def upload_monthly_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's monthly missing table on an ingested upload."""
    return C.monthly_missing(upload_observations(_ingested_upload(spark, data_dir)))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, stations and elements of an ingested upload."""
    return S.dataset_summary(_ingested_upload(spark, data_dir))


def register_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export station codes and names that disagree with the station register."""
    return O.register_mismatches(export_table(spark, data_dir), register_table(spark, data_dir))


def export_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as the observation table partitioned by element and year; returns it as read back."""
    from seriesqc.sources.lake import read_lake, write_lake

    path = write_lake(export_table(spark, data_dir), run_folder(spark, "export_lake") + "/observations")
    return read_lake(spark, path).select(
        "gh_id", "station_type", "station_name", "parameter", "year", "month", "day", "value", "obs_date", "loaded_at"
    )
