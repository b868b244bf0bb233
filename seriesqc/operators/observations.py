"""Normalisation, validation and enrichment of observation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesqc.functions import build_date, is_real_day, station_type_from_id
from seriesqc.operators.joins import bounded_broadcast

OBSERVATION_COLUMNS = ["station_type", "station_name", "year", "month", "day", "parameter", "value"]


def _nan_to_null(c):
    return F.nanvl(c, F.lit(None).cast("double"))


def observations(export: DataFrame) -> DataFrame:
    """Canonical observation rows from the raw export.

    ``name`` becomes ``station_name`` and ``el_abbreviation`` becomes
    ``parameter``, compared exactly as stored.  NaN values become null.  The
    station type is derived from the code's last character and ``obs_date`` is
    the real date of the parts, or null.  Unused columns cost nothing: Spark
    prunes them from the scan.
    """
    return export.select(
        F.col("gh_id"),
        station_type_from_id("gh_id").alias("station_type"),
        F.col("name").alias("station_name"),
        F.col("el_abbreviation").alias("parameter"),
        "year",
        "month",
        "day",
        _nan_to_null(F.col("value")).alias("value"),
        build_date("year", "month", "day").alias("obs_date"),
        "loaded_at",
    )


def normalize_export(export: DataFrame) -> DataFrame:
    """The seven-column observation table, one row per export row.

    Date parts are copied as stored (impossible dates stay), text is neither
    trimmed nor case-folded, and the station code and load time are dropped.
    """
    return export.select(
        station_type_from_id("gh_id").alias("station_type"),
        F.col("name").alias("station_name"),
        "year",
        "month",
        "day",
        F.col("el_abbreviation").alias("parameter"),
        _nan_to_null(F.col("value")).alias("value"),
    )


def valid_observations(obs: DataFrame) -> DataFrame:
    """Rows that have a value and a real date, with the date as ``obs_date``."""
    return obs.where(F.col("value").isNotNull() & F.col("obs_date").isNotNull()).select(
        "station_type", "station_name", "year", "month", "day", "parameter", "value", "obs_date"
    )


def impossible_date_rows(export: DataFrame) -> DataFrame:
    """Export rows whose parts do not name a real Gregorian day, unchanged."""
    return export.where(~is_real_day("year", "month", "day"))


def attach_station_metadata(
    normalized: DataFrame, register: DataFrame, max_broadcast_rows: int = 2_000_000
) -> DataFrame:
    """Add the register's coordinates, elevation and area to each row by name.

    A row matches every register row with exactly its station name (two codes
    may share one), and keeps null attributes when nothing matches.  The
    register is broadcast when its row count is within ``max_broadcast_rows``;
    otherwise the join shuffles both sides and adaptive execution splits a
    skewed station.
    """
    attrs = register.where(F.col("name").isNotNull()).select(
        F.col("name").alias("_reg_name"), "lon", "lat", "elevation_m", "admin_area"
    )
    attrs = bounded_broadcast(attrs, max_broadcast_rows)
    joined = normalized.join(attrs, normalized["station_name"] == attrs["_reg_name"], "left")
    return joined.select(*OBSERVATION_COLUMNS, "lon", "lat", "elevation_m", "admin_area")


def register_mismatches(export: DataFrame, register: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Station identities in the export that disagree with the register.

    One row per distinct ``(gh_id, name)`` of the export that is not exactly
    the register's: ``code_not_in_register`` when the code is unknown,
    ``name_case_or_space`` when the names agree once trimmed and lower-cased,
    ``name_differs`` otherwise.  ``n_rows`` counts the export rows concerned.
    Names are compared exactly, as the completeness jobs group them, so each
    mismatch is a station that those jobs report under another name.
    """
    pairs = export.groupBy("gh_id", "name").agg(F.count(F.lit(1)).alias("n_rows"))
    reg = bounded_broadcast(
        register.select(F.col("gh_id").alias("_gid"), F.col("name").alias("register_name")), max_broadcast_rows
    )
    joined = pairs.join(reg, pairs["gh_id"] == reg["_gid"], "left")
    def fold(c):
        return F.lower(F.trim(c))

    issue = (
        F.when(F.col("_gid").isNull(), F.lit("code_not_in_register"))
        .when(F.col("name").eqNullSafe(F.col("register_name")), F.lit(None).cast("string"))
        .when(fold(F.col("name")) == fold(F.col("register_name")), F.lit("name_case_or_space"))
        .otherwise(F.lit("name_differs"))
    )
    return joined.select(
        "gh_id", F.col("name").alias("export_name"), "register_name", issue.alias("issue"), "n_rows"
    ).where(F.col("issue").isNotNull())
