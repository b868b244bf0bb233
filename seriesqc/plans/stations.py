"""Jobs on stations and their neighbours."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesqc.operators import coverage, current, names, neighbours, plausibility, seasons
from seriesqc.plans.common import observation_rows, register_table
from seriesqc.plans.report import resolved_requests
from seriesqc.session import run_folder
from seriesqc.sources import read_parameter_codes, read_upload_table, table_path
from seriesqc.sources.sinks import write_parquet
from seriesqc.sources.upload import ingest_upload


def register_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered station's whole operating life: reported days, missing rate and longest silence."""
    return coverage.register_coverage(register_table(spark, data_dir), observation_rows(spark, data_dir))


def current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current value per station code, element and day: the value loaded last."""
    return current.current_observations(observation_rows(spark, data_dir))


def climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly climate normals 1991-2020 per station code and element, from months complete enough to count."""
    return current.climate_normals(observation_rows(spark, data_dir))


def daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current observations that have a value."""
    return current_observations(spark, data_dir).where("value is not null")


def plausibility_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doubtful daily values and why; writes them apart from the accepted ones."""
    codes = read_parameter_codes(spark, table_path(data_dir, "parameter_codes"))
    judged = plausibility.judged_values(daily_values(spark, data_dir), codes)
    status = F.when(F.size("kinds") > 0, "flagged").otherwise("accepted")
    out = write_parquet(
        judged.withColumn("status", status), run_folder(spark, "plausibility_flags") + "/daily", partition_by=["status"]
    )
    written = spark.read.schema(judged.schema.add("status", "string")).parquet(out)
    return plausibility.plausibility_flags(written.where("status = 'flagged'"))


def rainy_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onset and end of each station's rainy season per year, with the range that missing days leave open."""
    return seasons.rainy_seasons(daily_values(spark, data_dir))


def gap_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series with missing days: the nearest stations with values on them, and how well both agree."""
    obs, register = observation_rows(spark, data_dir), register_table(spark, data_dir)
    return neighbours.gap_donors(obs, daily_values(spark, data_dir), register)


def write_completed_series(obs: DataFrame, daily: DataFrame, register: DataFrame, out_path: str) -> DataFrame:
    """Write the daily series with their gaps filled to ``out_path`` and return the estimates."""
    donors = neighbours.donor_lines(obs, daily, register).checkpoint(eager=True)
    estimates = neighbours.reconstructed_days(obs, daily, donors).checkpoint(eager=True)
    write_parquet(neighbours.completed_series(daily, estimates), out_path)
    return estimates


def gap_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every series' missing days from neighbouring stations; also writes the completed daily series."""
    daily = daily_values(spark, data_dir).checkpoint(eager=True)
    out = run_folder(spark, "gap_reconstruction") + "/daily"
    return write_completed_series(observation_rows(spark, data_dir), daily, register_table(spark, data_dir), out)


def station_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered stations meant by unknown or misspelt names in the export, uploads and report requests."""
    upload = ingest_upload(read_upload_table(spark, table_path(data_dir, "obs_upload")))
    sources = {
        "in_export": observation_rows(spark, data_dir),
        "in_upload": upload,
        "in_requests": resolved_requests(spark, data_dir),
    }
    used = [
        table.select("station_name", *[F.lit(name == flag).alias(flag) for flag in sources]).distinct()
        for name, table in sources.items()
    ]
    flags = reduce(DataFrame.unionByName, used).where("station_name is not null").groupBy("station_name")
    flags = flags.agg(*[F.max(flag).alias(flag) for flag in sources])
    register = register_table(spark, data_dir)
    unknown = flags.join(register.select(F.col("name").alias("station_name")), "station_name", "left_anti").checkpoint(eager=True)
    found = names.close_names(unknown, register).join(unknown, "station_name")
    return found.select("station_name", "suggestion", "distance", *sources)
