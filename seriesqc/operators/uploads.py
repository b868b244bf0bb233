"""Filling the export's missing days from uploaded observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesqc import SERIES_KEY
from seriesqc.functions import days_in_year, year_start
from seriesqc.functions.bitmaps import WORDS
from seriesqc.operators.gaps import set_days
from seriesqc.operators.observations import OBSERVATION_COLUMNS

YEAR_KEY = [*SERIES_KEY, "year"]


def upload_elements(upload: DataFrame, codes: DataFrame) -> DataFrame:
    """Upload rows under the code of every element that their ``parameter`` names, by code or by label."""
    both = F.explode(F.array_distinct(F.array("el_abbreviation", "label"))).alias("_named")
    named = codes.select(F.col("el_abbreviation").alias("_code"), both).distinct()
    found = upload.where(F.col("station_name").isNotNull()).join(named, F.col("parameter") == F.col("_named"))
    return found.withColumn("parameter", F.col("_code")).drop("_code", "_named")


def placed_uploads(upload: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Valid upload rows with ``held``: whether the export has a value on that day.

    ``bitmaps`` has the valid days of each series-year of the export, so its
    rows themselves are not shuffled.
    """
    valid = upload.where(F.col("value").isNotNull() & F.col("obs_date").isNotNull())
    day = F.datediff("obs_date", year_start("year"))
    word = F.get(F.array(*[F.col(f"w{i}") for i in range(WORDS)]), F.floor(day / 64).cast("int"))
    bit = F.call_function("shiftrightunsigned", word, (day % 64).cast("int")).bitwiseAND(F.lit(1).cast("long"))
    placed = valid.join(bitmaps, YEAR_KEY, "left").withColumn("held", F.coalesce(bit == 1, F.lit(False)))
    return placed.drop(*[f"w{i}" for i in range(WORDS)])


def gap_fill(obs: DataFrame, placed: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Per series-year of either source: missing days, how many the uploads fill, and on how many days both differ.

    Both differ on a day if each has a value and no uploaded value equals one of
    the export's.  Series-years that only the uploads have count as missing.
    """
    series_day = [*SERIES_KEY, "obs_date"]
    both = placed.where("held").select(*YEAR_KEY, "obs_date", "value").distinct()
    same = both.join(obs.select(*series_day, "value"), [*series_day, "value"], "left_semi")
    differing = both.select(*YEAR_KEY, "obs_date").distinct().join(same, series_day, "left_anti")
    differing = differing.groupBy(*YEAR_KEY).agg(F.count(F.lit(1)).alias("differing"))
    uploads = placed.groupBy(*YEAR_KEY).agg(F.count_distinct(F.when(~F.col("held"), F.col("obs_date"))).alias("filled"))
    uploads = uploads.join(differing, YEAR_KEY, "left")

    n = days_in_year("year")
    days = bitmaps.select(*YEAR_KEY, (n - set_days()).alias("missing")).join(uploads, YEAR_KEY, "full_outer")
    missing, filled, differ = F.coalesce("missing", n), F.coalesce("filled", F.lit(0)), F.coalesce("differing", F.lit(0))
    return days.select(
        *YEAR_KEY,
        missing.cast("int").alias("days_missing"),
        filled.cast("int").alias("days_filled"),
        differ.cast("int").alias("days_differing"),
        ((missing - filled) / n).alias("rate_after"),
    )


def completed_observations(obs: DataFrame, placed: DataFrame) -> DataFrame:
    """All export rows, and the valid upload rows of days on which the export has no value, marked ``uploaded``."""
    filled = placed.where(~F.col("held")).select(*OBSERVATION_COLUMNS, F.lit(True).alias("uploaded"))
    return obs.select(*OBSERVATION_COLUMNS, F.lit(False).alias("uploaded")).unionByName(filled)

