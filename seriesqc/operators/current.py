"""One current value per station code, element and day, from loads that repeat and correct each other.

Of the values loaded for a day, the one loaded last counts, and the largest if
several came with the same load.  A null loaded later removes nothing.  What is
kept of a day can be merged with what is kept of other loads in any order and
any number of times, so batches, repeats and restarts can't change the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesqc.functions.dates import days_in_month

DAY_KEY = ["gh_id", "parameter", "obs_date"]


def day_states(obs: DataFrame) -> DataFrame:
    """Per station code, element and real date: ``best`` (load time and value) and ``last_load``."""
    loaded = F.when(F.col("value").isNotNull(), F.struct("loaded_at", "value"))
    days = obs.where(F.col("obs_date").isNotNull()).groupBy(*DAY_KEY)
    return days.agg(F.max(loaded).alias("best"), F.max("loaded_at").alias("last_load"))


def merge_day_states(states: DataFrame) -> DataFrame:
    """One state per day from those of several loads."""
    return states.groupBy(*DAY_KEY).agg(F.max("best").alias("best"), F.max("last_load").alias("last_load"))


def values_of_states(states: DataFrame) -> DataFrame:
    """``gh_id, parameter, obs_date, value, loaded_at``; days without any value keep their last load time."""
    loaded_at = F.when(F.col("best").isNull(), F.col("last_load")).otherwise(F.col("best.loaded_at"))
    return states.select(*DAY_KEY, F.col("best.value").alias("value"), loaded_at.alias("loaded_at"))


def current_observations(obs: DataFrame) -> DataFrame:
    """The current value of every station code, element and real date of the observations."""
    return values_of_states(day_states(obs))


def _has_run(missing, length: int):
    """Whether a bit mask has ``length`` set bits in a row."""
    for _ in range(length - 1):
        missing = missing.bitwiseAND(F.shiftright(missing, 1))
    return missing != 0


def climate_normals(
    obs: DataFrame,
    first_day: dt.date = dt.date(1991, 1, 1),
    last_day: dt.date = dt.date(2020, 12, 31),
    max_missing: int = 10,
    max_run: int = 4,
    least_share: float = 0.8,
) -> DataFrame:
    """Per station code, element and calendar month: the mean of its means in years complete enough to count.

    A month of one year counts if at most ``max_missing`` of its days lack a
    value, and at most ``max_run`` in a row.  ``n_years`` is how many do;
    ``is_normal`` says whether they are ``least_share`` of the period's years.
    Wind directions (``DD``) have no mean.  Months without a daily value in the
    period have no row.
    """
    dated = F.col("obs_date").between(first_day, last_day)
    # The year is a stored column, so this part of the filter reaches the scan.
    inside = F.col("year").between(first_day.year, last_day.year)
    days = current_observations(obs.where(inside & dated & F.col("value").isNotNull()))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("obs_date") - 1)
    key = ["gh_id", "parameter", "year", "month"]
    months = days.withColumns({"year": F.year("obs_date"), "month": F.month("obs_date")}).groupBy(*key)
    months = months.agg(F.bit_or(bit).alias("valid"), F.avg("value").alias("mean"))
    length = days_in_month("year", "month")
    whole = F.call_function("shiftleft", F.lit(1).cast("long"), length) - 1
    missing = whole.bitwiseAND(F.bitwise_not("valid"))
    usable = (F.bit_count(missing) <= max_missing) & ~_has_run(missing, max_run + 1)
    years = last_day.year - first_day.year + 1
    normals = months.withColumn("usable", usable).groupBy("gh_id", "parameter", "month").agg(
        F.count_if("usable").cast("int").alias("n_years"), F.avg(F.when(F.col("usable"), F.col("mean"))).alias("mean")
    )
    return normals.select(
        "gh_id",
        "parameter",
        "month",
        "n_years",
        F.when(F.upper("parameter") != "DD", F.col("mean")).alias("normal_value"),
        (F.col("n_years") >= least_share * years).alias("is_normal"),
    )
