"""How a report's completeness figures change after it was requested, as more observations are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesqc.functions import days_in_year
from seriesqc.functions.bitmaps import WORDS, year_summary
from seriesqc.operators.gaps import day_bitmap_aggs
from seriesqc.operators.requests import requested_series, select_years


def days_by_arrival(obs: DataFrame, since) -> DataFrame:
    """Per series-year: the days with a value that was loaded at one time, as a bitmap.

    Everything loaded up to ``since`` shares one row, so only later loads add
    rows, and no day has a row of its own.  A day whose value was loaded again
    is in the bitmap of each of its loads.  ``first_row`` is the earliest load
    time of any row in the bitmap; rows without a valid value share one row in
    which ``arrived`` is null.  Rows without a load time count as loaded after
    all others.
    """
    never = F.lit("9999-12-31").cast("timestamp_ntz")
    loaded = F.greatest(F.coalesce("loaded_at", never), F.lit(since).cast("timestamp_ntz"))
    valid = F.col("value").isNotNull() & F.col("obs_date").isNotNull()
    rows = obs.withColumn("_loaded", loaded).withColumn("arrived", F.when(valid, F.col("_loaded")))
    return rows.groupBy("station_name", "parameter", "year", "arrived").agg(
        F.min("_loaded").alias("first_row"), *day_bitmap_aggs(F.col("arrived").isNotNull(), "w")
    )


def report_revisions(resolved: DataFrame, obs: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, station and year: missing rate and longest gap when it was requested and now.

    The earlier figures are null where the station and year had no row yet.
    ``days_added`` counts the days that have a value now but had none then.
    """
    asked = requests.groupBy("request_id").agg(F.max("requested_at").alias("requested_at")).checkpoint(eager=True)
    since = asked.agg(F.min("requested_at").cast("string")).first()[0]
    arrivals = days_by_arrival(requested_series(resolved, obs), since)
    chosen = select_years(resolved.join(asked, "request_id"), arrivals)
    known = F.col("arrived") <= F.col("requested_at")
    figures = chosen.groupBy("request_id", "station_name", "year").agg(
        F.max(F.coalesce(F.col("first_row") <= F.col("requested_at"), F.lit(False))).alias("had_rows"),
        *[F.bit_or(f"w{i}").alias(f"now{i}") for i in range(WORDS)],
        *[F.bit_or(F.when(known, F.col(f"w{i}")).otherwise(0)).alias(f"then{i}") for i in range(WORDS)],
    )
    for time in ("now", "then"):
        figures = figures.withColumn(time, year_summary(F.col("year"), [F.col(f"{time}{i}") for i in range(WORDS)]))
    length = days_in_year("year")

    def rate(time: str):
        return ((length - F.col(f"{time}.set_days")) / length).cast("double")

    return figures.select(
        "request_id",
        "station_name",
        "year",
        F.when(F.col("had_rows"), rate("then")).alias("rate_then"),
        rate("now").alias("rate_now"),
        F.when(F.col("had_rows"), F.col("then.max_gap")).alias("gap_then"),
        F.col("now.max_gap").alias("gap_now"),
        (F.col("now.set_days") - F.col("then.set_days")).alias("days_added"),
    )
