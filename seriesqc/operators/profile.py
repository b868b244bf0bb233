"""Per-series profile: span, availability, value statistics, extremes and the yearly breakdown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesqc import SERIES_KEY
from seriesqc.functions import half_even_ratio, pct_from_counts, quality_grade, severity_level
from seriesqc.operators.gaps import longest_null_run
from seriesqc.operators.joins import bounded_broadcast, null_safe_join



def _dated_value() -> F.Column:
    return F.col("value").isNotNull() & F.col("obs_date").isNotNull()


def series_span(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """First and last real date over all rows, value or not, and the inclusive length."""
    agg = obs.groupBy(*keys).agg(F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"))
    return agg.withColumn("span_days", (F.datediff("last_date", "first_date") + 1).cast("int"))


def first_last_observation(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """First and last real date that holds a value."""
    d = F.when(_dated_value(), F.col("obs_date"))
    return obs.groupBy(*keys).agg(F.min(d).alias("first_obs"), F.max(d).alias("last_obs"))


def series_availability(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Rows, rows with a value, rows without, and the row-weighted percentage."""
    agg = obs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_total"), F.count("value").alias("n_present"))
    return agg.select(
        *keys,
        "n_total",
        "n_present",
        (F.col("n_total") - F.col("n_present")).alias("n_missing"),
        pct_from_counts(F.col("n_total") - F.col("n_present"), F.col("n_total")).alias("pct_miss"),
    )


# Values below this size are summed exactly, as whole millionths.
_EXACT_BELOW = 1e6


def _value_moments_by_year(v: F.Column) -> list[F.Column]:
    """Per-year value aggregates combined by :func:`_value_statistics_of_years`."""
    exact = F.abs(v) < _EXACT_BELOW
    return [
        F.try_sum(F.when(exact, F.rint(v * 1_000_000).cast("long"))).alias("y_millionths"),
        F.count_if(exact).alias("n_exact"),
        F.count(v).alias("n_present"),
        F.min(v).alias("v_min"),
        F.max(v).alias("v_max"),
        F.sum(v).alias("y_sum"),
        F.avg(v).alias("y_mean"),
        (F.var_pop(v) * F.count(v)).alias("y_m2"),
    ]


def _value_statistics_of_years(yearly: DataFrame, keys: Sequence[str], extra: Sequence[F.Column] = ()) -> DataFrame:
    """Combine per-year value aggregates into per-series statistics.

    The mean is the exact sum of the values, taken to six decimals, over their
    count, so neither the order of the rows nor the partitioning changes how it
    rounds; series with values of a million or more are summed as doubles.  The
    deviation pools the
    years' sums of squared deviations around that mean (Chan's formula), so
    values are never summed as squares.  Both the profile card and the value
    statistics use this, so they agree to the last digit.
    """
    agg = yearly.groupBy(*keys).agg(
        F.sum("n_present").alias("_n"),
        F.min("v_min").alias("_vmin"),
        F.max("v_max").alias("_vmax"),
        F.sum("y_sum").alias("_sum"),
        F.try_sum("y_millionths").alias("_millionths"),
        F.sum(F.when(F.col("y_millionths").isNotNull(), F.col("n_exact"))).alias("_exact"),
        F.collect_list(
            F.when(F.col("n_present") > 0, F.struct(F.col("n_present").alias("n"), "y_mean", "y_m2"))
        ).alias("_moments"),
        *extra,
    )
    n = F.col("_n")
    mean = F.col("_sum") / n
    m2 = F.aggregate(
        "_moments",
        F.lit(0.0),
        lambda acc, m: acc + m["y_m2"] + m["n"] * (m["y_mean"] - mean) * (m["y_mean"] - mean),
    )
    hundredths = F.signum("_millionths") * half_even_ratio(F.abs("_millionths"), n * 10_000)
    exact_mean = F.when((F.col("_exact") == n) & F.col("_millionths").isNotNull(), hundredths / 100.0)
    return agg.withColumns(
        {
            "v_min": F.bround("_vmin", 2),
            "v_max": F.bround("_vmax", 2),
            "v_mean": F.coalesce(exact_mean, F.bround(F.when(n > 0, mean), 2)),
            "v_sd": F.bround(F.when(n > 1, F.sqrt(m2 / (n - 1))), 2),
        }
    ).drop("_n", "_vmin", "_vmax", "_sum", "_millionths", "_exact", "_moments")


def value_statistics(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Minimum, maximum, mean and sample deviation of the values, half-even at 2 decimals.

    Values are reduced per series-year first (map-side, fixed-width), then
    combined per series.
    """
    yearly = obs.groupBy(*keys, "year").agg(*_value_moments_by_year(F.col("value")))
    return _value_statistics_of_years(yearly, keys).select(*keys, "v_min", "v_max", "v_mean", "v_sd")


def extreme_dates(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Earliest date of the smallest and of the largest value (dated rows only).

    Each series' rows are first reduced to its different values and their
    earliest dates, so days that repeat a value take no memory of their own.
    """
    value = F.when(F.col("obs_date").isNotNull(), F.col("value"))
    firsts = obs.withColumn("_value", value).groupBy(*keys, "_value").agg(F.min("obs_date").alias("_date"))
    return firsts.groupBy(*keys).agg(
        F.min_by("_date", "_value").alias("date_min"), F.max_by("_date", "_value").alias("date_max")
    )


def station_profile(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """The full profile card of every series over its whole history.

    One scan aggregates per series-year everything the card needs (counts,
    dates and the value aggregates of :func:`value_statistics`); a second,
    small aggregation per series combines the years into sums, minima,
    maxima, the yearly breakdown array and the value statistics.  The longest
    null run and the dates of the extreme values are joined on the series key.
    """
    v = F.col("value")
    yearly = obs.groupBy(*keys, "year").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.min(F.when(_dated_value(), F.col("obs_date"))).alias("first_obs"),
        F.max(F.when(_dated_value(), F.col("obs_date"))).alias("last_obs"),
        *_value_moments_by_year(v),
    )
    yearly = yearly.withColumn("n_missing", F.col("n_total") - F.col("n_present")).withColumn(
        "pct_miss", pct_from_counts("n_missing", "n_total")
    )
    series = _value_statistics_of_years(
        yearly,
        keys,
        extra=[
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("n_total").alias("n_total"),
            F.sum("n_present").alias("n_present"),
            F.min("first_obs").alias("first_obs"),
            F.max("last_obs").alias("last_obs"),
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "year",
                        "n_total",
                        "n_missing",
                        "pct_miss",
                        quality_grade("pct_miss").alias("grade"),
                    )
                )
            ).alias("annual"),
        ],
    )
    n_missing = F.col("n_total") - F.col("n_present")
    pct = pct_from_counts(n_missing, F.col("n_total"))
    card = series.select(
        *keys,
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1).cast("int").alias("span_days"),
        "n_total",
        "n_present",
        n_missing.alias("n_missing"),
        pct.alias("pct_miss"),
        "first_obs",
        "last_obs",
        "v_min",
        "v_max",
        "v_mean",
        "v_sd",
        severity_level(pct).alias("severity"),
        "annual",
    )
    joined = null_safe_join(card, longest_null_run(obs, keys), list(keys), "left")
    joined = null_safe_join(joined, extreme_dates(obs, keys), list(keys), "left")
    return joined.select(
        *keys,
        "first_date",
        "last_date",
        "span_days",
        "n_total",
        "n_present",
        "n_missing",
        "pct_miss",
        "first_obs",
        "last_obs",
        "v_min",
        "v_max",
        "v_mean",
        "v_sd",
        "date_min",
        "date_max",
        F.coalesce("run_length", F.lit(0).cast("long")).alias("run_length"),
        "run_start",
        "run_end",
        "severity",
        "annual",
    )


def station_summary(
    obs: DataFrame, register: DataFrame, max_broadcast_rows: int = 2_000_000
) -> DataFrame:
    """Per station, element and coordinates: unrounded missing rate and first and last valid date.

    Coordinates come from the register row with the observation's station
    code.  Observations are first reduced per code and element (map-side), so
    the join with the register only sees one row per code and element.
    """
    per_code = obs.groupBy("gh_id", "station_name", "parameter").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull()).alias("m"),
        F.min(F.when(_dated_value(), F.col("obs_date"))).alias("first_date"),
        F.max(F.when(_dated_value(), F.col("obs_date"))).alias("last_date"),
    )
    coords = bounded_broadcast(register.select(F.col("gh_id").alias("_gid"), "lon", "lat"), max_broadcast_rows)
    located = per_code.join(coords, per_code["gh_id"] == coords["_gid"], "left")
    agg = located.groupBy("station_name", "parameter", "lon", "lat").agg(
        F.sum("n").alias("n"),
        F.sum("m").alias("m"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return agg.select(
        "station_name",
        "parameter",
        "lon",
        "lat",
        (F.col("m") / F.col("n")).cast("double").alias("missing_rate"),
        "first_date",
        "last_date",
    )


def station_map(obs: DataFrame, register: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Register stations with their coordinates and overall row-based missing percentage.

    One row per register station (code); ``n_rows`` counts its export rows
    over all elements, ``pct_miss`` is the share of null values among them
    (half-even, one decimal) and ``grade`` its quality grade; both are null
    for a station without rows.  The table behind a map of the network.
    """
    per_code = obs.groupBy("gh_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("value").isNull()).alias("_m")
    )
    reg = register.select("gh_id", "name", "lon", "lat", "elevation_m", "admin_area")
    joined = reg.join(per_code, "gh_id", "left")
    pct = pct_from_counts("_m", "n_rows")
    return joined.select(
        "gh_id",
        "name",
        "lon",
        "lat",
        "elevation_m",
        "admin_area",
        F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows"),
        pct.alias("pct_miss"),
        F.when(F.col("n_rows").isNotNull(), quality_grade(pct)).alias("grade"),
    )
