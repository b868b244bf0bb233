"""Selections, filter choices and whole-table summaries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesqc import SERIES_KEY

ALL_TYPES = "Tous"


# Filters ---------------------------------------------------------------------------------


def filter_selection(
    obs: DataFrame,
    stations: Iterable[str] | None = None,
    parameters: Iterable[str] | None = None,
    year_from: int | None = None,
    year_to: int | None = None,
) -> DataFrame:
    """Keep listed stations and elements within an inclusive year range.

    ``None`` means no restriction on that dimension.  The filters are plain
    column predicates, so Spark pushes them to the Parquet scan.
    """
    cond = F.lit(True)
    if stations is not None:
        cond = cond & F.col("station_name").isin(list(stations))
    if parameters is not None:
        cond = cond & F.col("parameter").isin(list(parameters))
    if year_from is not None:
        cond = cond & (F.col("year") >= year_from)
    if year_to is not None:
        cond = cond & (F.col("year") <= year_to)
    return obs.where(cond)


def filter_series(obs: DataFrame, station: str, parameter: str) -> DataFrame:
    """Keep one series."""
    return obs.where((F.col("station_name") == station) & (F.col("parameter") == parameter))


def filter_parameter_year(obs: DataFrame, parameter: str, year: int) -> DataFrame:
    """Keep one element and year across all stations."""
    return obs.where((F.col("parameter") == parameter) & (F.col("year") == year))


def filter_station_range(obs: DataFrame, first: str, last: str, collation: str | None = None) -> DataFrame:
    """Keep stations whose name sorts between two bounds, inclusive.

    The order is binary (code point) by default; ``collation`` names a Spark
    collation, such as ``"fr"``, for the order of a language.  The bounds are
    put in order first, so a reversed range selects the same stations.
    """
    name, a, b = F.col("station_name"), F.lit(first), F.lit(last)
    if collation is not None:
        name, a, b = F.collate(name, collation), F.collate(a, collation), F.collate(b, collation)
    return obs.where((name >= F.least(a, b)) & (name <= F.greatest(a, b)))


def station_semi_join(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep rows whose station appears in ``stations`` (a ``station_name`` column).

    A left semi join: repeated names in ``stations`` never multiply rows.
    """
    return obs.join(stations.select("station_name"), "station_name", "left_semi")


# Choices -----------------------------------------------------------------------------------


def stations_of_type(obs: DataFrame) -> DataFrame:
    """Station choices per station type, plus every station under 'Tous'.

    One pass: each row yields its own type and 'Tous', then a distinct.
    """
    named = obs.where(F.col("station_name").isNotNull())
    return named.select(
        F.explode(F.array(F.col("station_type"), F.lit(ALL_TYPES))).alias("station_type"), "station_name"
    ).distinct()


def series_list(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Distinct series, null parts included as values."""
    return obs.select(*keys).distinct()


def series_combinations(obs: DataFrame, stations: DataFrame, parameters: Sequence[str]) -> DataFrame:
    """Pairs of a selected station and a selected element that have at least one row.

    The pairs are the distinct series of the selected elements, semi-joined to
    the selected stations, which is the cross product of both selections
    restricted to pairs with data, without building the cross product.
    """
    series = obs.where(F.col("parameter").isin(list(parameters))).select(*SERIES_KEY).distinct()
    chosen = stations.select("station_name").where(F.col("station_name").isNotNull()).distinct()
    return series.join(chosen, "station_name", "left_semi").select(*SERIES_KEY)


def stations_typed(obs: DataFrame, station_type: str) -> DataFrame:
    """Distinct non-null station names carrying a given type."""
    return (
        obs.where((F.col("station_type") == station_type) & F.col("station_name").isNotNull())
        .select("station_name")
        .distinct()
    )


def dimension_values(obs: DataFrame) -> DataFrame:
    """Sorted distinct station types, elements and years, with the year bounds.

    These are small domains (a handful of types, tens of elements, one value
    per year), collected with map-side partial sets.
    """
    return obs.agg(
        F.array_sort(F.collect_set("station_type")).alias("station_types"),
        F.array_sort(F.collect_set("parameter")).alias("parameters"),
        F.array_sort(F.collect_set("year")).alias("years"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
    )


def default_selection(obs: DataFrame) -> DataFrame:
    """Initial choices: the two smallest stations, the smallest element, year bounds.

    The first station is a scalar subquery; the second is the smallest name
    above it, so no name list is ever gathered.
    """
    first = obs.agg(F.min("station_name")).scalar()
    name = F.col("station_name")
    return obs.agg(
        F.min(name).alias("station_1"),
        F.min(F.when(name > first, name)).alias("station_2"),
        F.min("parameter").alias("parameter"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
    ).withColumn("comparison_year", F.col("year_max"))


# Whole-table summaries -----------------------------------------------------------------------


def _distinct_with_null(c: str):
    return F.count_distinct(F.col(c)) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def dataset_summary(obs: DataFrame) -> DataFrame:
    """Rows, and distinct stations and elements, a null counting as one value."""
    return obs.agg(
        F.count(F.lit(1)).alias("n_rows"),
        _distinct_with_null("station_name").cast("long").alias("n_stations"),
        _distinct_with_null("parameter").cast("long").alias("n_parameters"),
    )


def approx_dataset_summary(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog estimates of distinct stations, elements and series.

    One pass with fixed-size sketches per task, whatever the data volume.
    ``rsd`` is the relative standard deviation of each estimate.
    """
    both = F.col("station_name").isNotNull() & F.col("parameter").isNotNull()
    return obs.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("station_name", rsd).cast("long").alias("n_stations"),
        F.approx_count_distinct("parameter", rsd).cast("long").alias("n_parameters"),
        F.approx_count_distinct(F.when(both, F.struct(*SERIES_KEY)), rsd).cast("long").alias("n_series"),
    )


def network_daily_coverage(obs: DataFrame) -> DataFrame:
    """Per element and real date: stations that reported and stations with a value.

    Rows first collapse to one per element, date and station (map-side), so
    repeated loads of a station cost nothing downstream.  Rows without a
    station name keep their day present but count as no station.
    """
    per_station = (
        obs.where(F.col("obs_date").isNotNull())
        .groupBy("parameter", "obs_date", "station_name")
        .agg(F.max(F.col("value").isNotNull()).alias("has_value"))
    )
    named = F.col("station_name").isNotNull()
    return per_station.groupBy("parameter", "obs_date").agg(
        F.count("station_name").alias("n_stations"),
        F.count_if(named & F.col("has_value")).alias("n_valid"),
    )


def duplicate_days(obs: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Series days held by two or more rows, with how many have a value and how many values differ."""
    per_value = (
        obs.where(F.col("obs_date").isNotNull())
        .groupBy(*keys, "obs_date", "value")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    per_day = per_value.groupBy(*keys, "obs_date").agg(
        F.sum("c").alias("n_rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("c")).otherwise(0)).alias("n_valid"),
        F.count("value").alias("n_values"),
    )
    return per_day.where(F.col("n_rows") >= 2).select(
        *keys,
        "obs_date",
        F.col("n_rows").cast("long"),
        F.col("n_valid").cast("long"),
        F.col("n_values").cast("long"),
    )
