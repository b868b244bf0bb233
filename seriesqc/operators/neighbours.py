"""Stations near a series that measured the same element on its missing days.

Stations are points on a sphere, in cubes of a grid.  A series meets the stations
of its own and the adjacent cubes, year by year, and only those with a value on
one of its missing days.  That finds every such station within the width of a
cube.  Series that lack donors within that distance go on with wider cubes; in
the end one cube holds all stations.
"""

from __future__ import annotations

import sys
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from seriesqc.functions import days_in_year, year_start
from seriesqc.functions.bitmaps import WORDS
from seriesqc.operators.gaps import calendar_gaps, set_days, year_bitmaps

# Shipped to Python workers by value, like the bitmap decoders.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CODE_SERIES = ["gh_id", "parameter"]
EARTH_RADIUS_KM = 6371.0
#: Stations that the first search should find around a series.
FIRST_NEIGHBOURS = 20


def located_stations(register: DataFrame) -> DataFrame:
    """``gh_id, x, y, z`` of the stations with coordinates, on a sphere of radius 1."""
    lon, lat = F.radians("lon"), F.radians("lat")
    placed = register.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return placed.select(
        "gh_id", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )


def _width(stations: DataFrame) -> tuple[float, float]:
    """The cube width to start with, and the one that holds all stations."""
    ends = stations.agg(F.count(F.lit(1)), *[f(c) for c in "xyz" for f in (F.min, F.max)]).first()
    count, spread = ends[0], max(((ends[i + 1] or 0) - (ends[i] or 0) for i in (1, 3, 5)), default=0)
    everywhere = max(spread, 1e-9) * 2
    return everywhere / 2 * min(1.0, (FIRST_NEIGHBOURS / (np.pi * max(count, 1))) ** 0.5), everywhere


def _missing_words(year: Column) -> list[Column]:
    """The bitmap of a year's days that are not set in ``w0`` to ``w5``."""
    days = days_in_year(year)
    words = []
    for i in range(WORDS):
        left = days - 64 * i
        whole = F.when(left >= 64, F.lit(-1).cast("long")).otherwise(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.greatest(left, F.lit(0)).cast("int")) - 1
        )
        words.append(whole.bitwiseAND(F.bitwise_not(f"w{i}")).alias(f"m{i}"))
    return words


def nearest_donors(bitmaps: DataFrame, register: DataFrame, donors: int = 5) -> DataFrame:
    """Up to ``donors`` nearest stations for each series with missing days.

    ``bitmaps`` has the valid days of each ``gh_id, parameter, year`` with rows.
    Returns ``gh_id, parameter, position, donor_id, distance_km, n_missing, n_covered``.
    Stations at the same distance, to the metre, are in the order of their codes.
    """
    stations = located_stations(register).checkpoint(eager=True)
    years = bitmaps.join(stations, "gh_id")
    have = years.where(set_days() > 0).withColumnsRenamed({"gh_id": "donor_id", "x": "u", "y": "v", "z": "w"})
    need = years.where(set_days() < days_in_year("year")).select(*CODE_SERIES, "year", "x", "y", "z", *_missing_words(F.col("year")))
    need = need.checkpoint(eager=True)
    missing = F.sum(sum((F.bit_count(f"m{i}") for i in range(WORDS)), F.lit(0))).cast("int").alias("n_missing")
    totals = need.groupBy(*CODE_SERIES).agg(missing)

    chord = F.sqrt(sum(((F.col(a) - F.col(b)) ** 2 for a, b in ("xu", "yv", "zw")), F.lit(0.0)))
    distance = F.round(2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0))), 3)
    covered = sum((F.bit_count(F.col(f"m{i}").bitwiseAND(F.col(f"w{i}"))) for i in range(WORDS)), F.lit(0))
    ranked = Window.partitionBy(*CODE_SERIES).orderBy("distance_km", "donor_id")
    width, everywhere = _width(stations)
    found, open_years = None, need
    while True:
        cube = lambda columns: [F.floor(F.col(c) / width) for c in columns]
        around = F.array(*[F.struct(*[(c + F.lit(s)).alias(n) for c, s, n in zip(cube("xyz"), step, "ijk")]) for step in product((-1, 0, 1), repeat=3)])
        place = F.struct(*[c.alias(n) for c, n in zip(cube("uvw"), "ijk")])
        met = open_years.withColumn("cube", F.explode(around)).join(have.withColumn("cube", place), ["parameter", "year", "cube"])
        met = met.where((F.col("gh_id") != F.col("donor_id")) & (chord <= width)).withColumn("covered", covered).where("covered > 0")
        pairs = met.groupBy(*CODE_SERIES, "donor_id", distance.alias("distance_km")).agg(F.sum("covered").cast("int").alias("n_covered"))
        nearest = pairs.withColumn("position", F.row_number().over(ranked)).where(F.col("position") <= donors).checkpoint(eager=True)
        last = width >= everywhere
        # The farthest donor has to be closer than any station that a wider search could add.
        reach = 2 * EARTH_RADIUS_KM * float(np.arcsin(min(width / 2, 1.0))) - 0.001
        complete = nearest.groupBy(*CODE_SERIES).agg(F.count_if(F.col("distance_km") < reach).alias("n")).where(F.col("n") == donors)
        done = nearest if last else nearest.join(complete.select(*CODE_SERIES), CODE_SERIES, "left_semi")
        found = done if found is None else found.unionByName(done)
        if last:
            break
        open_years = open_years.join(complete.select(*CODE_SERIES), CODE_SERIES, "left_anti").checkpoint(eager=True)
        if open_years.isEmpty():
            break
        width = min(width * 4, everywhere)
    return found.join(totals, CODE_SERIES).select(*CODE_SERIES, "position", "donor_id", "distance_km", "n_missing", "n_covered")


def packed_years(daily: DataFrame) -> DataFrame:
    """Daily values of each ``gh_id, parameter, year`` in two arrays: ``days`` of the year from 0, and ``values``."""
    year = F.year("obs_date").alias("year")
    day = F.struct(F.datediff("obs_date", year_start(F.year("obs_date"))).alias("day"), "value")
    packed = daily.groupBy(*CODE_SERIES, year).agg(F.array_sort(F.collect_list(day)).alias("_days"))
    return packed.select(*CODE_SERIES, "year", F.col("_days.day").alias("days"), F.col("_days.value").alias("values"))


_SUMS = ["n", "x", "y", "xx", "yy", "xy", "x_low", "x_high", "y_low", "y_high"]


@pandas_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in _SUMS]))
def _common_sums(days: pd.Series, values: pd.Series, other_days: pd.Series, other_values: pd.Series) -> pd.DataFrame:
    """Sums over the days on which both series have a value in one year."""
    rows = np.full((len(days), len(_SUMS)), np.nan)
    for i, (d, v, e, w) in enumerate(zip(days, values, other_days, other_values, strict=True)):
        _, at, other_at = np.intersect1d(d, e, assume_unique=True, return_indices=True)
        x, y = v[at], w[other_at]
        rows[i, 0] = len(x)
        if len(x):
            rows[i, 1:] = x.sum(), y.sum(), x @ x, y @ y, x @ y, x.min(), x.max(), y.min(), y.max()
    return pd.DataFrame(rows, columns=_SUMS)


def pair_agreement(pairs: DataFrame, packed: DataFrame) -> DataFrame:
    """Per series and donor: ``n_common`` days with both values, and the line that predicts the series from the donor.

    Returns ``gh_id, parameter, donor_id, n_common, correlation, slope, intercept``;
    the last three are null with fewer than two common days, or if either series
    never varies on them.
    """
    own = pairs.select(*CODE_SERIES, "donor_id").join(packed, CODE_SERIES)
    other = packed.select(F.col("gh_id").alias("donor_id"), "parameter", "year", F.col("days").alias("other_days"), F.col("values").alias("other_values"))
    both = own.join(other, ["donor_id", "parameter", "year"])
    both = both.select(*CODE_SERIES, "donor_id", _common_sums("days", "values", "other_days", "other_values").alias("s")).where("s.n > 0")
    pick = {"low": F.min, "high": F.max}
    sums = [pick.get(name.split("_")[-1], F.sum)(f"s.{name}").alias(name) for name in _SUMS]
    found = both.groupBy(*CODE_SERIES, "donor_id").agg(*sums)
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    varies = (n >= 2) & (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high"))
    together, own_spread, other_spread = (n * F.col(p) - a * b for p, a, b in (("xy", x, y), ("xx", x, x), ("yy", y, y)))
    slope = F.when(varies, together / other_spread)
    return found.select(
        *CODE_SERIES,
        "donor_id",
        n.cast("int").alias("n_common"),
        F.when(varies, together / F.sqrt(own_spread * other_spread)).alias("correlation"),
        slope.alias("slope"),
        ((x - slope * y) / n).alias("intercept"),
    )


def donor_lines(obs: DataFrame, daily: DataFrame, register: DataFrame, donors: int = 5) -> DataFrame:
    """:func:`gap_donors` with the ``slope`` and ``intercept`` of the line that predicts the series from the donor."""
    bitmaps = year_bitmaps(obs, CODE_SERIES).checkpoint(eager=True)
    nearest = nearest_donors(bitmaps, register, donors).checkpoint(eager=True)
    agreement = pair_agreement(nearest, packed_years(daily))
    found = nearest.join(agreement, [*CODE_SERIES, "donor_id"], "left")
    return found.select(
        *CODE_SERIES,
        "position",
        "donor_id",
        "distance_km",
        "n_missing",
        "n_covered",
        F.coalesce("n_common", F.lit(0)).alias("n_common"),
        F.round("correlation", 4).alias("correlation"),
        "slope",
        "intercept",
    )


def gap_donors(obs: DataFrame, daily: DataFrame, register: DataFrame, donors: int = 5) -> DataFrame:
    """The nearest stations that have values on each series' missing days, and how well both agree.

    ``daily`` has one value per day (see :mod:`seriesqc.operators.current`).
    Missing days are those without a value in the years in which the series has
    rows.  Stations without coordinates neither have nor are donors.
    """
    return donor_lines(obs, daily, register, donors).drop("slope", "intercept")


def reconstructed_days(obs: DataFrame, daily: DataFrame, donors: DataFrame, least_common: int = 30) -> DataFrame:
    """An estimate for every missing day of every series, from the donor that agrees best with it.

    ``donors`` is the result of :func:`gap_donors` with the fitted lines (see
    :func:`donor_lines`).  Donors with fewer than ``least_common`` common days
    or without a correlation aren't used.  Of those with a value on the day, the
    one with the highest correlation counts, the nearer one of equals.  Estimates
    stay between the series' smallest and largest value.  Days that no donor
    covers have nulls, as have all days of wind directions (``DD``).
    """
    gaps = calendar_gaps(obs, CODE_SERIES)
    missing = gaps.select(*CODE_SERIES, F.explode(F.sequence("gap_start", "gap_end")).alias("obs_date"))
    usable = donors.where((F.col("n_common") >= least_common) & F.col("correlation").isNotNull() & (F.upper("parameter") != "DD"))
    limits = daily.groupBy(*CODE_SERIES).agg(F.min("value").alias("low"), F.max("value").alias("high"))
    usable = usable.join(limits, CODE_SERIES)
    values = daily.select(F.col("gh_id").alias("donor_id"), "parameter", "obs_date", F.col("value").alias("donor_value"))
    offers = missing.join(usable, CODE_SERIES).join(values, ["donor_id", "parameter", "obs_date"])
    line = F.col("intercept") + F.col("slope") * F.col("donor_value")
    estimate = F.greatest(F.least(line, F.col("high")), F.col("low")).alias("estimate")
    offer = F.struct("correlation", (-F.col("position")).alias("place"), estimate, "donor_id")
    best = offers.groupBy(*CODE_SERIES, "obs_date").agg(F.max(offer).alias("best"))
    found = missing.join(best, [*CODE_SERIES, "obs_date"], "left")
    return found.select(*CODE_SERIES, "obs_date", "best.estimate", "best.donor_id", "best.correlation")


def completed_series(daily: DataFrame, estimates: DataFrame) -> DataFrame:
    """Measured values as they are, and the estimates of missing days marked ``estimated``."""
    columns = [*CODE_SERIES, "obs_date", "value", "estimated"]
    more = estimates.where("estimate is not null").withColumnRenamed("estimate", "value").withColumn("estimated", F.lit(True))
    return daily.withColumn("estimated", F.lit(False)).select(*columns).unionByName(more.select(*columns))
