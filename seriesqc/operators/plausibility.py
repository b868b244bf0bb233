"""Daily values that can't be right: outside their unit's range, out of order, or stuck.

Every function takes one value per station code, element and day
(``gh_id, parameter, obs_date, value``).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesqc.operators.joins import bounded_broadcast

#: Lowest and highest possible value by unit; None where there is no limit.
UNIT_RANGES = {
    "%": (0, 100),
    "degrés": (0, 360),
    "h": (0, 24),
    "mm": (0, None),
    "m/s": (0, None),
    "MJ/m²": (0, None),
}

#: Elements whose values can't fall from left to right on one day: minimum, mean, maximum.
ORDERED_ELEMENTS = (("TN", "TM", "TX"), ("UN", "UM", "UX"), ("FF", "FXI"))


def _out_of_range(unit: Column, value: Column) -> Column:
    outside = []
    for name, (low, high) in UNIT_RANGES.items():
        beyond = value < low if high is None else (value < low) | (value > high)
        outside.append((unit == name) & beyond)
    return F.coalesce(reduce(or_, outside), F.lit(False))


def _out_of_order(value: Column) -> Column:
    """Whether an earlier element of the same list has a larger value that day, or a later one a smaller."""
    group, place = F.lit(None).cast("int"), F.lit(None).cast("int")
    for i, elements in enumerate(ORDERED_ELEMENTS):
        for j, element in enumerate(elements):
            group = F.when(F.col("parameter") == element, i).otherwise(group)
            place = F.when(F.col("parameter") == element, j).otherwise(place)
    day = Window.partitionBy("gh_id", "obs_date", group).orderBy(place)
    before = F.max(value).over(day.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(value).over(day.rowsBetween(1, Window.unboundedFollowing))
    return group.isNotNull() & (F.coalesce(before > value, F.lit(False)) | F.coalesce(after < value, F.lit(False)))


def _is_stuck(day: Column, max_same: int) -> Column:
    """Whether the day is one of more than ``max_same`` days in a row with the same value.

    Then ``max_same`` rows of the value that reach from before or at the day to at
    or after it are as many days apart.  So one order of the rows is enough.
    """
    same = Window.partitionBy("gh_id", "parameter", "value").orderBy("obs_date")
    spans = [
        F.datediff(F.lead(day, max_same - before).over(same), F.lag(day, before).over(same)) == max_same
        for before in range(max_same + 1)
    ]
    return reduce(or_, [F.coalesce(span, F.lit(False)) for span in spans])


def judged_values(daily: DataFrame, codes: DataFrame, max_same: int = 7) -> DataFrame:
    """The daily values with ``kinds``: the doubts that apply to each, none for a plausible value.

    ``range``: outside the limits of the element's unit in ``codes``.
    ``order``: contradicts a related element of the same day, such as a minimum
    above the maximum; both are marked.  ``stuck``: one of more than
    ``max_same`` days in a row with the same value other than 0.
    """
    units = codes.groupBy("el_abbreviation").agg(F.min("unit").alias("unit"))
    value = F.col("value")
    stuck = (value != 0) & _is_stuck(F.col("obs_date"), max_same)
    checked = daily.withColumn("_stuck", stuck).withColumn("_order", _out_of_order(value))
    checked = checked.join(bounded_broadcast(units, 100_000), checked["parameter"] == units["el_abbreviation"], "left")
    doubts = {"range": _out_of_range(F.col("unit"), value), "order": F.col("_order"), "stuck": F.col("_stuck")}
    kinds = F.array_compact(F.array(*[F.when(applies, F.lit(kind)) for kind, applies in doubts.items()]))
    return checked.select("gh_id", "parameter", "obs_date", "value", kinds.alias("kinds"))


def plausibility_flags(judged: DataFrame) -> DataFrame:
    """``gh_id, parameter, obs_date, kind, value``: one row per doubtful value and kind of doubt."""
    return judged.select("gh_id", "parameter", "obs_date", F.explode("kinds").alias("kind"), "value")
