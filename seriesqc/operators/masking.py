"""Random masking of values with the sample missingness model.

Used to exercise the completeness jobs on complete data: each non-null value
becomes null with a probability that depends on the element, the season and
the station type.  The draw is a hash of a seed and the row's content, so it is
the same whatever the partitioning, the order or a task retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Masking probability: a base rate plus increments for rainfall, the rainy
# season (June to September) and hydrological stations.
BASE_RATE = 0.08
RAINFALL_PARAMETER = "RR"
RAINFALL_EXTRA = 0.10
RAINY_MONTHS = (6, 7, 8, 9)
RAINY_SEASON_EXTRA = 0.06
HYDROLOGICAL_TYPE = "Hydrologique"
HYDROLOGICAL_EXTRA = 0.04

_UNIT = float(2**53)


def mask_probability() -> Column:
    p = F.lit(BASE_RATE)
    p = p + F.when(F.col("parameter") == RAINFALL_PARAMETER, RAINFALL_EXTRA).otherwise(0.0)
    p = p + F.when(F.col("month").isin(*RAINY_MONTHS), RAINY_SEASON_EXTRA).otherwise(0.0)
    p = p + F.when(F.col("station_type") == HYDROLOGICAL_TYPE, HYDROLOGICAL_EXTRA).otherwise(0.0)
    return p


def uniform_from_content(seed: int, columns: Sequence[str]) -> Column:
    """A value in [0, 1) from a 64-bit hash of the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(2**53).cast("long")) / F.lit(_UNIT)


def inject_missing(df: DataFrame, seed: int = 42, content: Sequence[str] | None = None) -> DataFrame:
    """Null each non-null ``value`` with the model's probability; other columns unchanged.

    ``content`` lists the columns whose values identify a row for the draw
    (default: all columns).  Rows with equal content get the same draw.
    """
    cols = list(content) if content is not None else df.columns
    u = uniform_from_content(seed, cols)
    masked = F.when(F.col("value").isNotNull() & (u >= mask_probability()), F.col("value"))
    return df.withColumn("value", masked)
