"""Registered station names close to names that the register doesn't have.

Case, accents and blanks at the ends don't count.  A name cut into three parts
keeps at least one of them under two changes, at most two places away.  Names
therefore meet by their parts and lengths, and only names that share a part are
compared.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Shipped to Python workers by value, like the bitmap decoders.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: All characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0                　"


def _folded(name: str) -> str:
    parts = unicodedata.normalize("NFD", name)
    return "".join(c for c in parts if unicodedata.category(c)[0] != "M").lower().strip(WHITE_SPACE)


@pandas_udf(T.StringType())
def folded(names: pd.Series) -> pd.Series:
    """Names without case, accents and blanks at the ends."""
    return names.map(_folded, na_action="ignore")


def _part(length: int, parts: int, i: int) -> tuple[int, int]:
    return length * i // parts, length * (i + 1) // parts


def own_parts(name: Column, changes: int) -> Column:
    """The parts of a name, each with its number and the name's length."""

    @pandas_udf(T.ArrayType(T.StringType()))
    def cut(names: pd.Series) -> pd.Series:
        bounds = lambda text: (_part(len(text), changes + 1, i) for i in range(changes + 1))
        return names.map(lambda text: [f"{len(text)} {i} {text[a:b]}" for i, (a, b) in enumerate(bounds(text))])

    return cut(name)


def reachable_parts(name: Column, changes: int) -> Column:
    """All parts that a name within ``changes`` could share with this one, as :func:`own_parts` writes them."""

    def reach(text: str) -> list[str]:
        found = set()
        for length in range(max(len(text) - changes, 0), len(text) + changes + 1):
            for i in range(changes + 1):
                a, b = _part(length, changes + 1, i)
                for start in range(max(a - changes, 0), min(a + changes, len(text) - (b - a)) + 1):
                    found.add(f"{length} {i} {text[start : start + b - a]}")
        return sorted(found)

    @pandas_udf(T.ArrayType(T.StringType()))
    def cut(names: pd.Series) -> pd.Series:
        return names.map(reach)

    return cut(name)


def close_names(unknown: DataFrame, register: DataFrame, changes: int = 2) -> DataFrame:
    """For each ``station_name``, the register's nearest names (``suggestion``) and their ``distance``.

    The distance counts inserted, deleted and replaced characters; names farther
    than ``changes`` are no suggestion.  Equally near names all get a row, and a
    name without any keeps one row with nulls.
    """
    names = unknown.select("station_name", folded("station_name").alias("plain")).checkpoint(eager=True)
    known = register.where("name is not null").select("name").distinct()
    known = known.select(F.col("name").alias("suggestion"), folded("name").alias("known")).checkpoint(eager=True)
    asked = names.select("plain").distinct().withColumn("part", F.explode(reachable_parts(F.col("plain"), changes)))
    offered = known.select("known").distinct().withColumn("part", F.explode(own_parts(F.col("known"), changes)))
    pairs = asked.join(offered, "part").select("plain", "known").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("plain", "known")).where(F.col("distance") <= changes)
    pairs = pairs.checkpoint(eager=True)
    nearest = pairs.groupBy("plain").agg(F.min("distance").alias("distance"))
    found = pairs.join(nearest, ["plain", "distance"]).join(known, "known").select("plain", "suggestion", "distance")
    return names.join(found, "plain", "left").select("station_name", "suggestion", "distance")
