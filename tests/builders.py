"""Small hand-built tables for operator tests."""

from __future__ import annotations

import datetime as dt

from seriesqc.operators.observations import observations
from seriesqc.sources import EXPORT_SCHEMA

LOADED = dt.datetime(2024, 1, 1)


def export_rows(spark, rows):
    """Export-shaped frame from (gh_id, name, element, year, month, day, value) tuples."""
    return spark.createDataFrame([(*r, LOADED) for r in rows], EXPORT_SCHEMA)


def series_rows(spark, values, start=dt.date(2020, 1, 1), dates=None, name="A", element="RR", gh_id="1S"):
    """Observation frame of one series: values on consecutive days from ``start`` or on ``dates``."""
    if dates is None:
        dates = [start + dt.timedelta(days=i) for i in range(len(values))]
    rows = [(gh_id, name, element, d.year, d.month, d.day, None if v is None else float(v)) for d, v in zip(dates, values)]
    return observations(export_rows(spark, rows))


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
