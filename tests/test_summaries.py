"""Hand-built cases with null keys and repeated rows for the summary operators."""

from __future__ import annotations

import datetime as dt

from seriesqc.operators import completeness as C
from seriesqc.operators import selection as S
from seriesqc.operators.observations import observations, register_mismatches
from seriesqc.sources import EXPORT_SCHEMA
from tests.builders import d, export_rows

# Export rows made up for the test.
ROWS = [
    ("1S", "A", "RR", 2020, 1, 1, 1.0),
    ("1S", "A", "RR", 2020, 1, 1, 1.0),   # exact repeat
    ("1S", "A", "RR", 2020, 1, 1, 2.0),   # same day, other value
    ("1S", "A", "RR", 2020, 1, 2, None),
    ("1S", "A", "RR", 2020, 1, 2, None),
    ("2P", None, "RR", 2020, 1, 1, 5.0),  # station missing from the register
    ("3C", "B", "TX", 2021, 2, 30, 7.0),  # impossible date
]


def obs(spark):
    return observations(export_rows(spark, ROWS))


def test_daily_coverage_and_duplicates(spark):
    cov = {(r.parameter, r.obs_date): (r.n_stations, r.n_valid) for r in S.network_daily_coverage(obs(spark)).collect()}
    assert cov == {("RR", d("2020-01-01")): (1, 1), ("RR", d("2020-01-02")): (1, 0)}
    dup = {r.obs_date: (r.n_rows, r.n_valid, r.n_values) for r in S.duplicate_days(obs(spark)).collect()}
    assert dup == {d("2020-01-01"): (3, 3, 2), d("2020-01-02"): (2, 0, 0)}


def test_summaries_count_null_as_one_value(spark):
    up = spark.createDataFrame([("A", "RR"), (None, "RR"), (None, None)], "station_name string, parameter string")
    r = S.dataset_summary(up).collect()[0]
    assert (r.n_rows, r.n_stations, r.n_parameters) == (3, 2, 2)
    dims = S.dimension_values(obs(spark)).collect()[0]
    assert dims.parameters == ["RR", "TX"] and dims.years == [2020, 2021]
    assert dims.station_types == ["Climatologique", "Pluviometrique", "Synoptique"]
    sel = S.default_selection(obs(spark)).collect()[0]
    assert (sel.station_1, sel.station_2, sel.parameter, sel.comparison_year) == ("A", "B", "RR", 2021)


def test_type_year_and_late_arrivals(spark):
    t = {(r.station_type, r.year): (r.n_total, r.n_missing, r.pct_miss) for r in C.type_year_missing(obs(spark)).collect()}
    assert t[("Synoptique", 2020)] == (5, 2, 40.0)
    rows = [
        ("1S", "A", "RR", 2020, 1, 15, 1.0, dt.datetime(2020, 1, 20)),
        ("1S", "A", "RR", 2020, 1, 16, 1.0, dt.datetime(2020, 3, 1, 0, 0, 1)),
        ("1S", "A", "RR", 2020, 1, 17, 1.0, dt.datetime(2020, 3, 2)),
    ]
    late = observations(spark.createDataFrame(rows, EXPORT_SCHEMA))
    r = C.late_arrivals(late).collect()[0]
    # January closes on the 31st; 30 days later is March 1, so only the March 2 load is late.
    assert (r.n_rows, r.n_late) == (3, 1)


def test_register_mismatches(spark):
    export = export_rows(spark, ROWS + [("4W", "Kaya ", "RR", 2020, 1, 1, 1.0), ("5A", "Dori", "RR", 2020, 1, 1, 1.0)])
    register = spark.createDataFrame(
        [("1S", "A"), ("3C", "B"), ("4W", "kaya"), ("5A", "Dori-Ville")], "gh_id string, name string"
    )
    got = {r.gh_id: (r.issue, r.n_rows) for r in register_mismatches(export, register).collect()}
    assert got == {"2P": ("code_not_in_register", 1), "4W": ("name_case_or_space", 1), "5A": ("name_differs", 1)}
