"""Hand-worked cases for row-based completeness, rounding and the monthly indicators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seriesqc.functions.numeric import half_even_ratio
from seriesqc.operators import completeness as C
from seriesqc.operators import profile as P
from seriesqc.operators import reshape as R
from tests.builders import d, series_rows

_ = None


def test_half_even_matches_exact_rounding(spark):
    from fractions import Fraction

    pairs = [(m, n) for n in range(1, 120) for m in range(0, n + 1)] + [(1, 2000), (3, 2000), (5, 4000)]
    df = spark.createDataFrame(pairs, "m long, n long")
    got = {(r.m, r.n): r.q for r in df.select("m", "n", half_even_ratio("m", "n", 1000).alias("q")).collect()}
    for m, n in pairs:
        exact = Fraction(1000 * m, n)
        assert got[(m, n)] == round(exact), (m, n)


def test_percentages_round_half_even(spark):
    def pct(missing, total):
        values = [_] * missing + [1.0] * (total - missing)
        return C.monthly_missing(series_rows(spark, values)).collect()[0].pct_miss

    assert pct(1, 16) == 6.2
    assert pct(3, 16) == 18.8


def jan_feb(spark):
    values = [_, 1.0] + [1.0] * 8
    dates = [d("2020-01-01"), d("2020-01-02")] + [d("2020-02-01") + dt.timedelta(days=i) for i in range(8)]
    return series_rows(spark, values, dates=dates)


def test_month_weights_versus_row_weights(spark):
    obs = jan_feb(spark)
    monthly = C.monthly_missing(obs)
    assert C.kpi_global_missing(monthly).collect()[0].pct_miss_global == 25.0
    assert C.kpi_complete_months(monthly).collect()[0].n_complete == 1
    assert P.series_availability(obs).collect()[0].pct_miss == 10.0


def test_quality_indicator_counts(spark):
    monthly = spark.createDataFrame(
        [("A", "RR", 2020, m, p) for m, p in zip(range(1, 5), [0.0, 9.9, 10.0, 50.0])],
        "station_name string, parameter string, year int, month int, pct_miss double",
    )
    q = C.quality_indicators(monthly).collect()[0]
    assert (q.n_months, q.n_complete, q.n_good, q.n_critical) == (4, 1, 2, 1)
    assert q.mean_pct == 17.5 and q.max_pct == 50.0 and q.grade == "Acceptable"
    assert (q.pct_complete, q.pct_critical) == (25.0, 25.0)


def test_share_of_complete_months_is_whole(spark):
    rows = [("A", "RR", 2020, 1, 0.0)] + [("A", "RR", 2020, m, 5.0) for m in range(2, 9)]
    monthly = spark.createDataFrame(rows, "station_name string, parameter string, year int, month int, pct_miss double")
    assert C.quality_indicators(monthly).collect()[0].pct_complete == 12.0


def test_monthly_rate_two_decimals(spark):
    values = [_] + [1.0] * 7
    r = C.monthly_missing_rate(series_rows(spark, values)).collect()[0]
    assert (r.rate, r.month_name) == (0.12, "January")


def test_value_statistics_and_extremes(spark):
    obs = series_rows(spark, [3, 1, _, 1, 5, 5])
    s = P.value_statistics(obs).collect()[0]
    assert (s.v_min, s.v_max, s.v_mean, s.v_sd) == (1.0, 5.0, 3.0, 2.0)
    e = P.extreme_dates(obs).collect()[0]
    assert (e.date_min, e.date_max) == (d("2020-01-02"), d("2020-01-05"))
    assert P.series_availability(obs).collect()[0].pct_miss == 16.7


def test_mean_rounds_exact_ties_to_even_for_any_partitioning(spark):
    # Sets of values, made up for the test, whose exact mean is a tie.
    for values, mean in (
        ([22.9, 23.0, 23.0, 23.0], 22.98),
        ([57.5, 57.5, 57.5, 57.6], 57.52),
        ([1013.4, 1013.5, 1013.5, 1013.5], 1013.48),
        ([-22.9, -23.0, -23.0, -23.0], -22.98),
    ):
        obs = series_rows(spark, values * 50)
        means = {P.value_statistics(obs.repartition(n)).collect()[0].v_mean for n in (1, 3, 7)}
        assert means == {mean}, values


def test_statistics_of_one_and_no_value(spark):
    one = P.value_statistics(series_rows(spark, [4.0])).collect()[0]
    assert one.v_mean == 4.0 and one.v_sd is None
    none = P.value_statistics(series_rows(spark, [_, _])).collect()[0]
    assert (none.v_min, none.v_max, none.v_mean, none.v_sd) == (None, None, None, None)
    f = P.first_last_observation(series_rows(spark, [_, _])).collect()[0]
    assert (f.first_obs, f.last_obs) == (None, None)


def test_worst_month_tie_goes_to_lowest_month(spark):
    rows = [("A", "RR", 2020, 3, 20.0), ("A", "RR", 2020, 7, 20.0), ("A", "RR", 2020, 1, 5.0)]
    monthly = spark.createDataFrame(rows, "station_name string, parameter string, year int, month int, pct_miss double")
    w = C.kpi_worst_month(monthly).collect()[0]
    assert (w.month, w.month_label) == (3, "Mar")


def test_comparison_matrix_one_row_per_station(spark):
    rows = [("RR", 2020, "Synoptique", "A", 1, 10.0), ("RR", 2020, "Synoptique", "A", 3, 20.0)]
    cmp = spark.createDataFrame(
        rows, "parameter string, year int, station_type string, station_name string, month int, pct_miss double"
    )
    m = R.comparison_matrix(cmp).collect()
    assert len(m) == 1
    assert m[0].m01 == 10.0 and m[0].m03 == 20.0 and m[0].row_mean == 15.0
    assert sum(m[0][f"m{i:02d}"] is None for i in range(1, 13)) == 10
    long = R.comparison_long(R.comparison_matrix(cmp))
    assert long.count() == 12
    back = long.groupBy("station_name").pivot("month", list(range(1, 13))).agg(F.first("pct_miss")).collect()[0]
    assert back["1"] == 10.0 and back["3"] == 20.0 and back["2"] is None


def test_heatmap_schema_is_fixed(spark):
    obs = series_rows(spark, [1.0, _])
    hm = R.heatmap_matrix(C.monthly_missing(obs))
    assert hm.columns == ["station_name", "parameter", "year"] + [f"m{i:02d}" for i in range(1, 13)] + ["row_mean"]
    wide = R.export_wide(C.monthly_missing(obs))
    assert len(wide.columns) == 3 + 36


def test_cell_text(spark):
    monthly = spark.createDataFrame(
        [("A", "RR", 2020, 1, 12.5), ("A", "RR", 2020, 2, 10.0), ("A", "RR", 2020, 3, 0.0)],
        "station_name string, parameter string, year int, month int, pct_miss double",
    )
    cells = {r.month: r.cell_text for r in R.heatmap_cells(monthly).collect()}
    assert cells == {1: "12.5%", 2: "10%", 3: "0%"}


@pytest.mark.parametrize("shuffle_partitions", ["1", "7"])
def test_partitioning_does_not_change_results(spark, shuffle_partitions):
    obs = series_rows(spark, [1, _, _, 2, _, 3, _, _, _, 4] * 40)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    try:
        got = sorted(C.monthly_missing(obs.repartition(5)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == sorted(C.monthly_missing(obs).collect())
