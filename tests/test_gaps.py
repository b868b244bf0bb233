"""Hand-worked cases for null runs, calendar gaps and holes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from seriesqc.operators import gaps as G
from tests.builders import d, export_rows, series_rows
from seriesqc.operators.observations import observations

_ = None


def longest(spark, values, dates=None):
    row = G.longest_null_run(series_rows(spark, values, dates=dates)).collect()[0]
    return row["run_length"], row["run_start"], row["run_end"]


def test_longest_null_run_true_dates(spark):
    assert longest(spark, [1, _, _, 2, _, 3]) == (2, d("2020-01-02"), d("2020-01-03"))
    assert longest(spark, [1, _, _, 2]) == (2, d("2020-01-02"), d("2020-01-03"))
    assert longest(spark, [_, _, 1, _, _]) == (2, d("2020-01-01"), d("2020-01-02"))
    assert longest(spark, [1, 2, 3]) == (0, None, None)


def test_absent_days_do_not_break_runs(spark):
    dates = [d("2020-01-01"), d("2020-01-10"), d("2020-01-11")]
    assert longest(spark, [_, _, 5], dates) == (2, d("2020-01-01"), d("2020-01-10"))


def test_valid_rows_come_first_on_a_shared_date(spark):
    dates = [d("2020-01-01"), d("2020-01-02"), d("2020-01-02"), d("2020-01-03")]
    assert longest(spark, [_, _, 5, _], dates) == (2, d("2020-01-02"), d("2020-01-03"))


def test_null_runs_cross_year_end(spark):
    dates = [d("2020-12-30"), d("2020-12-31"), d("2021-01-01"), d("2021-01-02")]
    runs = G.null_runs(series_rows(spark, [1, _, _, 2], dates=dates)).collect()
    assert [(r.run_start, r.run_end, r.n_rows) for r in runs] == [(d("2020-12-31"), d("2021-01-01"), 2)]


def continuity(spark, obs):
    return {r.year: (r.missing_rate, r.max_gap, r.gap_start, r.gap_end) for r in G.annual_continuity(obs).collect()}


def test_annual_continuity_february_march_outage(spark):
    start = dt.date(2010, 1, 1)
    dates = [start + dt.timedelta(days=i) for i in range(365)]
    values = [_ if x.month in (2, 3) else 1.0 for x in dates]
    got = continuity(spark, series_rows(spark, values, dates=dates))
    assert got[2010] == (59 / 365, 59, d("2010-02-01"), d("2010-03-31"))


def test_annual_continuity_edge_years(spark):
    rows = [("1S", "A", "RR", 2020, 5, 5, None)]
    # 2021: complete, with duplicates and an impossible February 30 row.
    day = dt.date(2021, 1, 1)
    while day.year == 2021:
        rows.append(("1S", "A", "RR", 2021, day.month, day.day, 1.0))
        day += dt.timedelta(days=1)
    rows += [("1S", "A", "RR", 2021, 3, 3, 2.0), ("1S", "A", "RR", 2021, 2, 30, 1.0)]
    rows.append(("1S", "A", "RR", 2022, 7, 2, 4.0))
    got = continuity(spark, observations(export_rows(spark, rows)))
    assert got[2020] == (1.0, 366, d("2020-01-01"), d("2020-12-31"))
    assert got[2021] == (0.0, 0, None, None)
    assert got[2022] == (364 / 365, 182, d("2022-01-01"), d("2022-07-01"))
    assert 2023 not in got


def test_three_meanings_of_missing(spark):
    days = [dt.date(2021, 1, i) for i in range(1, 11) if i not in (6, 7, 8)]
    values = [_ if x.day in (3, 4) else 1.0 for x in days]
    obs = series_rows(spark, values, dates=days)
    from seriesqc.operators.completeness import monthly_missing

    m = monthly_missing(obs).collect()[0]
    assert (m.n_total, m.n_missing, m.pct_miss) == (7, 2, 28.6)
    assert longest(spark, values, days) == (2, d("2021-01-03"), d("2021-01-04"))
    assert continuity(spark, obs)[2021] == (360 / 365, 355, d("2021-01-11"), d("2021-12-31"))
    absent = [r.absent_date for r in G.missing_dates(obs).orderBy("absent_date").collect()]
    assert absent == [d("2021-01-06"), d("2021-01-07"), d("2021-01-08")]
    assert G.max_date_gap(obs).collect()[0].max_gap == 3
    g = G.longest_interior_gap(obs).collect()[0]
    assert (g.gap_days, g.gap_start, g.gap_end) == (3, d("2021-01-06"), d("2021-01-08"))


def test_holes_span_whole_missing_years(spark):
    dates = [d("2019-12-30"), d("2022-01-02")]
    obs = series_rows(spark, [1.0, _], dates=dates)
    g = G.longest_interior_gap(obs).collect()[0]
    assert (g.gap_days, g.gap_start, g.gap_end) == (733, d("2019-12-31"), d("2022-01-01"))
    assert G.missing_dates(obs).count() == 733


def test_hole_before_a_mistyped_year(spark):
    obs = series_rows(spark, [1, 2, 3], dates=[d("2020-12-30"), d("2021-01-02"), d("9021-01-02")])
    span = (d("9021-01-02") - d("2021-01-02")).days - 1
    assert G.max_date_gap(obs).first().max_gap == span
    longest = G.longest_interior_gap(obs).first()
    assert (longest.gap_days, longest.gap_start, longest.gap_end) == (span, d("2021-01-03"), d("9021-01-01"))


def test_calendar_gaps_sum_to_missing_days(spark):
    dates = [d("2024-01-01"), d("2024-02-29"), d("2024-12-31"), d("2024-06-01")]
    obs = series_rows(spark, [1.0, 1.0, 1.0, _], dates=dates)
    gaps = G.calendar_gaps(obs).collect()
    assert sum(r.gap_days for r in gaps) == 366 - 3
    assert G.missing_calendar_days(obs).count() == 363
    assert G.year_calendar(obs).count() == 366


def test_gap_alert_thresholds(spark):
    values = [1.0] + [_] * 7 + [1.0] + [_] * 8 + [1.0]
    obs = series_rows(spark, values)
    alerts = G.gap_alerts(obs, run_threshold=7, gap_threshold=400).collect()
    assert [(a.kind, a.length) for a in alerts] == [("null_run", 8)]


def test_series_day_grid(spark):
    obs = series_rows(spark, [1.0, _])
    grid = G.series_day_grid(obs, 2020, 2021)
    assert grid.count() == 366 + 365
    assert grid.agg({"day_date": "min"}).collect()[0][0] == d("2020-01-01")


def test_null_year_rows_do_not_break_decoding(spark):
    from seriesqc.sources.upload import ingest_upload, upload_observations

    cols = "Station_type string, Station_name string, Year string, Month string, Day string, Parameter string, Value string"
    # Made-up upload rows for the test, one with an unreadable year.
    rows = [("S", "A", "2020", "1", "1", "RR", "1.0"), ("S", "A", "abc", "1", "2", "RR", "2.0")]
    obs = upload_observations(ingest_upload(spark.createDataFrame(rows, cols)))
    got = {r.year: r.max_gap for r in G.annual_continuity(obs).collect()}
    assert got[2020] == 365 and None in got


def test_series_with_only_impossible_dates(spark):
    from seriesqc.operators import profile as P

    rows = [("1S", "A", "RR", 2021, 2, 30, None), ("1S", "A", "RR", 2021, 4, 31, 3.0), ("1S", "B", "RR", 2021, 1, 1, None)]
    obs = observations(export_rows(spark, rows))
    assert [r.station_name for r in G.longest_null_run(obs).collect()] == ["B"]
    ext = {r.station_name: (r.date_min, r.date_max) for r in P.extreme_dates(obs).collect()}
    assert ext == {"A": (None, None), "B": (None, None)}
    card = {r.station_name: (r.run_length, r.n_total, r.v_max) for r in P.station_profile(obs).collect()}
    assert card == {"A": (0, 2, 3.0), "B": (1, 1, None)}


def test_days_with_a_value_are_not_ordered_one_by_one(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(800)]
    obs = series_rows(spark, [_ if i in (63, 64, 365, 366, 367) else 1.0 for i in range(800)], dates=days)
    # A row for each of the three years and for each null day.
    assert G._numbered_nulls(obs, ["station_name"]).count() == 3 + 5
    found = sorted((r.run_start, r.run_end, r.n_rows) for r in G.null_runs(obs).collect())
    assert found == [(days[63], days[64], 2), (days[365], days[367], 3)]


def test_series_are_ordered_in_many_tasks(spark):
    rows = [(f"{i}S", f"S{i}", "RR", 2021, 1, day, v) for i in range(60) for day, v in ((1, None), (2, 1.0))]
    runs = G._numbered_nulls(observations(export_rows(spark, rows)), ["station_name"])
    tasks = runs.select("station_name", F.spark_partition_id().alias("task")).distinct()
    # Small partitions aren't merged, and no series is split.
    assert tasks.select("task").distinct().count() > 20
    assert tasks.count() == 60
