"""Report revisions, implausible values and rainy seasons, on small tables with known answers."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from seriesqc.operators.observations import observations
from seriesqc.operators.plausibility import judged_values, plausibility_flags
from seriesqc.operators.revisions import report_revisions
from seriesqc.operators.seasons import rainy_seasons
from seriesqc.sources import EXPORT_SCHEMA
from tests.builders import d

DAILY = "gh_id string, parameter string, obs_date date, value double"


def at(day):
    return dt.datetime.fromisoformat(day)


def test_revisions_count_only_what_was_loaded_later(spark):
    year = [dt.date(2021, 1, 1) + dt.timedelta(i) for i in range(365)]
    rows = []

    def load(name, days, value, when):
        rows.extend(("1S", name, "RR", x.year, x.month, x.day, value, when) for x in days)

    load("A", year[:100], 1.0, at("2022-01-01"))
    load("A", year[50:60], 2.0, at("2023-06-01"))  # repeats days that have a value
    load("A", year[200:300], None, at("2022-01-01"))
    load("A", year[200:210], 3.0, at("2023-01-01"))  # at the moment of the request
    load("A", year[210:220], 3.0, at("2023-01-01T00:00:00.000001"))
    load("B", year[:365], 1.0, at("2024-01-01"))
    load("C", year[:5], None, at("2022-01-01"))
    load("C", year[:5], 1.0, None)
    obs = observations(spark.createDataFrame(rows, EXPORT_SCHEMA))
    chosen = [(i, name, "RR", 2020, 2022) for i, name in [(1, "A"), (2, "A"), (1, "B"), (1, "C"), (3, "D")]]
    resolved = spark.createDataFrame(chosen, "request_id long, station_name string, variable string, year_from int, year_to int")
    asked = [(1, at("2023-01-01")), (1, at("2023-01-01")), (2, at("2025-01-01")), (3, None)]
    requests = spark.createDataFrame(asked, "request_id long, requested_at timestamp_ntz")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in report_revisions(resolved, obs, requests).collect()}
    assert found == {
        (1, "A", 2021): (255 / 365, 245 / 365, 155, 145, 10),
        (2, "A", 2021): (245 / 365, 245 / 365, 145, 145, 0),
        (1, "B", 2021): (None, 0.0, None, 0, 365),
        (1, "C", 2021): (1.0, 360 / 365, 365, 360, 5),
    }
    assert report_revisions(resolved.limit(0), obs, requests.limit(0)).count() == 0


def test_values_out_of_range_out_of_order_and_stuck(spark):
    start = d("2020-02-25")
    rows = [("1", "RR", d("2020-01-01"), -0.1), ("1", "RR", d("2020-01-02"), 0.0), ("1", "UX", d("2020-01-01"), 100.0)]
    rows += [("1", "UX", d("2020-01-02"), 100.5), ("1", "PMER", d("2020-01-02"), -5.0), ("1", "rr", d("2020-01-02"), -5.0)]
    # TM is missing, TN and TX contradict each other; at station 2 all three agree.
    rows += [("1", "TN", start, 20.0), ("1", "TX", start, 19.0), ("2", "TN", start, 5.0), ("2", "TM", start, 5.0), ("2", "TX", start, 5.0)]
    rows += [("3", "TN", start, 5.0), ("3", "TM", start, 9.0), ("3", "TX", start, 7.0), (None, "FF", start, 5.0), (None, "FXI", start, 4.0)]
    rows += [("4", "TS10", start + dt.timedelta(i), 12.5) for i in range(8)]
    rows += [("5", "TS10", start + dt.timedelta(i), 12.5) for i in range(15) if i != 7]
    rows += [("6", "TS10", start + dt.timedelta(i), 0.0) for i in range(20)]
    units = [("RR", "mm"), ("UX", "%"), ("PMER", "hPa"), ("TN", "°C"), ("FF", "m/s")]
    codes = spark.createDataFrame([(c, c, u) for c, u in units], "el_abbreviation string, label string, unit string")
    judged = judged_values(spark.createDataFrame(rows, DAILY), codes).cache()
    assert judged.count() == len(rows)
    found = {(r.gh_id, r.parameter, r.obs_date, r.kind) for r in plausibility_flags(judged).collect()}
    expected = {("1", "RR", d("2020-01-01"), "range"), ("1", "UX", d("2020-01-02"), "range")}
    expected |= {(s, p, start, "order") for s, p in [("1", "TN"), ("1", "TX"), ("3", "TM"), ("3", "TX"), (None, "FF"), (None, "FXI")]}
    expected |= {("4", "TS10", start + dt.timedelta(i), "stuck") for i in range(8)}
    assert found == expected
    judged.unpersist()


def season(rain, year, missing_onset, missing_end, longest_dry=7):
    """Onset and end by trying each day in turn."""

    def amount(day, missing):
        return max(rain.get(day, missing), 0.0)

    def after(day, count):
        return [day + dt.timedelta(i) for i in range(1, count + 1)]

    def starts(day):
        total = sum(amount(x, missing_onset) for x in [day, *after(day, 2)])
        dry = "".join("d" if amount(x, missing_onset) < 1 else "w" for x in after(day, 30))
        return amount(day, missing_onset) >= 1 and round(total, 3) >= 20 and "d" * (longest_dry + 1) not in dry

    def days(first, last):
        return [first, *after(first, (last - first).days)]

    onset = next((x for x in days(dt.date(year, 5, 1), dt.date(year, 8, 31)) if starts(x)), None)
    dry = (x for x in days(dt.date(year, 9, 1), dt.date(year, 11, 30)) if all(amount(y, missing_end) < 1 for y in after(x, 20)))
    return onset, next(dry, None)


@pytest.mark.parametrize("longest_dry", [7, 0, 40])
def test_seasons_match_trying_each_day(spark, longest_dry):
    rnd = random.Random(11)
    rain = {}
    for station in range(24):
        for year in (2019, 2020):
            chance, gaps = rnd.choice([0.2, 0.45, 0.7]), rnd.choice([0, 0.02, 0.3])
            rain[f"s{station}", year] = {
                day: rnd.choice([-1.0, 0.4, 1.0, 7.3, 12.0, 31.0]) if rnd.random() < (chance if 5 <= day.month <= 9 else 0.03) else 0.0
                for day in (dt.date(year, 1, 1) + dt.timedelta(i) for i in range(365 + (year == 2020)))
                if rnd.random() >= gaps
            }
    rain["few", 2020] = {d("2020-02-29"): 3.0}
    rows = [(s, "RR", day, value) for (s, _), days in rain.items() for day, value in days.items()]
    rows.append(("other", "TX", d("2020-06-01"), 30.0))
    found = rainy_seasons(spark.createDataFrame(rows, DAILY), longest_dry=longest_dry).collect()
    expected = {}
    for (station, year), days in rain.items():
        early, late = season(days, year, 20.0, 0.0, longest_dry), season(days, year, 0.0, 20.0, longest_dry)
        expected[station, year] = (early[0], late[0], early[1], late[1])
    assert {(r.gh_id, r.year): tuple(r)[2:] for r in found} == expected
    assert rainy_seasons(spark.createDataFrame([], DAILY)).count() == 0


def test_seasons_are_worked_out_a_few_years_at_a_time(spark, monkeypatch):
    from seriesqc.operators import seasons

    rain = [(f"s{i}", "RR", dt.date(2020, 5, 1) + dt.timedelta(i + k), 15.0) for i in range(20) for k in range(0, 60, 4)]
    daily = spark.createDataFrame(rain, DAILY).coalesce(1)
    whole = sorted(map(tuple, rainy_seasons(daily).collect()))
    monkeypatch.setattr(seasons, "YEARS_TOGETHER", 3)
    assert sorted(map(tuple, rainy_seasons(daily).collect())) == whole and len(whole) == 20


def test_stuck_values_are_found_in_one_order_of_the_rows(spark, capsys):
    codes = spark.createDataFrame([("TX", "°C")], "el_abbreviation string, unit string")
    start = dt.date(2021, 12, 20)
    # Eight days in a row, seven in a row, and fourteen with a day missing in the middle.
    runs = {"8": range(8), "7": range(7), "7+7": [i for i in range(15) if i != 7], "20": range(20)}
    rows = [(name, "TX", start + dt.timedelta(i), 4.5) for name, days in runs.items() for i in days]
    judged = judged_values(spark.createDataFrame(rows, "gh_id string, parameter string, obs_date date, value double"), codes)
    stuck = [r.gh_id for r in judged.where("array_contains(kinds, 'stuck')").collect()]
    assert {name: stuck.count(name) for name in runs} == {"8": 8, "7": 0, "7+7": 0, "20": 20}
    capsys.readouterr()
    judged.explain()
    # One order for values that never change, one for elements of the same day.
    assert capsys.readouterr().out.count("Sort [gh_id#") == 2
