"""Randomised checks of the gap operators against a plain-Python brute force.

Each generated table holds many small series with nulls, repeated days,
impossible dates and absent days; all series are checked in one Spark job.
"""

from __future__ import annotations

import calendar
import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seriesqc.operators import gaps as G
from seriesqc.operators.observations import observations
from tests.builders import export_rows


def make_rows(seed: int, n_series: int = 12):
    """Random export rows made up for the test."""
    rnd = random.Random(seed)
    rows = []
    for s in range(n_series):
        name = rnd.choice([f"S{s}", None]) if s == 0 else f"S{s}"
        years = sorted(rnd.sample(range(2018, 2025), rnd.randint(1, 3)))
        for y in years:
            for _ in range(rnd.randint(1, 60)):
                m, d = rnd.randint(1, 12), rnd.randint(1, 31)  # some parts are impossible days
                v = None if rnd.random() < 0.35 else float(rnd.randint(0, 5))
                copies = 2 if rnd.random() < 0.15 else 1
                rows += [("1S", name, "RR", y, m, d, v)] * copies
    return rows


def real(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def brute_continuity(rows):
    out = {}
    keys = {(r[1], r[3]) for r in rows}
    for name, y in keys:
        ndays = 366 if calendar.isleap(y) else 365
        valid = {real(r[3], r[4], r[5]) for r in rows if r[1] == name and r[3] == y and r[6] is not None}
        valid.discard(None)
        best, run, start, best_start = 0, 0, None, None
        day = dt.date(y, 1, 1)
        for _ in range(ndays):
            if day in valid:
                run = 0
            else:
                run += 1
                if run == 1:
                    start = day
                if run > best:
                    best, best_start = run, start
            day += dt.timedelta(days=1)
        end = best_start + dt.timedelta(days=best - 1) if best else None
        out[(name, y)] = ((ndays - len(valid)) / ndays, best, best_start, end)
    return out


def brute_runs(rows):
    out = {}
    for name in {r[1] for r in rows}:
        dated = sorted(
            ((real(r[3], r[4], r[5]), r[6] is None) for r in rows if r[1] == name and real(r[3], r[4], r[5])),
            key=lambda x: (x[0], x[1]),
        )
        runs, cur = [], None
        for day, is_null in dated:
            if is_null:
                if cur is None:
                    cur = [day, day, 0]
                cur[1], cur[2] = day, cur[2] + 1
            elif cur is not None:
                runs.append(tuple(cur))
                cur = None
        if cur is not None:
            runs.append(tuple(cur))
        out[name] = sorted(runs)
    return out


def brute_holes(rows):
    out = {}
    for name in {r[1] for r in rows}:
        dates = sorted({real(r[3], r[4], r[5]) for r in rows if r[1] == name} - {None})
        absent = []
        for a, b in zip(dates, dates[1:]):
            absent += [a + dt.timedelta(days=i) for i in range(1, (b - a).days)]
        out[name] = absent
    return out


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(min_value=0, max_value=10**6))
def test_gap_operators_match_brute_force(spark, seed):
    rows = make_rows(seed)
    obs = observations(export_rows(spark, rows)).repartition(3)

    got = {(r.station_name, r.year): (r.missing_rate, r.max_gap, r.gap_start, r.gap_end)
           for r in G.annual_continuity(obs).collect()}
    expected = brute_continuity(rows)
    assert got.keys() == expected.keys()
    for k, (rate, gap, start, end) in expected.items():
        g = got[k]
        assert abs(g[0] - rate) < 1e-12 and g[1:] == (gap, start, end), k

    calendar_days = {}
    for r in G.calendar_gaps(obs).collect():
        calendar_days[(r.station_name, r.year)] = calendar_days.get((r.station_name, r.year), 0) + r.gap_days
    for k, (rate, *_rest) in expected.items():
        ndays = 366 if calendar.isleap(k[1]) else 365
        assert calendar_days.get(k, 0) == round(rate * ndays)

    runs = {}
    for r in G.null_runs(obs).collect():
        runs.setdefault(r.station_name, []).append((r.run_start, r.run_end, r.n_rows))
    expected_runs = brute_runs(rows)
    for name, rs in expected_runs.items():
        assert sorted(runs.get(name, [])) == rs, name

    holes = {}
    for r in G.missing_dates(obs).collect():
        holes.setdefault(r.station_name, []).append(r.absent_date)
    for name, days in brute_holes(rows).items():
        assert sorted(holes.get(name, [])) == days, name


def test_duplicates_leave_continuity_unchanged(spark):
    rows = make_rows(11)
    once = G.annual_continuity(observations(export_rows(spark, rows)))
    twice = G.annual_continuity(observations(export_rows(spark, rows + rows)))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(min_value=0, max_value=10**6))
def test_month_masks_fold_into_the_year_bitmap(spark, seed):
    from pyspark.sql import functions as F

    obs = observations(export_rows(spark, make_rows(seed)))
    keys = ["station_name", "parameter", "year"]
    direct = G.year_bitmaps(obs)
    months = obs.groupBy(*keys, "month").agg(G.month_day_mask().alias("valid_mask"))
    folded = months.groupBy(*keys).agg(*G.year_words_from_months("valid_mask"))
    cols = keys + [f"w{i}" for i in range(6)]
    a, b = direct.select(*cols), folded.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where(F.col("w5") != 0).count() > 0  # late-year days are exercised


def brute_resolve(station: str, years: str, names: set[str]):
    if "," in station:
        chosen = set(station.split(","))
    elif ";" in station:
        chosen = set(station.split(";"))
    elif station in names:
        chosen = {station}
    elif "-" in station:
        parts = station.split("-")
        lo, hi = sorted(parts[:2])
        chosen = {n for n in names if lo <= n <= hi}
    else:
        chosen = {station}

    def as_int(t):
        try:
            return int(t)
        except ValueError:
            return None

    if len(years) <= 4:
        bounds = (as_int(years), as_int(years))
    else:
        p = years.split("-")
        bounds = (as_int(p[0]), as_int(p[1]) if len(p) > 1 else None)
    return {(n, *bounds) for n in chosen}
