"""Dashboards of selections, neighbouring stations and station names, on small tables with known answers."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from seriesqc.operators import completeness as C
from seriesqc.operators.names import close_names
from seriesqc.operators.neighbours import nearest_donors
from seriesqc.operators.gaps import year_bitmaps

MONTHS = "station_name string, parameter string, year int, month int, n_total long, n_missing long, pct_miss double"


def months_frame(spark, cells):
    """Monthly table of one element from (station, year, month, percentage)."""
    return spark.createDataFrame([(s, "RR", y, m, 1000, int(p * 10), float(p)) for s, y, m, p in cells], MONTHS)


def test_seasonal_profile_and_worst_year_by_hand(spark):
    monthly = months_frame(spark, [("a", 2020, 1, 10), ("a", 2021, 1, 20.5), ("a", 2021, 2, 0), ("b", 2021, 2, 40), ("b", 2020, 3, 30.5)])
    profile = {(r.station_name, r.month): (r.mean_pct, r.month_label, r.label) for r in C.monthly_profile(monthly).collect()}
    assert profile == {
        ("a", 1): (15.25, "Jan", "a · RR"), ("a", 2): (0.0, "Fév", "a · RR"),
        ("b", 2): (40.0, "Fév", "b · RR"), ("b", 3): (30.5, "Mar", "b · RR"),
    }
    # 2020 has (10 + 30.5) / 2 = 20.25, 2021 has (20.5 + 0 + 40) / 3 = 20.17.
    assert tuple(C.kpi_worst_year(monthly).first()) == (2020, 20.25)
    tied = months_frame(spark, [("a", 2021, 1, 5), ("a", 2019, 1, 5), ("a", 2020, 1, 0)])
    assert tuple(C.kpi_worst_year(tied).first()) == (2019, 5.0)


def test_donor_search_matches_all_pairs_of_stations(spark):
    rnd = random.Random(5)
    # Two dense groups of stations, a few far away, some at one place and some without coordinates.
    places = [(rnd.gauss(x, 0.4), rnd.gauss(y, 0.4)) for x, y in [(0, 12), (179.9, -17)] for _ in range(60)]
    places += [(-70, 89.9), (110, 89.9), (10, 50), (10, 50), (10, 50), (None, 3), (4, None)]
    register = spark.createDataFrame([(f"s{i:03d}", *(None if c is None else float(c) for c in p)) for i, p in enumerate(places)], "gh_id string, lon double, lat double")
    days = [dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(366)]
    valid = {i: {d for d in days[:40] if rnd.random() < 0.5} | set(days[40:]) for i in range(len(places))}
    for i in range(0, len(places), 7):
        valid[i] = set(days)
    rows = [(f"s{i:03d}", "RR", 2020, d, 1.0) for i, found in valid.items() for d in found]
    obs = spark.createDataFrame(rows, "gh_id string, parameter string, year int, obs_date date, value double")

    def distance(a, b):
        (x, y), (u, v) = ([math.radians(c) for c in places[k]] for k in (a, b))
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2)))

    expected = {}
    located = [i for i, p in enumerate(places) if None not in p]
    for i in located:
        missing = set(days) - valid[i]
        near = sorted((round(distance(i, j), 3), j) for j in located if j != i and missing & valid[j])[:5]
        for position, (_, j) in enumerate(near, 1):
            expected[f"s{i:03d}", position] = (f"s{j:03d}", len(missing), len(missing & valid[j]))
    found = nearest_donors(year_bitmaps(obs, ["gh_id", "parameter"]), register).collect()
    assert {(r.gh_id, r.position): (r.donor_id, r.n_missing, r.n_covered) for r in found} == expected


def test_close_names_match_all_pairs(spark):
    rnd = random.Random(3)
    known = sorted({"".join(rnd.choices("abcé -", k=rnd.randint(1, 9))) for _ in range(80)} | {"", "É", "e"})
    asked = sorted({"".join(rnd.choices("abcÉ -", k=rnd.randint(1, 9))) for _ in range(80)} - set(known))
    plain = str.maketrans({"é": "e", "É": "e", "E": "e", "́": None})

    def changes(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        return row[-1]

    expected = defaultdict(set)
    for name in asked:
        found = [(changes(name.translate(plain).strip(), k.translate(plain).strip()), k) for k in known]
        least = min(found)[0]
        expected[name] = {(k, d) for d, k in found if d == least} if least <= 2 else {(None, None)}
    frames = [spark.createDataFrame([(n,) for n in names], f"{column} string") for names, column in ((asked, "station_name"), (known, "name"))]
    result = defaultdict(set)
    for row in close_names(*frames).select("station_name", "suggestion", F.col("distance")).collect():
        result[row.station_name].add((row.suggestion, row.distance))
    assert result == expected
