"""Selections, request resolution, profiles and exports."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re

from pyspark.sql import functions as F
from seriesqc.operators import selection as S
from seriesqc.plans import completeness, exports
from tests.builders import export_rows
from seriesqc.operators.observations import observations
from tests.conftest import data_dir

# One name with a hyphen, one with an accent, one with an apostrophe, and plain ones between them.
NAMES = ["A-B", "D", "Dé", "E'F", "K", "T"]


def names_frame(spark):
    return spark.createDataFrame([(n,) for n in NAMES], "name string")


def test_series_combinations_keep_pairs_with_data(spark):
    rows = [("1S", "A", "RR", 2020, 1, 1, 1.0), ("1S", "A", "TX", 2020, 1, 1, 1.0), ("2P", "B", "RR", 2020, 1, 1, 1.0)]
    obs = observations(export_rows(spark, rows))
    got = S.series_combinations(obs, S.stations_typed(obs, "Synoptique"), ["RR", "TN"]).collect()
    assert [(r.station_name, r.parameter) for r in got] == [("A", "RR")]


def test_stations_of_type_lists_all_under_tous(spark):
    rows = [("1S", "A", "RR", 2020, 1, 1, 1.0), ("1P", "A", "RR", 2020, 1, 1, 1.0), ("2P", None, "RR", 2020, 1, 1, 1.0)]
    got = sorted(tuple(r) for r in S.stations_of_type(observations(export_rows(spark, rows))).collect())
    assert got == [("Pluviometrique", "A"), ("Synoptique", "A"), ("Tous", "A")]


def test_quality_ranking_positions(spark):
    folder = data_dir("sf0.01")
    ranked = completeness.quality_ranking(spark, folder).orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    means = [r.mean_pct for r in ranked]
    assert means == sorted(means, reverse=True)


def test_export_bundle_and_comparison_files(spark, tmp_path):
    folder = data_dir("sf0.001")
    from seriesqc.operators import completeness as C
    from seriesqc.plans.common import observation_rows

    out = str(tmp_path / "bundle")
    counts = {r.table_name: r.n_rows for r in exports.write_dashboard_bundle(
        C.monthly_missing(observation_rows(spark, folder)), spark, out).collect()}
    assert counts["long"] == completeness.monthly_missing(spark, folder).count()
    assert counts["wide"] == completeness.export_wide(spark, folder).count()
    assert counts["quality"] == completeness.quality_summary(spark, folder).count()
    matrix = completeness.comparison_matrix(spark, folder)
    path = exports.write_comparison_csv(matrix, str(tmp_path / "cmp"))
    parts = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    header = open(parts[0], encoding="utf-8").readline().strip().split(",")
    assert header == matrix.columns
    text = "".join(open(p, encoding="utf-8").read() for p in parts)
    assert ",NA," in text


def test_station_range_binary_and_french_order(spark):
    rows = [("1S", n, "RR", 2020, 1, 1, 1.0) for n in [*NAMES, "Été"]]
    obs = observations(export_rows(spark, rows))
    binary = sorted(r.station_name for r in S.filter_station_range(obs, "K", "D").collect())
    french = sorted(r.station_name for r in S.filter_station_range(obs, "K", "D", collation="fr").collect())
    assert binary == ["D", "Dé", "E'F", "K"]
    assert french == ["D", "Dé", "E'F", "K", "Été"]


def test_jobs_take_a_selection(spark, tmp_path):
    rows = [("1S", n, e, y, 1, 1, v) for n in ("A", "B") for e in ("RR", "TX") for y in (2019, 2020) for v in (1.0, None)]
    export_rows(spark, rows).write.parquet(str(tmp_path / "obs_export.parquet"))
    selection = {"stations": ["A"], "parameters": ["RR"], "year_from": 2020}
    found = completeness.monthly_missing(spark, str(tmp_path), selection)
    assert [(r.station_name, r.parameter, r.year, r.n_total) for r in found.collect()] == [("A", "RR", 2020, 2)]
    pushed = found._jdf.queryExecution().executedPlan().toString().split("PushedFilters: ")[1].split("\n")[0]
    assert all(part in pushed for part in ("name", "el_abbreviation", "year"))


def test_dashboard_tables_equal_their_jobs(spark, tmp_path):
    from seriesqc.operators import completeness as C
    from seriesqc.plans.common import observation_rows

    folder = data_dir("sf0.001")
    out = str(tmp_path / "dash")
    exports.write_dashboard_tables(exports.monthly_with_day_masks(observation_rows(spark, folder)), spark, out)
    from seriesqc.plans import gaps

    pairs = {
        "annual_continuity": gaps.annual_continuity,
        "monthly": completeness.monthly_missing,
        "quality": completeness.quality_indicators,
        "heatmap": completeness.heatmap_matrix,
        "wide": completeness.export_wide,
        "kpi_worst_month": completeness.kpi_worst_month,
        "annual_trend": completeness.annual_trend,
    }
    for name, job in pairs.items():
        written = spark.read.parquet(os.path.join(out, name))
        expected = job(spark, folder)
        assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0, name


def test_filters_by_series_year_and_station_list(spark):
    rows = [
        ("1S", "D", "RR", 2020, 1, 1, 1.0),
        ("1S", "D", "TX", 2020, 1, 1, 2.0),
        ("2S", "K", "RR", 2020, 1, 1, 3.0),
        ("2S", "K", "RR", 2021, 1, 1, 4.0),
        ("3S", None, "RR", 2020, 1, 1, 5.0),
    ]
    obs = observations(export_rows(spark, rows))

    def values(df):
        return sorted(r.value for r in df.collect())

    assert values(S.filter_series(obs, "D", "RR")) == [1.0]
    assert values(S.filter_parameter_year(obs, "RR", 2020)) == [1.0, 3.0, 5.0]
    wanted = spark.createDataFrame([("K",), ("K",), ("Nowhere",), (None,)], "station_name string")
    assert values(S.station_semi_join(obs, wanted)) == [3.0, 4.0]


def _groups_stations_of_requests(df, capsys):
    """Whether the plan groups rows by request and station, of which there may be very many."""
    capsys.readouterr()
    df.explain()
    return re.search(r"keys?=\[request_id#\w+, station_name#", capsys.readouterr().out) is not None
