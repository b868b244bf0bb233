"""Scalar helpers: grades, bands, bins, labels, dates and station types."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from seriesqc.functions import (
    build_date,
    gap_alert,
    missing_rate_bin,
    month_label_fr,
    quality_band,
    quality_grade,
    severity_level,
    station_type_from_id,
)
from seriesqc.functions.dates import format_date_dmy


def values(spark, data, ddl, expr):
    return [r[0] for r in spark.createDataFrame(data, ddl).select(expr).collect()]


def test_quality_grade(spark):
    data = [(x,) for x in [0.0, 0.1, 5.0, 10.0, 20.0, 30.0, 50.0, None]]
    got = values(spark, data, "p double", quality_grade("p"))
    assert got == ["Complet", "Excellent", "Bon", "Acceptable", "Dégradé", "Mauvais", "Critique", "Critique"]
    assert values(spark, data, "p double", quality_band("p")) == [0, 1, 2, 3, 4, 5, 6, 6]


def test_severity_alert_and_bins(spark):
    assert values(spark, [(9.9,), (10.0,), (20.0,)], "p double", severity_level("p")) == ["success", "warn", "danger"]
    assert values(spark, [(7,), (8,)], "n int", gap_alert("n", 7)) == [False, True]
    assert values(spark, [(10,), (11,)], "n int", gap_alert("n", 10)) == [False, True]
    rates = [(0.0,), (0.01,), (0.09,), (0.1,), (1.0,)]
    assert values(spark, rates, "r double", missing_rate_bin("r")) == [0, 1, 1, 2, 2]


def test_build_date(spark):
    data = [(2024, 2, 29), (2023, 2, 30), (2023, 2, None), (2023, 13, 1), (2023, 4, 31), (2000, 2, 29), (1900, 2, 29)]
    got = values(spark, data, "y int, m int, d int", build_date("y", "m", "d"))
    assert got == [dt.date(2024, 2, 29), None, None, None, None, dt.date(2000, 2, 29), None]


def test_station_type_from_id(spark):
    data = [("20001S",), ("20001W",), ("20001s",), (None,), ("",), ("20001",)]
    got = values(spark, data, "g string", station_type_from_id("g"))
    assert got == ["Synoptique", "Automatique", "Inconnue", "Inconnue", "Inconnue", "Inconnue"]


def test_month_labels_out_of_range_are_null(spark):
    got = values(spark, [(1,), (8,), (12,), (0,), (13,)], "m int", month_label_fr("m"))
    assert got == ["Jan", "Aoû", "Déc", None, None]
    assert values(spark, [(2,)], "m int", F.lit(1)) == [1]


def test_display_helpers(spark):
    from seriesqc.functions import days_text, display_count, display_or_dash, percent_text, two_digits

    assert values(spark, [(338688,), (12,)], "n long", display_count("n")) == ["338 688", "12"]
    assert values(spark, [("a",), (None,)], "s string", display_or_dash("s")) == ["a", "-"]
    assert values(spark, [(1,), (3,)], "n int", days_text("n")) == ["1 jour", "3 jours"]
    assert values(spark, [(6.2,)], "p double", percent_text("p")) == ["6.2%"]
    assert values(spark, [(5,)], "n int", two_digits("n")) == ["05"]


def test_raw_export_csv_reader(spark, tmp_path):
    from seriesqc.sources import read_export_csv

    path = tmp_path / "raw.csv"
    # Made-up export lines for the test.
    path.write_text("GH_ID,NAME,EG_EL_ABBREVIATION,YEAR,MONTH,DAY,VALUE,EXTRA\n"
                    "2001S,Kaya ,RR,2010,2,1,1.5,x\n2001S,Kaya ,RR,2010,2,2,,x\n")
    rows = read_export_csv(spark, str(path)).collect()
    assert [(r.gh_id, r.name, r.year, r.value) for r in rows] == [("2001S", "Kaya ", 2010, 1.5), ("2001S", "Kaya ", 2010, None)]


def test_dates_are_shown_day_first(spark):
    days = spark.sql("select explode(array(date'2020-12-31', date'1951-01-02', null)) as day")
    assert [r[0] for r in days.select(format_date_dmy("day")).collect()] == ["31/12/2020", "02/01/1951", None]
