"""Uploads, normalisation, quarantine and masking."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seriesqc.operators.masking import inject_missing
from seriesqc.operators.observations import attach_station_metadata, normalize_export
from seriesqc.plans import ingest
from seriesqc.sources import read_export, table_path
from seriesqc.sources.upload import MissingColumnsError, activate_upload, ingest_upload, read_upload_csv
from tests.builders import export_rows
from tests.conftest import data_dir

UPLOAD_COLUMNS = "Station_type string, Station_name string, Year string, Month string, Day string, " \
                 "Parameter string, Value string, Commentaire string"


def test_missing_columns_are_all_named(spark):
    df = spark.createDataFrame([("S", "A", "2020", "1", "RR")], "Station_type string, Station_name string, "
                               "Year string, Month string, Parameter string")
    with pytest.raises(MissingColumnsError) as err:
        ingest_upload(df)
    assert err.value.missing == ["Day", "Value"]


def test_failed_upload_keeps_active_table(spark, tmp_path):
    good = spark.createDataFrame([("S", "A", "2020", "1", "2", "RR", "1.5", None)], UPLOAD_COLUMNS)
    activate_upload(spark, good, str(tmp_path / "good"), "active_obs")
    bad = good.drop("Value")
    with pytest.raises(MissingColumnsError):
        activate_upload(spark, bad, str(tmp_path / "bad"), "active_obs")
    assert spark.table("active_obs").collect()[0].value == 1.5


def test_value_and_date_part_coercion(spark):
    rows = [
        ("S", "A", "2020.7", "05", "1", "RR", "abc", None),
        ("S", "A", "2020", "1", "2", "RR", "1,5", None),
        ("S", "A", "2020", "1", "3", "RR", "NaN", None),
        ("S", "A", "2020", "1", "4", "RR", " 2.5 ", "note"),
        ("S", "A", "2020", "1", "5", "RR", "2.240e+01", None),
        ("NA", "", "N/A", "na", "x", "RR", "Infinity", "NA"),
    ]
    got = ingest_upload(spark.createDataFrame(rows, UPLOAD_COLUMNS)).collect()
    assert [r.value for r in got] == [None, None, None, 2.5, 22.4, None]
    assert (got[0].year, got[0].month) == (2020, 5)
    assert (got[5].station_type, got[5].station_name, got[5].year, got[5].month, got[5].day) == (None,) * 5
    assert got[5].Commentaire is None and got[3].Commentaire == "note"


def test_upload_csv_reads_text(spark, tmp_path):
    path = tmp_path / "upload.csv"
    path.write_text("Station_type,Station_name,Year,Month,Day,Parameter,Value\nS,A,2020,1,1,RR, 1.5 \nS,A,2020,1,2,RR,NA\n")
    df = ingest_upload(read_upload_csv(spark, str(path)))
    assert [r.value for r in df.collect()] == [1.5, None]


def test_normalize_writes_exactly_the_rows(spark):
    folder = data_dir("sf0.001")
    out = ingest.export_normalize(spark, folder)
    expected = normalize_export(read_export(spark, table_path(folder, "obs_export")))
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_quarantine_splits_rows(spark, tmp_path):
    rows = [("1S", "A", "RR", 2021, 2, 29, 1.0), ("1S", "A", "RR", 2024, 2, 29, 1.0), ("1S", "A", "RR", 2021, 4, 31, None)]
    path = str(tmp_path / "export")
    export_rows(spark, rows).write.parquet(path)
    out = str(tmp_path / "split")
    bad = ingest.quarantine_impossible_dates(spark, path, out)
    assert sorted((r.year, r.month, r.day) for r in bad.collect()) == [(2021, 2, 29), (2021, 4, 31)]
    assert spark.read.parquet(out + "/clean").count() == 1


def test_attach_metadata_keeps_every_match(spark):
    obs = normalize_export(export_rows(spark, [("1S", "A", "RR", 2021, 1, 1, 1.0), ("2S", None, "RR", 2021, 1, 1, 2.0)]))
    register = spark.createDataFrame(
        [("1S", "A", 1.0, 2.0, None, None, None, "x"), ("9S", "A", 3.0, 4.0, None, None, None, "y")],
        "gh_id string, name string, lon double, lat double, elevation_m double, opened date, closed date, admin_area string",
    )
    got = attach_station_metadata(obs, register, max_broadcast_rows=1).collect()
    assert sorted(r.lon for r in got if r.station_name == "A") == [1.0, 3.0]
    assert [r.lon for r in got if r.station_name is None] == [None]


def test_masking_is_deterministic_and_close_to_model(spark):
    base = spark.range(60000).select(
        F.lit("Synoptique").alias("station_type"),
        F.concat(F.lit("S"), (F.col("id") % 7).cast("string")).alias("station_name"),
        (1990 + F.col("id") % 30).cast("int").alias("year"),
        (1 + F.col("id") % 12).cast("int").alias("month"),
        (1 + F.col("id") % 28).cast("int").alias("day"),
        F.when(F.col("id") % 2 == 0, F.lit("RR")).otherwise(F.lit("TX")).alias("parameter"),
        (F.col("id") / 10.0).alias("value"),
    )
    masked = inject_missing(base, seed=7)
    again = inject_missing(base.repartition(13), seed=7)
    assert masked.exceptAll(again).count() == 0
    shares = (
        masked.withColumn("rainy", F.col("month").between(6, 9))
        .groupBy("parameter", "rainy")
        .agg(F.avg(F.col("value").isNull().cast("double")).alias("share"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    for r in shares:
        p = 0.08 + (0.10 if r.parameter == "RR" else 0) + (0.06 if r.rainy else 0)
        assert r.n >= 10000 and abs(r.share - p) < 0.01


def test_jdbc_options_carry_partitioning():
    from seriesqc.sources.jdbc import CATALOG_QUERIES, jdbc_options

    # Made-up connection values for the test; no connection is opened.
    opts = jdbc_options("jdbc:derby:memory:x", {"user": "u"}, dbtable="T", partitionColumn="ID", numPartitions=4)
    assert opts == {"url": "jdbc:derby:memory:x", "user": "u", "dbtable": "T", "partitionColumn": "ID", "numPartitions": "4"}
    assert set(CATALOG_QUERIES) == {"oracle", "postgresql", "derby"}
