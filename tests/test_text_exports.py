"""Names that are easily damaged in CSV files, and snapshots that were not finished."""

from __future__ import annotations

from seriesqc.plans.ingest import normalize_export_to
from tests.builders import export_rows

# Station names made up for the test.
NAMES = ["", "NA", 'a "quoted" name', "two\nlines", " padded ", None]


def test_normalised_names_come_back_and_the_file_tells_empty_from_null(spark, tmp_path):
    rows = [(f"{i}S", name, "RR", 2020, 1, 1, 1.0) for i, name in enumerate(NAMES)]
    export, out = str(tmp_path / "export"), str(tmp_path / "csv")
    export_rows(spark, rows).write.parquet(export)
    got = [r.station_name for r in normalize_export_to(spark, export, out).collect()]
    assert sorted(got, key=str) == sorted(NAMES, key=str)
    read = spark.read.option("header", True).option("nullValue", "NA").option("emptyValue", "").option("multiLine", True)
    written = read.option("escape", "\\").csv(out)
    assert written.count() == len(NAMES)
    # CSV has one text for null and NA; all other names differ.
    expected = [None if name == "NA" else name for name in NAMES]
    assert sorted((r.station_name for r in written.collect()), key=str) == sorted(expected, key=str)
