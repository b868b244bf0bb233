"""Versioned tables and the stream of current values, under failures, restarts and concurrent writers."""

from __future__ import annotations

import datetime as dt
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from seriesqc.sources import EXPORT_SCHEMA
from seriesqc.sources.upload import MissingColumnsError, publish_upload
from seriesqc.sources.versions import VersionedTable
from seriesqc.streaming.current import current_table, fold_current_table, run_current_stream


def values(table, version=None):
    return sorted(r.n for r in table.read(version).collect())


def test_versions_switch_and_come_back(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.active() is None and table.undo() is None
    with pytest.raises(LookupError):
        table.read()
    assert table.publish(spark.range(3).toDF("n")) == 1
    before = table.read()
    assert table.publish(spark.range(5).toDF("n")) == 2
    other = VersionedTable(spark.newSession(), str(tmp_path / "t"))
    assert other.active() == 2 and values(other) == [0, 1, 2, 3, 4]
    assert sorted(r.n for r in before.collect()) == [0, 1, 2]
    assert table.undo() == 1 and values(other) == [0, 1, 2] and values(other, 2) == [0, 1, 2, 3, 4]
    assert table.publish(spark.range(1).toDF("n")) == 3 and table.undo() == 1


def test_failed_uploads_change_nothing(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.publish(spark.range(3).toDF("n"))
    with pytest.raises(MissingColumnsError):
        publish_upload(table, spark.range(1).toDF("Year"))
    broken = spark.range(1000).select(F.when(F.col("id") == 999, F.raise_error(F.lit("unreadable"))).otherwise(F.col("id")).alias("n"))
    with pytest.raises(Exception, match="unreadable"):
        table.publish(broken)
    assert table.numbers() == [1] and values(table) == [0, 1, 2]


def test_writers_at_the_same_time_all_get_a_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    with ThreadPoolExecutor(4) as pool:
        numbers = list(pool.map(lambda i: table.publish(spark.range(i + 1).toDF("n"), note=i), range(8)))
    assert sorted(numbers) == table.numbers() == list(range(1, 9))
    assert all(table.read_with_note(n)[1] == i and len(values(table, n)) == i + 1 for i, n in enumerate(numbers))


@pytest.mark.parametrize("seed", [1, 2])
def test_current_values_don_t_depend_on_batches_and_restarts(spark, tmp_path, seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(400):
        loaded = dt.datetime(2024, 1, rnd.randint(1, 9))
        value = rnd.choice([None, float("nan"), 1.0, 2.0, 3.5])
        rows.append((rnd.choice("ab"), None, rnd.choice(["RR", "rr"]), 2023, rnd.choice([1, 2]), rnd.randint(27, 31), value, loaded))
    expected = {}
    for code, _, element, year, month, day, value, loaded in rows:
        if month == 2 and day > 28:
            continue
        value = None if value != value else value
        new = (value is not None, loaded, value or 0, value)
        key = (code, element, dt.date(year, month, day))
        expected[key] = max(expected.get(key, new), new)
    landing, table, progress = (str(tmp_path / n) for n in ("landing", "table", "progress"))
    rnd.shuffle(rows)
    while rows:
        cut = rnd.randint(1, 200)
        spark.createDataFrame(rows[:cut], EXPORT_SCHEMA).coalesce(2).write.mode("append").parquet(landing)
        rows = rows[cut:]
        run_current_stream(spark, landing, table, progress, max_files_per_trigger=rnd.choice([1, None]))
        if rnd.random() < 0.5:
            fold_current_table(spark, table)
    # The same changes once more, as after a batch that was run again.
    changes = spark.read.parquet(f"{table}/changes")
    last = changes.agg(F.max("batch_id")).first()[0]
    changes.where(F.col("batch_id") == last).drop("batch_id", "attempt").write.parquet(f"{table}/changes/batch_id={last}/attempt=again")
    found = {(r.gh_id, r.parameter, r.obs_date): (r.value, r.loaded_at) for r in current_table(spark, table).collect()}
    assert found == {key: (value, loaded) for key, (_, loaded, _, value) in expected.items()}


def test_a_folded_table_is_read_as_it_is(spark, tmp_path):
    landing, table, progress = (str(tmp_path / n) for n in ("landing", "table", "progress"))
    for value in (1.0, 2.0):
        row = ("1S", "A", "RR", 2020, 1, 1, value, dt.datetime(2024, 1, int(value)))
        spark.createDataFrame([row], EXPORT_SCHEMA).write.mode("append").parquet(landing)
        run_current_stream(spark, landing, table, progress)
        merged = current_table(spark, table)
        assert [r.value for r in merged.collect()] == [value]
        fold_current_table(spark, table)
    folded = current_table(spark, table)
    assert [r.value for r in folded.collect()] == [2.0]
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan(merged) and "Aggregate" not in plan(folded)
