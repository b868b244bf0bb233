"""Physical plan shapes: pruned scans, pushed filters, shuffle counts and partitioned windows."""

from __future__ import annotations

import re

from seriesqc.operators import completeness as C
from seriesqc.operators import gaps as G
from seriesqc.operators.revisions import days_by_arrival
from seriesqc.operators.selection import filter_selection
from seriesqc.plans.common import observation_rows
from tests.conftest import data_dir


def plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def exchanges(text: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", text))


def test_monthly_table_one_shuffle_pruned_scan(spark):
    p = plan(C.monthly_missing(observation_rows(spark, data_dir("sf0.001"))))
    assert exchanges(p) == 1
    assert "EvalPython" not in p
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert "loaded_at" not in schema and "gh_id" not in schema


def test_selection_filters_reach_the_scan(spark):
    obs = observation_rows(spark, data_dir("sf0.001"))
    p = plan(filter_selection(obs, parameters=["RR"], year_from=1990, year_to=2000))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", p).group(1)
    assert "el_abbreviation" in pushed and "year" in pushed


def test_calendar_gaps_one_shuffle_python_only_on_aggregates(spark):
    p = plan(G.annual_continuity(observation_rows(spark, data_dir("sf0.001"))))
    assert exchanges(p) == 1
    # The decoder sits above the final aggregate: it reads one row per series-year.
    assert p.index("ArrowEvalPython") < p.index("HashAggregate")


def test_null_runs_window_is_partitioned_by_series(spark):
    p = plan(G.longest_null_run(observation_rows(spark, data_dir("sf0.001"))))
    assert exchanges(p) == 2
    window = re.search(r"Window \[.*?\], \[([^\]]*)\]", p).group(1)
    assert "station_name" in window and "parameter" in window
    assert "EvalPython" not in p


def test_arrivals_keep_no_row_per_day(spark):
    p = plan(days_by_arrival(observation_rows(spark, data_dir("sf0.001")), "2024-01-01"))
    assert exchanges(p) == 1
    assert all("obs_date" not in keys for keys in re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", p))


def test_decoder_runs_without_package_on_worker_path(tmp_path):
    """Workers receive the bitmap decoder by value, so jobs run from any folder."""
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = tmp_path / "job.py"
    script.write_text(
        "import sys\n"
        f"sys.path.insert(0, {repo!r})\n"
        "from seriesqc.session import local_session\n"
        "from seriesqc.plans import gaps\n"
        "spark = local_session(2)\n"
        f"print('ROWS', gaps.annual_continuity(spark, {data_dir('sf0.001')!r}).count())\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, str(script)], cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600
    )
    assert "ROWS" in out.stdout, out.stderr[-2000:]


def test_lake_prunes_partitions_and_keeps_rows(spark, tmp_path):
    from seriesqc.operators.completeness import monthly_missing
    from seriesqc.sources import read_export, table_path
    from seriesqc.sources.lake import read_lake, write_lake

    folder = data_dir("sf0.001")
    export = read_export(spark, table_path(folder, "obs_export"))
    path = write_lake(export, str(tmp_path / "lake"))
    lake = read_lake(spark, path)
    direct = observation_rows(spark, folder)
    a, b = monthly_missing(lake), monthly_missing(direct)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    p = plan(filter_selection(lake, parameters=["RR"], year_from=2000, year_to=2001))
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", p).group(1)
    assert "parameter" in filters and "year" in filters


def test_extreme_dates_keep_values_not_days(spark):
    from seriesqc.operators import profile as P

    p = plan(P.extreme_dates(observation_rows(spark, data_dir("sf0.001"))))
    assert "Window" not in p and not re.search(r"keys=\[[^\]]*obs_date", p)
