"""Jobs that compare uploaded observation files with the export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesqc.operators import selection as S
from seriesqc.operators import uploads as U
from seriesqc.operators.gaps import year_bitmaps
from seriesqc.plans.common import observation_rows
from seriesqc.session import run_folder
from seriesqc.sources import read_parameter_codes, read_upload_table, table_path
from seriesqc.sources.sinks import write_parquet
from seriesqc.sources.upload import ingest_upload, upload_observations
from seriesqc.sources.versions import VersionedTable


def fill_gaps(obs: DataFrame, upload: DataFrame, codes: DataFrame, out_path: str) -> DataFrame:
    """Write the completed observations to ``out_path`` and return what the uploads fill, per series-year."""
    bitmaps = year_bitmaps(obs).checkpoint(eager=True)
    placed = U.placed_uploads(U.upload_elements(upload, codes), bitmaps).checkpoint(eager=True)
    write_parquet(U.completed_observations(obs, placed), out_path)
    return U.gap_fill(obs, placed, bitmaps)


def upload_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the export's missing days from uploaded files; per series-year, what that adds and where both disagree."""
    upload = upload_observations(ingest_upload(read_upload_table(spark, table_path(data_dir, "obs_upload"))))
    codes = read_parameter_codes(spark, table_path(data_dir, "parameter_codes"))
    out = run_folder(spark, "upload_gap_fill") + "/observations"
    return fill_gaps(observation_rows(spark, data_dir), upload, codes, out)


def version_summary(table: VersionedTable) -> DataFrame:
    """Rows, stations and elements of every version kept, and which one is active."""
    active = table.active()
    summaries = [
        S.dataset_summary(table.read(number)).select(F.lit(number).alias("version"), "*", F.lit(number == active).alias("is_active"))
        for number in table.numbers()
    ]
    return reduce(DataFrame.unionByName, summaries)
