"""A stored table of current values that a stream of loads keeps up to date.

Every micro-batch reduces its rows to one state per day and adds them as
changes.  Readers merge the changes with the table; folding them in publishes a
new version of the table, in which corrected days hold only their new value.
Merging is the same for any order and repetition, so a batch that is run again
after a failure changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesqc.operators.current import day_states, merge_day_states, values_of_states
from seriesqc.operators.observations import observations
from seriesqc.sources.versions import VersionedTable
from seriesqc.streaming.incremental import export_stream

STATE_SCHEMA = (
    "gh_id string, parameter string, obs_date date, best struct<loaded_at: timestamp_ntz, value: double>, "
    "last_load timestamp_ntz, batch_id long"
)


def run_current_stream(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Take in every load that has landed in ``landing_dir`` since the last call, then stop.

    ``checkpoint_dir`` keeps the progress and belongs to ``table_dir``: both are
    kept or both start anew.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        # Each attempt has a folder of its own, and nothing is replaced.
        folder = f"{table_dir}/changes/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        day_states(observations(batch)).write.parquet(folder)

    query = (
        export_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _states(spark: SparkSession, table_dir: str) -> tuple[DataFrame, int]:
    """States of all days, from the folded table and later changes, and the last batch in them."""
    table = VersionedTable(spark, f"{table_dir}/folded")
    changes = spark.read.schema(STATE_SCHEMA).parquet(f"{table_dir}/changes")
    if table.active() is None:
        upto, states = -1, changes.drop("batch_id", "attempt")
    else:
        folded, upto = table.read_with_note()
        changes = changes.where(F.col("batch_id") > upto)
        states = folded.unionByName(changes.drop("batch_id", "attempt"))
    newest = changes.agg(F.max("batch_id")).first()[0]
    if newest is None and upto >= 0:  # nothing came in since, and the folded table has one state per day
        return folded, upto
    return merge_day_states(states), upto if newest is None else newest


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current value of every day loaded so far: ``gh_id, parameter, obs_date, value, loaded_at``."""
    return values_of_states(_states(spark, table_dir)[0])


def fold_current_table(spark: SparkSession, table_dir: str) -> int:
    """Replace the stored values of all days that later loads have changed; returns the table's new version.

    Readers see the old table or the new one, never a part.  Run it now and
    then: reading stays cheap however many batches have come in.
    """
    states, upto = _states(spark, table_dir)
    return VersionedTable(spark, f"{table_dir}/folded").publish(states, note=upto)
