"""Per-key stateful processing with user-defined update functions."""

import logging
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tripflow.operators.custom import CombineFunction, combine_within_partitions
from tripflow.streaming.batch_folders import BatchFolders
from tripflow.streaming.job import Result, StreamJob

log = logging.getLogger(__name__)

UpdateRule = Callable[[list[Any], Any | None], Any | None]
"""Maps a key's new values and state (initially None) to its new state, or None to delete it."""


def running_sum(new_values: list[int], total: int | None) -> int:
    """Add the new values to the running total. Usable as an ``UpdateRule``."""
    return sum(new_values, total or 0)


def update_state_by_key(
    df: DataFrame,
    keys: Sequence[str],
    rule: UpdateRule,
    state_type: str,
    combine: CombineFunction,
) -> DataFrame:
    """Aggregate a stream's ``value`` column into one ``state`` per key and emit the changes.

    ``rule`` runs once per batch for each key with new rows; a deleted key is emitted with a null
    state. Values are first pre-aggregated within each partition by ``combine``, so ``rule``
    receives a few partial aggregates and a hot key never shuffles all its rows to one task. The
    two must be consistent: a rule that takes the maximum needs a ``combine`` that does too, and
    one that counts rows must sum ones rather than take the length of its input list.
    """
    partial_aggregates = combine_within_partitions(
        df.select(*keys, "value"), keys, combine
    )
    state_schema = StructType.fromDDL(f"state {state_type}")
    output_schema = StructType(
        [*partial_aggregates.select(*keys).schema, *state_schema]
    )

    def update_state(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState):
        values = [value for pdf in pdfs for value in pdf["value"].tolist()]
        new_state = rule(values, state.get[0] if state.exists else None)
        if new_state is None:
            state.remove()
        else:
            state.update((new_state,))
        yield pd.DataFrame([(*key, new_state)], columns=[*keys, "state"])

    return partial_aggregates.groupBy(*keys).applyInPandasWithState(
        update_state, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )


def write_state_snapshots(job: StreamJob, name: str, changes: DataFrame) -> Result:
    """Snapshot the full state and log its size after each batch of :func:`update_state_by_key`."""
    keys = [column for column in changes.columns if column != "state"]
    snapshots = BatchFolders.of(job, name, changes)

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        def apply_changes(previous_state: DataFrame) -> DataFrame:
            combined_df = batch.withColumn("age", lit(0)).union(
                previous_state.withColumn("age", lit(1))
            )
            latest_state = combined_df.groupBy(*keys).agg(
                min_by("state", "age").alias("state")
            )
            return latest_state.where(col("state").isNotNull())

        state = snapshots.advance(batch_id, apply_changes)
        log.info("%s holds %d keys after batch %d", name, state.count(), batch_id)

    job.start(
        name, changes.writeStream.outputMode("update").foreachBatch(write_snapshot)
    )
    return snapshots.read_last
