"""Skew-aware repartitioning for writes that produce one directory or file per key."""

import math
from collections.abc import Hashable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, spark_partition_id, when

from tripflow.functions.text import key_text
from tripflow.operators.joins import lookup_join

MIN_ROWS_PER_TASK = 4_000
MAX_ROWS_PER_TASK = 5_000_000
# Opening and closing a file takes about as long as writing this many rows.
FILE_OPEN_COST_ROWS = 5_000


def repartition_to_assigned_tasks(
    df: DataFrame, key: Column, tasks_by_key: Mapping[str, range], salt: Column
) -> DataFrame:
    """Shuffle each row to one of the tasks assigned to its string key, chosen by the integer ``salt``."""
    assignments = {
        "_key": pa.array(tasks_by_key, pa.string()),
        "_first": pa.array(
            (task_range.start for task_range in tasks_by_key.values()), pa.int32()
        ),
        "_count": pa.array(map(len, tasks_by_key.values()), pa.int32()),
    }
    assignments_df = df.sparkSession.createDataFrame(pa.table(assignments))
    joined_df = lookup_join(
        df.withColumn("_key", key), assignments_df, ["_key"], "left"
    )
    # Evaluate the salt only when needed: it may be expensive, and most keys have a single task.
    offset = when(col("_count") > 1, pmod(salt, "_count")).otherwise(0)
    task_id = coalesce(col("_first") + offset, lit(0)).cast("int")
    task_count = max(
        (task_range.stop for task_range in tasks_by_key.values()), default=1
    )
    assigned_df = joined_df.select(*df.columns, task_id.alias("_task"))
    return assigned_df.repartitionById(task_count, "_task").drop("_task")


def allocate_tasks(
    row_counts: Mapping[Hashable, int], cores: int
) -> dict[Hashable, range]:
    """Assign each key a range of task IDs, packing small keys together and splitting large ones."""
    total_cost = sum(row_counts.values()) + FILE_OPEN_COST_ROWS * len(row_counts)
    task_capacity = min(
        max(total_cost // (2 * cores), MIN_ROWS_PER_TASK), MAX_ROWS_PER_TASK
    )
    split_size = min(
        max(sum(row_counts.values()) // (2 * cores), MIN_ROWS_PER_TASK), task_capacity
    )
    tasks_by_key, task_id, task_load = {}, 0, 0
    for key, row_count in row_counts.items():
        split_count = math.ceil(row_count / split_size)
        tasks_by_key[key] = range(task_id, task_id + split_count)
        task_load += row_count + FILE_OPEN_COST_ROWS
        if split_count > 1 or task_load >= task_capacity:
            task_id, task_load = task_id + split_count, 0
    return tasks_by_key


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by ``partition_col`` for writing, splitting hot keys across multiple tasks.

    Row counts per key are collected first, so the column must have low cardinality, such as a
    day or month. Row counts reveal skew that adaptive query execution misses, because it compares
    compressed sizes and duplicate rows compress to almost nothing.
    """
    key = key_text(col(partition_col))
    row_counts = dict(sorted(df.groupBy(key).count().collect()))
    tasks_by_key = allocate_tasks(
        row_counts, df.sparkSession.sparkContext.defaultParallelism
    )
    # Neither term depends on row order, so partitioning is deterministic across task retries.
    salt = F.hash(*df.columns).cast("bigint") + spark_partition_id()
    return repartition_to_assigned_tasks(df, key, tasks_by_key, salt)
