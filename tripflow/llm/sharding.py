"""Uniformly shuffle rows into exactly sized shards using a single exchange.

Under a uniform random permutation, the row counts sent from each input partition to each shard
follow a multivariate hypergeometric distribution. These counts are sampled first as a communication
matrix. Each partition then randomly assigns its rows to targets, the rows are exchanged, and each
target permutes the rows it receives (Gustedt, "Efficient sampling of random permutations", 2008).

Each shard is split into parts of bounded size, so a low shard count does not limit parallelism. The
full matrix is never materialized: each task samples its own matrix row from shared seeds, and task
retries are deterministic.

Column values are never inspected, so nulls, empty or long texts and duplicate rows are assigned
individually like any other row. With fewer rows than shards, the last shards are empty. Empty input
yields empty output. Existing ``shard`` or ``slot`` columns are replaced; all others are preserved.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, floor, row_number, spark_partition_id
from pyspark.sql.types import StructType

from tripflow.storage import get_shared_dir

_ROUTING_SCHEMA = (
    StructType().add("part", "integer").add("first_slot", "long").add("draw", "long")
)


def draw_hypergeometric(
    rng: np.random.Generator, category_sizes: np.ndarray, n_samples: int
) -> np.ndarray:
    """Sample ``n_samples`` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. This one selects items by Bernoulli sampling and
    corrects any surplus or shortfall with further rounds. All items are treated symmetrically, so
    every subset of the requested size is equally likely.
    """
    sampled = np.zeros_like(category_sizes)
    while shortfall := n_samples - int(sampled.sum()):
        pool = category_sizes - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def sample_allocation_row(
    source_sizes: np.ndarray, target_sizes: np.ndarray, partition_id: int, seed: int
) -> np.ndarray:
    """Sample one row of a matrix with row sums ``source_sizes`` and column sums ``target_sizes``.

    The source partitions are repeatedly bisected, sampling each half's share of the target capacity.
    Each split is seeded by its partition range, so all tasks agree without coordination.
    """
    low = 0
    high = len(source_sizes)
    allocation = target_sizes
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_half = draw_hypergeometric(
            rng, allocation, int(source_sizes[low:middle].sum())
        )
        if partition_id < middle:
            high, allocation = middle, lower_half
        else:
            low, allocation = middle, allocation - lower_half
    return allocation


def _part_slots(
    n_rows: int, shards: int, parts_per_shard: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first slot and size of each part, in shard order."""
    shard_sizes = n_rows // shards + (np.arange(shards) < n_rows % shards)
    boundaries = (
        np.outer(shard_sizes, np.arange(parts_per_shard + 1)) // parts_per_shard
    )
    return boundaries[:, :-1].ravel(), np.diff(boundaries).ravel()


def _with_fixed_partitions(df: DataFrame) -> DataFrame:
    """Ensure stable partitioning and row order by checkpointing anything but a plain file scan."""
    is_file_scan = (
        df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    )
    return df if is_file_scan and df.inputFiles() else _checkpoint(df)


def _checkpoint(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a zero-based ``slot`` within it, and order the rows by both.

    Shard sizes differ by at most one row, and every permutation is equally likely. The result is
    deterministic for the same input partitions and seed.
    """
    if shards < 1 or seed < 0:
        raise ValueError("there must be a shard, and the seed must not be negative")
    temp_names = [f"column_{n}" for n in range(len(df.columns))]
    source_df = _with_fixed_partitions(df).toDF(*temp_names)
    row_counts = dict(source_df.groupBy(spark_partition_id()).count().collect())
    source_sizes = np.array(
        [row_counts.get(n, 0) for n in range(max(row_counts, default=0) + 1)], np.int64
    )
    parts_per_shard = math.ceil(len(source_sizes) / shards)

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        first_slots, target_sizes = _part_slots(
            int(source_sizes.sum()), shards, parts_per_shard
        )
        counts = (
            sample_allocation_row(source_sizes, target_sizes, partition_id, seed)
            if partition_id < len(source_sizes)
            else 0
        )
        rng = np.random.default_rng([seed, partition_id, partition_id])
        assignments = rng.permutation(
            np.repeat(np.arange(len(target_sizes), dtype=np.int32), counts)
        )
        for batch in batches:
            part_ids, assignments = np.split(assignments, [batch.num_rows])
            if len(part_ids) < batch.num_rows:
                raise RuntimeError("a partition has grown since it was counted")
            routing_columns = [
                part_ids,
                first_slots[part_ids],
                rng.integers(1 << 63, size=len(part_ids)),
            ]
            yield pa.record_batch(
                [*batch.columns, *routing_columns],
                names=[*temp_names, *_ROUTING_SCHEMA.names],
            )
        if len(assignments):
            raise RuntimeError("a partition has shrunk since it was counted")

    routed_df = source_df.mapInArrow(
        route_rows, StructType([*source_df.schema, *_ROUTING_SCHEMA])
    )
    rank = row_number().over(Window.partitionBy("part").orderBy("draw"))
    original_columns = (
        col(temp_name).alias(name)
        for temp_name, name in zip(temp_names, df.columns)
        if name.lower() not in ("shard", "slot")
    )
    return routed_df.repartitionById(shards * parts_per_shard, col("part")).select(
        *original_columns,
        floor(col("part") / parts_per_shard).cast("int").alias("shard"),
        (col("first_slot") + rank - 1).alias("slot"),
    )


def write_shards(df: DataFrame, path: str, shards: int, seed: int = 0) -> DataFrame:
    """Write shuffled rows to a new ``path``, partitioned by ``shard``, and read them back.

    Reading the files of a ``shard=N`` directory in filename order yields its rows in slot order.
    """
    sharded_df = shuffle_into_shards(df, shards, seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)
