"""Streaming sinks. Stored outputs are exactly-once: a retried batch overwrites its own output."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_join, lit, max_by

from tripflow import storage
from tripflow.operators.aggregates import sum_by
from tripflow.session import cached, create_empty_dataframe
from tripflow.sources.record_sink import WriterFactory, send_records
from tripflow.streaming.batch_folders import BatchFolders, Transform
from tripflow.streaming.job import Result, StreamJob

# Prevents concurrent queries from interleaving their console output.
_PRINT_LOCK = threading.Lock()


def append_rows(
    job: StreamJob,
    name: str,
    df: DataFrame,
    output_dir: str | None = None,
    partition_by: Sequence[str] = (),
) -> Result:
    """Append a stream to a Parquet directory, by default under the job's directory.

    Each window is written once, when it closes.
    """
    path = storage.create_directory(job.spark, output_dir or job.path(name))
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    job.start(name, writer, closes_windows=True)
    schema = create_empty_dataframe(job.spark, df.schema).schema
    return lambda: job.spark.read.schema(schema).parquet(path)


def store_batches(
    job: StreamJob,
    name: str,
    df: DataFrame,
    transform: Transform,
    merge: Transform | None = None,
    as_text: bool = False,
) -> Result:
    """Apply a batch transformation to each micro-batch independently and store every output.

    With ``merge`` to combine the outputs, this acts as a stateless aggregation that never drops
    late rows.
    """
    batch_folders = BatchFolders.of(
        job, name, df, transform, merge=merge, as_text=as_text
    )
    job.start(
        name,
        df.writeStream.foreachBatch(
            lambda batch, batch_id: batch_folders.write(transform(batch), batch_id)
        ),
    )
    return batch_folders.read_all


def store_counts(
    job: StreamJob, name: str, df: DataFrame, count_batch: Transform
) -> Result:
    """Store per-batch counts and sum them on read. The count must be the last column."""
    return store_batches(
        job, name, df, count_batch, lambda counts: sum_by(counts, counts.columns[:-1])
    )


def write_snapshots(job: StreamJob, name: str, aggregate_df: DataFrame) -> Result:
    """Snapshot a small running aggregate after each batch. The result is the latest snapshot."""
    batch_folders = BatchFolders.of(job, name, aggregate_df)
    job.start(
        name,
        aggregate_df.writeStream.outputMode("complete").foreachBatch(
            batch_folders.write
        ),
    )
    return batch_folders.read_last


def upsert_aggregate(
    job: StreamJob, name: str, aggregate_df: DataFrame, keys: Sequence[str]
) -> Result:
    """Write the changed rows of a running aggregate after each batch.

    The result has the latest row for each key, including keys whose state has been evicted.
    """

    def add_batch_id(changes: DataFrame, batch_id: int = 0) -> DataFrame:
        return changes.withColumn("batch_id", lit(batch_id).cast("bigint"))

    def get_latest_rows(changes: DataFrame) -> DataFrame:
        latest_values = [
            max_by(c, "batch_id").alias(c) for c in changes.columns if c not in keys
        ]
        return changes.groupBy(*keys).agg(*latest_values)

    batch_folders = BatchFolders.of(
        job, name, aggregate_df, add_batch_id, merge=get_latest_rows
    )
    writer = aggregate_df.writeStream.outputMode("update")
    job.start(
        name,
        writer.foreachBatch(
            lambda batch, batch_id: batch_folders.write(
                add_batch_id(batch, batch_id), batch_id
            )
        ),
    )
    return lambda: batch_folders.read_all().select(*aggregate_df.columns)


def show_batches(
    job: StreamJob,
    name: str,
    df: DataFrame,
    output_mode: str = "append",
    limit: int | None = 20,
) -> None:
    """Print each batch's row count and first ``limit`` rows (all if None), without truncation.

    Unlike Spark's console sink, which collects the whole batch, this fetches a partition at a time.
    """

    def print_batch(batch: DataFrame, batch_id: int) -> None:
        cells = array(*(batch[column].cast("string") for column in batch.columns))
        with cached(batch.select(array_join(cells, " | ", "null"))) as lines:
            title = f"{name}, batch {batch_id}: {lines.count()} rows"
            with _PRINT_LOCK:
                print(title, " | ".join(batch.columns), sep="\n")
                for (line,) in (
                    lines.toLocalIterator() if limit is None else lines.take(limit)
                ):
                    print(line)

    job.start(
        f"{name}_console",
        df.writeStream.outputMode(output_mode).foreachBatch(print_batch),
    )


def send_batches(
    job: StreamJob, name: str, df: DataFrame, writer_for: Callable[[int], WriterFactory]
) -> None:
    """Send each batch as JSON records, using the writer factory from ``writer_for(batch_id)``."""
    job.start(
        name,
        df.writeStream.foreachBatch(
            lambda batch, batch_id: send_records(batch, writer_for(batch_id))
        ),
    )
