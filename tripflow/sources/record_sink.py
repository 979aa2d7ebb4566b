"""Send rows as JSON records to a sink that has no Spark connector."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from tripflow import storage

SendFunction = Callable[[list[str]], None]
WriterFactory = Callable[[], AbstractContextManager[SendFunction]]
"""Opens a connection on an executor, yields a function that sends records, then closes it."""


def send_records(
    df: DataFrame, writer_factory: WriterFactory, records_per_call: int = 500
) -> None:
    """Send each row as a JSON object, using one connection per non-empty partition.

    A retried task resends its records, so delivery is at-least-once unless the writer is
    idempotent, like :func:`folder_writer`.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            with writer_factory() as send:
                for batch in chain([first_batch], batches):
                    for start in range(0, batch.num_rows, records_per_call):
                        send(batch["record"].slice(start, records_per_call).to_pylist())
        return iter(())

    record = to_json(struct(*df.columns), {"ignoreNullFields": "false"})
    sink_df = df.select(record.alias("record")).mapInArrow(
        send_partition, "record string"
    )
    sink_df.write.format("noop").mode("append").save()


def folder_writer(
    spark: SparkSession, folder: str, batch_id: int | None = None
) -> WriterFactory:
    """Create a writer factory for one :func:`send_records` call that writes JSON Lines files.

    A file appears in ``folder`` only once it is complete, and a retried task overwrites its own
    earlier file. So does a replayed micro-batch, if its ``batch_id`` is given.
    """
    output_dir = storage.absolute_path(spark, storage.create_directory(spark, folder))
    uri = output_dir.removeprefix("file:").replace("s3a://", "s3://", 1)
    file_prefix = (
        uuid.uuid4().hex[:12] if batch_id is None else f"batch-{batch_id:010d}"
    )

    @contextmanager
    def open_writer() -> Iterator[SendFunction]:
        file_system, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as file:
            yield lambda records: file.write(
                "".join(f"{r}\n" for r in records).encode()
            )
        file_system.move(
            temp_path, f"{root}/{file_prefix}-{TaskContext.get().partitionId()}.json"
        )

    return open_writer
