"""Idempotent outputs with one directory per micro-batch, which is overwritten on replay."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

from tripflow import storage
from tripflow.session import create_empty_dataframe
from tripflow.streaming.job import StreamJob
from tripflow.streaming.sources import FORMAT_OPTIONS

Transform = Callable[[DataFrame], DataFrame]

BATCHES_PER_MERGE = 100


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def _maximal_ranges(ranges: Iterable[range]) -> list[range]:
    """Return the ranges that are not contained in another range, sorted by start."""
    maximal = []
    for batch_range in sorted(ranges, key=lambda r: (r.start, -r.stop)):
        if not maximal or batch_range.start >= maximal[-1].stop:
            maximal.append(batch_range)
    return maximal


@dataclass(frozen=True)
class BatchFolders:
    """Streaming output stored in ``batch-N`` directories of Parquet or JSON Lines files.

    For outputs where a key can appear in several batches, ``merge`` reduces the rows to one per
    key. If it is set, every 100 batches are also compacted into a ``batch-FIRST-LAST`` directory,
    every 100 of those are compacted again, and so on. Readers use the directories with the widest
    batch ranges, so they open only a few however long the job has run. Directories covered by a
    compacted one may be expired.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    merge: Transform | None = None
    as_text: bool = False

    @classmethod
    def of(
        cls,
        job: StreamJob,
        name: str,
        rows: DataFrame,
        transform: Transform = unchanged,
        **options,
    ) -> "BatchFolders":
        """Create a job output with the schema that ``transform`` produces for each micro-batch."""
        schema = transform(create_empty_dataframe(job.spark, rows.schema)).schema
        return cls(job.spark, job.path(name), schema, **options)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch and compact if due. The rows must already be merged within the batch."""
        stop = batch_id + 1
        self._write(rows, range(batch_id, stop))
        num_batches = BATCHES_PER_MERGE
        while self.merge and stop % num_batches == 0:
            compaction_range = range(stop - num_batches, stop)
            input_ranges = _maximal_ranges(
                r
                for r in self._finished()
                if r.start in compaction_range and len(r) < num_batches
            )
            self._write(self.merge(self._read(input_ranges)), compaction_range)
            num_batches *= BATCHES_PER_MERGE

    def advance(self, batch_id: int, update: Transform) -> DataFrame:
        """Apply ``update`` to the previous batch's snapshot, then write and return the result."""
        previous_df = self.read_batch(batch_id - 1) if batch_id else self._read([])
        self.write(update(previous_df), batch_id)
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read([range(batch_id, batch_id + 1)])

    def read_all(self) -> DataFrame:
        """Read and merge all fully written batches."""
        batch_ranges = _maximal_ranges(self._finished())
        df = self._read(batch_ranges)
        return self.merge(df) if self.merge and len(batch_ranges) > 1 else df

    def read_last(self) -> DataFrame:
        """Read the latest fully written batch."""
        return self._read([r for r in self._finished() if len(r) == 1][-1:])

    def _folder(self, batch_range: range) -> str:
        bounds = sorted({batch_range[0], batch_range[-1]})
        return f"{self.path}/batch-" + "-".join(f"{bound:010d}" for bound in bounds)

    def _finished(self) -> list[range]:
        markers = storage.glob(
            self.spark, f"{storage.escape_glob(self.path)}/batch-*/_SUCCESS"
        )
        name_parts = (marker.path.split("/")[-2].split("-") for marker in markers)
        return [range(int(parts[1]), int(parts[-1]) + 1) for parts in name_parts]

    def _write(self, rows: DataFrame, batch_range: range) -> None:
        if self.as_text:
            rows = rows.select(to_json(struct(*rows.columns), FORMAT_OPTIONS["json"]))
        writer = rows.write.format("text" if self.as_text else "parquet").mode(
            "overwrite"
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.save(self._folder(batch_range))

    def _read(self, batch_ranges: list[range]) -> DataFrame:
        if not batch_ranges:
            return create_empty_dataframe(self.spark, self.schema)
        file_format = "json" if self.as_text else "parquet"
        paths = [
            storage.escape_glob(self._folder(batch_range))
            for batch_range in batch_ranges
        ]
        return self.spark.read.load(
            paths, file_format, self.schema, **FORMAT_OPTIONS[file_format]
        )
