"""Apply user-defined Python functions to Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

BUFFERED_ROWS = 200_000

BatchModel = Callable[[pd.DataFrame], Sequence[float]]
"""Maps a batch of feature rows to one prediction per row."""

RowFunction = Callable[[dict], Iterable[tuple] | None]
"""Maps one input row, as a dict, to zero or more output rows."""

CombineFunction = Callable[[pa.Table, pa.Table], Mapping[str, pa.Array]]
"""Merges row i of one table with row i of another. It must be associative and commutative."""


def score_batches(
    rows: DataFrame, model: BatchModel, feature_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a model's predictions as column ``name``; a NaN prediction becomes null.

    Only the feature columns are sent to the Python worker, and only the predictions are returned.
    """

    # A pandas UDF would convert timestamps to nanoseconds, which overflows for years such as 3019.
    @arrow_udf("double")
    def predict(batch: pa.Array) -> pa.Array:
        predictions = model(pa.Table.from_struct_array(batch).to_pandas())
        return pa.array(pd.Series(predictions, dtype="float64"), from_pandas=True)

    return rows.withColumn(name, predict(struct(*feature_cols)))


def flat_map(
    rows: DataFrame, func: RowFunction, schema: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Flat-map ``func`` over a batch or streaming DataFrame, producing rows that match ``schema``.

    Columns in ``carry`` bypass the function and are prepended to each output row. Output is
    emitted in batches of bounded size, even if one input row yields billions of rows.
    """
    carry, output_schema = list(carry), StructType.fromDDL(schema)
    output_type = pa.struct(to_arrow_schema(output_schema))

    def flat_map_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = enumerate(batch.drop_columns(carry).to_pylist())
            outputs = (
                (index, output) for index, row in inputs for output in func(row) or ()
            )
            while chunk := list(islice(outputs, BUFFERED_ROWS)):
                source_indices, values = zip(*chunk)
                passthrough_cols = (
                    batch.select(carry).take(pa.array(source_indices)).columns
                )
                columns = [*passthrough_cols, *pa.array(values, output_type).flatten()]
                yield pa.record_batch(columns, names=[*carry, *output_schema.names])

    return rows.mapInArrow(
        flat_map_partition, StructType([*rows.select(carry).schema, *output_schema])
    )


def add_values(left: pa.Table, right: pa.Table) -> dict[str, pa.Array]:
    """A combining rule that adds every column, skipping nulls."""
    return {
        name: pc.coalesce(
            pc.add_checked(left[name], right[name]), left[name], right[name]
        )
        for name in left.column_names
    }


def _mark_group_starts(keys: pa.Table) -> np.ndarray:
    """Mark the first row of each run of equal keys, using null-safe equality."""
    is_group_start = np.arange(keys.num_rows) == 0
    for column in keys.columns:
        codes = column.combine_chunks().dictionary_encode("encode").indices.to_numpy()
        is_group_start[1:] |= codes[1:] != codes[:-1]
    return is_group_start


def _reduce_sorted_groups(
    table: pa.Table, keys: list[str], combine: CombineFunction
) -> pa.Table:
    """Tree-reduce each run of equal keys to one row. Each ``combine`` call halves every run."""
    is_group_start = _mark_group_starts(table.select(keys))
    distinct_keys = table.select(keys).filter(is_group_start)
    values = table.drop_columns(keys)
    while not is_group_start.all():
        indices = np.arange(len(is_group_start))
        is_left = (indices - np.maximum.accumulate(indices * is_group_start)) % 2 == 0
        right_indices = indices[~is_left]
        merged = pa.table(
            dict(combine(values.take(right_indices - 1), values.take(right_indices))),
            values.schema,
        )
        indices[right_indices - 1] = len(is_group_start) + np.arange(len(right_indices))
        values = pa.concat_tables([values, merged]).take(indices[is_left])
        is_group_start = is_group_start[is_left]
    return pa.table(distinct_keys.columns + values.columns, schema=table.schema)


def _move_keys_to_front(
    rows: DataFrame, keys: list[str]
) -> tuple[DataFrame, StructType]:
    rows = rows.select(
        *keys, *(column for column in rows.columns if column not in keys)
    )
    return rows, StructType(
        [StructField(field.name, field.dataType) for field in rows.schema]
    )


def combine_within_partitions(
    rows: DataFrame, keys: Sequence[str], combine: CombineFunction
) -> DataFrame:
    """Apply a map-side combine by key to a batch or streaming DataFrame, without a shuffle.

    Each task buffers a bounded number of rows, so it may emit a key more than once.
    """
    keys = list(keys)
    rows, schema = _move_keys_to_front(rows, keys)

    def reduce_buffer(buffer: list[pa.RecordBatch]) -> pa.Table:
        sorted_table = pa.Table.from_batches(buffer).sort_by(
            [(key, "ascending") for key in keys]
        )
        return _reduce_sorted_groups(sorted_table, keys, combine)

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= BUFFERED_ROWS:
                buffer = reduce_buffer(buffer).to_batches()
                if sum(map(len, buffer)) >= BUFFERED_ROWS // 2:
                    yield from buffer
                    buffer = []
        if buffer:
            yield from reduce_buffer(buffer).to_batches()

    return rows.mapInArrow(combine_partition, schema)


def reduce_by_key(
    rows: DataFrame, keys: Sequence[str], combine: CombineFunction
) -> DataFrame:
    """Reduce the non-key columns to one row per key using ``combine``.

    A map-side combine limits the data shuffled for hot keys. Sorted rows are then reduced batch
    by batch, so an entire group never has to fit in memory.
    """
    keys = list(keys)
    partial_df, schema = _move_keys_to_front(
        combine_within_partitions(rows, keys, combine), keys
    )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_group = []
        for batch in batches:
            reduced = _reduce_sorted_groups(
                pa.Table.from_batches([*pending_group, batch]), keys, combine
            )
            pending_group = reduced[-1:].to_batches()
            yield from reduced[:-1].to_batches()
        yield from pending_group

    return (
        partial_df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(reduce_partition, schema)
    )
