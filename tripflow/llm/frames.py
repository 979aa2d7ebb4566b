"""Helpers for materializing intermediate DataFrames and joining results back to source rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    translate,
    unhex,
    xxhash64,
)

from tripflow.session import estimate_size_bytes, temporary_settings
from tripflow.storage import save, get_shared_dir, unique_path

BROADCAST_LIMIT_BYTES = 16 << 20

_MATERIALIZATION_CONF = {
    # Optimize skewed joins even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap Arrow batches by bytes, since row count is a poor proxy for document size.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def store(rows: DataFrame, folder: str | None = None, **options: str) -> DataFrame:
    """Write ``rows`` to a new table in ``folder`` (default: the shared directory) and read it back.

    The result has no lineage, survives executor loss, and has a reliable size for join planning.
    """
    spark = rows.sparkSession
    with temporary_settings(spark, _MATERIALIZATION_CONF):
        return save(
            rows, unique_path(folder or get_shared_dir(spark), "table"), **options
        )


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def digest(text: Column) -> Column:
    """Return a 16-byte SHA-256 prefix of the text, for use as a compact shuffle or join key."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table if it fits the size limit; larger ones use a shuffle join."""
    return broadcast(df) if estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES else df


def join_derived_columns(
    rows: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Add columns derived from a materialized lookup table that is unique on its ``key`` column.

    ``derive_columns`` receives the matching row as a struct (null if unmatched) and returns the
    columns to add, by name.
    """
    key_col = unique_column_name(rows, "key")
    match_col = unique_column_name(rows, "found")
    values = struct(*(column for column in lookup.columns if column != "key"))
    packed_lookup = broadcast_if_small(lookup).select(
        col("key").alias(key_col), values.alias(match_col)
    )
    joined = rows.join(packed_lookup, join_key == col(key_col), how)
    return joined.withColumns(dict(derive_columns(col(match_col)))).drop(
        key_col, match_col
    )


def filter_by_keys(
    rows: DataFrame, join_key: Column, lookup: DataFrame, how: str
) -> DataFrame:
    """Filter rows with a ``semi`` or ``anti`` join on a materialized table's ``key`` column."""
    key_col = unique_column_name(rows, "key")
    keys = broadcast_if_small(lookup).select(col("key").alias(key_col))
    return rows.join(keys, join_key == col(key_col), how)


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    folder: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Join per-group aggregates onto each row, keeping only the groups that satisfy ``having``.

    A window function would send an entire group to one task. ``groupBy`` allows partial
    aggregation, and materializing the aggregates lets adaptive execution split skewed join keys.
    """
    groups = rows.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return rows.join(
        store(groups if having is None else groups.filter(having), folder), key
    )
