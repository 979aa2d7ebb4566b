"""Cogroup several DataFrames by key, producing one array of values per input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tripflow.operators.aggregates import count_by
from tripflow.operators.unions import union_all


def count_values_by_side(
    dfs_by_side: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Count rows per key, ``side`` and ``value`` into column ``times``.

    Including the value in the grouping key spreads a hot key across tasks. Counts from separate
    batches can simply be unioned.
    """
    tagged_df = union_all(
        df.withColumn("side", lit(side)) for side, df in dfs_by_side.items()
    )
    return count_by(tagged_df, [*keys, "side", "value"], "times")


def collect_values_by_side(
    counts_df: DataFrame, keys: Sequence[str], sides: Sequence[str]
) -> DataFrame:
    """Return one row per key with a sorted array of each side's values, including duplicates.

    Duplicates are shuffled as counts and only expanded in the output row.
    """

    def collect_values(side: str) -> Column:
        value_counts = collect_list(when(col("side") == side, struct("value", "times")))
        repeated_values = transform(
            sort_array(value_counts),
            lambda entry: array_repeat(entry.value, entry.times.cast("int")),
        )
        return flatten(repeated_values).alias(side)

    return counts_df.groupBy(*keys).agg(*map(collect_values, sides))
