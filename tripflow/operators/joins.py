"""Joins against lookup tables, and between keyed results."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit, spark_partition_id

from tripflow.session import estimate_size_bytes

BROADCAST_LIMIT_BYTES = 32 << 20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    salts: int = 1,
) -> DataFrame:
    """Join a batch or streaming DataFrame to a static lookup: ``inner``, ``left``, ``semi`` or ``anti``.

    The lookup is broadcast only if its size is known to be within ``broadcast_limit``. Otherwise
    it is shuffled, and adaptive query execution (AQE) handles skew. Stateful streams run without
    AQE; they can salt each key across ``salts`` tasks, replicating the lookup once per salt.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup join cannot be {how!r}")
    join_keys = list(on)
    output_cols = list(df.columns)
    if how in ("inner", "left"):
        output_cols += [
            column for column in lookup_df.columns if column not in join_keys
        ]

    if estimate_size_bytes(lookup_df) <= broadcast_limit:
        lookup_df = broadcast(lookup_df)
    elif salts > 1:
        df = df.withColumn("_salt", spark_partition_id() % salts)
        lookup_df = lookup_df.withColumn("_salt", explode(lit(list(range(salts)))))
        join_keys.append("_salt")
    return df.join(lookup_df, join_keys, how).select(*output_cols)


def side_by_side(
    dfs_by_name: Mapping[str, DataFrame], keys: Sequence[str], how: str = "outer"
) -> DataFrame:
    """Join DataFrames that have one row per key, prefixing non-key columns with their input's name.

    An input's columns are null for keys it lacks. As in SQL, null join keys never match.
    """
    prefixed_dfs = [
        df.withColumnsRenamed({c: f"{name}_{c}" for c in df.columns if c not in keys})
        for name, df in dfs_by_name.items()
    ]
    return reduce(lambda left, right: left.join(right, list(keys), how), prefixed_dfs)
