"""Ranking operators: deduplication, top-k and maxima."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from tripflow.functions.numbers import nan_to_null


def ascending_nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for deterministic tie-breaking."""
    return [col(column).asc_nulls_last() for column in columns]


def top_k(rows: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in a leading ``place`` column.

    Each task keeps only its local top ``k`` rows, which avoids a global sort.
    """
    top_df = rows.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    k: int,
    order_by: Sequence[Column],
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows per group, with their rank in a ``place`` column.

    Because the rank is filtered directly, Spark applies the limit in each task before the
    shuffle, so even a skewed group shuffles at most ``k`` ranks per task.
    """
    rank_function = F.rank() if keep_ties else row_number()
    rank = rank_function.over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).where(col("place") <= k)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Deduplicate to the first row per key. The default order (non-key columns ascending) is deterministic."""
    order_by = order_by or ascending_nulls_last(
        [c for c in rows.columns if c not in keys] or keys
    )
    return top_k_per_group(rows, keys, 1, order_by).drop("place")


def get_rows_with_max(rows: DataFrame, column: str) -> DataFrame:
    """Return all rows with the column's maximum non-NaN value, including ties and duplicates."""
    max_value = rows.agg(F.max(nan_to_null(col(column)))).scalar()
    return rows.where(col(column) == max_value)


def top_k_by_score(
    rows: DataFrame, score_func: Callable[[Column], Column], name: str, k: int = 1
) -> DataFrame:
    """Return the ``k`` highest-scoring rows, with the score added as column ``name``.

    ``score_func`` receives the whole row as a struct. It may build a native expression, which is
    fastest, or be a Python, pandas or Arrow UDF. Rows with a null score are dropped, and ties are
    broken by the input columns in ascending order.
    """
    scored_df = rows.withColumn(name, score_func(struct(*rows.columns)))
    top_df = scored_df.orderBy(
        col(name).desc_nulls_last(), *ascending_nulls_last(rows.columns)
    ).limit(k)
    return top_df.where(col(name).isNotNull())
