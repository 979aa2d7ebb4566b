"""General-purpose counts and sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit, posexplode

from tripflow.functions.numbers import finite
from tripflow.functions.text import normalized_words


def count_by(rows: DataFrame, keys: Sequence[str | Column], name: str) -> DataFrame:
    """Count rows per key into column ``name``. On a stream this is a running count."""
    return rows.groupBy(*keys).agg(count("*").alias(name))


def sum_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, preserving column order."""
    sums = [
        F.sum(column).alias(column) for column in rows.columns if column not in keys
    ]
    return rows.groupBy(*keys).agg(*sums).select(*rows.columns)


def word_frequencies(lines_df: DataFrame, column: str) -> DataFrame:
    """Count the ``occurrences`` of each normalised word, most frequent first."""
    words_df = lines_df.select(explode(normalized_words(col(column))).alias("word"))
    return count_by(words_df, ["word"], "occurrences").orderBy(
        desc("occurrences"), "word"
    )


def vector_sum(
    rows: DataFrame, column: str, initial: Sequence[float] = ()
) -> DataFrame:
    """Sum all vectors and ``initial`` element-wise, returning ``element_no`` and ``total``.

    Vectors may differ in length. Null and non-finite elements are treated as zero.
    """
    vectors_df = rows.select(col(column).cast("array<double>").alias("vector"))
    initial_df = rows.sparkSession.sql(
        "SELECT CAST(? AS array<double>) AS vector", [list(initial)]
    )
    elements_df = vectors_df.union(initial_df).select(
        posexplode("vector").alias("position", "element")
    )
    return elements_df.groupBy((col("position") + 1).alias("element_no")).agg(
        F.sum(coalesce(finite(col("element")), lit(0.0))).alias("total")
    )
