"""Avoid repeated evaluation of column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed payload, so that it is evaluated once per row.

    With a plain ``withColumn``, the optimizer inlines the expression into every downstream filter
    that references it. Generator output is never inlined.
    """
    return df.withColumn(name, explode(array(expr)))
