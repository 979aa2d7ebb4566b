"""Small lookup tables stored as CSV seed files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# Keep quoted empty strings distinct from nulls, and preserve whitespace.
_SEED_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_seed(df: DataFrame, path: str) -> None:
    """Write a lookup table as CSV with a header, so it round-trips through :func:`read_seed`."""
    df.write.options(**_SEED_OPTIONS).csv(path)


def read_seed(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a lookup table from CSV with a header.

    Columns are strings unless listed in ``column_types``. A failed cast raises an error.
    """
    # A null marker that never occurs stops Spark from reading quoted empty strings as null.
    raw_df = spark.read.options(**_SEED_OPTIONS, nullValue="\0").csv(path)
    return raw_df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in column_types.items()}
    )
