"""Profile and validate CSV files before loading.

The input is a DataFrame of lines: ``file_name``, ``line_no`` (1 is the header) and ``raw_line``.
Lines are pre-aggregated within their partitions, so one large file is spread across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    lit,
    posexplode_outer,
    size,
    when,
)

from tripflow.functions.fields import split_csv, unquote
from tripflow.functions.numbers import NUMBER_PATTERN
from tripflow.functions.text import is_blank, matches_fully
from tripflow.functions.times import parse_time
from tripflow.operators.aggregates import count_by
from tripflow.operators.joins import lookup_join
from tripflow.services import CSV_FILE_NAME_PATTERN

# One bit per candidate type, narrowest first. A column's mask is the bitwise AND of its values' masks.
_TYPE_BITS = {"bigint": 1, "double": 2, "timestamp": 4}
_NUMERIC_PATTERNS = {"bigint": r"-?\d{1,18}", "double": NUMBER_PATTERN}


def has_trip_file_name() -> Column:
    return matches_fully(col("file_name"), CSV_FILE_NAME_PATTERN)


def _field_count() -> Column:
    return size(split_csv(col("raw_line")))


def count_header_fields(lines_df: DataFrame) -> DataFrame:
    """Return the number of fields in each file's header as ``header_fields``."""
    headers_df = lines_df.filter(col("line_no") == 1)
    return headers_df.select("file_name", _field_count().alias("header_fields"))


def count_lines_by_kind(lines_df: DataFrame, header_counts_df: DataFrame) -> DataFrame:
    """Count each file's lines by ``kind``, keeping a separate row and line number per ``ragged`` line.

    A line is ragged if its field count differs from the header's (see :func:`count_header_fields`)
    or the file has no header.
    """
    kind = (
        when(col("line_no") <= 1, "header")
        .when(is_blank(col("raw_line")), "blank")
        .when(col("fields") == col("header_fields"), "fitting")
        .otherwise("ragged")
    )
    field_counts_df = lines_df.withColumn("fields", _field_count())
    classified_df = lookup_join(
        field_counts_df, header_counts_df, ["file_name"], "left"
    ).withColumn("kind", kind)
    ragged_line_no = when(col("kind") == "ragged", col("line_no")).alias("line_no")
    return count_by(
        classified_df,
        ["file_name", "kind", ragged_line_no, "fields", "header_fields"],
        "lines",
    )


def audit_files(line_counts_df: DataFrame) -> DataFrame:
    """Report whether each file's name is valid, along with its data, blank and ragged line counts."""

    def count_lines(*kinds: str) -> Column:
        return F.sum(when(col("kind").isin(*kinds), col("lines")).otherwise(0))

    return line_counts_df.groupBy(
        "file_name", has_trip_file_name().alias("accepted")
    ).agg(
        count_lines("fitting", "ragged").alias("data_lines"),
        count_lines("blank").alias("blank_lines"),
        count_lines("ragged").alias("ragged_lines"),
    )


def ragged_lines(line_counts_df: DataFrame) -> DataFrame:
    """Return the file name, line number and field counts of every ragged line."""
    return line_counts_df.filter(col("kind") == "ragged").drop("kind", "lines")


def compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types a string parses as, or null (any type) if it is null or empty."""
    return (
        when(value.isNull() | (value == ""), None)
        .when(
            matches_fully(value, _NUMERIC_PATTERNS["bigint"]),
            _TYPE_BITS["bigint"] | _TYPE_BITS["double"],
        )
        .when(matches_fully(value, _NUMERIC_PATTERNS["double"]), _TYPE_BITS["double"])
        .when(parse_time(value).isNotNull(), _TYPE_BITS["timestamp"])
        .otherwise(0)
    )


def as_type(value: Column, kind: str) -> Column:
    """Cast a string to a type returned by :func:`narrowest_type`. Invalid values become null."""
    if kind in _NUMERIC_PATTERNS:
        return when(matches_fully(value, _NUMERIC_PATTERNS[kind]), value.try_cast(kind))
    return parse_time(value) if kind == "timestamp" else value


def narrowest_type(type_mask: Column) -> Column:
    """Return the narrowest type name in a :func:`compatible_type_mask`, defaulting to ``string``."""
    candidate_types = [
        when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return coalesce(*candidate_types, lit("string"))


def infer_column_types(lines_df: DataFrame, sample_lines: int = 1000) -> DataFrame:
    """Infer each column's type from both the first ``sample_lines`` data lines and the whole file.

    Lines are grouped by field count and only the header's group is kept. This excludes ragged
    lines from inference without a join to the header.
    """
    records_df = lines_df.filter(
        (col("line_no") >= 1) & ~is_blank(col("raw_line"))
    ).select("file_name", "line_no", split_csv(col("raw_line")).alias("record"))
    cells_df = (
        records_df.withColumn("fields", size("record"))
        .select("file_name", "line_no", "fields", posexplode_outer("record"))
        .withColumn("value", unquote(col("col")))
        .withColumn(
            "fits", when(col("line_no") > 1, compatible_type_mask(col("value")))
        )
    )
    in_sample = col("line_no") <= 1 + sample_lines
    group_keys = ["file_name", "fields", "pos"]
    # Use the header text as a grouping key so that the large aggregation stays hash-based.
    column_name = when(col("line_no") == 1, col("value")).alias("column_name")
    type_masks_df = cells_df.groupBy(*group_keys, column_name).agg(
        bit_and(when(in_sample, col("fits"))).alias("sample_fits"),
        bit_and("fits").alias("full_fits"),
    )
    column_types_df = type_masks_df.groupBy(*group_keys).agg(
        F.max("column_name").alias("column_name"),
        narrowest_type(bit_and("sample_fits")).alias("sample_type"),
        narrowest_type(bit_and("full_fits")).alias("full_type"),
    )
    return column_types_df.filter(col("column_name").isNotNull()).select(
        "file_name",
        (col("pos") + 1).alias("field_no"),
        "column_name",
        "sample_type",
        "full_type",
    )
