"""Parse web server access logs: ``ip identd user [time] "method endpoint protocol" code size``.

Each field ends at the first occurrence of its delimiter. Splitting at a later one could never make
an invalid line parse, so fields are extracted left to right. This is linear in the line length,
whereas a single regex with lazy groups would backtrack catastrophically on a long malformed line.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    position,
    regexp_substr,
    substr,
    substring,
    substring_index,
    when,
)

from tripflow.functions.text import matches_fully
from tripflow.operators.columns import with_column_evaluated_once

# The leading fields, each mapped to its closing delimiter.
_FIELD_DELIMITERS = {
    "ip": " ",
    "client_identd": " ",
    "user_id": " [",
    "date_time_string": '] "',
    "method": " ",
    "endpoint": " ",
}
# Matches the closing quote, response code and content size that follow the protocol.
_STATUS_PATTERN = r'" \d{3} [^ ]*+'

REQUEST_FIELDS = (*_FIELD_DELIMITERS, "protocol", "response_code", "content_size")


def _split_log_fields(lines_df: DataFrame) -> DataFrame:
    """Extract the leading fields, the remaining text (``_rest``) and any status match (``_status``)."""
    lines_df = lines_df.withColumn("_rest", col("raw_line"))
    for name, delimiter in _FIELD_DELIMITERS.items():
        lines_df = lines_df.withColumn(name, substring_index("_rest", delimiter, 1))
        lines_df = lines_df.withColumn(
            "_rest", substr("_rest", length(name) + len(delimiter) + 1)
        )
    return with_column_evaluated_once(
        lines_df, "_status", regexp_substr("_rest", lit(_STATUS_PATTERN))
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into the nine request fields, keeping ``raw_line`` only when parsing fails.

    Text fields are kept verbatim. A non-numeric size, such as ``-``, becomes null. Unparsable
    lines, including null ones, have a null ``response_code``.
    """
    size = substr("_status", lit(len('" 200 ') + 1))
    remaining_fields = {
        "protocol": left("_rest", position("_status", "_rest") - 1),
        "response_code": substring("_status", len('" ') + 1, 3).cast("int"),
        "content_size": when(matches_fully(size, r"\d{1,18}"), size.try_cast("bigint")),
        "raw_line": when(col("_status").isNull(), col("raw_line")),
    }
    return (
        _split_log_fields(lines_df)
        .withColumns(remaining_fields)
        .select(*lines_df.columns, *REQUEST_FIELDS)
    )


def get_parsed_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed requests from the output of :func:`parse_lines`."""
    return parsed_df.filter(col("response_code").isNotNull()).drop("raw_line")


def get_unparsable_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the original lines that :func:`parse_lines` could not parse."""
    return parsed_df.filter(col("response_code").isNull()).drop(*REQUEST_FIELDS)


def parse_requests(lines_df: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with the nine request fields, dropping unparsable lines."""
    return get_parsed_requests(parse_lines(lines_df))
