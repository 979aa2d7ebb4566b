"""Split records into fields and cast them. Invalid fields become null without affecting others."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    when,
)

from tripflow.functions.numbers import NUMBER_PATTERN
from tripflow.functions.text import matches_fully
from tripflow.functions.times import parse_time
from tripflow.services import TIMESTAMP_TYPE

INTEGER_TYPES = ("int", "bigint")

# Match a comma and the field after it. Quoting only starts at the beginning of a field, a doubled
# quote is an escaped quote, and an unterminated quoted field extends to the end of the line.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_COMMA_AND_FIELD = rf',((?:{_OPEN_QUOTE}"?)?[^,]*+)'


def parse_field(text: Column, data_type: str) -> Column:
    """Parse text as the given Spark SQL type, returning null for invalid values."""
    if data_type == "string":
        return text
    if data_type == TIMESTAMP_TYPE:
        return parse_time(text)
    if data_type in ("float", "double") or data_type.startswith("decimal"):
        # A plain cast would also accept strings such as "nan" and Java literals such as "5d".
        return when(
            matches_fully(text, f" *{NUMBER_PATTERN} *"), text.try_cast(data_type)
        )
    return text.try_cast(data_type)


def parse_csv_field(text: Column, data_type: str) -> Column:
    """Like :func:`parse_field`, but also accept ``1.0`` for 1 and ``NaN`` in DataFrame exports."""
    if data_type in INTEGER_TYPES:
        text = when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)
    value = parse_field(text, data_type)
    return (
        when(text == "NaN", float("nan")).otherwise(value)
        if data_type == "double"
        else value
    )


def split_csv(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields, preserving quotes."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_FIELD))
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, content).otherwise(field)


def close_quote(field: Column) -> Column:
    """Append the missing closing quote to a truncated quoted field."""
    is_unterminated = field.startswith('"') & matches_fully(field, _OPEN_QUOTE)
    return when(is_unterminated, concat(field, lit('"'))).otherwise(field)


def csv_value(field: Column) -> Column:
    """Return the unquoted value of a CSV field, or null if it is empty."""
    return nullif(unquote(field), lit(""))
