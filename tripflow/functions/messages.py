"""Encoding and decoding of delimited and JSON message payloads."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    from_json,
    get,
    lit,
    make_valid_utf8,
    md5,
    nullif,
    schema_of_variant,
    split,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from tripflow.functions.fields import parse_field
from tripflow.services import ColumnTypes, to_ddl

SEPARATOR = ", "

_DIGEST_FIELD = "_payload_digest"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Patterns for the Spark type names of parsed JSON values. Only integers beyond 64 bits are parsed
# as decimals of 19 or more digits.
_JSON_KINDS = {
    "string": "STRING",
    "integer": r"BIGINT|DECIMAL\((19|[23]\d),0\)",
    "number": "BIGINT|DECIMAL|DOUBLE",
}


def as_text(payload: Column) -> Column:
    """Decode a message key or value as UTF-8, replacing invalid bytes."""
    return make_valid_utf8(payload.cast("string"))


def encode_delimited(fields: Iterable[Column]) -> Column:
    """Join fields with ``SEPARATOR``, writing nulls as empty fields to preserve positions."""
    return array_join(array(*(field.cast("string") for field in fields)), SEPARATOR, "")


def decode_delimited(payload: Column, column_types: ColumnTypes) -> dict[str, Column]:
    """Parse delimited fields by position. Empty, missing and malformed fields become null."""
    raw_fields = split(as_text(payload), SEPARATOR, len(column_types) + 1)
    return {
        name: parse_field(nullif(get(raw_fields, position), lit("")), data_type)
        for position, (name, data_type) in enumerate(column_types.items())
    }


def encode_json(fields: Mapping[str, Column]) -> Column:
    """Serialize fields as a JSON object, including null fields."""
    record = struct(*(value.alias(name) for name, value in fields.items()))
    return to_json(record, {"ignoreNullFields": "false"})


def parse_json_object(payload: Column, field_names: Iterable[str]) -> Column:
    """Parse fields into a struct of variants; null unless the payload is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the payload
    in an array, followed by a sentinel element, forces it to read the whole input. The sentinel
    holds the payload's digest, so a payload cannot forge it and close the array early.
    """
    text = try_validate_utf8(payload.cast("string"))
    digest = md5(payload)
    wrapped = concat(lit("["), text, lit(f',{{"{_DIGEST_FIELD}":"'), digest, lit('"}]'))
    element_ddl = to_ddl(
        {**dict.fromkeys(field_names, "variant"), _DIGEST_FIELD: "string"}
    )
    parsed = from_json(wrapped, f"array<struct<{element_ddl}>>", _STRICT_JSON)

    def extract_verified_payload(elements: Column) -> Column:
        return when(get(elements, 1)[_DIGEST_FIELD] == digest, elements[0])

    # Bind the parsed array to a lambda variable to avoid parsing the JSON twice.
    return transform(array(parsed), extract_verified_payload)[0]


def json_text(value: Column, *json_types: str) -> Column:
    """Cast a parsed JSON value to a string; null unless its type is in ``json_types``.

    Supported types are ``string``, ``integer`` and ``number``.
    """
    pattern = "|".join(_JSON_KINDS[json_type] for json_type in json_types)
    return when(
        schema_of_variant(value).rlike(f"^({pattern})"), value.try_cast("string")
    )


def json_field(value: Column, data_type: str) -> Column:
    """Convert a parsed JSON string or number to a Spark SQL type; null if conversion fails."""
    if data_type == "string":
        return json_text(value, "string", "number")
    return parse_field(value.try_cast("string"), data_type)
