"""Encode and decode framed Avro messages that each contain one flat record.

The header is a zero magic byte and a four-byte big-endian schema id. Spark's built-in Avro
functions need an extra JAR, so records are processed in vectorized Arrow UDFs, one field at a time.
Supported field types are int, long, float, double, string, and a union of ``null`` and one of those.
"""

import json
import struct
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tripflow.services import to_ddl

_SPARK_TYPES = {
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "string": "string",
}
_FLOAT_LAYOUTS = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}
_HEADER_BYTES = 5
_MAX_VARINT_BYTES = 10


@dataclass(frozen=True)
class AvroField:
    name: str
    kind: str
    null_branch: int | None = None
    """The position of ``null`` in the field's union, or None if the field is required."""


@dataclass(frozen=True)
class AvroSchema:
    """An Avro record's fields and the schema id written to each message header."""

    fields: tuple[AvroField, ...]
    schema_id: int = 0

    @classmethod
    def parse(cls, schema_json: str, schema_id: int = 0) -> "AvroSchema":
        """Parse a schema from the JSON contents of an ``.avsc`` file."""
        fields = []
        for field in json.loads(schema_json)["fields"]:
            branches = (
                field["type"] if isinstance(field["type"], list) else [field["type"]]
            )
            value_types = [branch for branch in branches if branch != "null"]
            is_single_branch_union = (
                isinstance(field["type"], list) and len(branches) == 1
            )
            if (
                is_single_branch_union
                or len(value_types) != 1
                or value_types[0] not in list(_SPARK_TYPES)
            ):
                raise ValueError(
                    f"unsupported type {field['type']} of field {field['name']}"
                )
            null_branch = branches.index("null") if "null" in branches else None
            fields.append(AvroField(field["name"], value_types[0], null_branch))
        return cls(tuple(fields), schema_id)

    @property
    def columns(self) -> dict[str, str]:
        return {field.name: _SPARK_TYPES[field.kind] for field in self.fields}


def _to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _encode_varints(values: np.ndarray) -> pa.Array:
    """Encode integers as zigzag varints: seven bits per byte, high bit set on all but the last."""
    signed = values.astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    width = int(zigzag.max(initial=0)).bit_length() // 7 + 1
    shifted = zigzag[:, None] >> np.arange(0, 7 * width, 7, dtype=np.uint64)
    encoded_bytes = (shifted & 0x7F).astype(np.uint8) | (
        (shifted > 0x7F).astype(np.uint8) << 7
    )
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    return _to_binary_array(encoded_bytes[byte_mask], byte_mask.sum(axis=1))


def _encode_field(values: pa.Array, field: AvroField) -> list[pa.Array]:
    if field.kind == "string":
        utf8_bytes = values.fill_null("").cast(pa.binary())
        parts = [_encode_varints(pc.binary_length(utf8_bytes).to_numpy()), utf8_bytes]
    elif field.kind in _FLOAT_LAYOUTS:
        dtype = _FLOAT_LAYOUTS[field.kind]
        floats = values.fill_null(0).to_numpy().astype(dtype)
        parts = [_to_binary_array(floats, np.full(len(values), dtype.itemsize))]
    else:
        parts = [_encode_varints(values.fill_null(0).to_numpy())]
    if field.null_branch is None:
        return parts
    is_null = values.is_null().to_numpy(zero_copy_only=False)
    branch = np.where(is_null, field.null_branch, 1 - field.null_branch)
    return [
        _encode_varints(branch),
        *(pc.if_else(is_null, b"", part) for part in parts),
    ]


class _BatchDecoder:
    """Vectorized decoder with a read offset per message. ``intact`` is false where a read fails."""

    def __init__(self, messages: pa.Array):
        messages = messages.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = messages.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(messages) + 1, 8 * messages.offset
        )
        self.data = np.append(np.frombuffer(data or b"", np.uint8), np.uint8(0))
        self.position = bounds[:-1].copy()
        self.end = bounds[1:]
        self.intact = np.ones(len(messages), bool)
        magic_bytes = self._take(_HEADER_BYTES, self.intact.copy())[:, 0]
        self.intact &= magic_bytes == 0

    def read(self, field: AvroField) -> pa.Array:
        has_value = self.intact.copy()
        if field.null_branch is not None:
            branch = self._varint(has_value)
            self.intact &= (branch == 0) | (branch == 1)
            has_value &= branch != field.null_branch
        if field.kind in _FLOAT_LAYOUTS:
            dtype = _FLOAT_LAYOUTS[field.kind]
            return pa.array(
                self._take(dtype.itemsize, has_value).view(dtype)[:, 0], mask=~has_value
            )
        values = self._varint(has_value)
        if field.kind == "string":
            return pc.if_else(has_value, self._bytes(values), None)
        if field.kind == "int":
            self.intact &= values == values.astype(np.int32)
            values = values.astype(np.int32)
        return pa.array(values, mask=~has_value)

    def _take(self, num_bytes: int, active_mask: np.ndarray) -> np.ndarray:
        raw_bytes = self.data.take(
            self.position[:, None] + np.arange(num_bytes), mode="clip"
        )
        self.position += num_bytes * active_mask
        self.intact &= self.position <= self.end
        return raw_bytes

    def _varint(self, active_mask: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(active_mask), np.uint64)
        for byte_index in range(_MAX_VARINT_BYTES):
            byte = self._take(1, active_mask)[:, 0] * active_mask
            zigzag |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * byte_index)
            active_mask = (byte > 0x7F) & self.intact
            if not active_mask.any():
                break
        self.intact &= ~active_mask
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
            np.int64
        )

    def _bytes(self, lengths: np.ndarray) -> pa.Array:
        self.intact &= (lengths >= 0) & (lengths <= self.end - self.position)
        lengths = lengths * self.intact
        shifts = self.position - (np.cumsum(lengths) - lengths)
        self.position += lengths
        return _to_binary_array(
            self.data[np.repeat(shifts, lengths) + np.arange(lengths.sum())], lengths
        )


def fits_schema(schema: AvroSchema) -> Column:
    """Check whether each schema field can be encoded from the row's column of the same name."""

    def is_encodable(field: AvroField) -> Column:
        is_castable = col(field.name).try_cast(_SPARK_TYPES[field.kind]).isNotNull()
        return (
            is_castable
            if field.null_branch is None
            else is_castable | col(field.name).isNull()
        )

    return reduce(and_, map(is_encodable, schema.fields))


def encode_avro(schema: AvroSchema) -> Column:
    """Encode a row as a framed Avro message. The row must satisfy :func:`fits_schema`."""
    header = struct.pack(">BI", 0, schema.schema_id)

    @arrow_udf("binary")
    def encode(record: pa.Array) -> pa.Array:
        parts = [
            part
            for f in schema.fields
            for part in _encode_field(record.field(f.name), f)
        ]
        return pc.binary_join_element_wise(header, *parts, b"")

    typed_columns = (
        col(name).try_cast(data_type).alias(name)
        for name, data_type in schema.columns.items()
    )
    return encode(F.struct(*typed_columns))


def decode_avro(message: Column, schema: AvroSchema) -> dict[str, Column]:
    """Decode a framed message into columns, all null if the message is null, truncated or corrupt.

    The schema id and any trailing bytes are ignored.
    """
    raw_types = {
        n: "binary" if data_type == "string" else data_type
        for n, data_type in schema.columns.items()
    }

    @arrow_udf(to_ddl(raw_types))
    def decode(messages: pa.Array) -> pa.Array:
        decoder = _BatchDecoder(messages)
        values = [decoder.read(field) for field in schema.fields]
        values = [pc.if_else(decoder.intact, value, None) for value in values]
        return pa.StructArray.from_arrays(values, list(raw_types))

    record = decode(message)
    return {
        name: (
            make_valid_utf8(record[name].cast("string"))
            if data_type == "binary"
            else record[name]
        )
        for name, data_type in raw_types.items()
    }
