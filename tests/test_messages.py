"""Tests for message serialization against row-by-row references. Corrupt payloads are synthetic."""

import io
import json
import math
import random
import struct

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_matches_sql,
    assert_rows,
    evaluate,
    get_physical_plan,
    collect_rows,
    run_sql,
    table,
    trips,
)
from tripflow.functions import avro, messages
from tripflow.functions.avro import AvroSchema
from tripflow.operators import ride_messages
from tripflow.operators.ride_messages import (
    AVRO_RIDE_VALUE_SCHEMA,
    AVRO_RIDE_KEY_SCHEMA,
    JSON_FIELD_NAMES,
)
from tripflow.plans import publishing, ride_streams
from tripflow.plans.shared_sql import money
from tripflow.services import MONEY_TYPE, TIMESTAMP_TYPE, YELLOW, to_ddl
from tripflow.sources.dataset import Dataset
from tripflow.streaming.brokers import FolderBroker
from tripflow.streaming.producers import publish_trips

FLOAT_FORMATS = {"float": "<f", "double": "<d"}
ALL_TYPES_SCHEMA = AvroSchema.parse(
    """{"type": "record", "name": "Sample", "fields": [
        {"name": "a", "type": "int"},
        {"name": "b", "type": ["null", "string"]},
        {"name": "c", "type": ["long", "null"]},
        {"name": "d", "type": "double"},
        {"name": "e", "type": ["null", "float"]},
        {"name": "f", "type": "string"}
    ]}""",
    schema_id=258,
)


def write_long(number: int) -> bytes:
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while zigzag > 127:
        zigzag, encoded = zigzag // 128, encoded + bytes([128 + zigzag % 128])
    return encoded + bytes([zigzag])


def write_record(schema: AvroSchema, values: tuple) -> bytes:
    encoded = b"\0" + schema.schema_id.to_bytes(4)
    for field, value in zip(schema.fields, values):
        if field.null_branch is not None:
            encoded += write_long(
                field.null_branch if value is None else 1 - field.null_branch
            )
        if isinstance(value, str):
            encoded += write_long(len(value.encode())) + value.encode()
        elif isinstance(value, float):
            encoded += struct.pack(FLOAT_FORMATS[field.kind], value)
        elif value is not None:
            encoded += write_long(value)
    return encoded


def read_ride_record(schema: AvroSchema, message: bytes | None) -> tuple:
    stream = io.BytesIO(message or b"")

    def read_field(avro_type: str):
        if avro_type == "float":
            return struct.unpack("<f", stream.read(4))[0]
        varint_bytes = [stream.read(1)[0]]
        while varint_bytes[-1] > 127:
            varint_bytes.append(stream.read(1)[0])
        zigzag = sum(byte % 128 * 128**index for index, byte in enumerate(varint_bytes))
        return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2

    nulls = (None,) * len(schema.fields)
    try:
        return (
            tuple(read_field(f.kind) for f in schema.fields)
            if stream.read(5)[0] == 0
            else nulls
        )
    except (IndexError, struct.error):
        return nulls


def decode_payloads(spark, schema: AvroSchema, payloads: list) -> list[tuple]:
    df = table(spark, "message binary", [(payload,) for payload in payloads])
    return collect_rows(
        df.withColumns(avro.decode_avro(col("message"), schema)).drop("message")
    )


def test_avro_encoding_matches_spec_examples(spark):
    schema = AvroSchema.parse(
        '{"fields": [{"name": "value", "type": "long"}]}', schema_id=1
    )
    encoded = evaluate(
        spark, "bigint", [0, -1, 1, -64, 64], lambda _: avro.encode_avro(schema)
    )
    assert [message.hex() for message in encoded] == [
        f"0000000001{record}" for record in ("00", "01", "02", "7f", "8001")
    ]


def test_avro_round_trips_all_supported_types(spark):
    rng = random.Random(3)
    value_pools = [
        [0, -1, 63, 64, 2**31 - 1, -(2**31)],
        [None, "", "é🚕", "x" * 200],
        [None, 0, 2**63 - 1, -(2**63)],
        [0.1, -math.inf],
        [None, 1.5],
        ["", "end"],
    ]
    records = [tuple(map(rng.choice, value_pools)) for _ in range(300)]
    expected = [write_record(ALL_TYPES_SCHEMA, record) for record in records]
    df = table(spark, to_ddl(ALL_TYPES_SCHEMA.columns), records)
    assert [
        row[0] for row in collect_rows(df.select(avro.encode_avro(ALL_TYPES_SCHEMA)))
    ] == expected
    assert decode_payloads(spark, ALL_TYPES_SCHEMA, expected) == records


def test_corrupt_avro_decodes_to_null_without_affecting_valid_messages(spark):
    record = (300, "ab", 7, 0.5, 1.5, "z")
    valid = write_record(ALL_TYPES_SCHEMA, record)
    header = valid[:5]
    corrupt = [
        None,
        *(valid[:length] for length in range(len(valid))),
        b"\7" + valid[1:],
        header + b"\xff" * 40,
        header + write_long(2**31) + valid[7:],
        header + b"\0" + write_long(2) + valid[8:],
        header + b"\0\2" + write_long(-5) + valid[9:],
        header + b"\0\2" + write_long(2**62) + valid[9:],
    ]
    payloads = [
        payload for invalid in corrupt for payload in (invalid, valid + b"trailing")
    ]
    assert decode_payloads(spark, ALL_TYPES_SCHEMA, payloads) == [
        (None,) * 6,
        record,
    ] * len(corrupt)
    assert decode_payloads(spark, ALL_TYPES_SCHEMA, [None]) == [(None,) * 6]


@pytest.mark.parametrize("kind", ["bytes", ["int"], ["int", "long"], {"type": "array"}])
def test_unsupported_avro_types_are_rejected(kind):
    with pytest.raises(ValueError, match="unsupported type"):
        AvroSchema.parse(json.dumps({"fields": [{"name": "x", "type": kind}]}))


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_published_avro_rides_match_reference_encoder(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rides = run_sql(
        input_dir,
        """
        FROM (
            SELECT try_cast(vendorid AS int), passenger_count, trip_distance, payment_type,
                total_amount
            FROM yellow_trips
        ) WHERE COLUMNS(*) IS NOT NULL
        """,
    )
    expected = [
        (
            "rides_avro",
            write_record(AVRO_RIDE_KEY_SCHEMA, ride),
            write_record(AVRO_RIDE_VALUE_SCHEMA, ride),
        )
        for ride in zip(*rides.to_pydict().values())
    ]
    assert_rows(publishing.publish_rides_avro(spark, input_dir), expected)


def test_decoded_avro_rides_match_reference_decoder(spark, data_dir):
    avro_messages = run_sql(
        data_dir, "FROM ride_messages WHERE topic = 'rides_avro'"
    ).to_pylist()
    expected = [
        (message["partition_no"], message["offset_no"])
        + read_ride_record(AVRO_RIDE_KEY_SCHEMA, message["msg_key"])
        + read_ride_record(AVRO_RIDE_VALUE_SCHEMA, message["msg_value"])
        for message in avro_messages
    ]
    assert_rows(ride_streams.decode_avro_rides(spark, data_dir), expected)


def test_publish_reports_trips_that_violate_the_schema(spark, tmp_path, caplog):
    ride = {
        "passenger_count": 1,
        "trip_distance": 1.0,
        "payment_type": 1,
        "total_amount": 1.0,
    }
    yellow_df = trips(
        spark, YELLOW, [ride | {"vendorid": vendor} for vendor in (1, None, 2**31)]
    )
    result = publish_trips(yellow_df, "avro", FolderBroker(spark, str(tmp_path)))
    assert_rows(result.refused.select("vendorid"), [(None,), (2**31,)])
    assert "2 trips break" in caplog.text


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_json_rides_round_trip(spark, request, tables):
    def to_json_value(name: str, value):
        if value is None or (isinstance(value, float) and not math.isfinite(value)):
            return None
        is_string_field = name in (
            "vendorid",
            "payment_type",
            YELLOW.pickup,
            YELLOW.dropoff,
        )
        return str(value).partition(".")[0] if is_string_field else value

    input_dir = request.getfixturevalue(tables)
    expected = [
        {
            JSON_FIELD_NAMES.get(name, name): to_json_value(name, trip[name])
            for name in YELLOW.columns
        }
        for trip in run_sql(input_dir, "FROM yellow_trips").to_pylist()
    ]
    published = collect_rows(publishing.publish_rides_json(spark, input_dir))
    payloads = [json.loads(value) for _, _, value in published]
    assert sorted(payloads, key=repr) == sorted(expected, key=repr)
    keys = [key and int(key) for _, key, _ in published]
    assert keys == [payload["DOLocationID"] for payload in payloads]


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_wrapped_rides_round_trip(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    sql_casts = {
        MONEY_TYPE: money,
        TIMESTAMP_TYPE: "date_trunc('second', {})".format,
        "string": "{}::varchar".format,
    }
    columns = ", ".join(
        f"{sql_casts.get(data_type, str)(column)} AS {name}"
        for column, (name, data_type) in zip(
            YELLOW.columns, ride_messages.JSON_RIDE_COLUMNS.items()
        )
    )
    position_columns = dict.fromkeys(ride_messages.POSITION_COLUMNS, lit(0))
    messages_df = publishing.publish_rides_wrapped(spark, input_dir).withColumns(
        position_columns
    )
    rides_df = ride_messages.decode_json_rides(messages_df).drop(*position_columns)
    expected_sql = f"SELECT pulocationid AS key_location, {columns} FROM yellow_trips"
    assert_matches_sql(rides_df, input_dir, expected_sql)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_brief_rides_round_trip(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_sql(
        input_dir,
        """
        SELECT vendorid AS vendorId, passenger_count,
            if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance, payment_type,
            if(isfinite(total_amount), total_amount, NULL) AS total_amount
        FROM yellow_trips
        """,
    )
    published = collect_rows(publishing.publish_rides_brief(spark, input_dir))
    payloads = [json.loads(value) for _, _, value in published]
    assert sorted(payloads, key=repr) == sorted(expected.to_pylist(), key=repr)
    keys = [json.loads(key) for _, key, _ in published]
    assert keys == [{"vendorId": payload["vendorId"]} for payload in payloads]


def test_json_text_accepts_only_the_requested_types(spark):
    def extract_id(payload):
        fields = messages.parse_json_object(payload, ["id"])
        return messages.json_text(fields["id"], "integer", "string")

    values = ["1", '"1"', "1" * 25, "1.0", "1e2", "true", "null", "[1]", "NaN", "01"]
    actual = evaluate(
        spark, "string", [f'{{"id": {value}}}' for value in values], extract_id
    )
    assert actual == ["1", "1", "1" * 25] + [None] * 7


def test_json_payload_is_parsed_only_once_when_filtered(spark, data_dir):
    messages_df = Dataset(spark, data_dir).table("ride_messages")
    parsed_df = ride_messages.decode_json_rides(messages_df).dropna()
    assert get_physical_plan(parsed_df).count("from_json") == 1
