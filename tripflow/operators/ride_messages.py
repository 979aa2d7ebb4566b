"""Encode and decode rides as delimited, JSON or Avro broker messages, in batch or streaming jobs.

Messages have ``topic``, ``msg_key`` and ``msg_value`` columns. Consumed messages also have
``partition_no``, ``offset_no`` and ``sent_at``. Malformed data decodes to null and never fails
the job.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, try_variant_get

from tripflow.functions import avro, messages
from tripflow.functions.avro import AvroField, AvroSchema
from tripflow.functions.fields import parse_field
from tripflow.functions.numbers import finite, format_cents
from tripflow.functions.times import epoch_seconds, format_time
from tripflow.operators.columns import with_column_evaluated_once
from tripflow.services import MONEY_TYPE, TIMESTAMP_TYPE, YELLOW, ColumnTypes

POSITION_COLUMNS = ("partition_no", "offset_no")

# The fields of each message format, in wire order.
DELIMITED_RIDE_COLUMNS = {
    "vendor_id": "int",
    "tpep_pickup_datetime": TIMESTAMP_TYPE,
    "tpep_dropoff_datetime": TIMESTAMP_TYPE,
    "passenger_count": "int",
    "trip_distance": "float",
    "payment_type": "int",
    "total_amount": "float",
}
JSON_RIDE_COLUMNS = {
    "vendor_id": "string",
    "tpep_pickup_datetime": TIMESTAMP_TYPE,
    "tpep_dropoff_datetime": TIMESTAMP_TYPE,
    "passenger_count": "int",
    "trip_distance": MONEY_TYPE,
    "rate_code_id": "int",
    "store_and_fwd_flag": "string",
    "pu_location_id": "bigint",
    "do_location_id": "bigint",
    "payment_type": "string",
    "fare_amount": MONEY_TYPE,
    "extra": MONEY_TYPE,
    "mta_tax": MONEY_TYPE,
    "tip_amount": MONEY_TYPE,
    "tolls_amount": MONEY_TYPE,
    "improvement_surcharge": MONEY_TYPE,
    "total_amount": MONEY_TYPE,
    "congestion_surcharge": MONEY_TYPE,
}
AVRO_RIDE_KEY_SCHEMA = AvroSchema((AvroField("vendor_id", "int"),), schema_id=1)
AVRO_RIDE_VALUE_SCHEMA = AvroSchema(
    (
        AvroField("vendor_id", "int"),
        AvroField("passenger_count", "int"),
        AvroField("trip_distance", "float"),
        AvroField("payment_type", "int"),
        AvroField("total_amount", "float"),
    ),
    schema_id=2,
)
# Published JSON rides use the same casing for these columns as the trip file headers.
JSON_FIELD_NAMES = {
    "vendorid": "VendorID",
    "ratecodeid": "RatecodeID",
    "pulocationid": "PULocationID",
    "dolocationid": "DOLocationID",
}


def to_messages(df: DataFrame, topic: str, key: Column, value: Column) -> DataFrame:
    """Build one message per row from string or binary key and value columns."""
    return df.select(
        lit(topic).alias("topic"),
        key.cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    )


def cast_messages_to_string(messages_df: DataFrame) -> DataFrame:
    """Return the topic, key and value of each message as strings."""
    string_cols = (
        messages.as_text(col(name)).alias(name) for name in ("msg_key", "msg_value")
    )
    return messages_df.select("topic", *string_cols)


def with_json_body(messages_df: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Parse the given fields into ``body``, which is null unless the value is a JSON object."""
    body = messages.parse_json_object(col("msg_value"), field_names)
    return with_column_evaluated_once(messages_df, "body", body)


def encode_delimited_rides(yellow: DataFrame, topic: str) -> DataFrame:
    """Encode yellow trips as delimited messages, keyed by vendor."""
    fields = [
        col("vendorid"),
        format_time(col(YELLOW.pickup)),
        format_time(col(YELLOW.dropoff)),
        col("passenger_count"),
        format_cents(col("trip_distance")),
        col("payment_type"),
        format_cents(col("total_amount")),
    ]
    key = messages.encode_delimited([col("vendorid")])
    return to_messages(yellow, topic, key, messages.encode_delimited(fields))


def _json_value(name: str, as_string: bool = False) -> Column:
    """Make a yellow trip column JSON-safe: format timestamps and null out non-finite numbers."""
    converter = {TIMESTAMP_TYPE: format_time, "double": finite}.get(
        YELLOW.columns[name]
    )
    value = converter(col(name)) if converter else col(name)
    return value.cast("string") if as_string else value


def encode_json_rides(yellow: DataFrame, topic: str) -> DataFrame:
    """Encode yellow trips as JSON messages, keyed by dropoff location."""
    fields = {
        JSON_FIELD_NAMES.get(name, name): _json_value(
            name, name in ("vendorid", "payment_type")
        )
        for name in YELLOW.columns
    }
    key = col("dolocationid").cast("string")
    return to_messages(yellow, topic, key, messages.encode_json(fields))


def encode_wrapped_rides(yellow: DataFrame, topic: str) -> DataFrame:
    """Encode yellow trips as JSON for :func:`decode_json_rides`, keyed by pickup location."""
    fields = {}
    for column, (name, dtype) in zip(
        YELLOW.columns, JSON_RIDE_COLUMNS.items(), strict=True
    ):
        value = _json_value(column, dtype in ("string", MONEY_TYPE))
        fields[name] = array(value) if dtype == TIMESTAMP_TYPE else value
    key = col("pulocationid").cast("string")
    return to_messages(yellow, topic, key, messages.encode_json(fields))


def encode_brief_rides(yellow: DataFrame, topic: str) -> DataFrame:
    """Encode each yellow trip's vendor and four numeric fields as JSON, with a JSON vendor key."""
    key_fields = {"vendorId": col("vendorid")}
    numeric_cols = ("passenger_count", "trip_distance", "payment_type", "total_amount")
    value = messages.encode_json(
        key_fields | {name: _json_value(name) for name in numeric_cols}
    )
    return to_messages(yellow, topic, messages.encode_json(key_fields), value)


def encode_pickups(yellow: DataFrame, topic: str) -> DataFrame:
    """Encode each yellow trip's pickup location and time as JSON, keyed by pickup location."""
    location = col("pulocationid")
    fields = {"PULocationID": location, YELLOW.pickup: format_time(col(YELLOW.pickup))}
    return to_messages(
        yellow, topic, location.cast("string"), messages.encode_json(fields)
    )


def encode_avro_rides(
    yellow: DataFrame,
    topic: str,
    key_schema: AvroSchema = AVRO_RIDE_KEY_SCHEMA,
    value_schema: AvroSchema = AVRO_RIDE_VALUE_SCHEMA,
) -> tuple[DataFrame, DataFrame]:
    """Return valid yellow trips as framed Avro messages, and trips that violate either schema."""
    rides = yellow.withColumn("vendor_id", col("vendorid"))
    valid = avro.fits_schema(key_schema) & avro.fits_schema(value_schema)
    key = avro.encode_avro(key_schema)
    value = avro.encode_avro(value_schema)
    return to_messages(rides.filter(valid), topic, key, value), rides.filter(
        ~valid
    ).drop("vendor_id")


def select_sink_fields(yellow: DataFrame) -> DataFrame:
    """Select the four yellow trip fields that are sent to external streams."""
    return yellow.select(
        epoch_seconds(col(YELLOW.pickup)).alias("pickup_timestamp"),
        col("vendorid").cast("string").alias("vendor_id"),
        col("ratecodeid").cast("string").alias("rate_code"),
        col("payment_type").cast("string"),
    )


def decode_delimited(
    messages_df: DataFrame, schema: ColumnTypes = DELIMITED_RIDE_COLUMNS
) -> DataFrame:
    """Decode delimited messages into typed columns, keeping the partition and offset."""
    fields = messages.decode_delimited(col("msg_value"), schema)
    return messages_df.withColumns(fields).select(*POSITION_COLUMNS, *fields)


def decode_yellow_trips(messages_df: DataFrame) -> DataFrame:
    """Decode messages from :func:`encode_json_rides` into yellow trip columns.

    Keeps the partition, offset and ``sent_at``. Drops messages that are not valid JSON objects.
    """
    field_names = {
        column: JSON_FIELD_NAMES.get(column, column) for column in YELLOW.columns
    }
    fields = (
        messages.json_field(col("body")[field_names[column]], dtype).alias(column)
        for column, dtype in YELLOW.columns.items()
    )
    parsed = with_json_body(messages_df, field_names.values())
    return parsed.filter(col("body").isNotNull()).select(
        *POSITION_COLUMNS, "sent_at", *fields
    )


def decode_json_rides(
    messages_df: DataFrame, schema: ColumnTypes = JSON_RIDE_COLUMNS
) -> DataFrame:
    """Decode JSON messages into typed columns, keeping the partition and offset.

    The key is returned as ``key_location``. Timestamps are read from the first element of an
    array. Numbers may be encoded as strings.
    """

    def extract_field(name: str, dtype: str) -> Column:
        value = col("body")[name]
        if dtype == TIMESTAMP_TYPE:
            value = try_variant_get(value, "$[0]", "variant")
        return messages.json_field(value, dtype).alias(name)

    key = parse_field(messages.as_text(col("msg_key")), "bigint").alias("key_location")
    fields = (extract_field(name, dtype) for name, dtype in schema.items())
    return with_json_body(messages_df, schema).select(*POSITION_COLUMNS, key, *fields)


def decode_avro_rides(
    messages_df: DataFrame,
    key_schema: AvroSchema = AVRO_RIDE_KEY_SCHEMA,
    value_schema: AvroSchema = AVRO_RIDE_VALUE_SCHEMA,
) -> DataFrame:
    """Decode Avro key fields (prefixed ``key_``) and value fields, keeping partition and offset."""
    key_fields = avro.decode_avro(col("msg_key"), key_schema)
    fields = {f"key_{name}": value for name, value in key_fields.items()}
    fields |= avro.decode_avro(col("msg_value"), value_schema)
    return messages_df.withColumns(fields).select(*POSITION_COLUMNS, *fields)
