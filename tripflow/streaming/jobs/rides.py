"""Streaming jobs for ride messages."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tripflow.functions import messages
from tripflow.functions.avro import AvroSchema
from tripflow.functions.times import format_time
from tripflow.ml import tips
from tripflow.ml.linear_model import LinearModel
from tripflow.operators import ride_messages
from tripflow.operators.aggregates import count_by
from tripflow.operators.ride_messages import (
    POSITION_COLUMNS,
    to_messages,
    with_json_body,
)
from tripflow.operators.unions import union_all
from tripflow.services import TIMESTAMP_TYPE, YELLOW, ColumnTypes
from tripflow.streaming.brokers import ENVELOPE_COLUMNS, Broker
from tripflow.streaming.job import Result, StreamJob
from tripflow.streaming.joins import IntervalJoin, WindowJoin
from tripflow.streaming.sinks import append_rows, upsert_aggregate, show_batches
from tripflow.streaming.windows import WINDOW_BOUND_COLUMNS, TimeWindows, with_watermark

HIGH_AMOUNT = "high_amount"
LOW_AMOUNT = "low_amount"
INVALID = "invalid_rides"
RIDES_BY_VENDOR_TOPIC = "rides_by_vendor"

PICKUP_WINDOWS = TimeWindows(YELLOW.pickup, seconds=600, every=300)
# A handover is a pickup less than 11 minutes from a dropoff in the same zone.
HANDOVER_JOIN = IntervalJoin(
    key="location",
    left_time="last_dropoff_time",
    right_time="pickup_time",
    event_gap=660,
    message_gap=1200,
    disorder=300,
)

# Payload schemas of the messages that these jobs publish.
WINDOW_COUNT_FIELDS = {
    "window_start": TIMESTAMP_TYPE,
    "window_end": TIMESTAMP_TYPE,
    "rides": "bigint",
}
HANDOVER_FIELDS = {
    "vendor_id": "string",
    "locationid": "bigint",
    "pickup_time": TIMESTAMP_TYPE,
    "last_dropoff_time": TIMESTAMP_TYPE,
}


def _body_field(name: str, dtype: str) -> Column:
    return messages.json_field(col("body")[name], dtype)


def collect_delimited_rides(
    job: StreamJob,
    received: DataFrame,
    columns: ColumnTypes = ride_messages.DELIMITED_RIDE_COLUMNS,
    console: bool = False,
) -> Result:
    """Append decoded delimited rides to the job's SQL table ``rides``, optionally printing them."""
    rides = ride_messages.decode_delimited(received, columns)
    if console:
        show_batches(job, "rides", rides)
    return job.expose("rides", append_rows(job, "rides", rides))


def watch_rides(
    job: StreamJob, received: DataFrame, shown_rides: int | None = 20
) -> Result:
    """Print up to ``shown_rides`` new delimited rides and all vendor counts for each batch.

    The counts are also stored and returned as the result.
    """
    rides = ride_messages.decode_delimited(received)
    totals = count_by(rides, ["vendor_id"], "rides")
    show_batches(job, "rides", rides, limit=shown_rides)
    show_batches(job, "vendor_counts", totals, "complete", limit=None)
    return upsert_aggregate(job, "vendor_counts", totals, ["vendor_id"])


def collect_json_rides(
    job: StreamJob,
    received: DataFrame,
    columns: ColumnTypes = ride_messages.JSON_RIDE_COLUMNS,
) -> Result:
    """Append decoded JSON rides to the job's SQL table ``rides``."""
    rides = ride_messages.decode_json_rides(received, columns)
    return job.expose("rides", append_rows(job, "rides", rides))


def collect_avro_rides(
    job: StreamJob,
    received: DataFrame,
    key_schema: AvroSchema = ride_messages.AVRO_RIDE_KEY_SCHEMA,
    value_schema: AvroSchema = ride_messages.AVRO_RIDE_VALUE_SCHEMA,
) -> Result:
    """Append decoded Avro rides to the job's SQL table ``rides``."""
    rides = ride_messages.decode_avro_rides(received, key_schema, value_schema)
    return job.expose("rides", append_rows(job, "rides", rides))


def predict_tips(job: StreamJob, received: DataFrame, model: LinearModel) -> Result:
    """Score each incoming ride with a tip model, skipping payloads that are not JSON objects."""
    json_names = {
        name: ride_messages.JSON_FIELD_NAMES.get(name, name)
        for name in tips.FEATURE_COLUMNS
    }
    rides = with_json_body(received, json_names.values()).filter(
        col("body").isNotNull()
    )
    features = [
        _body_field(json_names[n], dtype).alias(n)
        for n, dtype in tips.FEATURE_COLUMNS.items()
    ]
    return append_rows(
        job, "predicted_tips", model.predict(rides.select(*POSITION_COLUMNS, *features))
    )


def count_vendor_windows(
    job: StreamJob,
    received: DataFrame,
    broker: Broker,
    topic: str = "vendor_window_counts",
    windows: TimeWindows = PICKUP_WINDOWS,
    lateness: int | None = None,
) -> Result:
    """Publish ride counts per vendor in sliding windows of pickup time.

    Each update is a delimited message with the window bounds and count, keyed by vendor. Also
    maintains SQL tables ``rides`` and ``vendor_counts``. The result is each window's latest count.
    """
    collect_delimited_rides(job, received)
    rides = ride_messages.decode_delimited(received)
    totals = count_by(rides, ["vendor_id"], "rides")
    job.expose(
        "vendor_counts", upsert_aggregate(job, "vendor_counts", totals, ["vendor_id"])
    )

    counts = windows.count(
        with_watermark(rides, windows.time, lateness), ["vendor_id"], "rides"
    )
    value = messages.encode_delimited(map(col, WINDOW_COUNT_FIELDS))
    updates = to_messages(counts, topic, col("vendor_id").cast("string"), value)
    broker.publish_stream(job, "window_counts", updates, "update")

    def read_latest_counts() -> DataFrame:
        fields = messages.decode_delimited(col("msg_value"), WINDOW_COUNT_FIELDS)
        fields |= messages.decode_delimited(col("msg_key"), {"vendor_id": "int"})
        published = broker.read(topic).withColumns(fields)
        return published.groupBy(*WINDOW_BOUND_COLUMNS, "vendor_id").agg(
            F.max("rides").alias("rides")
        )

    return read_latest_counts


def route_by_amount(
    job: StreamJob, received: DataFrame, broker: Broker, threshold: float = 40.0
) -> Result:
    """Forward each JSON ride, unchanged, to topic ``high_amount`` or ``low_amount``.

    Messages without a numeric ``total_amount`` go to the dead-letter topic ``invalid_rides`` for
    inspection. The result is the union of the two amount topics.
    """
    amount = messages.json_text(col("body.total_amount"), "number").cast("double")
    target_topic = when(amount >= threshold, HIGH_AMOUNT).when(
        amount < threshold, LOW_AMOUNT
    )
    routed = with_json_body(received, ["total_amount"])
    routed = routed.withColumn("topic", target_topic.otherwise(INVALID)).drop("body")
    broker.publish_stream(job, "routed", routed)
    return lambda: union_all(map(broker.read, (HIGH_AMOUNT, LOW_AMOUNT))).select(
        *POSITION_COLUMNS, col("topic").alias("target_topic"), "msg_key", "msg_value"
    )


def _with_vendor(received: DataFrame) -> DataFrame:
    vendor_id = messages.json_text(col("body.vendorId"), "integer", "string")
    return (
        with_json_body(received, ["vendorId"])
        .withColumn("vendor_id", vendor_id)
        .drop("body")
    )


def _filter_with_vendor(received: DataFrame) -> DataFrame:
    return _with_vendor(received).filter(col("vendor_id").isNotNull())


def _rekey_by_vendor(received: DataFrame, topic: str) -> DataFrame:
    overrides = {"topic": lit(topic), "msg_key": col("vendor_id").cast("binary")}
    return _with_vendor(received).withColumns(overrides).drop("vendor_id")


def collect_by_vendor(
    job: StreamJob, received: DataFrame, topic: str = RIDES_BY_VENDOR_TOPIC
) -> Result:
    """Append the messages that :func:`rekey_by_vendor` would publish to a job output directory."""
    return append_rows(
        job,
        "relay",
        _rekey_by_vendor(received, topic).select("topic", *ENVELOPE_COLUMNS),
    )


def rekey_by_vendor(
    job: StreamJob,
    received: DataFrame,
    broker: Broker,
    topic: str = RIDES_BY_VENDOR_TOPIC,
) -> Result:
    """Republish JSON rides to another topic, keyed by the payload's ``vendorId`` if present."""
    broker.publish_stream(job, "relay", _rekey_by_vendor(received, topic))
    return lambda: broker.read(topic)


def count_vendors(job: StreamJob, received: DataFrame) -> Result:
    """Maintain a running count of JSON rides per ``vendorId`` in SQL table ``vendor_counts``."""
    counts = count_by(_filter_with_vendor(received), ["vendor_id"], "rides")
    return job.expose(
        "vendor_counts", upsert_aggregate(job, "vendor_counts", counts, ["vendor_id"])
    )


def count_vendors_per_minute(
    job: StreamJob, received: DataFrame, expiry: int = 3600
) -> Result:
    """Count JSON rides per vendor in one-minute tumbling windows of ``sent_at``.

    A window's state is evicted ``expiry`` seconds after it ends; its stored count is retained.
    """
    rides = with_watermark(_filter_with_vendor(received), "sent_at", expiry)
    counts = (
        TimeWindows("sent_at", 60)
        .count(rides, ["vendor_id"], "rides")
        .drop("window_end")
    )
    return upsert_aggregate(job, "minute_counts", counts, ["window_start", "vendor_id"])


def count_location_keys(
    job: StreamJob, received: DataFrame, broker: Broker, topic: str = "location_counts"
) -> Result:
    """Count messages per key and publish each updated count under that key."""
    key = messages.as_text(col("msg_key")).alias("location_key")
    counts = count_by(received.filter(col("msg_key").isNotNull()), [key], "rides")
    updates = to_messages(
        counts, topic, col("location_key"), col("rides").cast("string")
    )
    broker.publish_stream(job, "location_counts", updates, "update")
    latest_count = F.max(messages.as_text(col("msg_value")).cast("bigint")).alias(
        "rides"
    )
    return lambda: broker.read(topic).groupBy(key).agg(latest_count)


def find_handovers(
    rides: DataFrame, pickups: DataFrame, rule: IntervalJoin = HANDOVER_JOIN
) -> DataFrame:
    """Interval-join ride messages, keyed by dropoff location, with pickups at the same location."""
    dropoff_events = with_json_body(rides, ["VendorID", YELLOW.dropoff]).select(
        messages.as_text(col("msg_key")).alias("location"),
        _body_field("VendorID", "string").alias("vendor_id"),
        _body_field(YELLOW.dropoff, TIMESTAMP_TYPE).alias("last_dropoff_time"),
        "sent_at",
    )
    pickup_events = with_json_body(pickups, ["PULocationID", YELLOW.pickup]).select(
        _body_field("PULocationID", "bigint").cast("string").alias("location"),
        _body_field(YELLOW.pickup, TIMESTAMP_TYPE).alias("pickup_time"),
        "sent_at",
    )
    pairs = rule.join(dropoff_events, pickup_events)
    return pairs.withColumn("locationid", col("location").cast("bigint")).select(
        *HANDOVER_FIELDS
    )


def publish_handovers(
    job: StreamJob,
    rides: DataFrame,
    pickups: DataFrame,
    broker: Broker,
    topic: str = "handovers",
    lanes: int = HANDOVER_JOIN.lanes,
) -> Result:
    """Publish the matches from :func:`find_handovers` as JSON messages keyed by location.

    To limit skew, a burst in one zone is spread across up to ``lanes`` squared tasks.
    """
    interval_join = replace(HANDOVER_JOIN, lanes=lanes)
    value = messages.encode_json(
        {
            n: format_time(col(n)) if t == TIMESTAMP_TYPE else col(n)
            for n, t in HANDOVER_FIELDS.items()
        }
    )
    key = col("locationid").cast("string")
    matches = to_messages(
        find_handovers(rides, pickups, interval_join), topic, key, value
    )
    broker.publish_stream(job, "handovers", matches)
    fields = [
        _body_field(name, dtype).alias(name) for name, dtype in HANDOVER_FIELDS.items()
    ]
    return lambda: with_json_body(broker.read(topic), HANDOVER_FIELDS).select(fields)


def compare_supply_and_demand(
    job: StreamJob,
    rides: DataFrame,
    pickups: DataFrame,
    dropoff_seconds: int = 20,
    pickup_seconds: int = 60,
    how: str = "outer",
) -> Result:
    """Join dropoffs and pickups by zone over trailing ``sent_at`` windows that slide every second.

    ``how`` is the join type. It keeps unmatched zones from the rides (``left``), the pickups
    (``right``), both streams (``outer``) or neither (``inner``).
    """

    def extract_location(received: DataFrame, field: str) -> DataFrame:
        location_id = messages.json_text(col("body")[field], "integer").try_cast(
            "bigint"
        )
        return with_json_body(received, [field]).select(
            location_id.alias("locationid"), "sent_at"
        )

    window_seconds = {"dropoffs": dropoff_seconds, "pickups": pickup_seconds}
    sides = extract_location(rides, "DOLocationID"), extract_location(
        pickups, "PULocationID"
    )
    return WindowJoin("locationid", "sent_at", window_seconds, how).start(
        job, "zone_tallies", *sides
    )
