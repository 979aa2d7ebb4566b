"""Producers that publish stored yellow trips to a broker."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripflow.functions.avro import AvroSchema
from tripflow.operators import ride_messages
from tripflow.streaming.brokers import Broker

log = logging.getLogger(__name__)

DEFAULT_TOPICS = {
    "delimited": "rides_csv",
    "json": "rides",
    "wrapped": "rides_json",
    "brief": "rides_brief",
    "pickups": "rides_location",
    "avro": "rides_avro",
}
_TEXT_ENCODERS = {
    "delimited": ride_messages.encode_delimited_rides,
    "json": ride_messages.encode_json_rides,
    "wrapped": ride_messages.encode_wrapped_rides,
    "brief": ride_messages.encode_brief_rides,
    "pickups": ride_messages.encode_pickups,
}


@dataclass(frozen=True)
class PublishResult:
    """The target topic and, for formats with a schema, the trips that failed validation."""

    topic: str
    refused: DataFrame | None = None


def publish_trips(
    yellow_trips: DataFrame,
    message_format: str,
    broker: Broker,
    topic: str | None = None,
    key_schema: AvroSchema = ride_messages.AVRO_RIDE_KEY_SCHEMA,
    value_schema: AvroSchema = ride_messages.AVRO_RIDE_VALUE_SCHEMA,
) -> PublishResult:
    """Publish one message per trip. Only ``avro`` uses the schemas and rejects invalid trips."""
    if message_format not in DEFAULT_TOPICS:
        raise ValueError(f"the format must be one of {', '.join(DEFAULT_TOPICS)}")
    topic = topic or DEFAULT_TOPICS[message_format]
    if message_format in _TEXT_ENCODERS:
        broker.publish(_TEXT_ENCODERS[message_format](yellow_trips, topic))
        return PublishResult(topic)

    encoded_df, rejected_df = ride_messages.encode_avro_rides(
        yellow_trips, topic, key_schema, value_schema
    )
    broker.publish(encoded_df)
    if rejected_count := rejected_df.count():
        log.warning(
            "%d trips break the schemas of %s and were not published",
            rejected_count,
            topic,
        )
    return PublishResult(topic, rejected_df)
