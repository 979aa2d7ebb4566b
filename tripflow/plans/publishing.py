"""Plans that publish stored trips as messages."""

from pyspark.sql import DataFrame, SparkSession

from tripflow import storage
from tripflow.operators import ride_messages
from tripflow.sources import catalog
from tripflow.sources.dataset import Dataset
from tripflow.sources.record_sink import folder_writer, send_records
from tripflow.streaming.brokers import FolderBroker
from tripflow.streaming.producers import publish_trips


def _publish_and_read_topic(
    spark: SparkSession, data_dir: str, message_format: str
) -> DataFrame:
    broker = FolderBroker(spark, storage.create_scratch_dir(spark, "topics"))
    topic = publish_trips(
        Dataset(spark, data_dir).trips("yellow"), message_format, broker
    ).topic
    return broker.read(topic).select("topic", "msg_key", "msg_value")


def publish_rides_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yellow trips as delimited messages keyed by vendor and read them back."""
    return ride_messages.cast_messages_to_string(
        _publish_and_read_topic(spark, data_dir, "delimited")
    )


def publish_rides_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yellow trips as JSON messages keyed by dropoff location and read them back."""
    return ride_messages.cast_messages_to_string(
        _publish_and_read_topic(spark, data_dir, "json")
    )


def publish_rides_wrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yellow trips as JSON messages and read them back.

    Timestamps are encoded as arrays and decimals as strings.
    """
    return ride_messages.cast_messages_to_string(
        _publish_and_read_topic(spark, data_dir, "wrapped")
    )


def publish_rides_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yellow trips as five-field JSON messages keyed by vendor and read them back."""
    return ride_messages.cast_messages_to_string(
        _publish_and_read_topic(spark, data_dir, "brief")
    )


def publish_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yellow trip pickup locations and times as JSON messages and read them back."""
    return ride_messages.cast_messages_to_string(
        _publish_and_read_topic(spark, data_dir, "pickups")
    )


def publish_rides_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yellow trips that conform to the ride schema as Avro messages and read them back."""
    return _publish_and_read_topic(spark, data_dir, "avro")


def send_trips_to_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips from an external table to a sink as JSON records and read them back."""
    table_name = f"{catalog.create_scratch_namespace(spark, 'outbound')}.yellow_tripdata_external"
    location = Dataset(spark, data_dir).path("yellow_trips")
    records = ride_messages.select_sink_fields(
        catalog.register_external_table(spark, table_name, location)
    )
    sink_dir = storage.create_scratch_dir(spark, "receiver")
    send_records(records, folder_writer(spark, sink_dir))
    return spark.read.schema(records.schema).json(sink_dir)
