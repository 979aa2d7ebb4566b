"""Streaming jobs for ride messages and trips, run against historical data."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripflow import storage
from tripflow.ml.tips import train_tip_model
from tripflow.sources.catalog import create_scratch_namespace
from tripflow.sources.dataset import Dataset
from tripflow.streaming.brokers import Broker, FolderBroker, KafkaBroker
from tripflow.streaming.job import Result, StreamJob
from tripflow.streaming.jobs import ingestion, rides, trips
from tripflow.streaming.replay import (
    run_to_completion,
    split_evenly,
    split_by_time,
    replay,
    create_scratch_job,
)
from tripflow.streaming.sources import stream_table

MESSAGES = "ride_messages"
RELAY_SERVERS_SETTING = "spark.tripflow.relay.servers"
RELAY_START_SETTING = "spark.tripflow.relay.start"
RELAY_FOLDER_SETTING = "spark.tripflow.relay.folder"
# Range of message timestamps covered by each replay micro-batch. Reduce it for high-volume topics.
BATCH_SECONDS = 365 * 86_400
DISTINCT_VENDORS_QUERY = """
    SELECT count(*) AS rides, count(DISTINCT vendor_id) AS distinct_vendors FROM rides
"""


def _filter_topics(received: DataFrame, *topics: str) -> DataFrame:
    return received.filter(col("topic").isin(*topics))


def _create_broker(job: StreamJob) -> Broker:
    return FolderBroker(job.spark, job.path("topics"))


def _consume(
    spark: SparkSession,
    data_dir: str,
    topic: str,
    start: Callable[[StreamJob, DataFrame], Result],
) -> DataFrame:
    path = Dataset(spark, data_dir).path(MESSAGES)
    return run_to_completion(
        spark, lambda job, received: start(job, _filter_topics(received, topic)), path
    )


def _consume_and_publish(
    spark: SparkSession,
    data_dir: str,
    topic: str,
    start: Callable[[StreamJob, DataFrame, Broker], Result],
) -> DataFrame:
    return _consume(
        spark,
        data_dir,
        topic,
        lambda job, stream_df: start(job, stream_df, _create_broker(job)),
    )


def decode_delimited_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stream of delimited ride messages into typed columns."""
    return _consume(spark, data_dir, "rides_csv", rides.collect_delimited_rides)


def decode_json_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the JSON ride stream, which wraps timestamps in arrays and has decimals as strings."""
    return _consume(spark, data_dir, "rides_json", rides.collect_json_rides)


def decode_avro_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the keys and values of the stream of framed Avro rides."""
    return _consume(spark, data_dir, "rides_avro", rides.collect_avro_rides)


def broker_topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay ``rides_brief`` messages to another topic, rekeyed by vendor.

    If ``spark.tripflow.relay.servers`` is set, both topics are on that Kafka cluster. The first run
    starts at ``spark.tripflow.relay.start`` (``earliest`` by default, or ``latest``), and later runs
    resume from the checkpoint in ``spark.tripflow.relay.folder``. If no servers are set, the stored
    messages are streamed to a directory.
    """
    if not (servers := spark.conf.get(RELAY_SERVERS_SETTING, None)):
        return _consume(spark, data_dir, "rides_brief", rides.collect_by_vendor)
    if not (job_dir := spark.conf.get(RELAY_FOLDER_SETTING, None)):
        raise RuntimeError(
            f"set {RELAY_FOLDER_SETTING}, or every run would relay the topic anew"
        )
    broker = KafkaBroker(spark, servers)
    starting_offsets = spark.conf.get(RELAY_START_SETTING, "earliest")
    with StreamJob(spark, job_dir) as job:
        read_result = rides.rekey_by_vendor(
            job, broker.subscribe(job, "rides_brief", starting_offsets), broker
        )
        job.wait()
    return read_result()


def vendor_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ride counts per vendor in ten-minute windows that slide every five minutes."""
    return _consume_and_publish(
        spark, data_dir, "rides_csv", rides.count_vendor_windows
    )


def stream_distinct_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides and distinct vendors with SQL while the stream is still running."""
    messages_df = _filter_topics(
        stream_table(spark, Dataset(spark, data_dir).path(MESSAGES)), "rides_csv"
    )
    with create_scratch_job(spark, interval="0 seconds") as job:
        rides.collect_delimited_rides(job, messages_df)
        job.catch_up()
        return storage.save(job.sql(DISTINCT_VENDORS_QUERY), job.path("answer"))


def route_rides_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each ride message to the high-amount (total >= 40) or low-amount topic."""
    return _consume_and_publish(spark, data_dir, "rides_brief", rides.route_by_amount)


def invalid_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages dead-lettered by amount routing because they have no numeric total."""

    def start_job(job: StreamJob, received: DataFrame, broker: Broker) -> Result:
        rides.route_by_amount(job, received, broker)
        return lambda: broker.read(rides.INVALID).drop("topic")

    return _consume_and_publish(spark, data_dir, "rides_brief", start_job)


def stream_tip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the tip model on stored trips and score the stream of JSON rides with it."""
    model = train_tip_model(Dataset(spark, data_dir).trips("yellow"))
    return _consume(spark, data_dir, "rides", partial(rides.predict_tips, model=model))


def running_vendor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of rides per vendor ID in the message payload."""
    return _consume(spark, data_dir, "rides_brief", rides.count_vendors)


def vendor_minute_counts(
    spark: SparkSession, data_dir: str, *, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Count rides per vendor in one-minute ``sent_at`` windows, evicting expired window state."""
    messages_df = _filter_topics(
        Dataset(spark, data_dir).table(MESSAGES), "rides_brief"
    )
    splitter = split_by_time("sent_at", batch_seconds)
    return replay(messages_df, rides.count_vendors_per_minute, cut=splitter)


def running_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a running count of ride messages per location key."""
    return _consume_and_publish(spark, data_dir, "rides", rides.count_location_keys)


def dropoff_pickup_join(
    spark: SparkSession,
    data_dir: str,
    *,
    lanes: int = rides.HANDOVER_JOIN.lanes,
    batch_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Join two streams to find pickups close in time to a dropoff in the same zone."""
    messages_df = _filter_topics(
        Dataset(spark, data_dir).table(MESSAGES), "rides", "rides_location"
    )

    def start_job(job: StreamJob, received: DataFrame) -> Result:
        dropoffs_df = _filter_topics(received, "rides")
        pickups_df = _filter_topics(received, "rides_location")
        return rides.publish_handovers(
            job, dropoffs_df, pickups_df, _create_broker(job), lanes=lanes
        )

    return replay(messages_df, start_job, cut=split_by_time("sent_at", batch_seconds))


def zone_supply_and_demand(
    spark: SparkSession, data_dir: str, *, how: str = "outer"
) -> DataFrame:
    """Compare dropoffs in the last 20 seconds with pickups in the last 60 seconds, per zone."""

    def start_job(job: StreamJob, received: DataFrame) -> Result:
        dropoffs_df = _filter_topics(received, "rides")
        pickups_df = _filter_topics(received, "rides_location")
        return rides.compare_supply_and_demand(job, dropoffs_df, pickups_df, how=how)

    return run_to_completion(spark, start_job, Dataset(spark, data_dir).path(MESSAGES))


def ride_stream_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON rides into a month-partitioned lake across a restart, and return its table."""
    start_job = partial(
        ingestion.ingest_rides,
        lake_folder=storage.create_scratch_dir(spark, "ride_lake"),
        table=f"{create_scratch_namespace(spark, 'streamed')}.yellow_rides",
    )
    return replay(
        _filter_topics(Dataset(spark, data_dir).table(MESSAGES), "rides"),
        start_job,
        cut=split_evenly(2),
    )


def console_ride_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print new rides and all vendor counts every five seconds, and return the final counts."""
    messages_df = _filter_topics(
        stream_table(spark, Dataset(spark, data_dir).path(MESSAGES)), "rides_csv"
    )
    with create_scratch_job(spark, interval="5 seconds") as job:
        read_counts = rides.watch_rides(job, messages_df)
        job.catch_up()
    return read_counts()


def merged_stream_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the green and yellow streams and count monthly pickups per zone, including zeros."""
    dataset = Dataset(spark, data_dir)

    def start_job(job: StreamJob, green_df: DataFrame, yellow_df: DataFrame) -> Result:
        return trips.count_zone_deliveries(
            job, {"green": green_df, "yellow": yellow_df}, dataset.zones()
        )

    return run_to_completion(
        spark, start_job, dataset.path("green_trips"), dataset.path("yellow_trips")
    )


def running_distinct_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an approximate distinct count of dispatching bases per pickup month."""
    return run_to_completion(
        spark, trips.estimate_distinct_bases, Dataset(spark, data_dir).path("fhv_trips")
    )
