"""Commands for publishing messages and running the streaming jobs.

A job stores its checkpoints and outputs in its folder, and resumes from there. With a trigger
interval it runs until interrupted; otherwise it processes the available data and shows the result.
"""

import inspect
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tripflow.cli.batch import parse_key_values
from tripflow.services import TIMESTAMP_TYPE, to_ddl
from tripflow.sources import catalog
from tripflow.sources.lake import Lake
from tripflow.streaming import producers
from tripflow.streaming.brokers import (
    Broker,
    FolderBroker,
    KafkaBroker,
    StartingOffsets,
)
from tripflow.streaming.job import Result, StreamJob
from tripflow.streaming.jobs import ingestion, interactions, logs, orders, rides, text
from tripflow.streaming.sources import stream_files, stream_lines

KAFKA_PREFIX = "kafka://"

# Ride jobs and their default input topics.
RIDE_JOBS = {
    "vendor-windows": (rides.count_vendor_windows, ["rides_csv"]),
    "location-counts": (rides.count_location_keys, ["rides"]),
    "route-by-amount": (rides.route_by_amount, ["rides_brief"]),
    "rekey-by-vendor": (rides.rekey_by_vendor, ["rides_brief"]),
    "handovers": (rides.publish_handovers, ["rides", "rides_location"]),
}
# Ride jobs that store results instead of publishing them, and their default input topics.
COLLECTING_JOBS = {
    "delimited": (rides.collect_delimited_rides, ["rides_csv"]),
    "wrapped": (rides.collect_json_rides, ["rides_json"]),
    "avro": (rides.collect_avro_rides, ["rides_avro"]),
    "watch": (rides.watch_rides, ["rides_csv"]),
    "vendor-counts": (rides.count_vendors, ["rides_brief"]),
    "vendor-minutes": (rides.count_vendors_per_minute, ["rides_brief"]),
    "supply-and-demand": (rides.compare_supply_and_demand, ["rides", "rides_location"]),
}
TEXT_JOBS = {
    "word-counts": text.count_words,
    "window-counts": text.count_words_in_windows,
    "numbered-words": text.expand_lines,
    "hashtags": text.rank_hashtags,
    "keywords": text.rank_keywords,
    "unblocked-words": text.count_unblocked_words,
    "remainders": text.count_remainders,
    "numbers": text.summarize_numbers,
}
# Jobs that read headerless CSV files, and their input schemas.
CSV_JOBS = {
    "mentions": (
        interactions.collect_mention_targets,
        interactions.INTERACTION_COLUMNS,
    ),
    "sent-received": (
        interactions.compare_sent_and_received,
        interactions.INTERACTION_COLUMNS,
    ),
    "order-sides": (orders.count_sides, orders.ORDER_COLUMNS),
}


def _create_broker(spark: SparkSession, address: str, options: Sequence[str]) -> Broker:
    if address.startswith(KAFKA_PREFIX):
        return KafkaBroker(
            spark, address.removeprefix(KAFKA_PREFIX), parse_key_values(options)
        )
    return FolderBroker(spark, address)


def _read_line_stream(
    spark: SparkSession, source: str, column: str, stamped: bool
) -> DataFrame:
    if stamped:
        return stream_files(
            spark,
            source,
            "json",
            to_ddl({"received_at": TIMESTAMP_TYPE, column: "string"}),
        )
    return stream_lines(spark, source, column)


def _bind_job_options(job_function: Callable, **options: object) -> Callable:
    """Bind non-None options to the job function, raising ValueError if any are unsupported."""
    kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := set(kwargs) - set(inspect.signature(job_function).parameters):
        raise ValueError(f"this job takes no {' and no '.join(sorted(unsupported))}")
    return partial(job_function, **kwargs)


@contextmanager
def _capture_shutdown_signals() -> Iterator[threading.Event]:
    """Set an event on SIGINT or SIGTERM. The default handlers would break an active Spark call."""
    shutdown_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: shutdown_event.set()) for sig in signals
    }
    try:
        yield shutdown_event
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def _run_streaming_job(
    spark: SparkSession,
    folder: str,
    interval: str | None,
    start: Callable[[StreamJob], Result],
) -> None:
    with (
        _capture_shutdown_signals() as shutdown_event,
        StreamJob(spark, folder, interval) as job,
    ):
        read_result = start(job)
        job.wait(unless=shutdown_event)
    if not interval:
        read_result().show(truncate=40)


def publish(
    spark: SparkSession,
    lake: str,
    *,
    broker: str,
    message_format: Literal[*producers.DEFAULT_TOPICS] = "json",
    topic: str | None = None,
    options: Sequence[str] = (),
) -> None:
    """Publish the lake's yellow trips. The broker is kafka://HOST:PORT or a folder."""
    yellow_df = Lake(spark, lake).trips("yellow")
    producers.publish_trips(
        yellow_df, message_format, _create_broker(spark, broker, options), topic
    )


def stream_rides(
    spark: SparkSession,
    name: Literal[*RIDE_JOBS],
    folder: str,
    *,
    broker: str,
    topics: Sequence[str] = (),
    start: StartingOffsets = "earliest",
    interval: str | None = None,
    lateness: int | None = None,
    lanes: int | None = None,
    options: Sequence[str] = (),
) -> None:
    """Run a job that reads ride topics and publishes its results to the same broker."""
    broker_client = _create_broker(spark, broker, options)
    job_function, default_topics = RIDE_JOBS[name]

    def start_job(job: StreamJob) -> Result:
        inputs = [
            broker_client.subscribe(job, topic, start)
            for topic in topics or default_topics
        ]
        return _bind_job_options(job_function, lateness=lateness, lanes=lanes)(
            job, *inputs, broker_client
        )

    _run_streaming_job(spark, folder, interval, start_job)


def collect_rides(
    spark: SparkSession,
    name: Literal[*COLLECTING_JOBS],
    folder: str,
    *,
    broker: str,
    topics: Sequence[str] = (),
    start: StartingOffsets = "earliest",
    interval: str | None = None,
    console: bool = False,
    options: Sequence[str] = (),
) -> None:
    """Run a job that decodes, counts or prints ride messages, storing results in its folder."""
    broker_client = _create_broker(spark, broker, options)
    job_function, default_topics = COLLECTING_JOBS[name]

    def start_job(job: StreamJob) -> Result:
        inputs = [
            broker_client.subscribe(job, topic, start)
            for topic in topics or default_topics
        ]
        return _bind_job_options(job_function, console=console or None)(job, *inputs)

    _run_streaming_job(spark, folder, interval, start_job)


def ingest_rides(
    spark: SparkSession,
    folder: str,
    lake: str,
    *,
    broker: str,
    namespace: str,
    table: str = "yellow_rides",
    topic: str = "rides",
    start: StartingOffsets = "earliest",
    interval: str | None = None,
    options: Sequence[str] = (),
) -> None:
    """Ingest JSON rides from a topic into a month-partitioned lake exposed as a warehouse table."""
    broker_client = _create_broker(spark, broker, options)
    name = f"{catalog.create_namespace(spark, namespace)}.{table}"

    def start_job(job: StreamJob) -> Result:
        return ingestion.ingest_rides(
            job, broker_client.subscribe(job, topic, start), lake, name
        )

    _run_streaming_job(spark, folder, interval, start_job)


def monitor_logs(
    spark: SparkSession,
    source: str,
    folder: str,
    *,
    stamped: bool = False,
    interval: str | None = None,
) -> None:
    """Monitor a web log folder. With --stamped, read JSON Lines with received_at and raw_line."""
    lines_df = _read_line_stream(spark, source, "raw_line", stamped)
    _run_streaming_job(
        spark, folder, interval, lambda job: logs.monitor(job, lines_df).window_counts
    )


def stream_text(
    spark: SparkSession,
    name: Literal[*TEXT_JOBS],
    source: str,
    folder: str,
    *,
    stamped: bool = False,
    interval: str | None = None,
) -> None:
    """Run a job on a folder of text. With --stamped, read JSON Lines with received_at and body."""
    lines_df = _read_line_stream(spark, source, "body", stamped)
    _run_streaming_job(
        spark, folder, interval, lambda job: TEXT_JOBS[name](job, lines_df)
    )


def stream_csv(
    spark: SparkSession,
    name: Literal[*CSV_JOBS],
    source: str,
    folder: str,
    *,
    interval: str | None = None,
    console: bool = False,
) -> None:
    """Run a job on a folder of headerless interaction or order CSV files."""
    job_function, columns = CSV_JOBS[name]
    input_df = stream_files(spark, source, "csv", to_ddl(columns))
    start = _bind_job_options(job_function, console=console or None)
    _run_streaming_job(spark, folder, interval, lambda job: start(job, input_df))


COMMANDS = (
    publish,
    stream_rides,
    collect_rides,
    ingest_rides,
    monitor_logs,
    stream_text,
    stream_csv,
)
