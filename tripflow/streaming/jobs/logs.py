"""Streaming jobs for web access logs with ``received_at`` and ``raw_line`` columns."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, lit, pmod, substring_index

from tripflow.functions.numbers import sum_as_decimal
from tripflow.functions.times import epoch_seconds, floor_time
from tripflow.operators.access_logs import (
    parse_lines,
    parse_requests,
    get_parsed_requests,
    get_unparsable_lines,
)
from tripflow.operators.aggregates import count_by, sum_by
from tripflow.operators.joins import lookup_join
from tripflow.services import TIMESTAMP_TYPE
from tripflow.session import cached, map_concurrently
from tripflow.sources.record_sink import WriterFactory
from tripflow.streaming import sinks
from tripflow.streaming.batch_folders import BatchFolders, Transform, unchanged
from tripflow.streaming.job import Result, StreamJob
from tripflow.streaming.windows import WINDOW_BOUND_COLUMNS, TimeWindows, with_watermark

log = logging.getLogger(__name__)

REQUEST_WINDOWS = TimeWindows("received_at", seconds=6, every=4)
TRAFFIC_SECONDS = 2
SHIPPED_LINE_COLUMNS = {"log_hour": TIMESTAMP_TYPE, "line": "string"}


def _aggregate_requests(
    requests: DataFrame, keys: Sequence[str], seconds: int
) -> DataFrame:
    """Count requests and sum bytes per key and arrival window, using decimals to avoid overflow."""
    window_start = floor_time(col("received_at"), seconds).alias("received_at")
    return requests.groupBy(window_start, *keys).agg(
        F.count("*").alias("requests"),
        sum_as_decimal(col("content_size")).cast("decimal(38,0)").alias("total_bytes"),
    )


def _add_up(tallies: DataFrame) -> DataFrame:
    return sum_by(tallies, tallies.drop("requests", "total_bytes").columns)


def _aggregate_traffic(tallies: DataFrame, seconds: int) -> DataFrame:
    windowed = tallies.withColumn(
        "received_at", floor_time(col("received_at"), seconds)
    )
    return _add_up(windowed.drop("response_code"))


def _finalize_traffic(traffic: DataFrame) -> DataFrame:
    return traffic.withColumnRenamed("received_at", "batch_start")


def _store_unparsable(sink: BatchFolders, parsed: DataFrame, batch_id: int) -> None:
    sink.write(get_unparsable_lines(parsed), batch_id)
    if count := sink.read_batch(batch_id).count():
        log.warning(
            "batch %d has %d unparsable lines, kept in %s", batch_id, count, sink.path
        )


def collect_requests(
    job: StreamJob, lines: DataFrame, transform: Transform = unchanged
) -> Result:
    """Parse log lines, apply ``transform`` to each batch of requests and store the output.

    Invalid lines are quarantined in the job's ``unparsable`` directory, and their count is logged.
    """
    request_sink = BatchFolders.of(job, "requests", parse_requests(lines), transform)
    quarantine = BatchFolders.of(job, "unparsable", lines)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed:
            request_sink.write(transform(get_parsed_requests(parsed)), batch_id)
            _store_unparsable(quarantine, parsed, batch_id)

    job.start("requests", parse_lines(lines).writeStream.foreachBatch(write_batch))
    return request_sink.read_all


def ship_lines(
    job: StreamJob, lines: DataFrame, writer_for: Callable[[int], WriterFactory]
) -> None:
    """Send each raw line and its arrival hour as a record with schema ``SHIPPED_LINE_COLUMNS``.

    ``writer_for`` returns the writer factory for a batch ID, which is stable across retries.
    """
    records = lines.select(floor_time(col("received_at"), 3600), "raw_line").toDF(
        *SHIPPED_LINE_COLUMNS
    )
    sinks.send_batches(job, "shipped", records, writer_for)


def measure_traffic(
    job: StreamJob, lines: DataFrame, seconds: int = TRAFFIC_SECONDS
) -> Result:
    """Aggregate requests and bytes per IP and tumbling arrival window in a stateless query."""
    aggregate_batch = partial(_aggregate_requests, keys=["ip"], seconds=seconds)
    requests = parse_requests(lines).select("received_at", "ip", "content_size")
    read_traffic = sinks.store_batches(
        job, "traffic", requests, aggregate_batch, _add_up
    )
    return lambda: _finalize_traffic(read_traffic())


def count_requests(
    job: StreamJob,
    lines: DataFrame,
    windows: TimeWindows = REQUEST_WINDOWS,
    lateness: int | None = None,
) -> Result:
    """Count all requests in sliding windows of arrival time."""
    requests = with_watermark(parse_requests(lines), windows.time, lateness)
    return sinks.upsert_aggregate(
        job,
        "window_totals",
        windows.count(requests, [], "requests"),
        WINDOW_BOUND_COLUMNS,
    )


def count_response_codes(job: StreamJob, lines: DataFrame) -> Result:
    """Write the running total of requests per response code after each batch."""
    totals = count_by(parse_requests(lines), ["response_code"], "requests")
    return sinks.write_snapshots(job, "response_codes", totals)


@dataclass(frozen=True)
class MonitorResults:
    """The results of :func:`monitor`."""

    window_counts: Result
    window_totals: Result
    traffic: Result
    response_codes: Result
    unparsable: Result


def monitor(
    job: StreamJob,
    lines: DataFrame,
    windows: TimeWindows = REQUEST_WINDOWS,
    traffic_seconds: int = TRAFFIC_SECONDS,
) -> MonitorResults:
    """Compute all log reports in a single query that parses each batch once.

    Each batch of files produces request counts per IP and window (as text), request totals per
    window, traffic per IP, running totals per response code and the unparsable lines. Windows
    that span batches are stored as partial aggregates, which are summed on read.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return _aggregate_requests(
            get_parsed_requests(batch_df), ["ip", "response_code"], seconds=1
        )

    projected = parse_lines(lines).select(
        *lines.columns, "ip", "response_code", "content_size"
    )
    reports: dict[str, Transform] = {
        "window_counts": lambda df: windows.aggregate(
            df, ["ip"], requests=F.sum("requests")
        ),
        "window_totals": lambda df: windows.aggregate(
            df, [], requests=F.sum("requests")
        ),
        "traffic": lambda df: _aggregate_traffic(df, traffic_seconds),
    }
    report_sinks = {
        name: BatchFolders.of(
            job,
            name,
            aggregate_batch(projected),
            report,
            merge=_add_up,
            as_text=name == "window_counts",
        )
        for name, report in reports.items()
    }
    code_sink = BatchFolders(
        job.spark, job.path("response_codes"), "response_code int, requests long"
    )
    quarantine = BatchFolders.of(job, "unparsable", lines)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_report(name: str) -> None:
            report_sinks[name].write(reports[name](aggregated), batch_id)

        with cached(batch_df) as parsed, cached(aggregate_batch(parsed)) as aggregated:
            _store_unparsable(quarantine, parsed, batch_id)
            code_counts = aggregated.select("response_code", "requests")
            code_sink.advance(
                batch_id,
                lambda previous: sum_by(code_counts.union(previous), ["response_code"]),
            )
            map_concurrently(job.spark, write_report, reports)

    job.start("monitor", projected.writeStream.foreachBatch(write_batch))
    return MonitorResults(
        window_counts=report_sinks["window_counts"].read_all,
        window_totals=report_sinks["window_totals"].read_all,
        traffic=lambda: _finalize_traffic(report_sinks["traffic"].read_all()),
        response_codes=code_sink.read_last,
        unparsable=quarantine.read_all,
    )


def match_watched_addresses(
    job: StreamJob,
    lines: DataFrame,
    load_lists: Callable[[], DataFrame],
    rotation: Sequence[str] = ("ips_1", "ips_2"),
    swap_seconds: int = 8,
) -> Result:
    """Keep the lines whose IP is on the watch list that was active when they arrived.

    The active list cycles through ``rotation``, changing every ``swap_seconds``. ``load_lists``
    returns ``list_name`` and ``entry`` rows and is called per batch, so edits need no restart.
    """
    list_index = pmod(
        floor(epoch_seconds(col("received_at")) / swap_seconds), lit(len(rotation))
    )
    keyed_lines = lines.select(
        "received_at",
        substring_index("raw_line", " ", 1).alias("ip"),
        get(lit(list(rotation)), list_index.cast("int")).alias("list_name"),
    )

    def filter_watched_ips(batch_df: DataFrame) -> DataFrame:
        entries = load_lists().filter(col("entry") != "")
        watched_ips = entries.select("list_name", col("entry").alias("ip"))
        return lookup_join(batch_df, watched_ips, ["list_name", "ip"], "semi")

    return sinks.store_batches(job, "hits", keyed_lines, filter_watched_ips)
