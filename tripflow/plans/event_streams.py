"""Plans that replay historical access logs, interactions and orders through the streaming jobs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripflow import storage
from tripflow.services import to_ddl
from tripflow.sources.dataset import Dataset
from tripflow.sources.record_sink import folder_writer
from tripflow.streaming.job import Result, StreamJob
from tripflow.streaming.jobs import interactions, logs, orders
from tripflow.streaming.replay import (
    run_to_completion,
    split_evenly,
    replay,
    replay_as_hourly_text,
)


def _run_log_file_stream(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[[StreamJob, DataFrame], Result],
    deliveries: int = 1,
) -> DataFrame:
    """Replay the access log in log collector format: JSON lines with arrival timestamps."""
    access_log = Dataset(spark, data_dir).table("access_log")
    return replay(access_log, start_job, "json", split_evenly(deliveries))


def access_log_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full log monitor and read request counts per IP and window from its text output."""
    return _run_log_file_stream(
        spark, data_dir, lambda job, df: logs.monitor(job, df).window_counts
    )


def parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stream of log lines into nine columns, quarantining malformed lines."""
    return _run_log_file_stream(spark, data_dir, logs.collect_requests)


def traffic_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests and bytes per IP address in two-second tumbling windows."""
    return _run_log_file_stream(spark, data_dir, logs.measure_traffic)


def requests_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all requests in six-second windows that slide every four seconds."""
    return _run_log_file_stream(spark, data_dir, logs.count_requests)


def response_code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per response code across a restart."""
    return _run_log_file_stream(
        spark, data_dir, logs.count_response_codes, deliveries=2
    )


def ship_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship lines from hourly plain-text logs to a sink across a restart, then read them back."""
    sink_dir = storage.create_scratch_dir(spark, "receiver")

    def start_job(job: StreamJob, lines: DataFrame) -> Result:
        logs.ship_lines(job, lines, partial(folder_writer, spark, sink_dir))
        return lambda: spark.read.schema(to_ddl(logs.SHIPPED_LINE_COLUMNS)).json(
            sink_dir
        )

    access_log = Dataset(spark, data_dir).table("access_log")
    return replay_as_hourly_text(access_log, start_job, "raw_line", split_evenly(2))


def watched_ip_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match log lines against two IP watch lists that alternate every eight seconds."""
    dataset = Dataset(spark, data_dir)
    start_job = partial(
        logs.match_watched_addresses, load_lists=lambda: dataset.table("watch_lists")
    )
    return run_to_completion(spark, start_job, dataset.path("access_log"))


def _read_interactions(dataset: Dataset) -> DataFrame:
    return dataset.table("interactions").select(*interactions.INTERACTION_COLUMNS)


def mention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the mentioned users from a stream of CSV files to Parquet, across a restart."""
    interactions_df = _read_interactions(Dataset(spark, data_dir))
    return replay(
        interactions_df, interactions.collect_mention_targets, "csv", split_evenly(2)
    )


def watched_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions by watched users in one-minute windows that slide every ten seconds."""
    dataset = Dataset(spark, data_dir)
    watched_users = dataset.table("watch_lists").filter(col("list_name") == "users")
    start_job = partial(interactions.count_watched_activity, watched=watched_users)
    return replay(_read_interactions(dataset), start_job, "csv")


def sent_received_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join per-user counts of interactions sent (4-second window) and received (20-second)."""
    path = Dataset(spark, data_dir).path("interactions")
    return run_to_completion(spark, interactions.compare_sent_and_received, path)


def contacts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's outgoing and incoming contacts per minute."""
    return run_to_completion(
        spark, interactions.list_contacts, Dataset(spark, data_dir).path("interactions")
    )


def order_side_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of buy and sell orders from a stream of CSV files."""
    orders_df = (
        Dataset(spark, data_dir).table("trade_orders").select(*orders.ORDER_COLUMNS)
    )
    return replay(orders_df, orders.count_sides, "csv")


def good_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the order stream to customers flagged with ``is_good_customer``."""
    dataset = Dataset(spark, data_dir)
    start_job = partial(
        orders.collect_good_orders, customers=dataset.table("customer_flags")
    )
    return run_to_completion(spark, start_job, dataset.path("trade_orders"))
