"""Streaming jobs for social network actions, with sender ``usera`` and recipient ``userb``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from tripflow.functions.times import floor_time
from tripflow.operators.cogroup import collect_values_by_side, count_values_by_side
from tripflow.operators.joins import lookup_join
from tripflow.services import TIMESTAMP_TYPE
from tripflow.streaming import sinks
from tripflow.streaming.job import Result, StreamJob
from tripflow.streaming.joins import WindowJoin
from tripflow.streaming.windows import WINDOW_BOUND_COLUMNS, TimeWindows, with_watermark

# Schema of the headerless interaction files.
INTERACTION_COLUMNS = {
    "usera": "string",
    "userb": "string",
    "event_time": TIMESTAMP_TYPE,
    "interaction": "string",
}
MENTION = "MT"
ACTIVITY_WINDOWS = TimeWindows("event_time", seconds=60, every=10)
WATCH_LIST_SALT_BUCKETS = 16


def collect_mention_targets(
    job: StreamJob, actions: DataFrame, console: bool = False
) -> Result:
    """Append the target of each mention to a Parquet directory, and optionally print it."""
    mentions = actions.filter(col("interaction") == MENTION)
    targets = mentions.select(nullif("userb", lit("")).alias("userb"))
    if console:
        sinks.show_batches(job, "mention_targets", targets)
    return sinks.append_rows(job, "mention_targets", targets)


def count_watched_activity(
    job: StreamJob,
    actions: DataFrame,
    watched: DataFrame,
    windows: TimeWindows = ACTIVITY_WINDOWS,
    lateness: int | None = None,
) -> Result:
    """Count actions per sliding window for each user in the ``entry`` column of ``watched``."""
    watched_users = watched.filter(col("entry") != "").select(
        col("entry").alias("usera")
    )
    matched = lookup_join(
        actions, watched_users, ["usera"], "semi", salts=WATCH_LIST_SALT_BUCKETS
    )
    counts = windows.count(
        with_watermark(matched, windows.time, lateness), ["usera"], "actions"
    )
    return sinks.upsert_aggregate(
        job, "watched_activity", counts, [*WINDOW_BOUND_COLUMNS, "usera"]
    )


def compare_sent_and_received(
    job: StreamJob,
    actions: DataFrame,
    sent_seconds: int = 4,
    received_seconds: int = 20,
    how: str = "inner",
) -> Result:
    """Join each user's sent and received actions over trailing windows that slide every second."""
    window_seconds = {"sent": sent_seconds, "received": received_seconds}
    sides = (
        actions.withColumnRenamed(user_col, "user_id")
        for user_col in ("usera", "userb")
    )
    return WindowJoin("user_id", "event_time", window_seconds, how).start(
        job, "sent_received", *sides
    )


def list_contacts(job: StreamJob, actions: DataFrame, seconds: int = 60) -> Result:
    """List each user's outgoing and incoming contacts per tumbling window of ``received_at``."""
    keys = ["batch_start", "user_id"]
    directions = {"sent_to": ("usera", "userb"), "received_from": ("userb", "usera")}

    def count_contacts(batch_df: DataFrame) -> DataFrame:
        window_start = floor_time(col("received_at"), seconds)
        valid_actions = batch_df.dropna(subset=["usera", "userb"])
        sides = {
            side: valid_actions.select(window_start, user_col, contact_col).toDF(
                *keys, "value"
            )
            for side, (user_col, contact_col) in directions.items()
        }
        return count_values_by_side(sides, keys)

    projected = actions.select("received_at", "usera", "userb")
    read_counts = sinks.store_batches(job, "contacts", projected, count_contacts)
    return lambda: collect_values_by_side(read_counts(), keys, list(directions))
