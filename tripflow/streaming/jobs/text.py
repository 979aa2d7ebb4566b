"""Streaming jobs for text lines with ``body`` and ``received_at`` columns."""

import logging
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit, when

from tripflow.functions.numbers import remainder_of_ten
from tripflow.functions.times import floor_time
from tripflow.operators import words
from tripflow.operators.aggregates import count_by, sum_by
from tripflow.operators.custom import CombineFunction, RowFunction, add_values, flat_map
from tripflow.operators.ranking import top_k_per_group
from tripflow.session import cached
from tripflow.streaming import sinks
from tripflow.streaming.batch_folders import BatchFolders
from tripflow.streaming.job import Result, StreamJob
from tripflow.streaming.state import (
    UpdateRule,
    write_state_snapshots,
    running_sum,
    update_state_by_key,
)
from tripflow.streaming.windows import WINDOW_BOUND_COLUMNS, TimeWindows, with_watermark

log = logging.getLogger(__name__)

ARRIVAL_WINDOWS = TimeWindows("received_at", seconds=50, every=30)
POSTING_WINDOWS = TimeWindows("posted_at", seconds=50, every=30)
CONTENT_WINDOWS = TimeWindows("received_at", seconds=30, every=10)
HASHTAG_WINDOWS = TimeWindows("received_at", seconds=20, every=10)
# Default blocklist of words to exclude from the counts.
BLOCKED_WORDS = ("a", "b", "c")


def count_words(job: StreamJob, lines: DataFrame) -> Result:
    """Maintain cumulative word counts, upserting the changed counts after each batch."""
    counts = count_by(words.words(lines), ["word"], "occurrences")
    return sinks.upsert_aggregate(job, "word_counts", counts, ["word"])


def count_words_in_windows(
    job: StreamJob, lines: DataFrame, windows: TimeWindows = ARRIVAL_WINDOWS
) -> Result:
    """Count words per window, including open windows. Late data is never dropped."""
    count_batch = partial(windows.count, keys=["word"], name="occurrences")
    tokens = words.words(lines.select(windows.time, "body"))
    return sinks.store_counts(job, "window_word_counts", tokens, count_batch)


def count_punctual_words(
    job: StreamJob,
    lines: DataFrame,
    windows: TimeWindows = POSTING_WINDOWS,
    lateness: int = 5,
) -> Result:
    """Write each window's word counts once, using a watermark delay of ``lateness`` seconds.

    Once the watermark passes a window's end, its state is evicted and late lines are dropped.
    """
    tokens = words.words(with_watermark(lines, windows.time, lateness))
    return sinks.append_rows(
        job, "closed_windows", windows.count(tokens, ["word"], "occurrences")
    )


def collect_window_contents(
    job: StreamJob, lines: DataFrame, windows: TimeWindows = CONTENT_WINDOWS
) -> Result:
    """Append each word once for every window that contains its line."""
    windowed = windows.contents(lines.select(windows.time, "body"))
    return sinks.append_rows(job, "window_contents", words.words(windowed))


def expand_lines(
    job: StreamJob,
    lines: DataFrame,
    expand: RowFunction = words.numbered_words,
    schema: str = words.NUMBERED_WORDS_SCHEMA,
) -> Result:
    """Flat-map each line with ``expand`` and append the rows, with ``received_at`` first."""
    expanded = flat_map(
        lines.select("received_at", "body"), expand, schema, carry=["received_at"]
    )
    return sinks.append_rows(job, "expanded", expanded)


def _ranked(
    counts: DataFrame, group_cols: Sequence[str], item_col: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` items by ``occurrences``, breaking ties by ascending item."""
    top_k = top_k_per_group(counts, group_cols, k, [desc("occurrences"), asc(item_col)])
    return top_k.select(*group_cols, "place", item_col, "occurrences")


def rank_hashtags(
    job: StreamJob,
    lines: DataFrame,
    k: int = 10,
    windows: TimeWindows = HASHTAG_WINDOWS,
) -> Result:
    """Rank the ``k`` most frequent hashtags per window.

    The job's SQL table ``top_hashtags`` covers all windows; ``latest_hashtags`` only the latest.
    """
    count_batch = partial(windows.count, keys=["tag"], name="occurrences")
    tags = words.hashtags(lines.select(windows.time, "body"))
    read_counts = sinks.store_counts(job, "hashtag_counts", tags, count_batch)

    def rank_latest_window() -> DataFrame:
        counts = read_counts()
        is_latest_window = (
            col("window_start") == counts.agg(F.max("window_start")).scalar()
        )
        return _ranked(counts.filter(is_latest_window), WINDOW_BOUND_COLUMNS, "tag", k)

    job.expose("latest_hashtags", rank_latest_window)
    return job.expose(
        "top_hashtags", lambda: _ranked(read_counts(), WINDOW_BOUND_COLUMNS, "tag", k)
    )


def rank_keywords(
    job: StreamJob, lines: DataFrame, k: int = 250, seconds: int = 1
) -> Result:
    """Rank the ``k`` most frequent keywords per tumbling window of arrival time."""
    windowed = lines.select(
        floor_time(col("received_at"), seconds).alias("batch_start"), "body"
    )
    count_batch = partial(count_by, keys=["batch_start", "keyword"], name="occurrences")
    read_counts = sinks.store_counts(
        job, "keyword_counts", words.keywords(windowed), count_batch
    )
    return lambda: _ranked(read_counts(), ["batch_start"], "keyword", k)


def count_unblocked_words(
    job: StreamJob,
    lines: DataFrame,
    blocked: Collection[str] = BLOCKED_WORDS,
    seconds: int = 1,
) -> Result:
    """Write word counts per tumbling arrival window as text, grouping blocked words under null.

    The running total of blocked occurrences is logged and exposed as SQL table ``dropped_words``.
    """
    window_start = floor_time(col("received_at"), seconds).alias("batch_start")
    masked_word = when(~col("word").isin(list(blocked)), col("word")).alias("word")

    def count_batch(batch_df: DataFrame) -> DataFrame:
        tokens = words.words(batch_df.select(window_start, "body"))
        return count_by(tokens, ["batch_start", masked_word], "occurrences")

    merge_counts = partial(sum_by, keys=["batch_start", "word"])
    count_sink = BatchFolders.of(
        job, "word_counts", lines, count_batch, merge=merge_counts, as_text=True
    )
    total_sink = BatchFolders(
        job.spark, job.path("dropped_words"), "occurrences bigint"
    )
    total = coalesce(F.sum("occurrences"), lit(0)).alias("occurrences")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(count_batch(batch_df)) as counts:
            count_sink.write(counts, batch_id)
            dropped = counts.filter(col("word").isNull()).select("occurrences")
            running_total = total_sink.advance(
                batch_id, lambda previous: dropped.union(previous).agg(total)
            )
        log.info(
            "dropped %d blocked words up to batch %d",
            running_total.first()[0],
            batch_id,
        )

    job.start("word_counts", lines.writeStream.foreachBatch(write_batch))
    job.expose("dropped_words", total_sink.read_last)
    return count_sink.read_all


def count_remainders(
    job: StreamJob,
    lines: DataFrame,
    rule: UpdateRule = running_sum,
    combine: CombineFunction | None = None,
) -> Result:
    """Run a stateful aggregation over integer lines, keyed by their remainder modulo 10.

    Each line contributes the value 1. ``combine`` pre-aggregates a key's new values before they
    are passed to ``rule``, so a custom rule needs its own combiner. State persists across restarts.
    """
    if combine is None and rule is not running_sum:
        raise ValueError("an update rule needs the combining rule that goes with it")
    keyed = lines.select(
        remainder_of_ten(col("body")).alias("remainder"),
        lit(1).cast("bigint").alias("value"),
    ).dropna()
    updates = update_state_by_key(
        keyed, ["remainder"], rule, "bigint", combine or add_values
    )
    read_state = write_state_snapshots(job, "remainders", updates)
    return lambda: read_state().withColumnRenamed("state", "numbers")


def summarize_numbers(job: StreamJob, lines: DataFrame, seconds: int = 1) -> Result:
    """Compute the count, maximum and exact sum of squares of the numbers in each arrival window."""

    def merge_summaries(summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("batch_start").agg(
            F.sum("numbers").alias("numbers"),
            F.max("largest").alias("largest"),
            F.sum("sum_of_squares").alias("sum_of_squares"),
        )

    decimal_value = col("number").cast(f"decimal({words.MAX_NUMBER_DIGITS},0)")
    row_summaries = words.numbers(lines).select(
        floor_time(col("received_at"), seconds).alias("batch_start"),
        lit(1).alias("numbers"),
        col("number").alias("largest"),
        (decimal_value * decimal_value).cast("decimal(38,0)").alias("sum_of_squares"),
    )
    return sinks.store_batches(
        job, "number_summaries", row_summaries, merge_summaries, merge_summaries
    )
