"""Word counts, rankings and numeric aggregates over the stored text feed."""

from pyspark.sql import DataFrame, SparkSession

from tripflow import storage
from tripflow.operators import aggregates
from tripflow.sources.dataset import Dataset
from tripflow.streaming.jobs import text
from tripflow.streaming.replay import (
    run_to_completion,
    split_evenly,
    split_by_time,
    replay,
)

LINES_TABLE = "text_lines"


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normalized words in a directory of text files, most frequent first."""
    text_dir = f"{storage.create_scratch_dir(spark, 'text')}/feed"
    Dataset(spark, data_dir).table(LINES_TABLE).select("body").write.text(text_dir)
    return aggregates.word_frequencies(spark.read.text(text_dir), "value")


def running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain cumulative word counts over the stream of lines."""
    return run_to_completion(
        spark, text.count_words, Dataset(spark, data_dir).path(LINES_TABLE)
    )


def windowed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in sliding arrival-time windows, retaining all windows."""
    return run_to_completion(
        spark, text.count_words_in_windows, Dataset(spark, data_dir).path(LINES_TABLE)
    )


def punctual_word_counts(
    spark: SparkSession, data_dir: str, *, batch_seconds: int = 4 * 3600
) -> DataFrame:
    """Count words in event-time windows with a five-second watermark on the posting time."""
    splitter = split_by_time("received_at", batch_seconds)
    return replay(
        Dataset(spark, data_dir).table(LINES_TABLE),
        text.count_punctual_words,
        cut=splitter,
    )


def expand_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-map each line of the stream to one row per word, with the word's position."""
    return run_to_completion(
        spark, text.expand_lines, Dataset(spark, data_dir).path(LINES_TABLE)
    )


def windowed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the words in each sliding window without aggregating."""
    return run_to_completion(
        spark, text.collect_window_contents, Dataset(spark, data_dir).path(LINES_TABLE)
    )


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten hashtags in 20-second windows that slide every 10 seconds."""
    return run_to_completion(
        spark, text.rank_hashtags, Dataset(spark, data_dir).path(LINES_TABLE)
    )


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 250 most frequent keywords per second from a directory of JSON Lines files."""
    lines_df = Dataset(spark, data_dir).table(LINES_TABLE).select("received_at", "body")
    return replay(lines_df, text.rank_keywords, "json")


def blocklist_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per second, reporting blocklisted words only as a combined total."""
    return run_to_completion(
        spark, text.count_unblocked_words, Dataset(spark, data_dir).path(LINES_TABLE)
    )


def remainder_counts_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integer lines by value modulo 10, using custom state that survives a restart."""
    lines_df = Dataset(spark, data_dir).table(LINES_TABLE).select("body")
    return replay(lines_df, text.count_remainders, cut=split_evenly(2))


def batch_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, maximum and sum of squares of the numbers received each second."""
    return run_to_completion(
        spark, text.summarize_numbers, Dataset(spark, data_dir).path(LINES_TABLE)
    )
