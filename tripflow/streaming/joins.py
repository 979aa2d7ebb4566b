"""Stream-stream joins that return the same rows on batch DataFrames."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tripflow.functions.times import epoch_seconds, from_epoch_seconds
from tripflow.operators.aggregates import sum_by
from tripflow.operators.unions import union_all
from tripflow.streaming.job import Result, StreamJob
from tripflow.streaming.sinks import store_batches
from tripflow.streaming.windows import with_watermark

WINDOWS_PER_BLOCK = 20
JOIN_KINDS = ("inner", "left", "right", "outer")


def _overlapping_buckets(first: Column, last: Column, bucket_size: int) -> Column:
    """Return the indices of the fixed-size buckets that overlap an inclusive integer range."""
    return sequence(floor(first / bucket_size), floor(last / bucket_size))


@dataclass(frozen=True)
class IntervalJoin:
    """Joins messages on a key, with bounds on both event time and send time.

    Event times, truncated to seconds, must differ by less than ``event_gap`` seconds, and
    ``sent_at`` values by at most ``message_gap``. Messages may be out of order by ``disorder``
    seconds. After that plus ``message_gap``, they can no longer match and are evicted from state.

    The join key includes an event-time bucket, so only nearby messages are compared and one key's
    backlog is spread across tasks. To handle skew within a bucket, each bucket is salted into
    ``lanes`` by ``lanes`` combinations. Each message gets one salt for its own side and is
    replicated for every salt of the other side, so each pair matches exactly once, at the cost
    of ``lanes`` copies of each message. No setting may change while a checkpoint is in use.
    """

    key: str
    left_time: str
    right_time: str
    event_gap: int
    message_gap: int
    disorder: int
    lanes: int = 2

    def __post_init__(self) -> None:
        if self.lanes < 1:
            raise ValueError("there must be at least one lane")

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return the matching pairs, with all columns from both sides except ``sent_at``."""
        bucket_seconds = 2 * self.event_gap
        left_second = col("_left_second")
        right_second = col("_right_second")
        buckets = _overlapping_buckets(
            left_second - self.event_gap, left_second + self.event_gap, bucket_seconds
        )
        salted_left = self._in_lanes(left, self.left_time, "left").withColumn(
            "_slot", explode(buckets)
        )
        salted_right = (
            self._in_lanes(right, self.right_time, "right")
            .withColumn("_right_slot", floor(right_second / bucket_seconds))
            .withColumnRenamed(self.key, "_right_key")
        )
        left_sent = col("_left_sent")
        max_gap = expr(f"INTERVAL {self.message_gap} SECONDS")
        conditions = [
            col(self.key) == col("_right_key"),
            col("_slot") == col("_right_slot"),
            col("_left_lane") == col("_right_crossing"),
            col("_left_crossing") == col("_right_lane"),
            col("_right_sent") >= left_sent - max_gap,
            col("_right_sent") <= left_sent + max_gap,
            F.abs(left_second - right_second) < self.event_gap,
        ]
        columns = dict.fromkeys(
            c for c in (*left.columns, *right.columns) if c != "sent_at"
        )
        return salted_left.join(salted_right, conditions).select(*columns)

    def _in_lanes(self, df: DataFrame, time_column: str, side: str) -> DataFrame:
        """Salt and watermark valid messages, replicating each for every salt of the other side."""
        valid_df = df.dropna(subset=[self.key, time_column]).withColumnRenamed(
            "sent_at", f"_{side}_sent"
        )
        salt_hash = F.hash(*valid_df.columns).cast("bigint") + spark_partition_id()
        valid_df = valid_df.withColumns(
            {
                f"_{side}_second": epoch_seconds(col(time_column)),
                f"_{side}_lane": pmod(salt_hash, lit(self.lanes)).cast("int"),
            }
        )
        # Add one second because Spark also drops messages that fall exactly on the watermark.
        watermarked_df = with_watermark(valid_df, f"_{side}_sent", self.disorder + 1)
        return watermarked_df.withColumn(
            f"_{side}_crossing", explode(lit(list(range(self.lanes))))
        )


@dataclass(frozen=True)
class WindowJoin:
    """Joins two inputs' row counts by key and ``window_end``, over windows sliding every second.

    ``seconds`` maps each side's count column to its window duration. ``how`` sets which sides
    must have rows: both (``inner``), the first (``left``), the second (``right``) or either
    (``outer``). A side without rows has a null count.

    Rows are pre-aggregated per key and second, and a stream stores only those counts. The query
    is stateless, so late rows are never dropped, and a hot key reduces to one row per second.
    """

    key: str
    time: str
    seconds: Mapping[str, int]
    how: str = "inner"

    def __post_init__(self) -> None:
        if self.how not in JOIN_KINDS:
            raise ValueError(f"how must be one of {', '.join(JOIN_KINDS)}")

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join two batch DataFrames."""
        return self._windows(self._add_up(self._events(left, right)))

    def start(
        self, job: StreamJob, name: str, left: DataFrame, right: DataFrame
    ) -> Result:
        """Join two streams."""
        read_counts = store_batches(
            job, name, self._events(left, right), self._add_up, self._add_up
        )
        return lambda: self._windows(read_counts())

    def _events(self, *sides: DataFrame) -> DataFrame:
        return union_all(
            df.dropna(subset=[self.key, self.time]).select(
                self.key,
                lit(side_index).alias("side"),
                epoch_seconds(col(self.time)).alias("second"),
                lit(1).alias("rows"),
            )
            for side_index, df in enumerate(sides)
        )

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return sum_by(counts, [self.key, "side", "second"])

    def _windows(self, counts: DataFrame) -> DataFrame:
        """Aggregate consecutive windows in blocks to avoid replicating each count per window."""
        first_end = col("second") + 1
        last_end = col("second") + get(lit(list(self.seconds.values())), col("side"))
        block_start = col("block") * WINDOWS_PER_BLOCK

        def sum_window_counts(offset: int) -> Column:
            in_window = (block_start + offset).between(first_end, last_end)
            return struct(
                *(
                    F.sum(
                        when(in_window & (col("side") == side_index), col("rows"))
                    ).alias(name)
                    for side_index, name in enumerate(self.seconds)
                )
            )

        has_left, has_right = (col(name).isNotNull() for name in self.seconds)
        join_filters = dict(
            zip(
                JOIN_KINDS,
                (has_left & has_right, has_left, has_right, has_left | has_right),
            )
        )
        window_end = from_epoch_seconds(block_start + col("pos")).alias("window_end")
        return (
            counts.withColumn(
                "block",
                explode(_overlapping_buckets(first_end, last_end, WINDOWS_PER_BLOCK)),
            )
            .groupBy(self.key, "block")
            .agg(
                array(*map(sum_window_counts, range(WINDOWS_PER_BLOCK))).alias(
                    "windows"
                )
            )
            .select(self.key, "block", posexplode("windows"))
            .select(window_end, self.key, "col.*")
            .filter(join_filters[self.how])
        )
