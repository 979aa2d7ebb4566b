"""Epoch-aligned, end-exclusive time windows over batch and streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window

from tripflow.functions.times import to_instant, to_wall_clock

WINDOW_BOUND_COLUMNS = ("window_start", "window_end")

# Spark's watermark starts at 1970 and treats earlier rows as late. Watermarked timestamps are
# therefore shifted forward about 3,000 years, and the offset is stored in the column metadata.
_SHIFT_KEY = "shift_seconds"
_SHIFT_SECONDS = 10**11


def with_watermark(rows: DataFrame, time_column: str, seconds: int | None) -> DataFrame:
    """Watermark ``time_column`` with a delay of ``seconds`` so downstream state can be evicted.

    The column is shifted, so use it only with :class:`TimeWindows` or in comparisons with other
    shifted columns. With None, no watermark is set, so no state is evicted and no rows are dropped.
    """
    if seconds is None:
        return rows
    shifted_df = rows.withColumn(
        time_column, to_instant(col(time_column), _SHIFT_SECONDS)
    ).dropna(subset=time_column)
    annotated_df = shifted_df.withMetadata(time_column, {_SHIFT_KEY: _SHIFT_SECONDS})
    return annotated_df.withWatermark(time_column, f"{seconds} seconds")


@dataclass(frozen=True)
class TimeWindows:
    """Windows of ``seconds`` over column ``time``: tumbling, or sliding if ``every`` is shorter."""

    time: str
    seconds: int
    every: int | None = None

    def contents(self, rows: DataFrame) -> DataFrame:
        """Return each row once per window that contains it, with the window bounds prepended."""
        return rows.select(self._window(rows), "*").select(
            *self._bounds(rows), *rows.columns
        )

    def aggregate(
        self, rows: DataFrame, keys: Sequence[str], /, **measures: Column
    ) -> DataFrame:
        """Compute the named aggregates for each window and key that has rows."""
        agg_exprs = (measure.alias(name) for name, measure in measures.items())
        aggregate_df = rows.groupBy(self._window(rows), *keys).agg(*agg_exprs)
        return aggregate_df.select(*self._bounds(rows), *keys, *measures)

    def count(self, rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        return self.aggregate(rows, keys, **{name: F.count("*")})

    def _shift(self, rows: DataFrame) -> int:
        return rows.schema[self.time].metadata.get(_SHIFT_KEY, 0)

    def _window(self, rows: DataFrame) -> Column:
        slide = self.every or self.seconds
        intervals = (
            f"{n} seconds" for n in (self.seconds, slide, self._shift(rows) % slide)
        )
        return window(self.time, *intervals)

    def _bounds(self, rows: DataFrame) -> list[Column]:
        bounds = [col("window.start"), col("window.end")]
        if shift := self._shift(rows):
            bounds = [to_wall_clock(bound, shift) for bound in bounds]
        return [bound.alias(name) for bound, name in zip(bounds, WINDOW_BOUND_COLUMNS)]
