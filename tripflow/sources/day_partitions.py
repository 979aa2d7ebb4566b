"""Catalog tables that are partitioned by day and clustered within each day."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tripflow.functions.times import date_of
from tripflow.operators.aggregates import count_by
from tripflow.operators.placement import repartition_for_write
from tripflow.session import temporary_settings, get_unset_defaults
from tripflow.sources.catalog import replace_table

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit file listing to one task per core instead of one per day partition.

    Threads that build tables concurrently should share one outer ``with`` block, so that the
    setting is applied and restored only once.
    """
    settings = {
        _LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)
    }
    return temporary_settings(spark, get_unset_defaults(spark, settings))


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table partitioned by the date of ``time_column``, with a separate partition for nulls."""

    spark: SparkSession
    name: str
    time_column: str
    cluster_by: Sequence[str] = ()

    DAY = "partition_date"

    def replace(self, df: DataFrame) -> "DayPartitionedTable":
        """Write the DataFrame, overwriting any existing table.

        Each day is normally written as one file, but a skewed day is split across tasks and files.
        Files are sorted by ``cluster_by``, so a filter on those columns skips row groups.
        """
        partitioned_df = repartition_for_write(
            df.withColumn(self.DAY, date_of(col(self.time_column))), self.DAY
        )
        clustered_df = partitioned_df.sortWithinPartitions(self.DAY, *self.cluster_by)
        with limit_listing_parallelism(self.spark):
            replace_table(clustered_df, self.name, [self.DAY])
        return self

    def read(self) -> DataFrame:
        return self._listed(self.spark.table(self.name))

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range. Other partitions are pruned, so never listed or opened."""
        return self._listed(
            self.spark.table(self.name).filter(
                col(self.DAY).between(start_date, end_date)
            )
        )

    def partition_sizes(self) -> DataFrame:
        """Return the row count of each partition, largest first."""
        counts_df = count_by(
            self.read(), [col(self.DAY).alias("partition_id")], "total_rows"
        )
        table_name = lit(self.name.rpartition(".")[2]).alias("table_name")
        return counts_df.select(table_name, "*").orderBy(
            desc("total_rows"), "partition_id"
        )

    def _listed(self, df: DataFrame) -> DataFrame:
        """Make Spark build and cache the file listing eagerly, rather than at read time."""
        with limit_listing_parallelism(self.spark):
            df.inputFiles()
        return df
