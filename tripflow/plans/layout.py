"""Table layout plans that create and query external, partitioned and clustered tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from tripflow import storage
from tripflow.functions.times import time_literal
from tripflow.plans.ingestion import restore_csv_files
from tripflow.services import FHV, YELLOW
from tripflow.sources.catalog import create_scratch_namespace
from tripflow.sources.dataset import Dataset
from tripflow.sources.day_partitions import DayPartitionedTable
from tripflow.sources.trip_files import register_trip_files

# The dispatching bases whose trips are counted.
WATCHED_BASES = ("B00987", "B02279", "B02060")


def _write_day_partitioned_table(
    spark: SparkSession, data_dir: str, service: str, time_column: str, *cluster_by: str
) -> DayPartitionedTable:
    table_name = (
        f"{create_scratch_namespace(spark, 'layout')}.{service}_tripdata_by_day"
    )
    table = DayPartitionedTable(spark, table_name, time_column, cluster_by)
    return table.replace(Dataset(spark, data_dir).trips(service))


def external_fhv_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and distinct dispatching bases using an external table over the FHV CSV files."""
    table_name = f"{create_scratch_namespace(spark, 'layout')}.fhv_tripdata_external"
    download_dir = storage.create_scratch_dir(spark, "downloads")
    restore_csv_files(spark, data_dir, download_dir, "fhv")
    return register_trip_files(spark, table_name, download_dir, "fhv").agg(
        count("*").alias("trips"),
        count_distinct("dispatching_base_num").alias("distinct_bases"),
    )


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the yellow trips by pickup date and list the partitions, largest first."""
    return _write_day_partitioned_table(
        spark, data_dir, "yellow", YELLOW.pickup
    ).partition_sizes()


def vendors_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vendors for June 2019, using partition pruning."""
    table = _write_day_partitioned_table(spark, data_dir, "yellow", YELLOW.pickup)
    return (
        table.read_days(date(2019, 6, 1), date(2019, 6, 30))
        .select("vendorid")
        .distinct()
    )


def clustered_vendor_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vendor 1's trips from June 2019 through 2020 in a table clustered by vendor."""
    table = _write_day_partitioned_table(
        spark, data_dir, "yellow", YELLOW.pickup, "vendorid"
    )
    trips = table.read_days(date(2019, 6, 1), date(2020, 12, 31))
    return trips.filter(col("vendorid") == 1).agg(count("*").alias("trips"))


def clustered_base_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips for ``WATCHED_BASES`` in a table clustered by dispatching base.

    Includes dropoffs from 2019-01-01 00:00:00 through 2019-03-31 00:00:00.
    """
    table = _write_day_partitioned_table(
        spark, data_dir, "fhv", FHV.dropoff, "dispatching_base_num"
    )
    start_date = date(2019, 1, 1)
    end_date = date(2019, 3, 31)
    return (
        table.read_days(start_date, end_date)
        .filter(col(FHV.dropoff) <= time_literal(end_date))
        .filter(col("dispatching_base_num").isin(*WATCHED_BASES))
        .agg(count("*").alias("trips"))
    )
