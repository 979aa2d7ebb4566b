"""Revenue reports built directly from raw trips, with no cleaning or deduplication."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow import storage
from tripflow.operators.joins import lookup_join, side_by_side
from tripflow.operators.revenue import hourly_revenue, monthly_revenue
from tripflow.operators.unions import union_services, normalize_time_columns
from tripflow.session import map_concurrently
from tripflow.sources.catalog import publish_view
from tripflow.sources.destinations import Destination
from tripflow.sources.lake import Lake

TRIPS_VIEW = "taxi_trips"


def read_month_folders(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all Parquet files under a path or glob, such as ``green/year=2020``."""
    return spark.read.option("recursiveFileLookup", "true").parquet(path)


def publish_taxi_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Union both services' common columns, tagged by ``service_type``, into view ``taxi_trips``."""
    trips = union_services(
        {"green": green, "yellow": yellow}, "service_type", common_only=True
    )
    return publish_view(trips, TRIPS_VIEW)


def revenue_report(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Register view ``taxi_trips`` and return monthly revenue by pickup location ID and service."""
    return monthly_revenue(publish_taxi_trips(green, yellow), "pulocationid")


def _save_as_single_file(report: DataFrame, output_path: str) -> DataFrame:
    # The report stays small regardless of trip volume: one row per zone, month and service.
    # Use repartition rather than coalesce so the upstream aggregation still runs in parallel.
    return storage.overwrite_output(report.repartition(1), output_path)


def write_revenue_report(
    spark: SparkSession, green_path: str, yellow_path: str, output_path: str
) -> DataFrame:
    """Build the revenue report from two Parquet inputs and overwrite the output as one file."""
    green, yellow = (
        read_month_folders(spark, path) for path in (green_path, yellow_path)
    )
    return _save_as_single_file(revenue_report(green, yellow), output_path)


def write_revenue_table(
    green: DataFrame, yellow: DataFrame, destination: Destination
) -> None:
    """Overwrite a warehouse table with the revenue report."""
    destination.replace(revenue_report(green, yellow))


def build_report_from_csv(
    spark: SparkSession, raw_folder: str, lake_folder: str, report_folder: str
) -> DataFrame:
    """Load the taxi CSV files into the lake, overwriting matching months, and write the report."""
    lake = Lake(spark, lake_folder)
    lake.convert(raw_folder, ["green", "yellow"], overwrite=True)
    report = revenue_report(lake.trips("green"), lake.trips("yellow"))
    return _save_as_single_file(report, report_folder)


def write_hourly_comparison(
    trips: Mapping[str, DataFrame],
    zones: DataFrame,
    start_date: date,
    output_folder: str,
) -> DataFrame:
    """Compare the services' revenue by hour and zone, and return the result with zone names.

    Overwrites these outputs under ``output_folder``: each service's hourly revenue,
    ``side_by_side`` (all locations), and ``with_zones`` (only locations in the zone lookup).
    """

    def write_service_revenue(service: str) -> DataFrame:
        revenue = hourly_revenue(normalize_time_columns(trips[service]), start_date)
        return storage.overwrite_output(revenue, f"{output_folder}/{service}")

    hourly = dict(
        zip(trips, map_concurrently(zones.sparkSession, write_service_revenue, trips))
    )
    comparison = side_by_side(hourly, ["pickup_hour", "locationid"])
    comparison = storage.overwrite_output(comparison, f"{output_folder}/side_by_side")
    comparison_with_zones = lookup_join(comparison, zones, ["locationid"])
    return storage.overwrite_output(
        comparison_with_zones, f"{output_folder}/with_zones"
    )
