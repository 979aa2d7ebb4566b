"""Plans that build revenue reports from raw trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripflow import storage
from tripflow.operators.custom import add_values
from tripflow.operators.revenue import reduce_hourly_revenue
from tripflow.operators.unions import normalize_time_columns
from tripflow.plans.ingestion import temporary_downloads
from tripflow.sources.catalog import create_scratch_namespace
from tripflow.sources.dataset import Dataset
from tripflow.sources.destinations import Destination
from tripflow.warehouse import reports

REPORT_YEAR = 2020
HOURLY_SINCE = date(2020, 1, 1)


def monthly_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly revenue per pickup location and service to a single Parquet file."""
    dataset = Dataset(spark, data_dir)
    green_path = dataset.path("green_trips")
    yellow_path = dataset.path("yellow_trips")
    output_path = f"{storage.create_scratch_dir(spark, 'revenue')}/report"
    return reports.write_revenue_report(spark, green_path, yellow_path, output_path)


def trips_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips per taxi service using Spark SQL on a view of their shared columns."""
    reports.publish_taxi_trips(
        **Dataset(spark, data_dir).trips_by_service("green", "yellow")
    )
    return spark.sql(
        f"SELECT service_type, count(*) AS trips FROM {reports.TRIPS_VIEW} GROUP BY 1"
    )


def csv_to_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline: load CSV files into the lake and build the monthly revenue report."""
    scratch_dir = storage.create_scratch_dir(spark, "revenue")
    with temporary_downloads(spark, data_dir, "green", "yellow") as download_dir:
        return reports.build_report_from_csv(
            spark, download_dir, f"{scratch_dir}/lake", f"{scratch_dir}/report"
        )


def revenue_report_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the revenue report for the 2020 files to a warehouse table and read it back."""
    dataset = Dataset(spark, data_dir)
    year_filter = col("file_month").startswith(f"{REPORT_YEAR}-")
    green = dataset.trips("green").filter(year_filter)
    yellow = dataset.trips("yellow").filter(year_filter)
    destination = Destination(
        f"{create_scratch_namespace(spark, 'reports')}.revenue_{REPORT_YEAR}"
    )
    reports.write_revenue_table(green, yellow, destination)
    return destination.read(spark)


def service_revenue_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare green and yellow revenue by hour and zone from 2020 onward, including zone names."""
    dataset = Dataset(spark, data_dir)
    trips = dataset.trips_by_service("green", "yellow")
    output_dir = storage.create_scratch_dir(spark, "revenue")
    return reports.write_hourly_comparison(
        trips, dataset.zones(), HOURLY_SINCE, output_dir
    )


def hourly_green_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce green trips to revenue and count per hour and zone with a Python combining rule."""
    trips = normalize_time_columns(Dataset(spark, data_dir).trips("green"))
    revenue = reduce_hourly_revenue(trips, HOURLY_SINCE, add_values)
    return storage.save(
        revenue, f"{storage.create_scratch_dir(spark, 'revenue')}/hourly"
    )
