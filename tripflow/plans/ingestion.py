"""Ingestion plans that load downloaded files into the lake, a database and warehouse tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
)

from tripflow import storage
from tripflow.functions.times import date_of
from tripflow.operators import csv_profile
from tripflow.operators.cleaning import drop_zero_passengers, fill_missing_passengers
from tripflow.operators.placement import repartition_for_write
from tripflow.operators.unions import union_services
from tripflow.services import SERVICES, TIMESTAMP_TYPE, YELLOW, to_ddl
from tripflow.session import create_empty_dataframe, map_concurrently
from tripflow.sources import catalog, inferred_csv, trip_files
from tripflow.sources.database import Database
from tripflow.sources.dataset import Dataset
from tripflow.sources.lake import Lake, count_rows_per_month
from tripflow.sources.line_archive import restore_files, restore_pieces
from tripflow.sources.named_files import NAME_COLUMN, write_named_files
from tripflow.warehouse import loading

# First month of the second run, for plans that load incrementally in two runs.
SECOND_RUN_FROM = "2021-01"
# The license number of the high-volume service whose trips are extracted.
LICENSEE = "HV0003"
# Maps each inferred CSV column type to its Spark SQL type.
INFERRED_TYPES = {
    "bigint": "bigint",
    "double": "double",
    "timestamp": TIMESTAMP_TYPE,
    "string": "string",
}


def restore_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str, *services: str
) -> None:
    """Restore the archived CSV files for the given services to ``output_dir``."""
    lines = Dataset(spark, data_dir).table("trip_csv_lines")
    service_filter = reduce(
        or_, (col("file_name").startswith(f"{service}_") for service in services)
    )
    restore_files(lines.filter(service_filter), output_dir)


@contextmanager
def temporary_downloads(
    spark: SparkSession, data_dir: str, *services: str
) -> Iterator[str]:
    """Yield a temporary directory containing the given services' CSV files, removed on exit."""
    with storage.temporary_folder(spark, "downloads") as download_dir:
        restore_csv_files(spark, data_dir, download_dir, *services)
        yield download_dir


def _create_scratch_lake(spark: SparkSession, compression: str = "snappy") -> Lake:
    return Lake(spark, storage.create_scratch_dir(spark, "lake"), compression)


def _read_all_trips(lake: Lake, *services: str) -> DataFrame:
    trips = union_services({service: lake.trips(service) for service in services})
    return trips.select(
        "service", "file_month", *trips.drop("service", "file_month").columns
    )


def taxi_csv_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the green and yellow CSV files into the lake and return the typed trips."""
    lake = _create_scratch_lake(spark)
    with temporary_downloads(spark, data_dir, "green", "yellow") as download_dir:
        lake.convert(download_dir, ["green", "yellow"])
    return _read_all_trips(lake, "green", "yellow")


def for_hire_csv_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the FHV and high-volume FHV CSV files into the lake and return the typed trips."""
    lake = _create_scratch_lake(spark)
    with temporary_downloads(spark, data_dir, "fhvhv", "fhv") as download_dir:
        lake.convert(download_dir, ["fhvhv", "fhv"], overwrite=True)
    return _read_all_trips(lake, "fhvhv", "fhv")


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake, backfill yellow trips for Q1 2021, and report which run wrote each month."""
    lake = _create_scratch_lake(spark, "gzip")
    with temporary_downloads(spark, data_dir, *SERVICES) as download_dir:
        lake.convert(download_dir, run=1)
        lake.backfill(download_dir, "yellow", 2021, [1, 2, 3], run=2)
    return lake.inventory()


def load_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load through 2020, run two incremental loads, and report which run wrote each month."""
    lake = _create_scratch_lake(spark, "gzip")
    with temporary_downloads(spark, data_dir, *SERVICES) as download_dir:
        months = {
            file.month
            for file in trip_files.find_trip_files(spark, download_dir, SERVICES)
        }
        lake.load_missing(
            download_dir, months={m for m in months if m < SECOND_RUN_FROM}, run=1
        )
        lake.load_missing(download_dir, run=2)
        lake.load_missing(download_dir, run=3)
    return lake.inventory()


def _export_monthly_files(trips: DataFrame, service: str, output_dir: str) -> None:
    file_name = concat(lit(f"{service}_tripdata_"), "file_month", lit(".parquet"))
    export_df = trips.withColumn(NAME_COLUMN, file_name)
    write_named_files(
        repartition_for_write(export_df, NAME_COLUMN), output_dir, "parquet"
    )


def organize_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a flat directory of monthly Parquet files into day-partitioned tables and summarize."""
    raw_trips = Dataset(spark, data_dir).trips_by_service("green", "yellow")
    output_dir = storage.create_scratch_dir(spark, "by_service")
    namespace = catalog.create_scratch_namespace(spark, "organized")
    with storage.temporary_folder(spark, "flat") as staging_dir:
        map_concurrently(
            spark,
            lambda service: _export_monthly_files(
                raw_trips[service], service, staging_dir
            ),
            raw_trips,
        )
        tables = loading.organize_files(
            spark, staging_dir, output_dir, namespace, raw_trips
        )
    empty_dfs = {
        service: create_empty_dataframe(spark, df.schema)
        for service, df in raw_trips.items()
    }
    trips = union_services(
        empty_dfs | {service: table.read() for service, table in tables.items()}
    )
    pickup_date = date_of(col("pickup_datetime"))
    return trips.groupBy("service", "file_month").agg(
        count("*").alias("row_count"),
        count_distinct(pickup_date).alias("pickup_days"),
        count_if(pickup_date.isNull()).alias("undated_rows"),
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each downloaded file's name and count its data, blank and ragged lines."""
    lines = Dataset(spark, data_dir).table("trip_csv_lines")
    return loading.audit_downloads(
        lines, storage.create_scratch_dir(spark, "audit")
    ).files


def ragged_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSV lines whose field count differs from their file's header."""
    lines = Dataset(spark, data_dir).table("trip_csv_lines")
    return loading.audit_downloads(
        lines, storage.create_scratch_dir(spark, "audit")
    ).ragged_lines


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each trip file's column types from its first 1,000 lines and from a full scan."""
    lines = Dataset(spark, data_dir).table("trip_csv_lines")
    return csv_profile.infer_column_types(
        lines.filter(csv_profile.has_trip_file_name())
    )


def _group_values_by_type(conversion: inferred_csv.ConversionResult) -> DataFrame:
    """Group each record's values into one array per type so different schemas can be unioned."""
    records = conversion.rows.toDF(*map(str, range(len(conversion.types))), "file_name")

    def build_values_array(target_type: str) -> Column:
        columns = (
            str(i) for i, dtype in enumerate(conversion.types) if dtype == target_type
        )
        return array(*columns).cast(f"array<{INFERRED_TYPES[target_type]}>")

    return records.select(
        "file_name", lit(conversion.types), *map(build_values_array, INFERRED_TYPES)
    )


def inferred_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each CSV file to Parquet using its inferred schema and read the records back."""
    lines = Dataset(spark, data_dir).table("trip_csv_lines")
    output_dir = storage.create_scratch_dir(spark, "converted")
    with storage.temporary_folder(spark, "downloads") as download_dir:
        conversions = inferred_csv.convert_files(
            spark, restore_pieces(lines, download_dir), output_dir
        )
    columns = {"file_name": "string", "column_types": "array<string>"}
    columns |= {
        f"{name}_values": f"array<{dtype}>" for name, dtype in INFERRED_TYPES.items()
    }
    empty_df = create_empty_dataframe(spark, to_ddl(columns))
    return reduce(
        lambda acc, result: acc.union(_group_values_by_type(result)),
        conversions,
        empty_df,
    )


def licensee_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one licensee's high-volume FHV trips from CSV, adding pickup and dropoff dates."""
    download_dir = storage.create_scratch_dir(spark, "downloads")
    restore_csv_files(spark, data_dir, download_dir, "fhvhv")
    trips = trip_files.read_trips(spark, download_dir, "fhvhv")
    return trips.filter(col("hvfhs_license_num") == LICENSEE).select(
        "pickup_datetime",
        "dropoff_datetime",
        date_of(col("pickup_datetime")).alias("pickup_date"),
        date_of(col("dropoff_datetime")).alias("dropoff_date"),
        "pulocationid",
        "dolocationid",
    )


def _read_database_table(database: Database, table: str) -> DataFrame:
    return database.query(f"SELECT * FROM {table}", [YELLOW.pickup, YELLOW.dropoff])


def csv_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yellow CSV files into a database table, and read it back."""
    database = Database.of_session(spark)
    table = storage.unique_name("yellow_trips")
    with temporary_downloads(spark, data_dir, "yellow") as download_dir:
        loading.csv_to_database(download_dir, "yellow", database, table)
    return _read_database_table(database, table)


def clean_trips_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yellow CSV files into a database table, dropping trips with zero passengers."""
    database = Database.of_session(spark)
    table = storage.unique_name("clean_trips")
    with temporary_downloads(spark, data_dir, "yellow") as download_dir:
        loading.csv_to_database(
            download_dir, "yellow", database, table, drop_zero_passengers
        )
    return _read_database_table(database, table)


def typed_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake's yellow trips into a database table with types derived from their schema."""
    database = Database.of_session(spark)
    table = storage.unique_name("typed_trips")
    trips = Dataset(spark, data_dir).trips("yellow")
    loading.trips_to_typed_table(trips, database, table, fill_missing_passengers)
    return _read_database_table(database, table)


def fill_and_append_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append yellow trips to a warehouse table in two runs, filling null passenger counts."""
    dataset = Dataset(spark, data_dir)
    namespace = catalog.create_scratch_namespace(spark, "sources")
    months = list(count_rows_per_month(dataset.trips("yellow")))
    first_batch = [month for month in months if month < SECOND_RUN_FROM]
    for batch in (first_batch, months[len(first_batch) :]):
        result = loading.append_months(
            dataset, "yellow", batch, namespace, fill_missing_passengers
        )
    return spark.table(result.table)


def append_service_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append yellow, green and FHV trips to per-service tables and summarize each month."""
    dataset = Dataset(spark, data_dir)
    namespace = catalog.create_scratch_namespace(spark, "sources")
    services = ["yellow", "green", "fhv"]

    def append_service(service: str) -> DataFrame:
        months = list(count_rows_per_month(dataset.trips(service)))
        return spark.table(
            loading.append_months(dataset, service, months, namespace).table
        )

    trips = union_services(
        dict(zip(services, map_concurrently(spark, append_service, services)))
    )
    return trips.groupBy("service", "file_month").agg(
        count("*").alias("row_count"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
