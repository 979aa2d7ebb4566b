"""Plans for the dimensional model, dashboards and data quality checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripflow import storage
from tripflow.functions.trips import PAYMENT_TYPES
from tripflow.operators import quality, trip_stats
from tripflow.operators.aggregates import count_by
from tripflow.operators.cleaning import compare_passenger_rules
from tripflow.operators.unions import union_services, normalize_time_columns
from tripflow.operators.zones import LOCATION_COLUMNS
from tripflow.plans.ingestion import temporary_downloads
from tripflow.sources import catalog, seeds
from tripflow.sources.dataset import Dataset
from tripflow.warehouse import build, dashboard, data_tests, models

FOR_HIRE_YEAR = 2019


def _stored(df: DataFrame, name: str) -> DataFrame:
    namespace = catalog.create_scratch_namespace(df.sparkSession, "warehouse")
    return catalog.replace_table(df, f"{namespace}.{name}")


def _stage_taxi_trips(dataset: Dataset) -> dict[str, DataFrame]:
    return {
        "green": models.stage_green(dataset.trips("green")),
        "yellow": models.stage_yellow(dataset.trips("yellow")),
    }


def _build_fact_trips(dataset: Dataset) -> DataFrame:
    return models.fact_trips(
        **_stage_taxi_trips(dataset), zones=models.dim_zones(dataset.zones())
    )


def _build_fact_fhv_trips(dataset: Dataset) -> DataFrame:
    staged_trips = models.stage_fhv(dataset.trips("fhv"), FOR_HIRE_YEAR)
    return models.fact_fhv_trips(staged_trips, models.dim_zones(dataset.zones()))


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the warehouse, and return the row count of each view and table."""
    dataset = Dataset(spark, data_dir)
    namespace = catalog.create_scratch_namespace(spark, "warehouse")
    green = dataset.trips("green")
    yellow = dataset.trips("yellow")
    return build.build_warehouse(green, yellow, dataset.zones(), namespace).summary()


def stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of typed green trips, deduplicated by vendor and pickup time."""
    staged_trips = models.stage_green(Dataset(spark, data_dir).trips("green"))
    return catalog.publish_view(staged_trips, build.STAGED_GREEN)


def stage_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of typed yellow trips, deduplicated by vendor and pickup time."""
    staged_trips = models.stage_yellow(Dataset(spark, data_dir).trips("yellow"))
    return catalog.publish_view(staged_trips, build.STAGED_YELLOW)


def stage_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view of 2019 FHV trips."""
    staged_trips = models.stage_fhv(
        Dataset(spark, data_dir).trips("fhv"), FOR_HIRE_YEAR
    )
    return catalog.publish_view(staged_trips, "stg_fhv_tripdata")


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup from a CSV seed and materialize the zone dimension."""
    seed_path = f"{storage.create_scratch_dir(spark, 'seed')}/{build.ZONE_LOOKUP}"
    seeds.write_seed(Dataset(spark, data_dir).zones(), seed_path)
    zone_lookup = _stored(build.read_zone_lookup(spark, seed_path), build.ZONE_LOOKUP)
    return _stored(models.dim_zones(zone_lookup), build.ZONES)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the fact table of green and yellow trips between known zones."""
    return _stored(_build_fact_trips(Dataset(spark, data_dir)), build.FACT)


def fact_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the fact table of 2019 FHV trips between known zones."""
    return _stored(_build_fact_fhv_trips(Dataset(spark, data_dir)), "fact_fhv_trips")


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the revenue mart directly from raw trips and check its totals for nulls."""
    mart = _stored(
        models.monthly_zone_revenue(_build_fact_trips(Dataset(spark, data_dir))),
        build.MART,
    )
    data_tests.run_tests({"mart": mart}, [data_tests.MART_TOTAL_TEST])
    return mart


def service_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's share of the fact table's 2019 and 2020 trips."""
    fact_df = _build_fact_trips(Dataset(spark, data_dir))
    return trip_stats.service_share(fact_df, date(2019, 1, 1), date(2020, 12, 31))


def fhv_trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month in the FHV fact table and flag the busiest month."""
    return trip_stats.trips_per_month(_build_fact_fhv_trips(Dataset(spark, data_dir)))


def warehouse_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model's eleven data tests and report each test's failure count and status."""
    dataset = Dataset(spark, data_dir)
    return build.check_model(
        dataset.trips("green"), dataset.trips("yellow"), dataset.zones()
    ).report


def csv_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load taxi CSVs into the lake and warehouse, run tests, and count trips by service and month."""
    zones = Dataset(spark, data_dir).zones()
    lake_dir = storage.create_scratch_dir(spark, "lake")
    namespace = catalog.create_scratch_namespace(spark, "dashboard")
    with temporary_downloads(spark, data_dir, *dashboard.TAXI_SERVICES) as download_dir:
        return dashboard.refresh_dashboard(
            spark, download_dir, zones, lake_dir, namespace
        ).trips_per_month


def repeated_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (vendor, pickup time) keys within or across the green and yellow services."""
    dataset = Dataset(spark, data_dir)
    trips = {
        service: normalize_time_columns(dataset.trips(service))
        for service in ("green", "yellow")
    }
    return quality.find_duplicate_keys(trips, ["vendorid", "pickup_datetime"])


def invalid_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw taxi trips with a null vendor, pickup time or total, or an invalid payment type."""
    trips = union_services(Dataset(spark, data_dir).trips_by_service("green", "yellow"))
    rules = {
        "vendor_null": quality.NotNull("vendorid"),
        "pickup_null": quality.NotNull("pickup_datetime"),
        "total_null": quality.NotNull("total_amount"),
        "payment_type": quality.AcceptedValues("payment_type", list(PAYMENT_TYPES)),
    }
    output_columns = [
        "file_month",
        "vendorid",
        "pickup_datetime",
        "payment_type",
        "total_amount",
    ]
    return quality.find_failing_rows(trips, rules).select(
        "service", "check_name", *output_columns
    )


def orphan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip location IDs missing from the zone lookup, with their trip counts."""
    dataset = Dataset(spark, data_dir)
    trips = union_services(dataset.trips_by_service("green", "yellow", "fhv"))
    location_columns = [
        col(column).alias(trip_end) for trip_end, column in LOCATION_COLUMNS.items()
    ]
    trip_locations = trips.unpivot(
        "service", location_columns, "trip_end", "locationid"
    )
    counts = count_by(trip_locations, trip_locations.columns, "trips")
    return quality.Relationship("locationid", dataset.zones(), "locationid").offenders(
        counts
    )


def passenger_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the effect of each passenger count cleaning rule on yellow trips, by file month."""
    return compare_passenger_rules(
        Dataset(spark, data_dir).trips("yellow"), ["file_month"]
    )
