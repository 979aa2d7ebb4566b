"""Transformations from raw trips and zones to the tables of the dimensional model."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, replace

from tripflow.functions.numbers import to_money
from tripflow.functions.times import format_time, within_days
from tripflow.functions.trips import payment_description, surrogate_key
from tripflow.operators.ranking import first_per_key
from tripflow.operators.revenue import AMOUNT_COLUMNS, monthly_revenue
from tripflow.operators.unions import union_services, normalize_time_columns
from tripflow.operators.zones import LOCATION_COLUMNS, with_known_zones

_LOCATION_NAMES = {
    raw: f"{prefix}_locationid" for prefix, raw in LOCATION_COLUMNS.items()
}
_PLACES = [
    f"{prefix}_{field}"
    for prefix in LOCATION_COLUMNS
    for field in ("locationid", "borough", "zone")
]
_TIMES = ["pickup_datetime", "dropoff_datetime"]
# Columns that follow the timestamps in both the staging and fact tables.
_TRIP_DETAILS = [
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "payment_type_description",
    "congestion_surcharge",
]
_FOR_HIRE_DETAILS = ["sr_flag", "affiliated_base_number"]


def _deduplicate_trips(raw_trips: DataFrame) -> DataFrame:
    trips = (
        normalize_time_columns(raw_trips)
        .drop("file_month")
        .filter(col("vendorid").isNotNull())
    )
    # Spark sorts on a prefix of the first key, so put the high-cardinality pickup time first.
    return first_per_key(trips, ["pickup_datetime", "vendorid"])


def _stage_trips(trips: DataFrame, row_limit: int | None) -> DataFrame:
    derived_columns = {
        "tripid": surrogate_key(col("vendorid"), format_time(col("pickup_datetime"))),
        "payment_type_description": payment_description(col("payment_type")),
        **{name: to_money(col(name)) for name in ("trip_distance", *AMOUNT_COLUMNS)},
    }
    columns = ["tripid", "vendorid", "ratecodeid", *_LOCATION_NAMES.values(), *_TIMES]
    staged_trips = trips.withColumns(derived_columns).withColumnsRenamed(
        _LOCATION_NAMES
    )
    staged_trips = staged_trips.select(*columns, *_TRIP_DETAILS)
    if row_limit is None:
        return staged_trips
    return staged_trips.orderBy("tripid", "pickup_datetime").limit(row_limit)


def stage_green(raw_trips: DataFrame, row_limit: int | None = None) -> DataFrame:
    """Deduplicate and cast green trips, adding a surrogate trip id and payment description.

    Rows with a null vendor are dropped. For each vendor and pickup time, the row that sorts first
    by the raw columns is kept. ``row_limit`` limits the output to the first trip ids.
    """
    return _stage_trips(_deduplicate_trips(raw_trips), row_limit)


def stage_yellow(raw_trips: DataFrame, row_limit: int | None = None) -> DataFrame:
    """Stage yellow trips like :func:`stage_green`. All are street hails with no e-hail fee."""
    trips = _deduplicate_trips(raw_trips).withColumns(
        {"trip_type": lit(1), "ehail_fee": lit(0.0)}
    )
    return _stage_trips(trips, row_limit)


def stage_fhv(raw_trips: DataFrame, year: int) -> DataFrame:
    """Stage for-hire trips picked up in ``year``. They have no key, so duplicates are kept."""
    in_year = within_days(col("pickup_datetime"), date(year, 1, 1), date(year, 12, 31))
    trips = raw_trips.filter(in_year).withColumnsRenamed(_LOCATION_NAMES)
    return trips.select(
        "dispatching_base_num", *_TIMES, *_LOCATION_NAMES.values(), *_FOR_HIRE_DETAILS
    )


def dim_zones(lookup: DataFrame) -> DataFrame:
    """Build the zone dimension, replacing ``Boro`` with ``Green`` in service zone names."""
    service_zone = replace("service_zone", lit("Boro"), lit("Green")).alias(
        "service_zone"
    )
    return lookup.select("locationid", "borough", "zone_name", service_zone)


def fact_trips(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Union staged trips with known pickup and dropoff zones. Ids may repeat across services."""
    trips = union_services({"Green": green, "Yellow": yellow}, "service_type")
    return with_known_zones(trips, zones).select(
        "tripid",
        "vendorid",
        "service_type",
        "ratecodeid",
        *_PLACES,
        *_TIMES,
        *_TRIP_DETAILS,
    )


def fact_fhv_trips(staged_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return staged for-hire trips with known pickup and dropoff zones."""
    return with_known_zones(staged_trips, zones).select(
        "dispatching_base_num", *_PLACES, *_TIMES, *_FOR_HIRE_DETAILS
    )


def monthly_zone_revenue(fact_df: DataFrame) -> DataFrame:
    """Build the revenue mart: exact sums and averages per pickup zone name, month and service."""
    return monthly_revenue(
        fact_df, "pickup_zone", [count("*").alias("total_monthly_trips")]
    )
