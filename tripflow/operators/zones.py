"""Enrich trips with pickup and dropoff zone names from the zone lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripflow.operators.joins import lookup_join

UNKNOWN = "Unknown"
LOCATION_COLUMNS = {"pickup": "pulocationid", "dropoff": "dolocationid"}


def with_known_zones(staged_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and dropoff boroughs and zones, keeping trips where both boroughs are known."""
    known_zones = zones.filter(col("borough") != UNKNOWN)
    for prefix in LOCATION_COLUMNS:
        zone_lookup = known_zones.select(
            col("locationid").alias(f"{prefix}_locationid"),
            col("borough").alias(f"{prefix}_borough"),
            col("zone_name").alias(f"{prefix}_zone"),
        )
        staged_trips = lookup_join(staged_trips, zone_lookup, [f"{prefix}_locationid"])
    return staged_trips


def with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_zone`` and ``dropoff_zone`` to raw trips, defaulting to ``Unknown``."""
    for prefix, join_key in LOCATION_COLUMNS.items():
        zone_lookup = zones.select(
            col("locationid").alias(join_key), col("zone_name").alias(f"{prefix}_zone")
        )
        trips = lookup_join(trips, zone_lookup, [join_key], "left")
    return trips.fillna(UNKNOWN, ["pickup_zone", "dropoff_zone"])
