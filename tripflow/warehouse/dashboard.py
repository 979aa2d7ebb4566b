"""End-to-end warehouse pipeline, from raw files to dashboard tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripflow.functions.times import month_of
from tripflow.operators.aggregates import count_by, sum_by
from tripflow.session import map_concurrently
from tripflow.sources import catalog
from tripflow.sources.lake import Lake
from tripflow.warehouse import build, loading

TAXI_SERVICES = ("green", "yellow")
MONTH_TILE = "tile_trips_per_month"
SERVICE_TILE = "tile_trips_per_service"


@dataclass(frozen=True)
class Dashboard:
    """The two tile tables and the upstream warehouse build, including its test results."""

    trips_per_month: DataFrame
    trips_per_service: DataFrame
    model: build.BuildResult


def _with_share(counts: DataFrame) -> DataFrame:
    # An unpartitioned window is safe here: there is only one row per service and month.
    return counts.withColumn(
        "share", col("trips") / F.sum("trips").over(Window.partitionBy())
    )


def refresh_dashboard(
    spark: SparkSession,
    raw_folder: str,
    zone_lookup: DataFrame,
    lake_folder: str,
    namespace: str,
) -> Dashboard:
    """Incrementally load monthly taxi files into the lake and warehouse, then rebuild the tiles.

    Months already in the lake or a source table are not reloaded, so this is safe to schedule
    and to retry after a failure. The model is fully rebuilt and tested, because a trip may be
    duplicated in a later month's file.
    """
    lake = Lake(spark, lake_folder)
    lake.load_missing(raw_folder, TAXI_SERVICES)

    def load_source_table(service: str) -> DataFrame:
        return spark.table(loading.append_new_months(lake, service, namespace).table)

    green, yellow = map_concurrently(spark, load_source_table, TAXI_SERVICES)
    build_result = build.build_warehouse(green, yellow, zone_lookup, namespace)
    month = month_of(col("pickup_datetime")).alias("pickup_month")
    counts = count_by(build_result.models[build.FACT], ["service_type", month], "trips")
    trips_per_month = catalog.replace_table(
        _with_share(counts), f"{namespace}.{MONTH_TILE}"
    )
    totals = sum_by(trips_per_month.select("service_type", "trips"), ["service_type"])
    trips_per_service = catalog.replace_table(
        _with_share(totals), f"{namespace}.{SERVICE_TILE}"
    )
    return Dashboard(trips_per_month, trips_per_service, build_result)
