"""Monthly and hourly revenue aggregations per zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tripflow.functions.numbers import sum_money
from tripflow.functions.times import floor_time, month_of, time_literal
from tripflow.operators.custom import CombineFunction, reduce_by_key
from tripflow.services import MONEY_TYPE, TIMESTAMP_TYPE

# The monetary columns of a trip, in report order.
AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)
AVERAGED_COLUMNS = ("passenger_count", "trip_distance")


def monthly_revenue(
    trips_df: DataFrame, zone_col: str, extra_measures: Sequence[Column] = ()
) -> DataFrame:
    """Compute revenue totals and trip averages by ``zone_col``, pickup month and ``service_type``.

    Each amount column present in the input is summed in its own type, so decimal sums are exact.
    """
    dtypes = dict(trips_df.dtypes)

    def sum_amount(column: str) -> Column:
        total = (
            sum_money(col(column)) if dtypes[column] == MONEY_TYPE else F.sum(column)
        )
        return total.alias("revenue_monthly_" + column.replace("fare_amount", "fare"))

    sums = [sum_amount(column) for column in AMOUNT_COLUMNS if column in dtypes]
    averages = [
        avg(col(c).cast("double")).alias(f"avg_monthly_{c}") for c in AVERAGED_COLUMNS
    ]
    return trips_df.groupBy(
        col(zone_col).alias("revenue_zone"),
        month_of(col("pickup_datetime")).cast(TIMESTAMP_TYPE).alias("revenue_month"),
        "service_type",
    ).agg(*sums, *extra_measures, *averages)


def _key_amounts_by_hour_and_zone(trips_df: DataFrame, start_date: date) -> DataFrame:
    """Select the pickup hour, location and ``total_amount`` of trips on or after ``start_date``."""
    pickup_time = col("pickup_datetime")
    return trips_df.filter(pickup_time >= time_literal(start_date)).select(
        floor_time(pickup_time, 3600).alias("pickup_hour"),
        col("pulocationid").alias("locationid"),
        "total_amount",
    )


def hourly_revenue(trips_df: DataFrame, start_date: date) -> DataFrame:
    """Compute revenue (``amount``) and trip count (``number_records``) per pickup hour and location."""
    return (
        _key_amounts_by_hour_and_zone(trips_df, start_date)
        .groupBy("pickup_hour", "locationid")
        .agg(F.sum("total_amount").alias("amount"), count("*").alias("number_records"))
    )


def reduce_hourly_revenue(
    trips_df: DataFrame, start_date: date, combine: CombineFunction
) -> DataFrame:
    """Reduce ``revenue`` and ``trips`` per pickup hour and location using ``combine``."""
    revenue_df = _key_amounts_by_hour_and_zone(trips_df, start_date).withColumnRenamed(
        "total_amount", "revenue"
    )
    measures_df = revenue_df.withColumn("trips", lit(1).cast("bigint"))
    return reduce_by_key(measures_df, ["pickup_hour", "locationid"], combine)
