"""Daily statistics and rankings for trips with normalized timestamp column names.

Rankings by zone name aggregate by location ID first, so zone names are joined to a small
aggregate instead of to every trip.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    call_function,
    col,
    count_if,
    desc,
    pmod,
)

from tripflow.functions.numbers import sum_money, to_money, nan_to_null
from tripflow.functions.times import (
    date_of,
    month_of,
    whole_seconds_between,
    within_days,
)
from tripflow.functions.trips import route_label
from tripflow.operators.aggregates import count_by, sum_by
from tripflow.operators.joins import lookup_join
from tripflow.operators.ranking import first_per_key, top_k, top_k_per_group
from tripflow.operators.zones import LOCATION_COLUMNS, with_zone_names

_LOCATIONS = list(LOCATION_COLUMNS.values())


def _pickup_date() -> Column:
    return date_of(col("pickup_datetime")).alias("pickup_date")


def _with_pickup_date(trips: DataFrame) -> DataFrame:
    return trips.filter(col("pickup_datetime").isNotNull()).select("*", _pickup_date())


def _duration_seconds() -> Column:
    return whole_seconds_between(col("pickup_datetime"), col("dropoff_datetime"))


def _route() -> Column:
    return route_label(col("pickup_zone"), col("dropoff_zone")).alias("route")


def trips_per_day(trips: DataFrame) -> DataFrame:
    """Count trips started per service and day, and how many of them ended on the same day."""
    same_day = date_of(col("dropoff_datetime")) == col("pickup_date")
    return (
        _with_pickup_date(trips)
        .groupBy("service", "pickup_date")
        .agg(
            F.count("*").alias("started"), count_if(same_day).alias("started_and_ended")
        )
    )


def daily_passenger_counts(trips: DataFrame) -> DataFrame:
    """Count trips by pickup date and passenger count."""
    return count_by(
        _with_pickup_date(trips), ["pickup_date", "passenger_count"], "trips"
    )


def daily_maxima(trips: DataFrame) -> DataFrame:
    """Return the maximum tip, distance and duration per service and day."""
    return (
        _with_pickup_date(trips)
        .groupBy("service", "pickup_date")
        .agg(
            F.max(nan_to_null(col("tip_amount"))).alias("max_tip"),
            F.max(nan_to_null(col("trip_distance"))).alias("max_distance"),
            F.max(_duration_seconds()).alias("max_seconds"),
        )
    )


def longest_trip_days(trips: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` pickup dates by maximum trip duration. Ties go to the earlier date."""
    daily_max = (
        _with_pickup_date(trips.filter(col("dropoff_datetime").isNotNull()))
        .groupBy("pickup_date")
        .agg((F.max(_duration_seconds()) / 60).alias("max_minutes"))
    )
    return top_k(daily_max, k, [desc("max_minutes"), asc("pickup_date")])


def most_frequent(trips: DataFrame, column: str, k: int) -> DataFrame:
    """Return the top ``k`` values of a column by trip count. Ties go to the smaller value."""
    return top_k(
        count_by(trips, [column], "trips"), k, [desc("trips"), asc_nulls_last(column)]
    )


def service_share(trips: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return each service's count and share of the trips picked up in a date range."""
    filtered = trips.filter(within_days(col("pickup_datetime"), start_date, end_date))
    # An unpartitioned window is safe here: there is only one row per service.
    total = F.sum("trips").over(Window.partitionBy())
    return count_by(filtered, ["service_type"], "trips").withColumn(
        "share", col("trips") / total
    )


def trips_per_month(trips: DataFrame) -> DataFrame:
    """Count trips per pickup month and flag the busiest month, including ties."""
    counts = count_by(
        trips, [month_of(col("pickup_datetime")).alias("pickup_month")], "trips"
    )
    # An unpartitioned window is safe here: there is only one row per month.
    max_trips = F.max("trips").over(Window.partitionBy())
    return counts.withColumn("is_busiest", col("trips") == max_trips)


def busiest_pickup_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the most frequent pickup location per monthly file, with its zone name if any."""
    pickups = trips.select("file_month", col("pulocationid").alias("locationid"))
    counts = count_by(
        pickups.filter(col("locationid").isNotNull()), pickups.columns, "trips"
    )
    busiest = first_per_key(counts, ["file_month"], [desc("trips"), asc("locationid")])
    joined = lookup_join(
        busiest, zones.select("locationid", "zone_name"), ["locationid"], "left"
    )
    return joined.select("file_month", "locationid", "zone_name", "trips")


def top_routes(trips: DataFrame, zones: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most common pairs of pickup and dropoff zone names."""
    pair_counts = with_zone_names(count_by(trips, _LOCATIONS, "trips"), zones)
    routes = sum_by(pair_counts.select(_route(), "trips"), ["route"])
    return top_k(routes, k, [desc("trips"), asc("route")])


def _order_by_mean_desc(total: Column, count: Column) -> list[Column]:
    """Build descending sort keys for ``total / count`` that avoid false ties from rounding.

    The mean is scaled by 10,000 and split into an integer quotient and a 25-digit fraction, which
    distinguishes any two unequal means for counts up to 10^12.
    """
    scaled_total = (total * 10_000).cast("decimal(38,0)")
    remainder = pmod(scaled_total, count)
    quotient = call_function("div", scaled_total - remainder, count)
    fraction = remainder.cast("decimal(38,25)") / count.cast("decimal(13,0)")
    return [quotient.desc(), fraction.desc()]


def priciest_routes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the route with the highest mean total amount per monthly file."""
    pair_totals = (
        trips.withColumn("total", to_money(col("total_amount")))
        .groupBy("file_month", *_LOCATIONS)
        .agg(sum_money(col("total")).alias("total"), F.count("total").alias("trips"))
        .filter(col("trips") > 0)
    )
    routes = sum_by(
        with_zone_names(pair_totals, zones).select(
            "file_month", _route(), "total", "trips"
        ),
        ["file_month", "route"],
    )
    order_by = [*_order_by_mean_desc(col("total"), col("trips")), asc("route")]
    mean = col("total").cast("double") / col("trips")
    return first_per_key(routes, ["file_month"], order_by).select(
        "file_month", "route", mean.alias("avg_total"), "trips"
    )


def top_destinations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the most frequent dropoff zone per pickup zone and day."""
    # Pre-aggregating by day and location pair would not shrink the data enough to justify
    # the extra shuffle.
    joined = with_zone_names(_with_pickup_date(trips), zones)
    counts = count_by(joined, ["pickup_zone", "pickup_date", "dropoff_zone"], "trips")
    order_by = [desc("trips"), asc("dropoff_zone")]
    return first_per_key(counts, ["pickup_date", "pickup_zone"], order_by)


def top_tip_destinations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the dropoff zone with the largest tip for each pickup zone, including ties."""
    pair_max_tips = (
        trips.filter(nan_to_null(col("tip_amount")).isNotNull())
        .groupBy(*_LOCATIONS)
        .agg(F.max("tip_amount").alias("max_tip"))
    )
    routes = (
        with_zone_names(pair_max_tips, zones)
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(F.max("max_tip").alias("max_tip"))
    )
    top_ranked = top_k_per_group(
        routes, ["pickup_zone"], 1, [desc("max_tip")], keep_ties=True
    )
    return top_ranked.drop("place")
