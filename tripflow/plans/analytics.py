"""Plans for daily statistics, rankings and per-trip scores."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripflow.functions.times import date_of
from tripflow.functions.trips import base_id, trip_hours
from tripflow.operators import aggregates, trip_stats
from tripflow.operators.custom import score_batches
from tripflow.operators.ranking import top_k_by_score, get_rows_with_max
from tripflow.operators.unions import union_services, normalize_time_columns
from tripflow.services import GREEN
from tripflow.sources.dataset import Dataset

MINUTES_PER_MILE = 5
START_VECTOR = (1.0, 2.0, 3.0)


def duration_from_distance(trips: pd.DataFrame) -> pd.Series:
    """Predict trip duration with a baseline model: a fixed number of minutes per mile."""
    return MINUTES_PER_MILE * trips["trip_distance"]


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each green trip using batch inference."""
    features = [
        "vendorid",
        GREEN.pickup,
        "pulocationid",
        "dolocationid",
        "trip_distance",
    ]
    trips = Dataset(spark, data_dir).trips("green").select(*features)
    return score_batches(trips, duration_from_distance, features, "predicted_duration")


def encode_base_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each for-hire trip's dispatching base number as a short ID."""
    encoded_id = base_id(col("dispatching_base_num")).alias("base_id")
    trips = Dataset(spark, data_dir).trips("fhv")
    return trips.select("dispatching_base_num", "pickup_datetime", encoded_id)


def trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips started per service and day, and how many of them ended on the same day."""
    trips = Dataset(spark, data_dir).trips_by_service("green", "yellow", "fhv")
    return trip_stats.trips_per_day(union_services(trips))


def daily_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green trips by pickup date and passenger count."""
    trips = Dataset(spark, data_dir).trips("green")
    return trip_stats.daily_passenger_counts(normalize_time_columns(trips))


def daily_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximum tip, distance and duration per taxi service and day."""
    trips = Dataset(spark, data_dir).trips_by_service("green", "yellow")
    return trip_stats.daily_maxima(union_services(trips))


def farthest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all green trips with the maximum recorded distance."""
    farthest = get_rows_with_max(
        Dataset(spark, data_dir).trips("green"), "trip_distance"
    )
    day = date_of(col(GREEN.pickup)).alias("pickup_date")
    return farthest.select(
        day, GREEN.pickup, "pulocationid", "dolocationid", "trip_distance"
    )


def longest_trip_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten pickup dates by maximum for-hire trip duration."""
    return trip_stats.longest_trip_days(Dataset(spark, data_dir).trips("fhv"), 10)


def longest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the for-hire trip with the longest duration, using a row-level scoring function."""
    return top_k_by_score(
        Dataset(spark, data_dir).trips("fhv"), trip_hours, "trip_hours"
    )


def busiest_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five bases that dispatch the most for-hire trips."""
    trips = Dataset(spark, data_dir).trips("fhv")
    return trip_stats.most_frequent(trips, "dispatching_base_num", 5)


def busiest_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent for-hire pickup zone in each monthly file."""
    dataset = Dataset(spark, data_dir)
    return trip_stats.busiest_pickup_zones(dataset.trips("fhv"), dataset.zones())


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most common for-hire routes."""
    dataset = Dataset(spark, data_dir)
    return trip_stats.top_routes(dataset.trips("fhv"), dataset.zones(), 5)


def priciest_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the route with the highest average total in each monthly file of yellow trips."""
    dataset = Dataset(spark, data_dir)
    return trip_stats.priciest_routes(dataset.trips("yellow"), dataset.zones())


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent dropoff zone for yellow trips per pickup zone and day."""
    dataset = Dataset(spark, data_dir)
    return trip_stats.top_destinations(
        normalize_time_columns(dataset.trips("yellow")), dataset.zones()
    )


def top_tip_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dropoff zones of the green trips with the largest tip per pickup zone."""
    dataset = Dataset(spark, data_dir)
    return trip_stats.top_tip_destinations(dataset.trips("green"), dataset.zones())


def vector_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise sum of ``START_VECTOR`` and all embeddings."""
    vectors = Dataset(spark, data_dir).table("embeddings")
    return aggregates.vector_sum(vectors, "embedding", START_VECTOR)
