"""Union trips from multiple services into one batch or streaming DataFrame."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripflow.services import GREEN, YELLOW


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def normalize_time_columns(trips: DataFrame) -> DataFrame:
    """Rename service-prefixed timestamp columns to ``pickup_datetime`` and ``dropoff_datetime``."""
    renames = {}
    for service in (GREEN, YELLOW):
        renames |= {
            service.pickup: "pickup_datetime",
            service.dropoff: "dropoff_datetime",
        }
    return trips.withColumnsRenamed(renames)


def union_services(
    trips: Mapping[str, DataFrame], tag_col: str = "service", common_only: bool = False
) -> DataFrame:
    """Normalize timestamp column names and union the trips of all given services.

    Each row is tagged in ``tag_col`` with its key in ``trips``. If ``common_only`` is set, only
    the columns shared by all services are kept.
    """
    tagged = [
        normalize_time_columns(df).select(lit(name).alias(tag_col), "*")
        for name, df in trips.items()
    ]
    unioned = union_all(tagged)
    if not common_only:
        return unioned
    return unioned.select(
        [c for c in unioned.columns if all(c in df.columns for df in tagged)]
    )
