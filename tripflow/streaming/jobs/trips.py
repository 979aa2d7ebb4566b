"""Streaming jobs over trip records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
)

from tripflow.functions.times import month_of
from tripflow.operators.aggregates import sum_by
from tripflow.operators.unions import union_services
from tripflow.streaming.job import Result, StreamJob
from tripflow.streaming.sinks import upsert_aggregate, store_batches

# 2^14 registers give a standard error of 0.8% in at most 16 KB of state per month.
SKETCH_PRECISION = 14


def count_zone_deliveries(
    job: StreamJob, trips: Mapping[str, DataFrame], zones: DataFrame
) -> Result:
    """Union the service streams and count their pickups per ``file_month`` and location.

    Each month is padded with the static zone list, so zones without pickups get zero counts. A
    month may span any number of micro-batches.
    """
    keys = ["file_month", "locationid"]
    pickups = union_services(trips).select(
        "service", "file_month", col("pulocationid").alias("locationid")
    )

    def count_pickups(batch: DataFrame) -> DataFrame:
        months = (
            batch.select("file_month")
            .distinct()
            .agg(collect_list("file_month"))
            .scalar()
        )
        zone_months = zones.select("locationid", months.alias("months")).select(
            explode("months").alias("file_month"), "locationid"
        )
        service_counts = [
            count_if(col("service") == s).alias(f"{s}_rows") for s in trips
        ]
        return (
            batch.unionByName(zone_months, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(*service_counts)
        )

    return store_batches(
        job, "zone_counts", pickups, count_pickups, lambda counts: sum_by(counts, keys)
    )


def estimate_distinct_bases(job: StreamJob, trips: DataFrame) -> Result:
    """Maintain exact trip counts and approximate distinct dispatching bases per pickup month."""
    base = col("dispatching_base_num")
    # Hash the values first because the HyperLogLog sketch ignores empty strings.
    sketch = hll_sketch_agg(when(base.isNotNull(), xxhash64(base)), SKETCH_PRECISION)
    monthly_counts = (
        trips.filter(col("pickup_datetime").isNotNull())
        .groupBy(month_of(col("pickup_datetime")).alias("pickup_month"))
        .agg(
            count("*").alias("trips"),
            hll_sketch_estimate(sketch).alias("distinct_bases"),
        )
    )
    return upsert_aggregate(job, "distinct_bases", monthly_counts, ["pickup_month"])
