"""Streaming jobs for buy and sell orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nullif

from tripflow.operators.aggregates import count_by
from tripflow.operators.joins import lookup_join
from tripflow.streaming import sinks
from tripflow.streaming.job import Result, StreamJob

# Schema of the headerless order files.
ORDER_COLUMNS = {
    "order_time": "string",
    "order_id": "bigint",
    "customer_id": "bigint",
    "qty": "int",
    "price": "float",
    "side": "string",
}


def count_sides(job: StreamJob, orders: DataFrame) -> Result:
    """Write the running order count per side after each batch, treating empty sides as null."""
    side = nullif("side", lit("")).alias("side")
    return sinks.write_snapshots(
        job, "side_counts", count_by(orders, [side], "order_count")
    )


def collect_good_orders(
    job: StreamJob, orders: DataFrame, customers: DataFrame
) -> Result:
    """Append orders from customers whose ``is_good_customer`` flag is true."""
    good_customers = customers.filter("is_good_customer").select("customer_id")
    return sinks.append_rows(
        job, "good_orders", lookup_join(orders, good_customers, ["customer_id"], "semi")
    )
