"""Streaming ingestion of ride messages into a data lake that the warehouse can query."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, format_string

from tripflow.operators import ride_messages
from tripflow.session import create_empty_dataframe
from tripflow.sources.catalog import register_external_table
from tripflow.streaming import sinks
from tripflow.streaming.batch_folders import BatchFolders
from tripflow.streaming.job import Result, StreamJob

log = logging.getLogger(__name__)

MONTH_PARTITION_COLUMNS = ("year", "month")


def _quarantine_messages(job: StreamJob, received: DataFrame) -> None:
    parsed = ride_messages.with_json_body(received, [])
    invalid_messages = parsed.filter(col("body").isNull()).drop("body")
    quarantine = BatchFolders.of(job, "set_aside", invalid_messages)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.write(batch_df, batch_id)
        if count := quarantine.read_batch(batch_id).count():
            log.warning(
                "batch %d: %d messages are set aside in %s",
                batch_id,
                count,
                quarantine.path,
            )

    job.start("set_aside", invalid_messages.writeStream.foreachBatch(write_batch))
    job.expose("set_aside", quarantine.read_all)


def ingest_rides(
    job: StreamJob, received: DataFrame, lake_folder: str, table: str
) -> Result:
    """Append a topic's JSON rides to ``LAKE_FOLDER/year=YYYY/month=MM``, registered as ``table``.

    Each row has the message's partition and offset, the yellow trip columns, and a ``file_month``
    derived from ``sent_at``. Writes are exactly-once, even across restarts. Messages that are not
    JSON objects are quarantined in the job's SQL table ``set_aside``, and their count is logged.
    """
    sent_at = col("sent_at")
    year = format_string("%04d", F.year(sent_at))
    month = format_string("%02d", F.month(sent_at))
    rides = (
        ride_messages.decode_yellow_trips(received)
        .withColumns(
            {"file_month": concat_ws("-", year, month), "year": year, "month": month}
        )
        .drop("sent_at")
    )
    sinks.append_rows(job, "lake", rides, lake_folder, MONTH_PARTITION_COLUMNS)
    _quarantine_messages(job, received)
    schema = create_empty_dataframe(job.spark, rides.schema).schema.toDDL()
    register_external_table(job.spark, table, lake_folder, schema=schema)

    def read_rides() -> DataFrame:
        job.spark.catalog.refreshTable(table)
        return job.spark.table(table).drop(*MONTH_PARTITION_COLUMNS)

    return read_rides
