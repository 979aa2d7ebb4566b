"""Replay historical data through a streaming job, for backfills and testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, monotonically_increasing_id

from tripflow import storage
from tripflow.functions.times import epoch_seconds
from tripflow.streaming import sources
from tripflow.streaming.job import Result, StreamJob

STATE_PARTITIONS_SETTING = "spark.tripflow.replay.statePartitions"

JobStarter = Callable[[StreamJob, DataFrame], Result]


def _settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for a run with a short-lived checkpoint."""
    default_partitions = str(spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": spark.conf.get(
            STATE_PARTITIONS_SETTING, default_partitions
        ),
        # Tracking state row counts adds a read per write, and checksums double the file count.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }


def create_scratch_job(spark: SparkSession, interval: str | None = None) -> StreamJob:
    """Create a job in a new scratch directory, for a single run over historical data."""
    return StreamJob(
        spark, storage.create_scratch_dir(spark, "stream"), interval, _settings(spark)
    )


def run_to_completion(
    spark: SparkSession, start_job: Callable[..., Result], *paths: str
) -> DataFrame:
    """Run ``start_job(job, *streams)`` over stored tables, read in place, and return its result.

    Row order is not guaranteed, so use this for jobs that never drop late data.
    """
    with create_scratch_job(spark) as job:
        read_result = start_job(
            job, *(sources.stream_table(spark, path) for path in paths)
        )
        job.wait()
    return read_result()


def split_evenly(num_batches: int) -> Column:
    """Split a replay into ``num_batches`` batches of roughly equal size, in arbitrary order."""
    return monotonically_increasing_id() % num_batches if num_batches > 1 else lit(0)


def split_by_time(time_column: str, seconds: int) -> Column:
    """Split a replay into one batch per time interval, so watermarks advance as in a live stream.

    The intervals alone determine which rows count as late, and they bound the batch size.
    """
    return coalesce(floor(epoch_seconds(col(time_column)) / seconds), lit(0))


def _replay_batches(
    spark: SparkSession,
    write_batches: Callable[[str], None],
    read_stream: Callable[[str], DataFrame],
    start_job: JobStarter,
) -> DataFrame:
    """Stage ``delivery=N`` partitions, then move each to the input directory and run the job."""
    job_dir = storage.create_scratch_dir(spark, "replay")
    with storage.temporary_folder(spark, "deliveries") as temp_dir:
        input_dir = storage.create_directory(spark, f"{temp_dir}/inbox")
        write_batches(f"{temp_dir}/waiting")
        partitions = storage.glob(
            spark, f"{storage.escape_glob(temp_dir)}/waiting/delivery=*"
        )
        partitions.sort(key=lambda entry: int(entry.name.removeprefix("delivery=")))
        for batch_index in range(max(len(partitions), 1)):
            if partitions:
                storage.move(
                    spark, partitions[batch_index].path, f"{input_dir}/{batch_index}"
                )
            with StreamJob(spark, job_dir, settings=_settings(spark)) as job:
                read_result = start_job(job, read_stream(input_dir))
                job.wait()
    return read_result()


def replay(
    table: DataFrame,
    start_job: JobStarter,
    file_format: str = "parquet",
    cut: Column | None = None,
) -> DataFrame:
    """Replay a table as a file stream, run a job on it, and return the job's result.

    ``cut`` comes from :func:`split_evenly` or :func:`split_by_time`. Each split is one micro-batch,
    regardless of cluster size. The job stops after each batch and resumes from its checkpoint.
    """
    spark = table.sparkSession
    batched_df = table.withColumn("delivery", split_evenly(1) if cut is None else cut)
    options = {"maxBytesPerTrigger": None, "multiLine": file_format == "csv"}

    def write_batches(staging_dir: str) -> None:
        writer = batched_df.write.options(**sources.FORMAT_OPTIONS[file_format])
        writer.partitionBy("delivery").save(staging_dir, file_format)

    def read_stream(input_dir: str) -> DataFrame:
        return sources.stream_files(
            spark, input_dir, file_format, table.schema, **options
        )

    return _replay_batches(spark, write_batches, read_stream, start_job)


def replay_as_hourly_text(
    lines: DataFrame, start_job: JobStarter, column: str, cut: Column | None = None
) -> DataFrame:
    """Like :func:`replay`, but with plain text files partitioned by the hour of ``received_at``.

    The files contain only the non-null values of ``column``, so the job sees ``received_at``
    truncated to the hour.
    """
    spark = lines.sparkSession
    batched_df = lines.filter(col(column).isNotNull()).select(
        (split_evenly(1) if cut is None else cut).alias("delivery"),
        sources.hour_label(col("received_at")).alias("hour"),
        column,
    )

    def read_stream(input_dir: str) -> DataFrame:
        return sources.stream_lines(spark, input_dir, column, hourly_folders=True)

    return _replay_batches(
        spark,
        batched_df.write.partitionBy("delivery", "hour").text,
        read_stream,
        start_job,
    )
