"""File-based streaming sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    replace,
    substring_index,
)
from pyspark.sql.types import StructType

from tripflow import storage
from tripflow.functions.times import to_wall_clock
from tripflow.services import TIMESTAMP_TYPE

BYTES_PER_CORE_AND_BATCH = 256 << 20

# Text formats preserve microseconds, whitespace and backslashes. CSV files have no header.
_TIMES = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}
FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": _TIMES,
    "csv": {
        **_TIMES,
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit per batch: enough to use every core, regardless of backlog."""
    return BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism


def stream_files(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    **options: object,
) -> DataFrame:
    """Stream existing and newly arriving files from a directory and its subdirectories.

    Set an option to None to remove its default.
    """
    defaults = {
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": get_max_batch_bytes(spark),
        # By default, Spark skips files over a week older than the newest one it has seen.
        "maxFileAge": "36500d",
    }
    reader_options = defaults | FORMAT_OPTIONS[file_format] | options
    reader = spark.readStream.options(
        **{k: v for k, v in reader_options.items() if v is not None}
    )
    return reader.format(file_format).schema(schema).load(folder)


def hour_label(timestamp: Column) -> Column:
    """Format a timestamp as an hourly partition value, as in ``hour=2021-03-01T20``."""
    return replace(
        substring_index(timestamp.cast("string"), ":", 1), lit(" "), lit("T")
    )


def stream_lines(
    spark: SparkSession, folder: str, column: str, hourly_folders: bool = False
) -> DataFrame:
    """Stream lines from text files, split on LF, CR or CRLF, with a ``received_at`` column.

    ``received_at`` is the file's modification time or, with ``hourly_folders``, is parsed from
    the :func:`hour_label` of the file's parent directory.
    """
    if hourly_folders:
        partition_hour = regexp_extract(
            "_metadata.file_path", r"/hour=([^/]+)/[^/]+$", 1
        )
        received_at = concat(partition_hour, lit(":00:00")).try_cast(TIMESTAMP_TYPE)
    else:
        received_at = to_wall_clock(col("_metadata.file_modification_time"))
    lines = stream_files(spark, folder, "text", "value string")
    return lines.select(received_at.alias("received_at"), col("value").alias(column))


def stream_table(spark: SparkSession, path: str) -> DataFrame:
    """Stream a Parquet file or directory in place. Row order is not guaranteed."""
    schema = spark.read.parquet(path).schema
    if not storage.is_folder(spark, path):
        # File streams require a directory or glob, so build a glob that matches only this file.
        parent_dir, _, file_name = storage.absolute_path(spark, path).rpartition("/")
        path = f"{storage.escape_glob(parent_dir)}/{{{storage.escape_glob(file_name)}}}"
    return stream_files(spark, path, "parquet", schema, recursiveFileLookup="false")
