"""File and directory utilities for any file system accessible to the Spark session."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Spark's Parquet output: part files, success marker, checksums, and staging left by an aborted write.
_OUTPUT_FILE_PATTERN = re.compile(r"part-.*\.parquet|_SUCCESS|\..*\.crc|_temporary")


@dataclass(frozen=True)
class FileEntry:
    """A file or directory in a listing."""

    path: str
    size: int
    modified_ms: int
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_sorted_entries(statuses) -> list[FileEntry]:
    entries = (
        FileEntry(
            s.getPath().toString(), s.getLen(), s.getModificationTime(), s.isDirectory()
        )
        for s in statuses or ()
    )
    return sorted(entries, key=lambda entry: entry.path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark resolves it."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and directories that match a glob pattern, sorted by path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return _to_sorted_entries(file_system.globStatus(hadoop_path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def list_files(spark: SparkSession, source: str) -> list[FileEntry]:
    """List the files in a directory, non-recursively, or ``source`` itself if it is a file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, source)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(source)
    return [
        entry
        for entry in _to_sorted_entries(file_system.listStatus(hadoop_path))
        if not entry.is_folder
    ]


def create_directory(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. An existing target is never overwritten."""
    file_system, source_path = _get_filesystem_and_path(spark, source)
    target_path = spark._jvm.org.apache.hadoop.fs.Path(target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small metadata file, such as a marker or a manifest."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text_file`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def unique_name(prefix: str) -> str:
    """Return a directory or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def unique_path(parent_dir: str, prefix: str) -> str:
    return f"{parent_dir.rstrip('/')}/{unique_name(prefix)}"


@cache
def _process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tripflow-", ignore_cleanup_errors=True)


def get_local_temp_dir() -> str:
    """Return a local temporary directory that exists for the lifetime of the process."""
    return _process_temp_dir().name


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder for intermediate data, which ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    if (
        root := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder shared by the cluster"
        )
    return f"file:{get_local_temp_dir()}"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a new, empty directory that is accessible to all executors."""
    return create_directory(spark, unique_path(get_shared_dir(spark), purpose))


@contextmanager
def temporary_folder(
    spark: SparkSession, purpose: str, inside: str | None = None
) -> Iterator[str]:
    """Create a subdirectory, in the shared directory by default, and delete only it on exit."""
    temp_dir = create_directory(
        spark, unique_path(inside or get_shared_dir(spark), purpose)
    )
    try:
        yield temp_dir
    finally:
        file_system, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
        file_system.delete(hadoop_path, True)


def save(rows: DataFrame, path: str, mode: str = "error", **options: str) -> DataFrame:
    """Write rows as Parquet to a new path and read them back, truncating the lineage."""
    rows.write.mode(mode).options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def overwrite_output(rows: DataFrame, path: str) -> DataFrame:
    """Like :func:`save`, but overwrite the output of the previous run.

    Spark's overwrite mode deletes everything at the path. To protect a data lake, a downloads
    directory or a home directory, this raises ``FileExistsError`` if the path contains anything
    other than unpartitioned Parquet output.
    """
    spark = rows.sparkSession
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    for entry in _to_sorted_entries(
        file_system.listStatus(hadoop_path) if exists(spark, path) else None
    ):
        if not _OUTPUT_FILE_PATTERN.fullmatch(entry.name):
            raise FileExistsError(f"{path} is no earlier output: it holds {entry.name}")
    return save(rows, path, "overwrite")
