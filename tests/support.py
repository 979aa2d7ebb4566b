"""Test helpers for building small DataFrames and comparing results."""

import gzip
import math
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.services import Service, to_ddl
from tripflow.streaming.job import StreamJob
from tripflow.streaming.sources import stream_files


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _to_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def trips(spark: SparkSession, service: Service, rows: Iterable[dict]) -> DataFrame:
    """Create raw trips, parsing ``pickup`` and ``dropoff`` into the service's timestamp columns."""

    def to_raw_record(row: dict) -> dict:
        timestamps = {
            getattr(service, key): at(row[key])
            for key in ("pickup", "dropoff")
            if key in row
        }
        return {"file_month": "2020-01", **row, **timestamps}

    return table(
        spark,
        to_ddl({**service.columns, "file_month": "string"}),
        map(to_raw_record, rows),
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return _to_tuples(df.toArrow())


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{actual[:20]} != {expected[:20]}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows(df, _to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def evaluate(
    spark: SparkSession, data_type: str, values: list, column_fn: Callable
) -> list:
    """Apply a column function to values of the given data type, preserving their order."""
    input_df = table(spark, f"value {data_type}", [(value,) for value in values])
    return [
        row[0] for row in collect_rows(input_df.select(column_fn(input_df["value"])))
    ]


def write_lines(path: Path, *lines: str) -> None:
    """Write lines to a text file, gzip-compressed if the path ends in ``.gz``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


class StreamingJobHarness:
    """Feeds a streaming job one batch at a time, stopping and restarting it between batches."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: str, start: Callable = None
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.start = start
        (folder / "inbox").mkdir(parents=True)

    def stream(self) -> DataFrame:
        return stream_files(
            self.spark, str(self.folder / "inbox"), "parquet", self.schema
        )

    def deliver(self, *rows: tuple | dict) -> None:
        staging_path = self.folder / "delivery"
        pq.write_table(_to_arrow_table(self.schema, rows), staging_path)
        staging_path.rename(self.folder / "inbox" / f"{uuid.uuid4().hex}.parquet")

    def run(self, *rows: tuple | dict):
        """Write the input rows, run the job until they are processed, and return ``start``'s result."""
        if rows:
            self.deliver(*rows)
        settings = {"spark.sql.shuffle.partitions": "2"}
        with StreamJob(
            self.spark, str(self.folder / "job"), settings=settings
        ) as self.job:
            result = self.start(self.job, self.stream())
            self.job.wait()
        return result

    def live_job(self) -> StreamJob:
        return StreamJob(self.spark, str(self.folder / "job"), interval="0 seconds")

    def crash_before_last_commit(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash after writing the last batch."""
        for commits_dir in self.folder.glob("job/checkpoints/*/commits"):
            last_batch_id = max(
                int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
