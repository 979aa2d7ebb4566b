"""Tests for catalog tables, databases, destinations and record writers."""

import json
from contextlib import contextmanager
from datetime import date, timedelta
from itertools import product
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql.functions import col

from tests.support import assert_rows, at, get_physical_plan, table
from tripflow import storage
from tripflow.functions.times import time_literal
from tripflow.session import temporary_settings
from tripflow.sources import catalog
from tripflow.sources.database import Database
from tripflow.sources.day_partitions import DayPartitionedTable
from tripflow.sources.destinations import Destination
from tripflow.sources.record_sink import folder_writer, send_records


@pytest.fixture
def database(spark) -> Database:
    return Database.of_session(spark)


@pytest.fixture
def name() -> str:
    return storage.unique_name("test")


def list_data_files(partitioned_table: DayPartitionedTable) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in partitioned_table.read().inputFiles()]


def test_external_table_cannot_replace_managed_table(spark, tmp_path, namespace):
    spark.range(1).write.saveAsTable(f"{namespace}.managed")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_external_table(spark, f"{namespace}.managed", str(tmp_path))


def test_table_data_persists_after_catalog_entry_is_dropped(spark, namespace):
    table_name = f"{namespace}.numbers"
    catalog.append_to_table(spark.range(2), table_name)
    spark.sql(f"DROP TABLE {table_name}")
    catalog.append_to_table(spark.range(1), table_name)
    assert_rows(spark.table(table_name), [(0,), (0,), (1,)])
    spark.sql(f"DROP TABLE {table_name}")
    assert_rows(catalog.replace_table(spark.range(5, 6), table_name), [(5,)])


def test_tables_are_stored_under_namespace_location(spark, tmp_path, name):
    catalog.create_namespace(spark, name, str(tmp_path / "with space"))
    catalog.replace_table(spark.range(1), f"{name}.numbers")
    table_dirs = {path.parent for path in tmp_path.rglob("*.parquet")}
    assert table_dirs == {tmp_path / "with space" / "numbers"}


def test_read_days_prunes_partitions_outside_date_range(spark, namespace):
    times = [
        at("2019-05-31 23:59"),
        at("2019-06-01 00:00"),
        at("2019-06-02 23:59"),
        None,
    ]
    df = table(spark, "time timestamp_ntz, vendor int", product(times, (2, 1, 2)))
    partitioned_table = DayPartitionedTable(
        spark, f"{namespace}.by_day", "time", ["vendor"]
    ).replace(df)
    assert len(list_data_files(partitioned_table)) == len(times)
    for path in list_data_files(partitioned_table):
        assert pq.ParquetFile(path).read()["vendor"].to_pylist() == [1, 2, 2]
        if "2019-06" not in path.parent.name:
            path.write_text("reading this as Parquet would fail")

    june_df = partitioned_table.read_days(date(2019, 6, 1), date(2019, 6, 2)).filter(
        col("vendor") == 1
    )
    assert "EqualTo(vendor,1)" in get_physical_plan(june_df)
    assert_rows(june_df.select("time"), [(times[1],), (times[2],)])


def test_clustering_enables_data_skipping_within_partition(spark, namespace):
    def count_scanned_rows(*cluster_by: str) -> int:
        df = spark.range(0, 200_000, 1, 1).select(
            (col("id") % 100).alias("vendor"), time_literal("2020-01-01").alias("time")
        )
        partitioned_table = DayPartitionedTable(
            spark, f"{namespace}.by_day", "time", cluster_by
        )
        with temporary_settings(spark, {"parquet.page.row.count.limit": "1000"}):
            filtered_df = (
                partitioned_table.replace(df).read().filter(col("vendor") == 50)
            )
        assert len(filtered_df.collect()) == 2000
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows("vendor") * 4 < count_scanned_rows()


def test_replacing_partitioned_table_drops_old_partitions(spark, namespace):
    partitioned_table = DayPartitionedTable(spark, f"{namespace}.by_day", "time")
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for day in ("2019-01-01", "2020-02-02"):
            partitioned_table.replace(table(spark, "time timestamp_ntz", [(at(day),)]))
    assert_rows(partitioned_table.partition_sizes(), [("by_day", date(2020, 2, 2), 1)])


def test_skewed_partition_is_written_by_multiple_tasks(spark, namespace):
    df = spark.range(0, 100_000, 1, 8).withColumn("time", time_literal("2020-01-01"))
    partitioned_table = DayPartitionedTable(
        spark, f"{namespace}.by_day", "time"
    ).replace(df)
    assert len(list_data_files(partitioned_table)) >= 4


def test_database_load_is_idempotent(spark, database, name):
    rows = [
        (at("2021-03-14 02:30:59.5"), "é"),
        (at("2021-01-01"), ""),
        (None, None),
        (None, None),
    ]
    for _ in range(2):
        assert (
            database.replace_table(
                table(spark, "time timestamp_ntz, x string", rows), name
            )
            == 4
        )
    assert_rows(database.query(f"SELECT * FROM {name}", split_on_times=["time"]), rows)


def test_partitioned_query_returns_each_row_exactly_once(spark, database, name):
    times = [
        None,
        *(at("2021-01-01") + timedelta(seconds=n / 2) for n in range(0, 120, 7)),
    ]
    rows = list(product(times, times))
    database.replace_table(table(spark, "a timestamp_ntz, b timestamp_ntz", rows), name)
    assert_rows(
        database.query(f"SELECT * FROM {name}", split_on_times=["a", "b"]), rows
    )


def test_failed_load_preserves_existing_table(spark, database, name):
    database.replace_table(table(spark, "x double", [(1.0,)]), name)
    with pytest.raises(Py4JJavaError):
        database.replace_table(
            table(spark, "x double", [(2.0,), (float("nan"),)]), name
        )
    assert_rows(database.query(f"SELECT * FROM {name}"), [(1.0,)])
    list_tables_sql = (
        f"SELECT tablename FROM sys.systables WHERE tablename LIKE '{name.upper()}%'"
    )
    assert database.query(list_tables_sql).count() == 1


def test_duplicates_from_task_retry_are_not_loaded_into_target_table(
    spark, database, name, monkeypatch
):
    original_insert = Database._insert

    def duplicate_first_insert(self, df, staging_table):
        monkeypatch.undo()
        original_insert(self, df, staging_table)
        original_insert(self, df, staging_table)

    monkeypatch.setattr(Database, "_insert", duplicate_first_insert)
    database.replace_table(spark.range(3), name)
    assert_rows(database.query(f"SELECT * FROM {name}"), [(0,), (1,), (2,)])


def test_database_rejects_chunk_size_above_limit(spark):
    with pytest.raises(ValueError, match="chunk_rows"):
        Database(spark, "jdbc:example", chunk_rows=100_001)


def test_rows_round_trip_through_catalog_and_jdbc_destinations(
    spark, database, namespace, name
):
    rows = [("a", at("2020-01-01")), (None, None)]
    for destination in (
        Destination(f"{namespace}.{name}"),
        Destination(name, "jdbc", {"url": database.url}),
    ):
        destination.replace(table(spark, "zone string, start timestamp_ntz", rows))
        assert_rows(destination.read(spark), rows)


def test_bulk_connector_options_include_table_and_staging_location():
    bigquery = Destination(
        "reports.revenue", "bigquery", staging_folder="example-bucket"
    )
    assert bigquery.connector_options() == {
        "table": "reports.revenue",
        "temporaryGcsBucket": "example-bucket",
    }
    redshift = Destination(
        "revenue", "redshift", {"url": "jdbc:example"}, "s3a://example/staging"
    )
    assert redshift.connector_options() == {
        "url": "jdbc:example",
        "dbtable": "revenue",
        "tempdir": "s3a://example/staging",
    }
    for kind, error_pattern in {
        "bigquery": "staging",
        "jdbc": "url",
        "tape": "unknown",
    }.items():
        with pytest.raises(ValueError, match=error_pattern):
            Destination("revenue", kind)


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it yields all rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, tmp_path, database, namespace, name
):
    df = fail_first_task_attempt(spark.range(0, 40, 1, 2))
    database.replace_table(df, name)
    catalog.append_to_table(df, f"{namespace}.{name}")
    send_records(df, folder_writer(spark, str(tmp_path)))
    for written_df in (
        database.query(f"SELECT * FROM {name}"),
        spark.table(f"{namespace}.{name}"),
        spark.read.json(str(tmp_path)),
    ):
        assert_rows(written_df, [(number,) for number in range(40)])


def test_record_writer_opens_and_closes_one_connection_per_task(spark, tmp_path):
    @contextmanager
    def connect():
        calls = []
        yield calls.append
        (tmp_path / uuid4().hex).write_text(json.dumps(calls))

    df = spark.range(0, 15, 1, 3).filter(col("id") < 10)
    send_records(df, connect, records_per_call=3)
    calls_per_connection = sorted(
        json.loads(path.read_text()) for path in tmp_path.iterdir()
    )
    assert [[len(call) for call in calls] for calls in calls_per_connection] == [
        [3, 2],
        [3, 2],
    ]
    assert calls_per_connection[0][0][0] == '{"id":0}'


def test_folder_writer_overwrites_output_file_on_task_rerun(spark, tmp_path):
    output_dir = str(tmp_path / "with space")
    writer = folder_writer(spark, output_dir)
    for _ in range(2):
        send_records(spark.range(0, 4, 1, 2), writer)
    assert_rows(spark.read.json(output_dir), [(0,), (1,), (2,), (3,)])
