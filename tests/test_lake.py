"""Tests for loading trip files into the data lake. All file contents are synthetic."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows, at, get_physical_plan, table, write_lines
from tripflow.session import temporary_settings
from tripflow.sources.lake import COMPLETE_MARKER, Lake, MonthLoadResult

RAW_LINE_SCHEMA = "file_name string, line_no bigint, raw_line string"


@pytest.fixture
def raw(tmp_path) -> Path:
    raw_dir = tmp_path / "raw"
    write_lines(
        raw_dir / "yellow_tripdata_2021-01.csv",
        "header",
        *["1,2021-02-03 04:05:06"] * 9,
    )
    write_lines(raw_dir / "yellow_tripdata_2021-02_[a].csv.gz", "header", "2", "", "3")
    write_lines(raw_dir / "yellow_tripdata_2021-02.csv.tmp", "header", "4")
    write_lines(raw_dir / "fhv_tripdata_2021-01.csv", "header", '"B1,B2"')
    return raw_dir


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), "gzip")


def list_month_files(lake: Lake, month: str) -> set[Path]:
    return set(Path(lake.month_folder("yellow", month)).glob("*.parquet"))


def test_trips_are_partitioned_by_source_file_month(raw, lake):
    lake.convert(str(raw), ["yellow"])
    january_df = lake.trips("yellow").filter(col("file_month") == "2021-01")
    assert_rows(
        january_df.select("tpep_pickup_datetime"), [(at("2021-02-03 04:05:06"),)] * 9
    )
    assert "DataFilters: []" in get_physical_plan(january_df)
    assert "PartitionFilters: []" not in get_physical_plan(january_df)


def test_files_per_month_is_exact_even_for_identical_rows(raw, lake):
    lake.convert(str(raw), ["yellow"])
    assert len(list_month_files(lake, "2021-01")) == 4
    assert all(
        path.name.endswith(".gz.parquet") for path in list_month_files(lake, "2021-01")
    )
    lake.convert(str(raw), ["yellow"], files_per_month=7, overwrite=True)
    assert len(list_month_files(lake, "2021-01")) == 7
    assert lake.trips("yellow").count() == 11


@pytest.mark.parametrize(
    ("service", "files"), [("yellow", 4), ("fhv", 12), ("fhvhv", 24)]
)
def test_single_gzip_file_is_repartitioned_to_default_file_count(
    lake, tmp_path, service, files
):
    source = tmp_path / f"{service}_tripdata_2021-03.csv.gz"
    write_lines(source, "header", *["1,2021-03-03 04:05:06"] * 30_000)
    assert lake.convert(str(source)) == [MonthLoadResult(service, "2021-03", 30_000)]
    assert (
        len(list(Path(lake.month_folder(service, "2021-03")).glob("*.parquet")))
        == files
    )


@pytest.mark.parametrize(("write_as_read", "files"), [(False, 4), (True, 10)])
def test_input_partitioning_is_preserved_only_when_enabled(
    spark, tmp_path, write_as_read, files
):
    source = tmp_path / "yellow_tripdata_2021-03.csv"
    write_lines(source, "header", *["1,2021-03-03 04:05:06"] * 450)
    lake = Lake(spark, str(tmp_path / "lake"), write_as_read=write_as_read)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert lake.convert(str(source)) == [MonthLoadResult("yellow", "2021-03", 450)]
    assert len(list_month_files(lake, "2021-03")) == files


def test_convert_fails_before_writing_if_month_exists(raw, lake):
    lake.convert(str(raw), ["yellow"])
    with pytest.raises(FileExistsError):
        lake.convert(str(raw), ["fhv", "yellow"])
    assert lake.trips("fhv").isEmpty()


def test_overwrite_preserves_months_without_source_files(raw, lake):
    lake.convert(str(raw), ["yellow"])
    lake.convert(str(raw / "yellow_tripdata_2021-01.csv"), overwrite=True, run=2)
    assert_rows(
        lake.inventory(), [("yellow", "2021-01", 9, 2), ("yellow", "2021-02", 2, 1)]
    )


def test_backfill_replaces_only_the_requested_months(raw, lake):
    lake.load_missing(str(raw))
    january_files = list_month_files(lake, "2021-01")
    write_lines(raw / "yellow_tripdata_2021-02_b.csv", "header", "5")
    assert lake.backfill(str(raw), "yellow", 2021, [2, 3], 2) == [
        MonthLoadResult("yellow", "2021-02", 3)
    ]
    assert list_month_files(lake, "2021-01") == january_files
    assert_rows(
        lake.inventory(),
        [
            ("yellow", "2021-01", 9, 1),
            ("yellow", "2021-02", 3, 2),
            ("fhv", "2021-01", 1, 1),
        ],
    )


def test_backfill_from_header_only_file_removes_existing_rows(raw, lake):
    lake.load_missing(str(raw), ["yellow"])
    write_lines(raw / "yellow_tripdata_2021-01.csv", "header")
    assert lake.backfill(str(raw), "yellow", 2021, [1]) == [
        MonthLoadResult("yellow", "2021-01", 0)
    ]
    assert lake.complete_months("yellow") == {"2021-01", "2021-02"}


def test_load_missing_skips_complete_months_and_reloads_partial_writes(raw, lake):
    lake.load_missing(str(raw), ["yellow"])
    Path(lake.month_folder("yellow", "2021-01"), COMPLETE_MARKER).unlink()
    list_month_files(lake, "2021-01").pop().unlink()
    assert_rows(lake.inventory(), [("yellow", "2021-02", 2, 1)])
    (raw / "yellow_tripdata_2021-02_[a].csv.gz").write_text(
        "reading this as gzip would fail"
    )
    results = lake.load_missing(str(raw), ["yellow"])
    assert results == [
        MonthLoadResult("yellow", "2021-02", None),
        MonthLoadResult("yellow", "2021-01", 9),
    ]
