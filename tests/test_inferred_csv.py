"""Tests for CSV conversion with schema inference. All file contents are synthetic."""

import pytest

from tests.support import assert_rows, at, table, write_lines
from tripflow.sources.inferred_csv import convert_files, list_source_files


@pytest.fixture
def convert(spark, tmp_path):
    def run_conversion(**options):
        files = list_source_files(spark, str(tmp_path / "in"))
        return convert_files(
            spark, files, str(tmp_path / f"out{len(options)}"), **options
        )

    return run_conversion


def test_infers_types_from_sample_and_counts_type_mismatches(tmp_path, convert, caplog):
    lines = ["a.b,when,empty", "1,2021-01-01 00:00:00,", ",,", "1.5,,", "cut,short"]
    write_lines(tmp_path / "in" / "any +%.csv", *lines)
    (full_scan,), (sampled,) = convert(), convert(sample_lines=2)
    expected = [("a.b", "double"), ("when", "timestamp_ntz"), ("empty", "string")]
    assert full_scan.rows.dtypes == [*expected, ("source_file", "string")]
    assert full_scan.misfits == {"a.b": 1, "when": 1}
    assert_rows(sampled.rows.select("`a.b`"), [(1,), (None,), (None,), (None,)])
    assert sampled.misfits == {"a.b": 2, "when": 1}
    assert "do not fit their types" in caplog.text


def test_as_text_reads_strings_and_deduplicates_column_names(tmp_path, convert):
    write_lines(tmp_path / "in" / "a.csv.gz", 'n,"N",,source_file', '007,"1,5",,x')
    (converted,) = convert(as_text=True)
    assert converted.rows.columns == ["n", "N_2", "_3", "source_file_4", "source_file"]
    assert_rows(converted.rows, [("007", "1,5", None, "x", "a.csv.gz")])


def test_infers_schema_per_file_and_groups_output_by_schema(tmp_path, convert, caplog):
    contents = {
        "a.csv": "1",
        "b.csv": "2",
        "c.csv": "2021-01-01 00:00:00",
        "d.csv.tmp": "4",
    }
    for name, line in contents.items():
        write_lines(tmp_path / "in" / name, "value", line)
    write_lines(tmp_path / "in" / "e.csv", " ", "5")
    numeric_output, timestamp_output = convert()
    assert_rows(numeric_output.rows, [(1, "a.csv"), (2, "b.csv")])
    assert_rows(timestamp_output.rows, [(at("2021-01-01"), "c.csv")])
    assert "refused 2 files: d.csv.tmp, e.csv" in caplog.text
