"""Convert CSV files with a header row to Parquet using schema inference."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    get,
    isnull,
    sort_array,
    struct,
    when,
)

from tripflow import storage
from tripflow.functions.fields import csv_value, split_csv
from tripflow.operators import csv_profile
from tripflow.operators.joins import lookup_join
from tripflow.session import map_concurrently
from tripflow.sources.text_files import data_lines, plain_path, read_lines

log = logging.getLogger(__name__)

CSV_SUFFIXES = (".csv", ".csv.gz")
SOURCE_COLUMN = "source_file"
_SENTINEL_LINE_NO = 1 << 62

Files = Mapping[str, Sequence[str]]
"""Maps each file name to its path, or to the paths of part files that each repeat its header."""


@dataclass(frozen=True)
class ConversionResult:
    """The output table for a group of files with the same header and inferred types.

    ``rows`` has a column for each header field, plus the file name in ``source_file``.
    ``misfits`` counts, per column, the values that failed to cast and were set to null.
    """

    folder: str
    rows: DataFrame
    types: list[str]
    misfits: dict[str, int]


def list_source_files(spark: SparkSession, source: str) -> Files:
    """List the files in a directory, non-recursively, or ``source`` itself if it is a file."""
    return {entry.name: [entry.path] for entry in storage.list_files(spark, source)}


def _read_lines_with_file_name(spark: SparkSession, files: Files) -> DataFrame:
    file_lookup = [
        {"path": path, "file_name": name}
        for name, paths in files.items()
        for path in paths
    ]
    lines_df = read_lines(spark, [entry["path"] for entry in file_lookup]).withColumn(
        "path", plain_path()
    )
    return lookup_join(
        lines_df, spark.createDataFrame(pa.Table.from_pylist(file_lookup)), ["path"]
    )


def _infer_layouts(lines_df: DataFrame, sample_lines: int | None) -> list[Row]:
    """Return each distinct combination of ``header`` and inferred ``types``, with its ``files``."""
    # Lines after a file's first split only need a line number that puts them outside any sample.
    numbered_df = lines_df.withColumn(
        "line_no", when(col("split") == 0, col("position")).otherwise(_SENTINEL_LINE_NO)
    )
    if sample_lines is not None:
        numbered_df = numbered_df.filter(col("line_no") <= 1 + sample_lines)
    fields = sort_array(collect_list(struct("field_no", "column_name", "full_type")))
    layouts_df = (
        csv_profile.infer_column_types(numbered_df)
        .groupBy("file_name")
        .agg(fields["column_name"].alias("header"), fields["full_type"].alias("types"))
        .groupBy("header", "types")
        .agg(sort_array(collect_list("file_name")).alias("files"))
    )
    return sorted(layouts_df.collect(), key=lambda layout: layout.files)


def _make_unique_column_names(header: Sequence[str]) -> list[str]:
    """Build column names from a header, appending the field number to empty or duplicate names."""
    names, used_names = [], {"", SOURCE_COLUMN}
    for field_no, name in enumerate(header, 1):
        while name.lower() in used_names:
            name = f"{name}_{field_no}"
        used_names.add(name.lower())
        names.append(name)
    return names


def _convert_layout(
    lines_df: DataFrame, layout: Row, output_dir: str
) -> ConversionResult:
    names = _make_unique_column_names(layout.header)
    records_df = data_lines(lines_df).select(
        "file_name", split_csv(col("raw_line")).alias("fields")
    )
    raw_values = [csv_value(get("fields", position)) for position in range(len(names))]
    typed_values = map(csv_profile.as_type, raw_values, layout.types)
    parsed_df = records_df.select(
        col("file_name").alias(SOURCE_COLUMN),
        *(
            raw_value.isNotNull().alias(f"filled_{n}")
            for n, raw_value in enumerate(raw_values)
        ),
        *(value.alias(f"_{n}") for n, value in enumerate(typed_values)),
    )
    cast_failures = (
        count_if(col(f"filled_{n}") & isnull(f"_{n}")) for n in range(len(names))
    )
    observation = Observation()
    typed_df = parsed_df.observe(
        observation, array(*cast_failures).alias("counts")
    ).select(*(col(f"_{n}").alias(name) for n, name in enumerate(names)), SOURCE_COLUMN)
    typed_df.write.partitionBy(SOURCE_COLUMN).parquet(output_dir)
    output_df = lines_df.sparkSession.read.schema(typed_df.schema).parquet(output_dir)
    failure_counts = {
        name: count for name, count in zip(names, observation.get["counts"]) if count
    }
    if failure_counts:
        log.warning(
            "values that do not fit their types are null in %s: %s",
            output_dir,
            failure_counts,
        )
    return ConversionResult(output_dir, output_df, layout.types, failure_counts)


def convert_files(
    spark: SparkSession,
    files: Files,
    target: str,
    as_text: bool = False,
    sample_lines: int | None = None,
) -> list[ConversionResult]:
    """Write each file's records to ``TARGET/layout-N/source_file=NAME``, which must not exist.

    A column is inferred as ``bigint``, ``double`` or ``timestamp`` if all its values in that file
    parse as that type, ignoring records whose field count differs from the header's. Otherwise, or
    if ``as_text`` is set, it is a string. ``sample_lines`` limits inference to that many lines from
    the start of each file. Files with an unsupported extension or a blank header are skipped with
    a warning.

    All files are profiled in one pass, and files with the same layout are written together.
    """
    csv_files = {
        name: paths for name, paths in files.items() if name.endswith(CSV_SUFFIXES)
    }
    sample_size = 0 if as_text else sample_lines
    layouts = (
        _infer_layouts(_read_lines_with_file_name(spark, csv_files), sample_size)
        if csv_files
        else []
    )
    if rejected_files := sorted(
        set(files).difference(*(layout.files for layout in layouts))
    ):
        log.warning(
            "refused %d files: %s", len(rejected_files), ", ".join(rejected_files)
        )

    def convert(index: int) -> ConversionResult:
        lines_df = _read_lines_with_file_name(
            spark, {name: files[name] for name in layouts[index].files}
        )
        return _convert_layout(lines_df, layouts[index], f"{target}/layout-{index + 1}")

    return map_concurrently(spark, convert, range(len(layouts)))
