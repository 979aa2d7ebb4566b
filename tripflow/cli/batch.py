"""Batch commands for source files, the data lake, the warehouse and the tip model."""

import inspect
import os
from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import SparkSession

from tripflow import storage
from tripflow.ml import features, tips
from tripflow.ml.linear_model import LinearModel
from tripflow.operators import csv_profile
from tripflow.operators.cleaning import PASSENGER_RULES
from tripflow.plans import discover_plans
from tripflow.services import SERVICES, month_labels
from tripflow.sources import catalog, destinations, inferred_csv
from tripflow.sources.database import Database
from tripflow.sources.lake import Lake
from tripflow.sources.line_archive import read_numbered_lines
from tripflow.warehouse import build, dashboard, loading, reports

ALL_MONTHS = tuple(range(1, 13))
MAX_DISPLAY_ROWS = 200

Compression = Literal["snappy", "gzip", "zstd"]
PassengerRule = Literal[*PASSENGER_RULES]


def parse_key_values(pairs: Sequence[str]) -> dict[str, str]:
    """Parse ``KEY=VALUE`` options, expanding ``$NAME`` environment variables (e.g. for secrets)."""
    return dict(os.path.expandvars(pair).split("=", 1) for pair in pairs)


def audit(spark: SparkSession, source: str, report: str) -> None:
    """Validate the file names and row structure of the CSV files in a folder."""
    findings = loading.audit_downloads(read_numbered_lines(spark, source), report)
    findings.files.orderBy("accepted", "file_name").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def infer_schema(
    spark: SparkSession, source: str, report: str, *, sample_lines: int = 1000
) -> None:
    """Infer and save CSV column types, from both the first lines and a full scan of each file."""
    types_df = csv_profile.infer_column_types(
        read_numbered_lines(spark, source), sample_lines
    )
    storage.save(types_df, report).orderBy("file_name", "field_no").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def convert(
    spark: SparkSession,
    source: str,
    lake: str,
    *,
    services: Sequence[str] = tuple(SERVICES),
    files_per_month: int | None = None,
    compression: Compression = "snappy",
    overwrite: bool = False,
    write_as_read: bool = False,
) -> None:
    """Convert trip CSV files into a typed Parquet lake."""
    target = Lake(spark, lake, compression, write_as_read)
    target.convert(source, services, files_per_month, overwrite)


def convert_inferred(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    as_text: bool = False,
    sample_lines: int | None = None,
) -> None:
    """Convert CSV files with headers to Parquet, inferring schemas and reporting cast failures."""
    files = inferred_csv.list_source_files(spark, source)
    for result in inferred_csv.convert_files(
        spark, files, output, as_text, sample_lines
    ):
        print(f"{result.folder}: {sum(result.misfits.values())} values did not fit")


def backfill(
    spark: SparkSession,
    source: str,
    lake: str,
    *,
    service: str,
    year: int,
    months: Sequence[int] = ALL_MONTHS,
    run: int = 1,
    compression: Compression = "gzip",
    write_as_read: bool = False,
) -> None:
    """Load or overwrite the selected months of one service in the lake."""
    Lake(spark, lake, compression, write_as_read).backfill(
        source, service, year, months, run
    )


def load_missing(
    spark: SparkSession,
    source: str,
    lake: str,
    *,
    services: Sequence[str] = tuple(SERVICES),
    run: int = 1,
    compression: Compression = "gzip",
    write_as_read: bool = False,
) -> None:
    """Incrementally load the months missing from the lake."""
    Lake(spark, lake, compression, write_as_read).load_missing(
        source, services, run=run
    )


def organize(
    spark: SparkSession,
    flat_folder: str,
    target: str,
    *,
    namespace: str,
    services: Sequence[str] = ("green", "yellow"),
) -> None:
    """Organize a flat folder of Parquet files into external and day-partitioned tables."""
    catalog.create_namespace(spark, namespace)
    loading.organize_files(spark, flat_folder, target, namespace, services)


def load_database(
    spark: SparkSession,
    source: str,
    *,
    url: str,
    table: str,
    service: str = "yellow",
    properties: Sequence[str] = (),
    passengers: PassengerRule = "raw",
    chunk_rows: int = Database.chunk_rows,
    from_lake: bool = False,
) -> None:
    """Overwrite a database table with a service's trips, read from CSV files or a lake.

    Properties are KEY=VALUE pairs for the connection, such as user=me 'password=$DB_PASSWORD'.
    """
    database = Database(spark, url, parse_key_values(properties), chunk_rows)
    cleaning_rule = PASSENGER_RULES[passengers]
    if from_lake:
        loading.trips_to_typed_table(
            Lake(spark, source).trips(service), database, table, cleaning_rule
        )
    else:
        loading.csv_to_database(source, service, database, table, cleaning_rule)


def append(
    spark: SparkSession,
    lake: str,
    *,
    namespace: str,
    service: str,
    year: int,
    months: Sequence[int] = ALL_MONTHS,
    passengers: PassengerRule = "raw",
) -> None:
    """Append the selected months from the lake to a service's warehouse table."""
    catalog.create_namespace(spark, namespace)
    labels = month_labels(year, months)
    cleaning_rule = PASSENGER_RULES[passengers]
    loading.append_months(Lake(spark, lake), service, labels, namespace, cleaning_rule)


def build_warehouse(
    spark: SparkSession,
    lake: str,
    zones_csv: str,
    *,
    namespace: str,
    select: Sequence[str] = tuple(build.MODEL_MATERIALIZATIONS),
    trial: bool = False,
) -> int:
    """Build and test the dimensional model. Exit with status 1 on a data test error."""
    green_df, yellow_df = map(Lake(spark, lake).trips, ("green", "yellow"))
    zones_df = build.read_zone_lookup(spark, zones_csv)
    catalog.create_namespace(spark, namespace)
    return int(
        build.build_warehouse(
            green_df, yellow_df, zones_df, namespace, select, trial
        ).has_errors
    )


def refresh_dashboard(
    spark: SparkSession, raw: str, zones_csv: str, lake: str, *, namespace: str
) -> int:
    """Ingest new taxi files and refresh the dashboard. Exit with status 1 on a data test error."""
    zones_df = build.read_zone_lookup(spark, zones_csv)
    catalog.create_namespace(spark, namespace)
    result = dashboard.refresh_dashboard(spark, raw, zones_df, lake, namespace)
    result.trips_per_service.show()
    return int(result.model.has_errors)


def revenue_report(
    spark: SparkSession, green_input: str, yellow_input: str, output: str
) -> None:
    """Write monthly revenue per zone and service as one Parquet file."""
    reports.write_revenue_report(spark, green_input, yellow_input, output)


def deliver_report(
    spark: SparkSession,
    green_input: str,
    yellow_input: str,
    table: str,
    *,
    kind: Literal[*destinations.DESTINATION_KINDS] = "catalog",
    options: Sequence[str] = (),
    staging_folder: str | None = None,
) -> None:
    """Overwrite a warehouse table with the monthly revenue report. Options are KEY=VALUE pairs."""
    green_df, yellow_df = (
        reports.read_month_folders(spark, p) for p in (green_input, yellow_input)
    )
    destination = destinations.Destination(
        table, kind, parse_key_values(options), staging_folder
    )
    reports.write_revenue_table(green_df, yellow_df, destination)


def report_from_csv(spark: SparkSession, raw: str, lake: str, report: str) -> None:
    """Load the taxi CSV files into a lake and write the monthly revenue report from it."""
    reports.build_report_from_csv(spark, raw, lake, report)


def compare_services(
    spark: SparkSession,
    lake: str,
    zones_csv: str,
    output: str,
    *,
    since: str = "2020-01-01",
) -> None:
    """Write a comparison of green and yellow revenue per hour and zone."""
    trips = {
        service: Lake(spark, lake).trips(service) for service in ("green", "yellow")
    }
    zones_df = build.read_zone_lookup(spark, zones_csv)
    reports.write_hourly_comparison(trips, zones_df, date.fromisoformat(since), output)


def train(spark: SparkSession, lake: str, model: str, *, trials: int = 0) -> None:
    """Fit and save the tip model, tuning its regularization parameters if --trials is nonzero."""
    yellow_df = Lake(spark, lake).trips("yellow")
    if trials:
        tuning_result = tips.tune_tip_model(yellow_df, trials)
        tuning_result.table(spark).show(trials)
        fitted_model = tuning_result.best.model
    else:
        fitted_model = tips.train_tip_model(yellow_df)
    fitted_model.save(spark, model)
    split_df = tips.split_trips(yellow_df)
    fitted_model.evaluate(
        split_df.filter(split_df[features.SPLIT_COLUMN] == features.EVAL)
    ).show()


def score(
    spark: SparkSession,
    lake: str,
    model: str,
    output: str,
    *,
    service: Literal["yellow", "green"] = "yellow",
    explain: bool = False,
) -> None:
    """Predict tips for all of a service's trips using a saved model."""
    saved_model = LinearModel.load(spark, model)
    features_df = tips.prepare_features(Lake(spark, lake).trips(service))
    storage.save(
        (
            saved_model.explain(features_df)
            if explain
            else saved_model.predict(features_df)
        ),
        output,
    )


def plans(_: SparkSession) -> None:
    """List the built-in plans."""
    for name, plan_function in discover_plans().items():
        print(f"{name}: {inspect.getdoc(plan_function)}")


def plan(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run a built-in plan on a folder of tables, and show or save the result."""
    if name not in discover_plans():
        raise ValueError(f"there is no plan {name!r}; the plans command lists them")
    result_df = discover_plans()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


COMMANDS = (
    audit,
    infer_schema,
    convert,
    convert_inferred,
    backfill,
    load_missing,
    organize,
    load_database,
    append,
    build_warehouse,
    refresh_dashboard,
    revenue_report,
    deliver_report,
    report_from_csv,
    compare_services,
    train,
    score,
    plans,
    plan,
)
