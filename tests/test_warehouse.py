"""Tests for the dimensional model, source table loading and revenue reports."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import udf

from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_rows,
    table,
    trips,
    write_lines,
)
from tripflow.plans import modelling
from tripflow.services import GREEN, YELLOW
from tripflow.sources.dataset import Dataset
from tripflow.warehouse import build, dashboard, models, reports

DEFAULT_TRIP = {
    "vendorid": 1,
    "pickup": "2020-01-05 10:00",
    "pulocationid": 1,
    "dolocationid": 2,
    "total_amount": 10.0,
}


@pytest.fixture
def zones(spark):
    return table(
        spark,
        "locationid bigint, borough string, zone_name string, service_zone string",
        [
            (1, "East", "Twin", "Boro Zone"),
            (2, "East", "Twin", None),
            (3, "Unknown", "NA", "N/A"),
        ],
    )


def test_staging_deduplicates_by_vendor_and_pickup_time(spark):
    rows = [
        DEFAULT_TRIP,
        DEFAULT_TRIP | {"total_amount": -10.0},
        DEFAULT_TRIP | {"vendorid": None},
    ]
    staged_df = models.stage_green(trips(spark, GREEN, rows))
    assert_rows(staged_df.select("total_amount", "ehail_fee"), [(Decimal(-10), None)])


def test_fact_table_drops_trips_with_unknown_pickup_or_dropoff_zone(spark, zones):
    overrides = [{}, {"pulocationid": 3}, {"dolocationid": 99}, {"dolocationid": None}]
    rows = [
        DEFAULT_TRIP | override | {"vendorid": vendor}
        for vendor, override in enumerate(overrides)
    ]
    green_df = trips(spark, GREEN, rows)
    yellow_df = trips(spark, YELLOW, rows)
    fact_df = models.fact_trips(
        models.stage_green(green_df), models.stage_yellow(yellow_df), zones
    )
    assert_rows(
        fact_df.select("service_type", "vendorid"), [("Green", 0), ("Yellow", 0)]
    )


def test_mart_groups_by_zone_name_and_report_by_location_id(spark, zones, namespace):
    green_df = trips(
        spark, GREEN, [DEFAULT_TRIP, DEFAULT_TRIP | {"vendorid": 2, "pulocationid": 2}]
    )
    yellow_df = trips(spark, YELLOW, [])
    result = build.build_warehouse(green_df, yellow_df, zones, namespace)
    mart_df = result.models[build.MART].select(
        "revenue_zone", "revenue_monthly_total_amount"
    )
    assert_rows(mart_df, [("Twin", Decimal(20))])
    assert not result.has_errors
    assert reports.revenue_report(green_df, yellow_df).count() == 2
    assert_rows(spark.sql("SELECT service_type FROM taxi_trips"), [("green",)] * 2)


def test_build_runs_all_data_tests_and_distinguishes_errors_from_warnings(
    spark, zones, namespace
):
    unmatched_rows = [DEFAULT_TRIP | {"dolocationid": 99}]
    for green_rows, yellow_rows, is_error in (
        ([], unmatched_rows, False),
        (unmatched_rows, [], True),
    ):
        raw_dfs = trips(spark, GREEN, green_rows), trips(spark, YELLOW, yellow_rows)
        result = build.build_warehouse(*raw_dfs, zones, namespace)
        assert result.has_errors == is_error
        assert result.tests.report.count() == 11


def test_model_selection_builds_missing_dependencies_and_reuses_existing(
    spark, zones, namespace
):
    raw_dfs = trips(spark, GREEN, [DEFAULT_TRIP]), trips(spark, YELLOW, [DEFAULT_TRIP])
    first_build = build.build_warehouse(*raw_dfs, zones, namespace, [build.MART])
    assert list(first_build.models) == list(build.MODEL_MATERIALIZATIONS)
    second_build = build.build_warehouse(*raw_dfs, zones, namespace, [build.MART])
    assert_rows(second_build.summary(), [(build.MART, "table", 2)])
    with pytest.raises(ValueError, match="select one or more"):
        build.build_warehouse(*raw_dfs, zones, namespace, ["absent"])


@pytest.mark.parametrize("builds", [True, False], ids=["build", "tests_only"])
def test_each_service_is_deduplicated_once(
    spark, zones, namespace, monkeypatch, builds
):
    output_row_count = spark.sparkContext.accumulator(0)
    deduplicate = models.first_per_key
    count_row = udf(
        lambda _: output_row_count.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        models,
        "first_per_key",
        lambda *args: deduplicate(*args).filter(count_row("vendorid")),
    )
    raw_dfs = trips(spark, GREEN, [DEFAULT_TRIP] * 2), trips(
        spark, YELLOW, [DEFAULT_TRIP] * 2
    )
    if builds:
        collect_rows(build.build_warehouse(*raw_dfs, zones, namespace).summary())
    else:
        collect_rows(build.check_model(*raw_dfs, zones).report)
    assert output_row_count.value == 2


def test_incremental_dashboard_refresh_is_complete_and_idempotent(
    spark, zones, namespace, tmp_path
):
    def refresh():
        raw_path = str(tmp_path / "raw")
        lake_path = str(tmp_path / "lake")
        return dashboard.refresh_dashboard(spark, raw_path, zones, lake_path, namespace)

    january, february = (f"1,2021-0{month}-05 10:00:00,,,,,,1,2" for month in (1, 2))
    write_lines(
        tmp_path / "raw" / "yellow_tripdata_2021-01.csv",
        "header",
        january,
        "1,,,,,,,1,2",
    )
    assert refresh().trips_per_month.count() == 2
    write_lines(
        tmp_path / "raw" / "yellow_tripdata_2021-02.csv.gz", "header", january, february
    )
    write_lines(
        tmp_path / "raw" / "green_tripdata_2021-02.csv",
        "header",
        "1,,,,,1,2",
        "2,,,,,1,3",
    )
    for _ in range(2):
        tiles = refresh()
    months = [("Yellow", date(2021, 1, 1)), ("Yellow", date(2021, 2, 1))]
    months += [("Yellow", None), ("Green", None)]
    assert_rows(tiles.trips_per_month, [(*month, 1, 0.25) for month in months])
    assert_rows(tiles.trips_per_service, [("Yellow", 3, 0.75), ("Green", 1, 0.25)])
    assert spark.table(f"{namespace}.yellow_tripdata").count() == 4
    assert tiles.model.tests.report.count() == 11


def test_trial_build_stages_first_100_trip_ids(spark, zones, namespace):
    green_df = trips(
        spark, GREEN, [DEFAULT_TRIP | {"vendorid": vendor} for vendor in range(150)]
    )
    build.build_warehouse(
        green_df, green_df, zones, namespace, [build.STAGED_GREEN], trial=True
    )
    all_ids = sorted(collect_rows(models.stage_green(green_df).select("tripid")))
    assert_rows(spark.table(build.STAGED_GREEN).select("tripid"), all_ids[:100])


def test_mart_shuffles_only_for_deduplication_and_aggregation(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    green_df = models.stage_green(dataset.trips("green"))
    yellow_df = models.stage_yellow(dataset.trips("yellow"))
    plan = get_physical_plan(
        models.monthly_zone_revenue(
            models.fact_trips(green_df, yellow_df, dataset.zones())
        )
    )
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("BroadcastHashJoin") == 2
    assert "Python" not in plan


def test_staging_limits_rows_per_key_before_shuffle(spark, data_dir):
    pre_shuffle_plan = get_physical_plan(
        modelling.stage_yellow_trips(spark, data_dir)
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert "PushedFilters: [IsNotNull(vendorid)]" in pre_shuffle_plan


def test_report_reads_month_folders_and_overwrites_single_output_file(spark, tmp_path):
    for service in (GREEN, YELLOW):
        for month in ("2020/01", "2020/02", "2021/01"):
            trips(spark, service, [DEFAULT_TRIP]).write.parquet(
                str(tmp_path / service.name / month)
            )
    input_paths = str(tmp_path / "green" / "2020"), str(
        tmp_path / "yellow" / "*" / "01"
    )
    for _ in range(2):
        report_df = reports.write_revenue_report(
            spark, *input_paths, str(tmp_path / "report")
        )
    totals_df = report_df.select("service_type", "revenue_monthly_total_amount")
    assert_rows(totals_df, [("green", 20.0), ("yellow", 20.0)])
    assert len(list(tmp_path.glob("report/*.parquet"))) == 1
