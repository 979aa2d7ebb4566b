"""Define and run data quality tests for the dimensional model."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripflow.functions.trips import PAYMENT_TYPES
from tripflow.operators.quality import (
    AcceptedValues,
    DataTest,
    NotNull,
    Relationship,
    Unique,
    build_quality_report,
)

log = logging.getLogger(__name__)

MART_TOTAL_TEST = DataTest(
    "mart", "not_null_total", NotNull("revenue_monthly_total_amount")
)


def declared_tests(
    zones: DataFrame, payment_types: Sequence[int] = tuple(PAYMENT_TYPES)
) -> list[DataTest]:
    """Return five tests for each staging model (``green``, ``yellow``) and one for ``mart``."""
    staging_rules = {
        "unique_tripid": Unique("tripid"),
        "not_null_tripid": NotNull("tripid"),
        "pickup_location": Relationship("pickup_locationid", zones, "locationid"),
        "dropoff_location": Relationship("dropoff_locationid", zones, "locationid"),
        "payment_type": AcceptedValues("payment_type", payment_types),
    }
    error_severity_tests = {("green", "dropoff_location")}
    staging_tests = [
        DataTest(
            model,
            name,
            rule,
            "error" if (model, name) in error_severity_tests else "warn",
        )
        for model in ("green", "yellow")
        for name, rule in staging_rules.items()
    ]
    return [*staging_tests, MART_TOTAL_TEST]


@dataclass(frozen=True)
class DataTestResult:
    """A test run's report, whether any test has error status, and the row count per model."""

    report: DataFrame
    has_errors: bool
    row_counts: dict[str, int]


def run_tests(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataTestResult:
    """Run all tests without stopping on failure, and log each result."""
    report = build_quality_report(models, tests)
    arrow_report = report.toArrow()
    results = arrow_report.to_pylist()
    for result in results:
        level = logging.INFO if result["status"] == "pass" else logging.WARNING
        log.log(
            level, "%(model)s.%(test_name)s: %(status)s, %(failures)d failures", result
        )
    return DataTestResult(
        report=report.sparkSession.createDataFrame(arrow_report).drop("model_rows"),
        has_errors=any(result["status"] == "error" for result in results),
        row_counts={
            r["model"]: r["model_rows"] for r in results if r["model_rows"] is not None
        },
    )
