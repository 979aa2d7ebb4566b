"""Build the dimensional model in a catalog namespace."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tripflow import storage
from tripflow.operators.unions import union_all
from tripflow.session import map_concurrently
from tripflow.sources import catalog, seeds
from tripflow.warehouse import models
from tripflow.warehouse.data_tests import DataTestResult, declared_tests, run_tests

log = logging.getLogger(__name__)

ZONE_LOOKUP = "taxi_zone_lookup"
STAGED_GREEN = "stg_green_tripdata"
STAGED_YELLOW = "stg_yellow_tripdata"
ZONES = "dim_zones"
FACT = "fact_trips"
MART = "dm_monthly_zone_revenue"

# Materialization of each model, listed in dependency order.
MODEL_MATERIALIZATIONS = {
    STAGED_GREEN: "view",
    STAGED_YELLOW: "view",
    ZONES: "table",
    FACT: "table",
    MART: "table",
}
TEST_RUN_ROW_LIMIT = 100

_MODEL_TEST_ALIASES = {STAGED_GREEN: "green", STAGED_YELLOW: "yellow", MART: "mart"}


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV, accepting either ``zone`` or ``zone_name`` as the name column."""
    lookup = seeds.read_seed(spark, path, {"locationid": "bigint"})
    renamed_df = lookup.toDF(*map(str.lower, lookup.columns)).withColumnRenamed(
        "zone", "zone_name"
    )
    return renamed_df.select("locationid", "borough", "zone_name", "service_zone")


@dataclass(frozen=True)
class BuildResult:
    """The models built by a run and their test results, if any."""

    models: dict[str, DataFrame]
    tests: DataTestResult | None

    @property
    def has_errors(self) -> bool:
        return self.tests is not None and self.tests.has_errors

    def summary(self) -> DataFrame:
        """Return one row per built model, with its materialization and row count."""
        row_counts = self.tests.row_counts if self.tests else {}

        def summarize(name: str) -> DataFrame:
            model, row_count = self.models[name], count("*")
            if _MODEL_TEST_ALIASES.get(name) in row_counts:
                # Reuse the count from the tests; recounting a view would rerun deduplication.
                model = model.sparkSession.range(1)
                row_count = lit(row_counts[_MODEL_TEST_ALIASES[name]])
            labels = lit(name).alias("model"), lit(MODEL_MATERIALIZATIONS[name]).alias(
                "materialized"
            )
            return model.select(*labels, row_count.cast("bigint").alias("row_count"))

        return union_all(map(summarize, self.models))


def build_warehouse(
    green: DataFrame,
    yellow: DataFrame,
    zone_lookup: DataFrame,
    namespace: str,
    select: Collection[str] = tuple(MODEL_MATERIALIZATIONS),
    trial: bool = False,
) -> BuildResult:
    """Build the selected models from raw trips and the zone lookup, then test them.

    Tables overwrite existing ones in ``namespace``; views are session-scoped. An unselected
    upstream table is reused if it exists and built otherwise. ``trial`` stages only the first
    100 trip ids of each service, for testing a change.

    Views rerun deduplication on every read, so each is materialized once into a temporary table
    shared by the fact table and the tests.
    """
    if not select or set(select) - set(MODEL_MATERIALIZATIONS):
        raise ValueError(f"select one or more of {', '.join(MODEL_MATERIALIZATIONS)}")
    spark = green.sparkSession
    row_limit = TEST_RUN_ROW_LIMIT if trial else None
    lookup = catalog.replace_table(zone_lookup, f"{namespace}.{ZONE_LOOKUP}")
    definitions = {
        STAGED_GREEN: lambda: models.stage_green(green, row_limit),
        STAGED_YELLOW: lambda: models.stage_yellow(yellow, row_limit),
        ZONES: lambda: models.dim_zones(lookup),
        FACT: lambda: models.fact_trips(
            get_or_build(STAGED_GREEN), get_or_build(STAGED_YELLOW), get_or_build(ZONES)
        ),
        MART: lambda: models.monthly_zone_revenue(get_or_build(FACT)),
    }
    built_models, materialized_models = {}, {}

    def get_or_build(name: str) -> DataFrame:
        table_name = f"{namespace}.{name}"
        if name in materialized_models:
            return materialized_models[name]
        if MODEL_MATERIALIZATIONS[name] == "view":
            built_models[name] = catalog.publish_view(definitions[name](), name)
            materialized_models[name] = storage.save(
                built_models[name], f"{temp_dir}/{name}"
            )
        elif name in select or not spark.catalog.tableExists(table_name):
            built_models[name] = materialized_models[name] = catalog.replace_table(
                definitions[name](), table_name
            )
        else:
            return spark.table(table_name)
        log.info("built %s as a %s", name, MODEL_MATERIALIZATIONS[name])
        return materialized_models[name]

    with storage.temporary_folder(spark, "staged") as temp_dir:
        for name in MODEL_MATERIALIZATIONS:
            if name in select:
                get_or_build(name)
        models_to_test = {
            alias: materialized_models[name]
            for name, alias in _MODEL_TEST_ALIASES.items()
            if name in materialized_models
        }
        tests = [
            test for test in declared_tests(lookup) if test.model in models_to_test
        ]
        return BuildResult(
            built_models, run_tests(models_to_test, tests) if tests else None
        )


def check_model(
    green: DataFrame, yellow: DataFrame, zone_lookup: DataFrame
) -> DataTestResult:
    """Run the declared data tests on the computed models without writing to the warehouse.

    Each service is deduplicated once, into a temporary table with only the columns the tests need.
    """
    spark = green.sparkSession
    tests = declared_tests(zone_lookup)
    staging_models = {
        "green": models.stage_green(green),
        "yellow": models.stage_yellow(yellow),
    }
    required_columns = {test.rule.column for test in tests} | {
        "pickup_datetime",
        "total_amount",
    }

    def materialize_required_columns(service: str) -> DataFrame:
        df = staging_models[service]
        path = f"{temp_dir}/{service}"
        df.select(
            [column for column in df.columns if column in required_columns]
        ).write.parquet(path)
        # Pruned columns are read back as null; no test depends on them.
        return spark.read.schema(df.schema).parquet(path)

    with storage.temporary_folder(spark, "staged") as temp_dir:
        pruned_models = dict(
            zip(
                staging_models,
                map_concurrently(spark, materialize_required_columns, staging_models),
            )
        )
        fact_df = models.fact_trips(
            **pruned_models, zones=models.dim_zones(zone_lookup)
        )
        return run_tests(
            {**pruned_models, "mart": models.monthly_zone_revenue(fact_df)}, tests
        )
