"""Helpers for managing tables and views in the session catalog."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow import storage


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> str:
    """Create a namespace if it does not exist. Its tables are stored under ``location``."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
    if location:
        statement += " LOCATION :location"
    spark.sql(statement, {"name": name, "location": location})
    return name


def create_scratch_namespace(spark: SparkSession, prefix: str) -> str:
    """Create a new, empty namespace backed by a scratch directory."""
    scratch_dir = storage.create_scratch_dir(spark, prefix)
    return create_namespace(spark, scratch_dir.rsplit("/", 1)[-1], scratch_dir)


def register_external_table(
    spark: SparkSession,
    table: str,
    location: str,
    file_format: str = "parquet",
    schema: str | None = None,
    **options: str,
) -> DataFrame:
    """Register files in place as an external table. Dropping the table leaves them intact.

    An existing external table with the same name is replaced. If ``schema`` is omitted, it is
    inferred from the files.
    """
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(?)", [table])
    parsed_schema = StructType.fromDDL(schema) if schema else None
    location = storage.absolute_path(spark, location)
    return spark.catalog.createTable(
        table, location, file_format, parsed_schema, **options
    )


def _storage_options(spark: SparkSession, table: str) -> dict[str, str]:
    """Return an explicit ``path`` option if the table is in the in-memory catalog.

    Without a metastore, data files outlive the process but table metadata does not, and Spark
    refuses to create a managed table over the files left by a previous run.
    """
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        return {}
    namespace, _, name = table.rpartition(".")
    database = spark.catalog.getDatabase(namespace or spark.catalog.currentDatabase())
    if database.catalog != "spark_catalog":
        return {}
    return {"path": f"{unquote(database.locationUri)}/{name.lower()}"}


def replace_table(
    rows: DataFrame, table: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Create or overwrite a table from a DataFrame and return the saved table."""
    options = _storage_options(rows.sparkSession, table) | options
    options["partitionOverwriteMode"] = "static"
    rows.write.saveAsTable(table, "parquet", "overwrite", list(partition_by), **options)
    return rows.sparkSession.table(table)


def ensure_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Return a table, creating it first if it does not exist."""
    if not spark.catalog.tableExists(table):
        options = _storage_options(spark, table)
        if options:
            storage.create_directory(spark, options["path"])
        spark.catalog.createTable(table, source="parquet", schema=schema, **options)
    return spark.table(table)


def append_to_table(rows: DataFrame, table: str) -> None:
    """Append rows to a table, matching columns by name and creating the table if needed."""
    ensure_table(rows.sparkSession, table, rows.schema)
    rows.write.saveAsTable(table, "parquet", "append")


def publish_view(rows: DataFrame, view: str) -> DataFrame:
    """Register a DataFrame as a session-scoped temporary view without materializing it."""
    rows.createOrReplaceTempView(view)
    return rows
