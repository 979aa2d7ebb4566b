"""Write results to a configurable warehouse destination."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tripflow.sources import catalog
from tripflow.sources.database import Database


@dataclass(frozen=True)
class Connector:
    """A Spark data source and its option names for the table and the staging location."""

    source: str
    table_option: str
    staging_option: str


# Each of these requires its connector JAR on the classpath.
CONNECTORS = {
    "bigquery": Connector("bigquery", "table", "temporaryGcsBucket"),
    "redshift": Connector(
        "io.github.spark_redshift_community.spark.redshift", "dbtable", "tempdir"
    ),
}
DESTINATION_KINDS = ("catalog", "jdbc", *CONNECTORS)


@dataclass(frozen=True)
class Destination:
    """A target table in a warehouse.

    ``catalog`` is a table in the Spark session catalog. ``jdbc`` requires a ``url`` option.
    ``bigquery`` and ``redshift`` bulk load through ``staging_folder``.
    """

    table: str
    kind: str = "catalog"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    staging_folder: str | None = None

    def __post_init__(self):
        if self.kind not in DESTINATION_KINDS:
            raise ValueError(
                f"unknown kind {self.kind!r}; expected one of {', '.join(DESTINATION_KINDS)}"
            )
        if self.kind in ("jdbc", "redshift") and "url" not in self.options:
            raise ValueError(f"a {self.kind} destination needs a url option")
        if self.kind in CONNECTORS and not self.staging_folder:
            raise ValueError(f"a {self.kind} destination needs a staging folder")

    def connector_options(self) -> dict[str, str]:
        connector = CONNECTORS[self.kind]
        overrides = {
            connector.table_option: self.table,
            connector.staging_option: self.staging_folder,
        }
        return {**self.options, **overrides}

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with the DataFrame."""
        if self.kind == "catalog":
            catalog.replace_table(df, self.table, **self.options)
        elif self.kind == "jdbc":
            self._database(df.sparkSession).replace_table(df, self.table)
        else:
            writer = df.write.format(CONNECTORS[self.kind].source).mode("overwrite")
            writer.options(**self.connector_options()).save()

    def read(self, spark: SparkSession) -> DataFrame:
        if self.kind == "catalog":
            return spark.table(self.table)
        if self.kind == "jdbc":
            return self._database(spark).query(f"SELECT * FROM {self.table}")
        reader = spark.read.format(CONNECTORS[self.kind].source)
        return reader.options(**self.connector_options()).load()

    def _database(self, spark: SparkSession) -> Database:
        properties = dict(self.options)
        return Database(spark, properties.pop("url"), properties)
