"""A directory of named Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripflow.services import get_service


@dataclass(frozen=True)
class Dataset:
    """Tables stored as ``FOLDER/NAME.parquet``, each a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def trips(self, service: str) -> DataFrame:
        """Read a service's raw trips, with the month of each source file in ``file_month``."""
        return self.table(f"{get_service(service).name}_trips")

    def trips_by_service(self, *services: str) -> dict[str, DataFrame]:
        return {service: self.trips(service) for service in services}

    def zones(self) -> DataFrame:
        return self.table("taxi_zones")
