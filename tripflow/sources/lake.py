"""The Parquet data lake: typed trips partitioned by service, year and month."""

import logging
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    split,
)

from tripflow import storage
from tripflow.operators.placement import repartition_to_assigned_tasks
from tripflow.operators.unions import union_services
from tripflow.services import SERVICES, month_labels, get_service, to_ddl
from tripflow.session import create_empty_dataframe, map_concurrently
from tripflow.sources.trip_files import (
    TripFile,
    find_trip_files,
    parse_trips,
    read_trip_lines,
)

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class MonthLoadResult:
    """The result of loading one month. ``rows`` is None if the month was skipped."""

    service: str
    month: str
    rows: int | None


def count_rows_per_month(trips_df: DataFrame) -> dict[str, int]:
    """Count trips by ``file_month``. The result is sorted and has one entry per calendar month."""
    return dict(sorted(trips_df.groupBy("file_month").count().collect()))


def _repartition_by_month(
    lines_df: DataFrame, months: Sequence[str], tasks_per_month: int
) -> DataFrame:
    """Distribute each month's lines evenly across ``tasks_per_month`` dedicated tasks."""
    task_ids = {
        month: range(n * tasks_per_month, (n + 1) * tasks_per_month)
        for n, month in enumerate(months)
    }
    # Salt by a line's position in its file: it is stable on retry and spreads duplicate lines too.
    return repartition_to_assigned_tasks(
        lines_df, col("file_month"), task_ids, monotonically_increasing_id()
    )


@dataclass(frozen=True)
class Lake:
    """Trips stored as ``ROOT/SERVICE/year=YYYY/month=MM``.

    Trips are partitioned by the month of their source file, regardless of their timestamps, and
    ``load_run`` records the run that wrote them. A month is considered complete only once it has a
    marker file, which is written after its data is committed.

    Each month is written as its service's default number of files, regardless of size. Lines are
    repartitioned before parsing, so even a single gzip file is parsed by that many tasks.
    ``write_as_read`` skips the shuffle and writes one file per read task, which suits very large
    uncompressed files.
    """

    spark: SparkSession
    root: str
    compression: str = "snappy"
    write_as_read: bool = False

    def service_folder(self, service: str) -> str:
        return f"{self.root}/{get_service(service).name}"

    def month_folder(self, service: str, month: str) -> str:
        return "{}/year={}/month={}".format(
            self.service_folder(service), *month.split("-")
        )

    def complete_months(self, service: str) -> set[str]:
        """Return the ``YYYY-MM`` labels of a service's fully written months."""
        return self._months_with(service, COMPLETE_MARKER)

    def trips(self, service: str) -> DataFrame:
        """Read a service's trips from complete months. Filters on ``file_month`` prune partitions."""
        return self._stored(service).drop("load_run")

    def inventory(self, services: Collection[str] = tuple(SERVICES)) -> DataFrame:
        """Return the row count and load run for each service and non-empty month."""
        trips_df = union_services(
            {name: self._stored(name) for name in services}, common_only=True
        )
        return trips_df.groupBy("service", "file_month").agg(
            count("*").alias("row_count"), F.max("load_run").alias("written_by_run")
        )

    def convert(
        self,
        source: str,
        services: Collection[str] = tuple(SERVICES),
        files_per_month: int | None = None,
        overwrite: bool = False,
        run: int = 1,
    ) -> list[MonthLoadResult]:
        """Convert all CSV files for the given services to Parquet.

        Unless ``overwrite`` is set, raises ``FileExistsError`` before writing anything if a month
        already exists in the lake. Months that have no file in ``source`` are never modified.
        """
        files = find_trip_files(self.spark, source, services)
        if not overwrite:
            for partition_dir in sorted(
                {self.month_folder(file.service, file.month) for file in files}
            ):
                if storage.exists(self.spark, partition_dir):
                    raise FileExistsError(partition_dir)
        return self._load(files, run, files_per_month)

    def backfill(
        self,
        source: str,
        service: str,
        year: int,
        months: Collection[int],
        run: int = 1,
    ) -> list[MonthLoadResult]:
        """Load or overwrite the given months, leaving all other partitions untouched."""
        requested_months = month_labels(year, months)
        files = find_trip_files(self.spark, source, [service], requested_months)
        for month in sorted(set(requested_months) - {file.month for file in files}):
            log.warning("%s %s has no source file and stays as it is", service, month)
        return self._load(files, run)

    def load_missing(
        self,
        source: str,
        services: Collection[str] = tuple(SERVICES),
        months: Collection[str] | None = None,
        run: int = 1,
    ) -> list[MonthLoadResult]:
        """Load missing or partially written months. Files for complete months are never opened."""
        files = find_trip_files(self.spark, source, services, months)
        completed = {(s, month) for s in services for month in self.complete_months(s)}
        skipped = sorted(completed & {(file.service, file.month) for file in files})
        for service, month in skipped:
            log.info("%s %s is already in the lake", service, month)
        loaded = self._load(
            [f for f in files if (f.service, f.month) not in completed], run
        )
        return [
            MonthLoadResult(service, month, None) for service, month in skipped
        ] + loaded

    def _months_with(self, service: str, file_name: str) -> set[str]:
        service_dir = storage.escape_glob(self.service_folder(service))
        matches = storage.glob(self.spark, f"{service_dir}/year=*/month=*/{file_name}")
        return {
            "-".join(re.findall(r"year=(\d+)/month=(\d+)", entry.path)[-1])
            for entry in matches
        }

    def _stored(self, service: str) -> DataFrame:
        metadata_cols = {"load_run": "int", "year": "string", "month": "string"}
        schema = to_ddl({**get_service(service).columns, **metadata_cols})
        completed = self.complete_months(service)
        for month in sorted(self._months_with(service, "") - completed):
            log.warning("%s %s is half-written and is left out", service, month)
        if completed:
            df = self.spark.read.schema(schema).parquet(self.service_folder(service))
        else:
            df = create_empty_dataframe(self.spark, schema)
        df = df.withColumn("file_month", concat_ws("-", "year", "month"))
        return df.filter(col("file_month").isin(sorted(completed))).drop(
            "year", "month"
        )

    def _load(
        self, files: Sequence[TripFile], run: int, files_per_month: int | None = None
    ) -> list[MonthLoadResult]:
        """Overwrite the month partitions covered by the files, with one write per service."""
        load_run = lit(run).cast("int")

        def load_service(service: str) -> list[MonthLoadResult]:
            service_files = [file for file in files if file.service == service]
            months = sorted({file.month for file in service_files})
            lines_df = read_trip_lines(self.spark, service, service_files)
            if files_per_month or not self.write_as_read:
                tasks_per_month = (
                    files_per_month or get_service(service).files_per_month
                )
                lines_df = _repartition_by_month(lines_df, months, tasks_per_month)
            trips_df = parse_trips(lines_df, service).withColumn("load_run", load_run)
            self._replace_months(service, trips_df, months)
            return self._report(service, months)

        services = sorted({file.service for file in files})
        return list(
            chain.from_iterable(map_concurrently(self.spark, load_service, services))
        )

    def _replace_months(
        self, service: str, trips_df: DataFrame, months: Sequence[str]
    ) -> None:
        previous_files = {month: self._data_files(service, month) for month in months}
        year_and_month = split("file_month", "-")
        (
            trips_df.withColumns(
                {"year": year_and_month[0], "month": year_and_month[1]}
            )
            .drop("file_month")
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", compression=self.compression)
            .partitionBy("year", "month")
            .parquet(self.service_folder(service))
        )
        for month in months:
            partition_dir = self.month_folder(service, month)
            # Dynamic partition overwrite skips months with no new rows, so clear their stale files.
            if (
                previous_files[month]
                and self._data_files(service, month) == previous_files[month]
            ):
                empty_df = create_empty_dataframe(
                    self.spark, to_ddl(get_service(service).columns)
                )
                empty_df.write.mode("overwrite").parquet(partition_dir)
            storage.write_text_file(self.spark, f"{partition_dir}/{COMPLETE_MARKER}")

    def _data_files(self, service: str, month: str) -> list[storage.FileEntry]:
        partition_dir = storage.escape_glob(self.month_folder(service, month))
        return storage.glob(self.spark, f"{partition_dir}/*.parquet")

    def _report(self, service: str, months: Sequence[str]) -> list[MonthLoadResult]:
        row_counts = count_rows_per_month(
            self.trips(service).filter(col("file_month").isin(months))
        )
        results = [
            MonthLoadResult(service, month, row_counts.get(month, 0))
            for month in months
        ]
        for result in results:
            log.info(
                "loaded %d rows of %s %s", result.rows, result.service, result.month
            )
        return results
