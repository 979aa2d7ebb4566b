"""Schemas and monthly file naming conventions for the four trip services."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

ColumnTypes = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

TIMESTAMP_TYPE = "timestamp_ntz"
MONEY_PRECISION, MONEY_SCALE = 18, 4
MONEY_TYPE = f"decimal({MONEY_PRECISION},{MONEY_SCALE})"


def to_ddl(columns: ColumnTypes) -> str:
    """Format columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Service:
    """A trip service and its schema, with columns in source file order."""

    name: str
    columns: ColumnTypes
    time_prefix: str = ""
    files_per_month: int = 4

    @property
    def pickup(self) -> str:
        return f"{self.time_prefix}pickup_datetime"

    @property
    def dropoff(self) -> str:
        return f"{self.time_prefix}dropoff_datetime"


# Schemas of the published trip record files.
YELLOW = Service(
    "yellow",
    {
        "vendorid": "bigint",
        "tpep_pickup_datetime": TIMESTAMP_TYPE,
        "tpep_dropoff_datetime": TIMESTAMP_TYPE,
        "passenger_count": "int",
        "trip_distance": "double",
        "ratecodeid": "int",
        "store_and_fwd_flag": "string",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "payment_type": "int",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
    },
    time_prefix="tpep_",
)
GREEN = Service(
    "green",
    {
        "vendorid": "bigint",
        "lpep_pickup_datetime": TIMESTAMP_TYPE,
        "lpep_dropoff_datetime": TIMESTAMP_TYPE,
        "store_and_fwd_flag": "string",
        "ratecodeid": "int",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "passenger_count": "int",
        "trip_distance": "double",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "ehail_fee": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "payment_type": "int",
        "trip_type": "int",
        "congestion_surcharge": "double",
    },
    time_prefix="lpep_",
)
FHV = Service(
    "fhv",
    {
        "dispatching_base_num": "string",
        "pickup_datetime": TIMESTAMP_TYPE,
        "dropoff_datetime": TIMESTAMP_TYPE,
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "sr_flag": "string",
        "affiliated_base_number": "string",
    },
    files_per_month=12,
)
FHVHV = Service(
    "fhvhv",
    {
        "hvfhs_license_num": "string",
        "dispatching_base_num": "string",
        "pickup_datetime": TIMESTAMP_TYPE,
        "dropoff_datetime": TIMESTAMP_TYPE,
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "sr_flag": "string",
    },
    files_per_month=24,
)

SERVICES = {service.name: service for service in (YELLOW, GREEN, FHV, FHVHV)}

# Matches SERVICE_tripdata_YYYY-MM*.csv[.gz]. Capture groups: service and month.
CSV_FILE_NAME_PATTERN = (
    rf"({'|'.join(SERVICES)})_tripdata_([0-9]{{4}}-[0-9]{{2}}).*\.csv(?:\.gz)?"
)


def get_service(name: str) -> Service:
    """Look up a service by name, raising ``ValueError`` if it is unknown."""
    if name not in SERVICES:
        raise ValueError(
            f"unknown service {name!r}; expected one of {', '.join(SERVICES)}"
        )
    return SERVICES[name]


def month_labels(year: int, months: Iterable[int] = range(1, 13)) -> list[str]:
    """Return the given months as the ``YYYY-MM`` labels used in file names and lake partitions."""
    months = sorted(set(months))
    if not all(1 <= month <= 12 for month in months):
        raise ValueError(f"months must lie between 1 and 12, got {months}")
    return [f"{year:04d}-{month:02d}" for month in months]
