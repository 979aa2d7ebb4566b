"""DuckDB reference queries for the revenue plans."""

from collections.abc import Iterable

from tripflow.operators.revenue import AMOUNT_COLUMNS
from tripflow.plans.ingestion_sql import TAXI_CSV_TO_LAKE
from tripflow.plans.shared_sql import TAXI_TRIPS


def monthly_sums(amount_columns: Iterable[str]) -> str:
    suffixes = {
        column: "fare" if column == "fare_amount" else column
        for column in amount_columns
    }
    return ", ".join(
        f"sum({column}) AS revenue_monthly_{suffix}"
        for column, suffix in suffixes.items()
    )


def _report(trips_sql: str) -> str:
    return f"""
        SELECT pulocationid AS revenue_zone,
            date_trunc('month', pickup_datetime)::timestamp AS revenue_month,
            service AS service_type, {monthly_sums(c for c in AMOUNT_COLUMNS if c != "ehail_fee")},
            avg(COLUMNS('passenger_count|trip_distance')) AS 'avg_monthly_\\0'
        FROM {trips_sql} GROUP BY ALL
    """


def _hourly_revenue(service: str) -> str:
    return f"""(
        SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, pulocationid AS locationid,
            sum(total_amount) AS revenue, count(*) AS trips
        FROM {TAXI_TRIPS} WHERE service = '{service}' AND year(pickup_datetime) >= 2020
        GROUP BY ALL
    )"""


MONTHLY_REVENUE_REPORT = _report(TAXI_TRIPS)

TRIPS_PER_SERVICE = f"""
    SELECT service AS service_type, count(*) AS trips FROM {TAXI_TRIPS} GROUP BY service
"""

CSV_TO_REVENUE_REPORT = _report(f"({TAXI_CSV_TO_LAKE})")

REVENUE_REPORT_TO_WAREHOUSE = _report(f"{TAXI_TRIPS} WHERE file_month LIKE '2020-%'")

SERVICE_REVENUE_BY_ZONE = f"""
    SELECT pickup_hour, locationid, g.revenue AS green_amount, g.trips AS green_number_records,
        y.revenue AS yellow_amount, y.trips AS yellow_number_records,
        borough, zone_name, service_zone
    FROM {_hourly_revenue("green")} g
    FULL JOIN {_hourly_revenue("yellow")} y USING (pickup_hour, locationid)
    JOIN taxi_zones USING (locationid)
"""

HOURLY_GREEN_REVENUE = f"SELECT * FROM {_hourly_revenue('green')}"
