"""DuckDB reference queries for the dimensional model and its data quality checks."""

from tripflow.functions.trips import PAYMENT_TYPES
from tripflow.operators.revenue import AMOUNT_COLUMNS
from tripflow.plans.ingestion_sql import csv_trips
from tripflow.plans.revenue_sql import monthly_sums
from tripflow.plans.shared_sql import ALL_TRIPS, TAXI_TRIPS, money
from tripflow.services import GREEN, YELLOW, Service


def _staging_query(service: Service, missing_columns: str = "") -> str:
    amount_exprs = ", ".join(f"{money(name)} AS {name}" for name in AMOUNT_COLUMNS[:-1])
    return f"""
        SELECT
            md5(concat(vendorid, '-', strftime({service.pickup}, '%Y-%m-%d %H:%M:%S'))) AS tripid,
            vendorid, ratecodeid,
            pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid,
            {service.pickup} AS pickup_datetime, {service.dropoff} AS dropoff_datetime,
            store_and_fwd_flag, passenger_count, {money("trip_distance")} AS trip_distance,
            trip_type, {amount_exprs}, payment_type,
            (MAP {PAYMENT_TYPES})[payment_type] AS payment_type_description,
            {money("congestion_surcharge")} AS congestion_surcharge
        FROM (
            SELECT DISTINCT ON (vendorid, {service.pickup}) * {missing_columns}
            FROM {service.name}_trips WHERE vendorid IS NOT NULL
            ORDER BY {", ".join(service.columns)}
        )
    """


def _join_known_zones(trips_sql: str) -> str:
    return f"""
        FROM ({trips_sql}) t
        JOIN taxi_zones p ON p.locationid = pickup_locationid AND p.borough <> 'Unknown'
        JOIN taxi_zones d ON d.locationid = dropoff_locationid AND d.borough <> 'Unknown'
    """


_ZONE_COLUMNS = """
    pickup_locationid, p.borough AS pickup_borough, p.zone_name AS pickup_zone,
    dropoff_locationid, d.borough AS dropoff_borough, d.zone_name AS dropoff_zone
"""

STAGE_GREEN_TRIPS = _staging_query(GREEN)

STAGE_YELLOW_TRIPS = _staging_query(YELLOW, ", 1 AS trip_type, 0 AS ehail_fee")

STAGE_FHV_TRIPS = """
    SELECT * EXCLUDE (file_month)
        RENAME (pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid)
    FROM fhv_trips WHERE year(pickup_datetime) = 2019
"""

DIM_ZONES = """
    SELECT * REPLACE (replace(service_zone, 'Boro', 'Green') AS service_zone) FROM taxi_zones
"""

_STAGED_TRIPS = f"""
    SELECT 'Green' AS service_type, * FROM ({STAGE_GREEN_TRIPS})
    UNION ALL SELECT 'Yellow', * FROM ({STAGE_YELLOW_TRIPS})
"""

FACT_TRIPS = f"""
    SELECT tripid, vendorid, service_type, ratecodeid, {_ZONE_COLUMNS}, t.* EXCLUDE (
        tripid, vendorid, service_type, ratecodeid, pickup_locationid, dropoff_locationid
    )
    {_join_known_zones(_STAGED_TRIPS)}
"""

FACT_FHV_TRIPS = f"""
    SELECT dispatching_base_num, {_ZONE_COLUMNS},
        pickup_datetime, dropoff_datetime, sr_flag, affiliated_base_number
    {_join_known_zones(STAGE_FHV_TRIPS)}
"""

MONTHLY_ZONE_REVENUE = f"""
    SELECT pickup_zone AS revenue_zone,
        date_trunc('month', pickup_datetime)::timestamp AS revenue_month, service_type,
        {monthly_sums(AMOUNT_COLUMNS)}, count(*) AS total_monthly_trips,
        avg(COLUMNS('passenger_count|trip_distance')) AS 'avg_monthly_\\0'
    FROM ({FACT_TRIPS}) GROUP BY ALL
"""

WAREHOUSE_BUILD = f"""
    SELECT 'stg_green_tripdata' AS model, 'view' AS materialized, count(*) AS row_count
    FROM ({STAGE_GREEN_TRIPS})
    UNION ALL SELECT 'stg_yellow_tripdata', 'view', count(*) FROM ({STAGE_YELLOW_TRIPS})
    UNION ALL SELECT 'dim_zones', 'table', count(*) FROM taxi_zones
    UNION ALL SELECT 'fact_trips', 'table', count(*) FROM ({FACT_TRIPS})
    UNION ALL SELECT 'dm_monthly_zone_revenue', 'table', count(*) FROM ({MONTHLY_ZONE_REVENUE})
"""

SERVICE_SHARE = f"""
    SELECT service_type, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
    FROM ({FACT_TRIPS}) WHERE year(pickup_datetime) IN (2019, 2020) GROUP BY service_type
"""

CSV_TO_DASHBOARD = f"""
    WITH green_trips AS {csv_trips("green")}, yellow_trips AS {csv_trips("yellow")}
    SELECT service_type, date_trunc('month', pickup_datetime)::date AS pickup_month,
        count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
    FROM ({FACT_TRIPS}) GROUP BY service_type, pickup_month
"""

FHV_TRIPS_PER_MONTH = f"""
    SELECT date_trunc('month', pickup_datetime)::date AS pickup_month, count(*) AS trips,
        count(*) = max(count(*)) OVER () AS is_busiest
    FROM ({FACT_FHV_TRIPS}) GROUP BY pickup_month
"""


def _staging_failures(model: str, staging_sql: str) -> str:
    return f"""
        UNPIVOT (
            SELECT '{model}' AS model,
                count(DISTINCT tripid) FILTER (copies > 1) AS unique_tripid,
                count(*) - count(tripid) AS not_null_tripid,
                count(pickup_locationid) - count(p.locationid) AS pickup_location,
                count(dropoff_locationid) - count(d.locationid) AS dropoff_location,
                count(*) FILTER (t.payment_type NOT BETWEEN 1 AND 6) AS payment_type
            FROM (SELECT *, count(*) OVER (PARTITION BY tripid) AS copies FROM ({staging_sql})) t
            LEFT JOIN taxi_zones p ON p.locationid = pickup_locationid
            LEFT JOIN taxi_zones d ON d.locationid = dropoff_locationid
        ) ON COLUMNS(* EXCLUDE (model)) INTO NAME test_name VALUE failures
    """


WAREHOUSE_TEST_REPORT = f"""
    SELECT model, test_name,
        if(model = 'mart' OR (model = 'green' AND test_name = 'dropoff_location'), 'error', 'warn')
            AS severity,
        failures, if(failures = 0, 'pass', severity) AS status
    FROM (
        FROM ({_staging_failures("green", STAGE_GREEN_TRIPS)})
        UNION ALL FROM ({_staging_failures("yellow", STAGE_YELLOW_TRIPS)})
        UNION ALL SELECT 'mart', 'not_null_total', count(*) - count(revenue_monthly_total_amount)
        FROM ({MONTHLY_ZONE_REVENUE})
    )
"""

REPEATED_TRIP_KEYS = f"""
    SELECT vendorid, pickup_datetime, count(*) FILTER (service = 'green') AS green_rows,
        count(*) FILTER (service = 'yellow') AS yellow_rows
    FROM {TAXI_TRIPS} WHERE vendorid IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
"""

INVALID_TRIP_ROWS = " UNION ALL ".join(
    f"""
        SELECT service, '{check_name}' AS check_name,
            file_month, vendorid, pickup_datetime, payment_type, total_amount
        FROM {TAXI_TRIPS} WHERE {failure_condition}
    """
    for check_name, failure_condition in {
        "vendor_null": "vendorid IS NULL",
        "pickup_null": "pickup_datetime IS NULL",
        "total_null": "total_amount IS NULL",
        "payment_type": "payment_type NOT BETWEEN 1 AND 6",
    }.items()
)

ORPHAN_LOCATIONS = f"""
    SELECT service, trip_end, locationid, count(*) AS trips
    FROM (
        SELECT service, unnest(['pickup', 'dropoff']) AS trip_end,
            unnest([pulocationid, dolocationid]) AS locationid
        FROM {ALL_TRIPS}
    ) ANTI JOIN taxi_zones USING (locationid)
    WHERE locationid IS NOT NULL GROUP BY ALL
"""

PASSENGER_CLEANING_AUDIT = """
    WITH raw AS (
        SELECT file_month, count(*) AS total, count(*) - count(passenger_count) AS missing,
            count(*) FILTER (passenger_count = 0) AS zeros
        FROM yellow_trips GROUP BY file_month
    )
    SELECT file_month, 'raw' AS variant,
        total AS row_count, missing AS null_rows, zeros AS zero_rows FROM raw
    UNION ALL SELECT file_month, 'drop_zero', total - zeros, missing, 0 FROM raw
    UNION ALL SELECT file_month, 'fill_null', total, 0, zeros + missing FROM raw
"""
