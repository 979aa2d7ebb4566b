"""DuckDB reference queries for the analytics plans."""

from tripflow.plans.shared_sql import ALL_TRIPS, TAXI_TRIPS, money

_DURATION_SECONDS = "date_diff('second', pickup_datetime, dropoff_datetime)"


def _with_zone_names(trips_table: str) -> str:
    return f"""(
        SELECT t.*, coalesce(p.zone_name, 'Unknown') AS pickup_zone,
            coalesce(d.zone_name, 'Unknown') AS dropoff_zone,
            pickup_zone || ' / ' || dropoff_zone AS route
        FROM {trips_table} t
        LEFT JOIN taxi_zones p ON p.locationid = pulocationid
        LEFT JOIN taxi_zones d ON d.locationid = dolocationid
    )"""


def _ranked(query: str, order_by: str, k: int) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY {order_by}) AS place, * FROM ({query}) QUALIFY place <= {k}
    """


PREDICT_TRIP_DURATION = """
    SELECT vendorid, lpep_pickup_datetime, pulocationid, dolocationid, trip_distance,
        5 * nullif(trip_distance, 'NaN') AS predicted_duration
    FROM green_trips
"""

ENCODE_BASE_IDS = r"""
    SELECT dispatching_base_num, pickup_datetime,
        printf('%s/%03x', if(n % 7 = 0, 's', if(n % 3 = 0, 'a', 'e')), n) AS base_id
    FROM (
        SELECT *, try_cast(regexp_extract(dispatching_base_num, '^. *(\d{1,18}) *$', 1) AS bigint) n
        FROM fhv_trips
    )
"""

TRIPS_PER_DAY = f"""
    SELECT service, pickup_datetime::date AS pickup_date, count(*) AS started,
        count(*) FILTER (dropoff_datetime::date = pickup_datetime::date) AS started_and_ended
    FROM {ALL_TRIPS} WHERE pickup_datetime IS NOT NULL GROUP BY ALL
"""

DAILY_PASSENGER_COUNTS = """
    SELECT lpep_pickup_datetime::date AS pickup_date, passenger_count, count(*) AS trips
    FROM green_trips WHERE pickup_date IS NOT NULL GROUP BY ALL
"""

DAILY_MAXIMA = f"""
    SELECT service, pickup_datetime::date AS pickup_date, max(nullif(tip_amount, 'NaN')) AS max_tip,
        max(nullif(trip_distance, 'NaN')) AS max_distance, max({_DURATION_SECONDS}) AS max_seconds
    FROM {TAXI_TRIPS} WHERE pickup_date IS NOT NULL GROUP BY ALL
"""

FARTHEST_TRIPS = """
    SELECT lpep_pickup_datetime::date AS pickup_date,
        lpep_pickup_datetime, pulocationid, dolocationid, trip_distance
    FROM green_trips QUALIFY trip_distance = max(nullif(trip_distance, 'NaN')) OVER ()
"""

LONGEST_TRIP_DAYS = _ranked(
    f"""
        SELECT pickup_datetime::date AS pickup_date, max({_DURATION_SECONDS}) / 60 AS max_minutes
        FROM fhv_trips GROUP BY ALL HAVING max_minutes IS NOT NULL
    """,
    "max_minutes DESC, pickup_date",
    10,
)

LONGEST_TRIP = """
    SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 3.6e9 AS trip_hours
    FROM fhv_trips t WHERE trip_hours IS NOT NULL ORDER BY trip_hours DESC, t LIMIT 1
"""

BUSIEST_BASES = _ranked(
    "SELECT dispatching_base_num, count(*) AS trips FROM fhv_trips GROUP BY ALL",
    "trips DESC, dispatching_base_num",
    5,
)

BUSIEST_PICKUP_ZONE = """
    SELECT file_month, pulocationid AS locationid, zone_name, count(*) AS trips
    FROM fhv_trips LEFT JOIN taxi_zones z ON z.locationid = pulocationid
    WHERE pulocationid IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY file_month ORDER BY trips DESC, pulocationid) = 1
"""

TOP_ROUTES = _ranked(
    f"SELECT route, count(*) AS trips FROM {_with_zone_names('fhv_trips')} GROUP BY ALL",
    "trips DESC, route",
    5,
)

PRICIEST_ROUTE = f"""
    SELECT file_month, route, avg(total) AS avg_total, count(*) AS trips
    FROM (SELECT *, {money("total_amount")} AS total FROM {_with_zone_names("yellow_trips")})
    WHERE total IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY file_month ORDER BY avg_total DESC, route) = 1
"""

TOP_DESTINATIONS = f"""
    SELECT pickup_zone, tpep_pickup_datetime::date AS pickup_date, dropoff_zone, count(*) AS trips
    FROM {_with_zone_names("yellow_trips")} WHERE pickup_date IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY pickup_zone, pickup_date ORDER BY trips DESC, dropoff_zone
    ) = 1
"""

TOP_TIP_DESTINATIONS = f"""
    SELECT DISTINCT pickup_zone, dropoff_zone, tip_amount AS max_tip
    FROM {_with_zone_names("green_trips")} WHERE NOT isnan(tip_amount)
    QUALIFY tip_amount = max(tip_amount) OVER (PARTITION BY pickup_zone)
"""

VECTOR_SUM = """
    SELECT element_no, coalesce(sum(element) FILTER (isfinite(element)), 0) AS total
    FROM (
        SELECT generate_subscripts(vector, 1) AS element_no, unnest(vector) AS element
        FROM (SELECT embedding::double[] AS vector FROM embeddings UNION ALL SELECT [1, 2, 3])
    )
    GROUP BY element_no
"""
