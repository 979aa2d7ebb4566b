"""DuckDB reference queries for the table layout plans."""

from tripflow.plans.ingestion_sql import csv_trips

EXTERNAL_FHV_TOTALS = f"""
    SELECT count(*) AS trips, count(DISTINCT dispatching_base_num) AS distinct_bases
    FROM {csv_trips("fhv")}
"""

PARTITION_STATS = """
    SELECT 'yellow_tripdata_by_day' AS table_name, tpep_pickup_datetime::date AS partition_id,
        count(*) AS total_rows
    FROM yellow_trips GROUP BY partition_id ORDER BY total_rows DESC
"""

VENDORS_IN_DATE_RANGE = """
    SELECT DISTINCT vendorid FROM yellow_trips
    WHERE tpep_pickup_datetime::date BETWEEN '2019-06-01' AND '2019-06-30'
"""

CLUSTERED_VENDOR_TRIPS = """
    SELECT count(*) AS trips FROM yellow_trips
    WHERE vendorid = 1 AND tpep_pickup_datetime::date BETWEEN '2019-06-01' AND '2020-12-31'
"""

CLUSTERED_BASE_TRIPS = """
    SELECT count(*) AS trips FROM fhv_trips
    WHERE dropoff_datetime BETWEEN '2019-01-01 00:00:00' AND '2019-03-31 00:00:00'
        AND dispatching_base_num IN ('B00987', 'B02279', 'B02060')
"""
