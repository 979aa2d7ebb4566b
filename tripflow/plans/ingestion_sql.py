"""DuckDB reference queries for the ingestion plans."""

from tripflow.plans.shared_sql import (
    ALL_TRIPS,
    TAXI_TRIPS,
    parse_strict_timestamp,
    try_cast_text,
)
from tripflow.services import SERVICES

_IS_ACCEPTED_FILE = r"""regexp_full_match(
    file_name, '(yellow|green|fhv|fhvhv)_tripdata_\d{4}-\d\d.*\.csv(\.gz)?'
)"""

_SPLIT_LINES = """(
    SELECT *, [
        CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM trip_csv_lines
)"""

_DATA_LINES = rf"""(
    SELECT split_part(file_name, '_', 1) AS service,
        regexp_extract(file_name, '\d+-\d\d') AS file_month, fields
    FROM {_SPLIT_LINES}
    WHERE {_IS_ACCEPTED_FILE} AND line_no > 1 AND trim(raw_line, ' ') <> ''
)"""


def _csv_field(position: int, dtype: str) -> str:
    cast_expr = try_cast_text(f"nullif(fields[{position}], '')", dtype, r"(\.0)?")
    return (
        f"if(fields[{position}] = 'NaN', 'NaN'::double, {cast_expr})"
        if dtype == "double"
        else cast_expr
    )


def csv_trips(service: str) -> str:
    """Build a subquery of a service's typed CSV trips, with ``service`` and ``file_month`` first."""
    columns = ", ".join(
        f"{_csv_field(position, dtype)} AS {name}"
        for position, (name, dtype) in enumerate(SERVICES[service].columns.items(), 1)
    )
    return f"(SELECT service, file_month, {columns} FROM {_DATA_LINES} WHERE service = '{service}')"


TAXI_CSV_TO_LAKE = f"""
    SELECT * RENAME (
        lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime
    ) FROM {csv_trips("green")}
    UNION ALL BY NAME
    SELECT * RENAME (
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime
    ) FROM {csv_trips("yellow")}
"""

FOR_HIRE_CSV_TO_LAKE = (
    f"FROM {csv_trips('fhvhv')} UNION ALL BY NAME FROM {csv_trips('fhv')}"
)

BACKFILL_MONTHS = f"""
    SELECT service, file_month, count(*) AS row_count,
        if(service = 'yellow' AND file_month IN ('2021-01', '2021-02', '2021-03'), 2, 1)
            AS written_by_run
    FROM {_DATA_LINES} GROUP BY service, file_month
"""

LOAD_MISSING_MONTHS = f"""
    SELECT service, file_month, count(*) AS row_count,
        if(file_month < '2021-01', 1, 2) AS written_by_run
    FROM {_DATA_LINES} GROUP BY service, file_month
"""

ORGANIZE_LAKE = f"""
    SELECT service, file_month, count(*) AS row_count,
        count(DISTINCT pickup_datetime::date) AS pickup_days,
        count(*) - count(pickup_datetime) AS undated_rows
    FROM {TAXI_TRIPS} GROUP BY ALL
"""

_LINE_FIELD_COUNTS = f"""(
    SELECT file_name, line_no, len(fields) AS fields,
        line_no > 1 AND trim(raw_line, ' ') <> '' AS is_data,
        max(len(fields)) FILTER (line_no = 1) OVER (PARTITION BY file_name) AS header_fields
    FROM {_SPLIT_LINES}
)"""

CSV_FILE_AUDIT = f"""
    SELECT file_name, {_IS_ACCEPTED_FILE} AS accepted,
        count(*) FILTER (is_data) AS data_lines,
        count(*) FILTER (line_no > 1 AND NOT is_data) AS blank_lines,
        count(*) FILTER (is_data AND fields IS DISTINCT FROM header_fields) AS ragged_lines
    FROM {_LINE_FIELD_COUNTS} GROUP BY file_name
"""

RAGGED_CSV_LINES = f"""
    SELECT file_name, line_no, fields, header_fields
    FROM {_LINE_FIELD_COUNTS} WHERE is_data AND fields IS DISTINCT FROM header_fields
"""


def _inferred_type(row_filter: str) -> str:
    return rf"""CASE
        WHEN bool_and(regexp_full_match(d.cell, '-?\d{{1,18}}')) FILTER ({row_filter}) THEN 'bigint'
        WHEN bool_and({try_cast_text("d.cell", "double")} IS NOT NULL) FILTER ({row_filter}) THEN 'double'
        WHEN bool_and({parse_strict_timestamp("d.cell")} IS NOT NULL) FILTER ({row_filter}) THEN 'timestamp'
        ELSE 'string'
    END"""


def _column_types(file_filter: str) -> str:
    return f"""
        WITH cells AS (
            SELECT file_name, line_no, len(fields) AS width,
                unnest(fields) AS cell, generate_subscripts(fields, 1) AS field_no
            FROM {_SPLIT_LINES} WHERE {file_filter} AND trim(raw_line, ' ') <> ''
        )
        SELECT file_name, field_no, h.cell AS column_name,
            {_inferred_type("d.line_no <= 1001")} AS sample_type,
            {_inferred_type("d.line_no IS NOT NULL")} AS full_type
        FROM (FROM cells WHERE line_no = 1) h
        LEFT JOIN (FROM cells WHERE line_no > 1 AND cell <> '') d USING (file_name, width, field_no)
        GROUP BY 1, 2, 3
    """


def _typed_values_array(dtype: str, value_expr: str) -> str:
    index_clause = (
        f"n IN range(1, len(column_types) + 1) IF column_types[n] = '{dtype}'"
    )
    return f"[{value_expr} FOR {index_clause}] AS {dtype}_values"


INFER_CSV_SCHEMA = _column_types(_IS_ACCEPTED_FILE)

_SHORT_INTEGER = r"try_cast(regexp_extract(fields[n], '^-?\d{1,18}$') AS bigint)"

INFERRED_CSV_TO_PARQUET = f"""
    SELECT file_name, column_types,
        {_typed_values_array("bigint", _SHORT_INTEGER)},
        {_typed_values_array("double", try_cast_text("fields[n]", "double"))},
        {_typed_values_array("timestamp", parse_strict_timestamp("fields[n]"))},
        {_typed_values_array("string", "nullif(fields[n], '')")}
    FROM {_SPLIT_LINES} JOIN (
        SELECT file_name, list(full_type ORDER BY field_no) AS column_types
        FROM ({_column_types("(file_name LIKE '%.csv' OR file_name LIKE '%.csv.gz')")})
        GROUP BY file_name
    ) USING (file_name)
    WHERE line_no > 1 AND trim(raw_line, ' ') <> ''
"""

LICENSEE_TRIPS = f"""
    SELECT pickup_datetime, dropoff_datetime, pickup_datetime::date AS pickup_date,
        dropoff_datetime::date AS dropoff_date, pulocationid, dolocationid
    FROM {csv_trips("fhvhv")} WHERE hvfhs_license_num = 'HV0003'
"""

_YELLOW_DOUBLE_COLUMNS = [
    name for name, dtype in SERVICES["yellow"].columns.items() if dtype == "double"
]

# Matches the embedded database, which cannot store NaN or infinite values.
CSV_TO_DATABASE = f"""
    SELECT * EXCLUDE (service, file_month)
        REPLACE ({", ".join(f"if(isfinite({c}), {c}, NULL) AS {c}" for c in _YELLOW_DOUBLE_COLUMNS)})
    FROM {csv_trips("yellow")}
"""

CLEAN_TRIPS_TO_DATABASE = f"{CSV_TO_DATABASE} WHERE passenger_count IS DISTINCT FROM 0"

FILL_AND_APPEND_TRIPS = """
    SELECT * REPLACE (coalesce(passenger_count, 0) AS passenger_count) FROM yellow_trips
"""

# The embedded database measures strings in UTF-16 code units and cannot store NaN or infinity.
TYPED_DATABASE_LOAD = rf"""
    {FILL_AND_APPEND_TRIPS}
    WHERE length(regexp_replace(COLUMNS('flag|month'), '[^\x00-\x{{ffff}}]', '..', 'g')) <= 50
            IS NOT FALSE
        AND isfinite(COLUMNS({_YELLOW_DOUBLE_COLUMNS})) IS NOT FALSE
"""

APPEND_SERVICE_TABLES = f"""
    SELECT service, file_month, count(*) AS row_count,
        min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
    FROM {ALL_TRIPS} GROUP BY ALL
"""
