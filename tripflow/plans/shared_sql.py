"""DuckDB SQL fragments shared by the expected-result queries."""


def parse_strict_timestamp(expr: str) -> str:
    """Build SQL that parses a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') "
        f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"
    )


def try_cast_text(expr: str, data_type: str, integer_suffix: str = "") -> str:
    """Build SQL that casts a string to the given Spark type, returning null if invalid."""
    if data_type == "string":
        return expr
    if data_type == "timestamp_ntz":
        return parse_strict_timestamp(expr)
    integer_pattern = rf"[+-]?\d+{integer_suffix}"
    number_pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    pattern = integer_pattern if data_type in ("int", "bigint") else number_pattern
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type}) END"


def money(value: str) -> str:
    """A double as ``decimal(18,4)``, by way of its shortest decimal text."""
    return f"try_cast({value}::varchar AS decimal(18,4))"


def with_time_windows(
    relation: str, time_column: str, seconds: int, slide_seconds: int
) -> str:
    """Build SQL that repeats each row per matching window, adding ``window_start`` and ``window_end``."""
    return f"""(
        SELECT *, window_start + INTERVAL {seconds} SECOND AS window_end
        FROM (
            SELECT *, make_timestamp(
                (floor(epoch({time_column}) / {slide_seconds})::bigint - unnest(range({seconds // slide_seconds + 1})))
                * {slide_seconds} * 1000000
            ) AS window_start
            FROM {relation}
        )
        WHERE {time_column} < window_start + INTERVAL {seconds} SECOND
    )"""


TAXI_TRIPS = """(
    SELECT 'green' AS service, *,
        lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime
    FROM green_trips
    UNION ALL BY NAME
    SELECT 'yellow' AS service, *,
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime
    FROM yellow_trips
)"""

ALL_TRIPS = (
    f"(FROM {TAXI_TRIPS} UNION ALL BY NAME SELECT 'fhv' AS service, * FROM fhv_trips)"
)
