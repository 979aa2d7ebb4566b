"""DuckDB reference queries for the publishing plans with a fixed text format."""


def _format_timestamp(column: str) -> str:
    return f"strftime({column}, '%Y-%m-%d %H:%M:%S')"


def _cast_to_decimal(column: str) -> str:
    return f"try_cast({column}::varchar AS decimal(38,2))"


PUBLISH_RIDES_DELIMITED = f"""
    SELECT 'rides_csv' AS topic, concat(vendorid) AS msg_key,
        concat(
            vendorid, ', ', {_format_timestamp("tpep_pickup_datetime")}, ', ',
            {_format_timestamp("tpep_dropoff_datetime")}, ', ', passenger_count, ', ',
            {_cast_to_decimal("trip_distance")}, ', ', payment_type, ', ', {_cast_to_decimal("total_amount")}
        ) AS msg_value
    FROM yellow_trips
"""

PUBLISH_PICKUP_LOCATIONS = f"""
    SELECT 'rides_location' AS topic, pulocationid::varchar AS msg_key,
        json_object(
            'PULocationID', pulocationid, 'tpep_pickup_datetime', {_format_timestamp("tpep_pickup_datetime")}
        )::varchar AS msg_value
    FROM yellow_trips
"""

SEND_TRIPS_TO_SINK = """
    SELECT epoch(date_trunc('second', tpep_pickup_datetime))::bigint AS pickup_timestamp,
        vendorid::varchar AS vendor_id, ratecodeid::varchar AS rate_code,
        payment_type::varchar AS payment_type
    FROM yellow_trips
"""
