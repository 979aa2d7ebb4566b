"""DuckDB SQL for the expected final results of the ride streams."""

from tripflow.operators.ride_messages import (
    DELIMITED_RIDE_COLUMNS,
    JSON_RIDE_COLUMNS,
    JSON_FIELD_NAMES,
)
from tripflow.plans.shared_sql import (
    TAXI_TRIPS,
    with_time_windows,
    parse_strict_timestamp,
    try_cast_text,
)
from tripflow.services import YELLOW


def _topic_messages(topic: str) -> str:
    return f"""(
        SELECT *, try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text,
            CASE WHEN try(json_type(value_text)) = 'OBJECT' THEN value_text END AS body
        FROM ride_messages WHERE topic = '{topic}'
    )"""


def _json_field(name: str, data_type: str) -> str:
    path = f"$.{name}[0]" if data_type == "timestamp_ntz" else f"$.{name}"
    return try_cast_text(f"(body ->> '{path}')", data_type) + f" AS {name}"


_DELIMITED_FIELDS = ", ".join(
    try_cast_text(f"split(value_text, ', ')[{position}]", data_type) + f" AS {name}"
    for position, (name, data_type) in enumerate(DELIMITED_RIDE_COLUMNS.items(), 1)
)

DECODE_DELIMITED_RIDES = f"""
    SELECT partition_no, offset_no, {_DELIMITED_FIELDS} FROM {_topic_messages("rides_csv")}
"""

DECODE_JSON_RIDES = f"""
    SELECT partition_no, offset_no, {try_cast_text("key_text", "bigint")} AS key_location,
        {", ".join(_json_field(name, data_type) for name, data_type in JSON_RIDE_COLUMNS.items())}
    FROM {_topic_messages("rides_json")}
"""

VENDOR_WINDOW_COUNTS = f"""
    SELECT window_start, window_end, vendor_id, count(*) AS rides
    FROM {with_time_windows(f"({DECODE_DELIMITED_RIDES})", "tpep_pickup_datetime", 600, 300)}
    GROUP BY ALL
"""

STREAM_DISTINCT_VENDORS = f"""
    SELECT count(*) AS rides, count(DISTINCT vendor_id) AS distinct_vendors
    FROM ({DECODE_DELIMITED_RIDES})
"""

ROUTE_RIDES_BY_AMOUNT = f"""
    SELECT partition_no, offset_no,
        if((body ->> 'total_amount')::double >= 40, 'high_amount', 'low_amount') AS target_topic,
        msg_key, msg_value
    FROM {_topic_messages("rides_brief")}
    WHERE json_type(body, 'total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
"""

INVALID_RIDE_MESSAGES = f"""
    SELECT * EXCLUDE (topic)
    FROM ride_messages ANTI JOIN ({ROUTE_RIDES_BY_AMOUNT}) USING (partition_no, offset_no)
    WHERE topic = 'rides_brief'
"""

_VENDOR_MESSAGES = f"""(
    SELECT *, CASE
        WHEN json_type(body, 'vendorId') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
        THEN body ->> 'vendorId'
    END AS vendor_id
    FROM {_topic_messages("rides_brief")}
)"""

BROKER_TOPIC_RELAY = f"""
    SELECT 'rides_by_vendor' AS topic, partition_no, offset_no, sent_at,
        encode(vendor_id) AS msg_key, msg_value
    FROM {_VENDOR_MESSAGES}
"""

RUNNING_VENDOR_COUNTS = f"""
    SELECT vendor_id, count(*) AS rides
    FROM {_VENDOR_MESSAGES} WHERE vendor_id IS NOT NULL GROUP BY ALL
"""

VENDOR_MINUTE_COUNTS = f"""
    SELECT date_trunc('minute', sent_at) AS window_start, vendor_id, count(*) AS rides
    FROM {_VENDOR_MESSAGES} WHERE vendor_id IS NOT NULL GROUP BY ALL
"""

RUNNING_LOCATION_COUNTS = f"""
    SELECT key_text AS location_key, count(*) AS rides
    FROM {_topic_messages("rides")} WHERE msg_key IS NOT NULL GROUP BY ALL
"""

DROPOFF_PICKUP_JOIN = f"""
    WITH dropoffs AS (
        SELECT key_text, sent_at, body ->> 'VendorID' AS vendor_id,
            {parse_strict_timestamp("(body ->> 'tpep_dropoff_datetime')")} AS last_dropoff_time
        FROM {_topic_messages("rides")}
    ), pickups AS (
        SELECT sent_at, {try_cast_text("(body ->> 'PULocationID')", "bigint")} AS locationid,
            {parse_strict_timestamp("(body ->> 'tpep_pickup_datetime')")} AS pickup_time
        FROM {_topic_messages("rides_location")}
    )
    SELECT vendor_id, locationid, pickup_time, last_dropoff_time
    FROM dropoffs d JOIN pickups p ON d.key_text = p.locationid::varchar
    WHERE abs(epoch_us(d.sent_at) - epoch_us(p.sent_at)) <= 1200000000
        AND abs(epoch(pickup_time) - epoch(last_dropoff_time)) < 660
"""


def _windowed_zone_counts(topic: str, field: str, seconds: int, name: str) -> str:
    locations_sql = f"""(
        SELECT sent_at, try_cast(body ->> '{field}' AS bigint) AS locationid
        FROM {_topic_messages(topic)} WHERE json_type(body, '{field}') IN ('UBIGINT', 'BIGINT')
    )"""
    return f"""(
        SELECT window_end, locationid, count(*) AS {name}
        FROM {with_time_windows(locations_sql, "sent_at", seconds, 1)} WHERE locationid IS NOT NULL GROUP BY ALL
    )"""


ZONE_SUPPLY_AND_DEMAND = f"""
    FROM {_windowed_zone_counts("rides", "DOLocationID", 20, "dropoffs")}
    FULL JOIN {_windowed_zone_counts("rides_location", "PULocationID", 60, "pickups")}
    USING (window_end, locationid)
"""

_YELLOW_FIELDS = ", ".join(
    try_cast_text(f"(body ->> '{JSON_FIELD_NAMES.get(name, name)}')", data_type)
    + f" AS {name}"
    for name, data_type in YELLOW.columns.items()
)

RIDE_STREAM_TO_LAKE = f"""
    SELECT partition_no, offset_no, {_YELLOW_FIELDS}, strftime(sent_at, '%Y-%m') AS file_month
    FROM {_topic_messages("rides")} WHERE body IS NOT NULL
"""

CONSOLE_RIDE_VIEW = f"""
    SELECT vendor_id, count(*) AS rides FROM ({DECODE_DELIMITED_RIDES}) GROUP BY vendor_id
"""

MERGED_STREAM_ZONE_COUNTS = f"""
    SELECT file_month, locationid, count(*) FILTER (service = 'green') AS green_rows,
        count(*) FILTER (service = 'yellow') AS yellow_rows
    FROM (
        SELECT file_month, pulocationid AS locationid, service FROM {TAXI_TRIPS}
        UNION ALL
        SELECT file_month, unnest((SELECT list(locationid) FROM taxi_zones)), NULL
        FROM (SELECT DISTINCT file_month FROM {TAXI_TRIPS})
    )
    GROUP BY ALL
"""
