"""DuckDB reference queries for the final output of the log, interaction and order streams."""

from tripflow.operators.access_logs import REQUEST_FIELDS
from tripflow.plans.shared_sql import with_time_windows

# Regex for an access log line. Text fields are matched non-greedily.
_REQUEST = r'^(.*?) (.*?) (.*?) \[(.*?)\] "(.*?) (.*?) (.*?)" (\d{3}) ([^ ]*)'

PARSE_ACCESS_LOGS = rf"""
    SELECT received_at, request.* EXCLUDE (response_code, content_size),
        request.response_code::int AS response_code,
        try_cast(regexp_extract(request.content_size, '^\d{{1,18}}$') AS bigint) AS content_size
    FROM (
        SELECT *, regexp_extract(raw_line, '{_REQUEST}', {list(REQUEST_FIELDS)}, 's') AS request
        FROM access_log WHERE regexp_matches(raw_line, '{_REQUEST}', 's')
    )
"""

_WINDOWED_REQUESTS = with_time_windows(f"({PARSE_ACCESS_LOGS})", "received_at", 6, 4)

ACCESS_LOG_MONITOR = f"""
    SELECT window_start, window_end, ip, count(*) AS requests FROM {_WINDOWED_REQUESTS} GROUP BY ALL
"""

TRAFFIC_BY_IP = f"""
    SELECT time_bucket(INTERVAL 2 SECOND, received_at) AS batch_start, ip,
        count(*) AS requests, sum(content_size)::decimal(38,0) AS total_bytes
    FROM ({PARSE_ACCESS_LOGS}) GROUP BY ALL
"""

REQUESTS_PER_WINDOW = f"""
    SELECT window_start, window_end, count(*) AS requests FROM {_WINDOWED_REQUESTS} GROUP BY ALL
"""

RESPONSE_CODE_TOTALS = f"""
    SELECT response_code, count(*) AS requests FROM ({PARSE_ACCESS_LOGS}) GROUP BY ALL
"""

SHIP_LOG_LINES = r"""
    SELECT date_trunc('hour', received_at) AS log_hour,
        unnest(regexp_split_to_array(raw_line || chr(10), '\r\n|\r|\n')[:-2]) AS line
    FROM access_log
"""

WATCHED_IP_HITS = """
    SELECT * FROM (
        SELECT received_at, split_part(raw_line, ' ', 1) AS ip,
            if(floor(epoch(received_at) / 8)::bigint % 2 = 0, 'ips_1', 'ips_2') AS list_name
        FROM access_log
    ) line
    SEMI JOIN watch_lists w ON w.list_name = line.list_name AND w.entry = line.ip
    WHERE ip <> ''
"""

MENTION_TARGETS = (
    "SELECT nullif(userb, '') AS userb FROM interactions WHERE interaction = 'MT'"
)

WATCHED_USER_ACTIVITY = f"""
    SELECT window_start, window_end, usera, count(*) AS actions
    FROM {with_time_windows("interactions", "event_time", 60, 10)}
    WHERE usera IN (SELECT entry FROM watch_lists WHERE list_name = 'users' AND entry <> '')
    GROUP BY ALL
"""

SENT_RECEIVED_WINDOW_JOIN = f"""
    SELECT * FROM (
        SELECT window_end, usera AS user_id, count(*) AS sent
        FROM {with_time_windows("interactions", "event_time", 4, 1)} GROUP BY ALL
    ) JOIN (
        SELECT window_end, userb AS user_id, count(*) AS received
        FROM {with_time_windows("interactions", "event_time", 20, 1)} GROUP BY ALL
    ) USING (window_end, user_id)
"""

CONTACTS_PER_MINUTE = """
    SELECT date_trunc('minute', received_at) AS batch_start, user_id,
        coalesce(list(userb ORDER BY userb) FILTER (is_sender), []) AS sent_to,
        coalesce(list(usera ORDER BY usera) FILTER (NOT is_sender), []) AS received_from
    FROM (
        SELECT *, unnest([usera, userb]) AS user_id, unnest([true, false]) AS is_sender
        FROM interactions WHERE usera IS NOT NULL AND userb IS NOT NULL
    )
    GROUP BY ALL
"""

ORDER_SIDE_COUNTS = """
    SELECT nullif(side, '') AS side, count(*) AS order_count FROM trade_orders GROUP BY 1
"""

GOOD_CUSTOMER_ORDERS = """
    SELECT o.* FROM trade_orders o JOIN customer_flags USING (customer_id) WHERE is_good_customer
"""
