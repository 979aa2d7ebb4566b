"""A small synthetic test dataset of edge cases and deliberately malformed text."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at
from tripflow.services import (
    FHV,
    GREEN,
    SERVICES,
    TIMESTAMP_TYPE,
    YELLOW,
    ColumnTypes,
    Service,
)

NAN, INF = float("nan"), float("inf")
MONTHS = ["2019-06", "2020-12", "2021-01"]
# Clocks in New York skipped from 02:00 to 03:00 on this day.
DST_TRANSITION_TIME = at("2021-03-14 01:59:30")

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "array<float>": pa.list_(pa.float32()),
    TIMESTAMP_TYPE: pa.timestamp("us"),
}

TRIP_TIMES = [
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "1969-12-31 23:59:59.5",
    "2018-12-31 23:59:59.999999",
    "2019-01-01 00:00:00",
    "2019-03-10 02:30:00",
    "2019-03-31 00:00:00",
    "2019-03-31 00:00:00.000001",
    "2019-06-30 23:59:59.999999",
    "2019-07-01 00:00:00",
    "2020-01-01 00:00:00",
    "2020-03-08 02:30:00.25",
    "2020-03-08 02:30:00.75",
    "2020-11-01 01:30:00",
    "2020-12-31 23:59:59",
    "2071-05-05 05:05:05",
    "9999-12-31 23:59:59.999999",
]
VALUES_BY_TYPE = {
    TIMESTAMP_TYPE: [None, *map(at, TRIP_TIMES)],
    "double": [None, NAN, INF, 1e15, 0.00005, -0.004, 2.675, -2.675]
    + [0.0, 1.5, 7.0, 40.0] * 9,
    "int": [None, -1, 0, 1, 1, 2, 6, 7],
    "bigint": [None, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 99, 2**40],
    "string": [None, "", " ", "N", "n ", "é", "🚕", "Ａ", "x" * 51, "🚕" * 26],
}
BASES = [
    None,
    "",
    "B",
    "B00987",
    "b00987",
    "B02060 ",
    "B 21 ",
    "B04096",
    "é9",
    "B-3",
    "9" * 20,
]

CSV_FIELDS = {
    TIMESTAMP_TYPE: ["2021-03-14 02:30:00"] * 3
    + [
        "",
        "2021-02-30 10:00:00",
        "2021-1-5 1:02:03",
        "2021-01-05",
        "2021-01-05T01:02:03",
    ],
    "double": [
        "",
        "1",
        "2.5",
        ".50",
        "-3.",
        "1e3",
        "5d",
        "0x10",
        "two",
        "NaN",
        "nan",
        '"7.25"',
    ],
    "int": ["", "0", "1", "1.0", "1.5", "-2", "3000000000", "?"],
    "bigint": ["", "1", "2", "2.0", "3000000000", "9" * 20, '"3"'],
    "string": [
        "",
        '""',
        " N ",
        "N/A",
        "NULL",
        "HV0003",
        "hv0003",
        '"B1,B2"',
        '"a ""b"""',
        "a\\b",
    ],
}

JSON_CORRUPTIONS = [
    lambda text: text[:-1],
    lambda text: text + "x",
    lambda text: text + text,
    lambda text: f"{text},{text}",
    lambda text: f"[{text}]",
    lambda text: f"{text},null] junk",
    lambda text: f"{text},{{}}]",
    lambda text: "{}",
    lambda text: text.replace('"', "'"),
    lambda text: f" {text}\n",
    lambda text: "null",
    lambda text: "",
]

LOG_LINES = [
    None,
    "",
    "# rotated",
    " two\r\nlines\n\rand more\r",
    "10.0.0.1",
    ' - - [t] "GET / HTTP/1.1" 200 5',
    '10.0.0.1 - - [14/Mar/2021:2:00:00 +0000] "GET /a HTTP/1.1" 200 3000000000',
    '10.0.0.1 - ann [t] "GET /a b/é HTTP/1.1" 404 - "https://example.test" "Agent 1"',
    '10.0.0.2 - two words [t] "POST /x" 12 y HTTP/2" 007 ',
    '10.0.0.2 - - [t] "GET / HTTP/1.1" 200',
    '10.0.0.2 - - [t] "-" 200 5',
    '10.0.0.2 - - [t] "GET / HTTP/1.1" 20 5',
    '::1 - - [t] "GET /back\\slash\r\tend HTTP/1.1" 500 ' + "9" * 19,
    '::1 - - [t] "GET / HTTP/1.1" 200 ' + "9" * 18,
    '::1 - - [t] "GET ' + "/a b " * 2000,
]

BODIES = [
    None,
    "",
    "  ",
    "a b  c A",
    "#Tag #tag, # #ÉTÉ x#y",
    "one-two,three.Four\tfive six seven",
    '.... "ab" 🚕🚕🚕 🚕🚕🚕🚕 ＡＡＡＡ it\'s a_b+c9 back\\slash',
    "-3",
    " +12 ",
    "-0",
    "1.5",
    "\t7",
    "7" * 40,
    "999999999999 -999999999999 9999999999999 007 ٣",
    " ".join(f"#word{i}" for i in range(300)),
]


def _random_timestamp(draw: random.Random, seconds: int = 90):
    return DST_TRANSITION_TIME + timedelta(
        0, draw.randrange(seconds), draw.choice([0, 0, 1, 999_999])
    )


def _trips(draw: random.Random, service: Service):
    value_pools = [
        BASES if name == "dispatching_base_num" else VALUES_BY_TYPE[dtype]
        for name, dtype in service.columns.items()
    ]
    rows = [(*map(draw.choice, value_pools), draw.choice(MONTHS)) for _ in range(400)]
    return {**service.columns, "file_month": "string"}, rows + rows[:20]


def _generate_csv_lines(draw: random.Random):
    def make_line(service: Service) -> str:
        fields = [draw.choice(CSV_FIELDS[dtype]) for dtype in service.columns.values()]
        return ",".join(
            draw.choice([fields] * 8 + [fields[:3], fields * 2, [""], ["  "]])
        )

    rows = []
    for name, service in SERVICES.items():
        header = ",".join(service.columns).title()
        files = {
            "2020-12.csv": [header, *(make_line(service) for _ in range(40))],
            "2021-01_a b.csv.gz": [header, *(make_line(service) for _ in range(40))],
            "2021-01_blank_header.csv": [" ", "1,2,3"],
            "2021-01_tab_header.csv": ["\t", "1,2,3"],
            "2021-01_no_header.csv": [None, "1,2,3"],
            "2021-02_only_header.csv": [header],
            "2021-03_surprise.csv": [
                "a,b,c,d",
                *["1,1,,2020-01-01 00:00:00"] * 1000,
                "1.5,x,2,",
            ],
            "2021-04_many_fields.csv": [header, "1" + "," * 200_000],
            "2021-04_controls.csv": [
                header,
                "1,2\r3,4",
                "\t",
                "\r",
                "\0",
                "B5\r",
                header,
            ],
            "2021-05.csv.tmp": [header, "1"],
            "2021-05.CSV": [header, "1"],
            "undated.csv": [header, "1"],
        }
        rows += [
            (f"{name}_tripdata_{suffix}", line_no, text)
            for suffix, lines in files.items()
            for line_no, text in enumerate(lines, 1)
            if text is not None
        ]
    return {"file_name": "string", "line_no": "bigint", "raw_line": "string"}, rows


def _generate_ride_messages(draw: random.Random):
    def make_time() -> str:
        valid = str(
            DST_TRANSITION_TIME
            + timedelta(seconds=draw.choice([0, 1, 659, 660, 1320, 1979]))
        )
        return draw.choice([valid] * 6 + [valid[:16], "2021-02-30 00:00:00", None])

    def make_json(**fields) -> str:
        text = json.dumps(fields | {"surplus": {"nested": ["}", 1]}})
        return draw.choice(JSON_CORRUPTIONS)(text) if draw.random() < 0.25 else text

    def make_csv() -> str:
        numbers = ["1", "2", "-7", "", "1.0", "n/a", "3000000000", "1,"]
        fields = [
            draw.choice(numbers),
            make_time() or "",
            make_time() or "",
            *draw.choices(numbers, k=6),
        ]
        return ", ".join(fields[: draw.choice([1, 3, 7, 7, 9])])

    payload_factories = {
        "rides_csv": make_csv,
        "rides_json": lambda: make_json(
            vendor_id=draw.choice(["1", "", None]),
            tpep_pickup_datetime=draw.choice(
                [[make_time()], [make_time(), "x"], [], make_time()]
            ),
            passenger_count=draw.choice([1, 1.5, "n/a", None, 2**31, [1]]),
            total_amount=draw.choice(["1.23455", "-1.23455", "1" * 15, "n/a", None]),
        ),
        "rides": lambda: make_json(
            VendorID=draw.choice(["1", "n/a", None]),
            tpep_dropoff_datetime=make_time(),
            DOLocationID=draw.choice(
                [7, 7, 9, -1, "7", 7.5, 2**63 - 1, 2**63, None, [7]]
            ),
            passenger_count=draw.choice([1, 2**31, True]),
            total_amount=draw.choice([7, 0.1, -1e30, {}]),
        ),
        "rides_location": lambda: make_json(
            PULocationID=draw.choice([7, 7, 8, None, 7.5]),
            tpep_pickup_datetime=make_time(),
        ),
        "rides_brief": lambda: make_json(
            vendorId=draw.choice([1, "1", -2, "", "x", 1.5, True, None, [1]]),
            total_amount=draw.choice([39.99, 40, 40.0, -5, 1e30, "40", None, True]),
        ),
    }
    rows = []
    for topic, make_payload in payload_factories.items():
        for offset in range(120):
            sent_at = DST_TRANSITION_TIME + timedelta(
                0, draw.choice([0, 1200, 2400]), draw.choice([0, 1000])
            )
            payload = draw.choice([make_payload().encode()] * 20 + [None, b"\xff\xfe"])
            key = draw.choice([b"7", b"7", b"8", b"07", b"", b"x", None])
            rows.append((topic, offset % 2, offset, sent_at, key, payload))
    dtypes = ["string", "int", "bigint", TIMESTAMP_TYPE, "binary", "binary"]
    names = ["topic", "partition_no", "offset_no", "sent_at", "msg_key", "msg_value"]
    return dict(zip(names, dtypes)), rows


def _tables(draw: random.Random) -> dict[str, tuple[ColumnTypes, list[tuple]]]:
    def generate_rows(*value_pools) -> list[tuple]:
        return [
            tuple(
                pool(draw) if callable(pool) else draw.choice(pool)
                for pool in value_pools
            )
            for _ in range(200)
        ]

    users = ["7", "7", "7", "10", "07", " 7", "", None, 'a,"b"\\', "#1"]
    event_times = [None, *(_random_timestamp(draw, 150) for _ in range(40))]
    return {
        "yellow_trips": _trips(draw, YELLOW),
        "green_trips": _trips(draw, GREEN),
        "fhv_trips": _trips(draw, FHV),
        "taxi_zones": (
            {"locationid": "bigint", "borough": "string"}
            | {"zone_name": "string", "service_zone": "string"},
            [
                (1, "Boro Hill", "Twin", "Boro Boro Zone"),
                (2, "East", "Twin", "boro"),
                (3, "East", 'Pier "9", Café / Dock\\', None),
                (4, "Unknown", "NA", "N/A"),
                (5, None, " padded ", ""),
                (6, "unknown", None, "two\nlines"),
                (7, "", "Unknown", "Yellow Zone"),
            ],
        ),
        "trip_csv_lines": _generate_csv_lines(draw),
        "ride_messages": _generate_ride_messages(draw),
        "access_log": (
            {"received_at": TIMESTAMP_TYPE, "raw_line": "string"},
            generate_rows(_random_timestamp, LOG_LINES),
        ),
        "text_lines": (
            {
                "received_at": TIMESTAMP_TYPE,
                "posted_at": TIMESTAMP_TYPE,
                "body": "string",
            },
            [
                (
                    received_at,
                    None if lag is None else received_at - timedelta(seconds=lag),
                    body,
                )
                for received_at, lag, body in generate_rows(
                    _random_timestamp, [None, 0, 0, 4.9, 5, 70], BODIES
                )
            ],
        ),
        "interactions": (
            {"usera": "string", "userb": "string", "event_time": TIMESTAMP_TYPE}
            | {"interaction": "string", "received_at": TIMESTAMP_TYPE},
            generate_rows(
                users, users, event_times, ["MT", "mt", "MT ", None], _random_timestamp
            ),
        ),
        "watch_lists": (
            {"list_name": "string", "entry": "string"},
            [("users", entry) for entry in ("7", "7", "10 ", "", None, "#1")]
            + [("ips_1", entry) for entry in ("10.0.0.1", "10.0.0.1", "", None)]
            + [("ips_2", entry) for entry in ("::1", "10.0.0.1", "10.0.0.2 ")],
        ),
        "trade_orders": (
            {"order_time": "string", "order_id": "bigint", "customer_id": "bigint"}
            | {"qty": "int", "price": "float", "side": "string"},
            generate_rows(
                [None, "2/30/2021 1:00:00", ""],
                [None, 1],
                [None, 1, 2, 3, 4],
                [None, -1],
                [None, NAN, 1.5],
                [None, "", "buy", "BUY", " sell ", "a,b", "two\nlines"],
            ),
        ),
        "customer_flags": (
            {"customer_id": "bigint", "is_good_customer": "boolean"},
            [(1, True), (2, False), (3, None)],
        ),
        "embeddings": (
            {"vec_id": "bigint", "embedding": "array<float>"},
            list(enumerate([None, [], [1.0], [1.0], [NAN, INF, 0.5, 2.0, None]])),
        ),
    }


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> str:
    """Write each edge-case table as a directory of two Parquet files, with no rows if ``empty``."""
    rng = random.Random(7)
    for name, (columns, rows) in _tables(rng).items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        records = (
            []
            if empty
            else [dict(zip(columns, row)) for row in rng.sample(rows, len(rows))]
        )
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            part_table = pa.Table.from_pylist(records[part::2], schema)
            pq.write_table(
                part_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)
