"""Tests for reports against hand-computed results, covering ties, nulls and boundary values."""

from datetime import date

import pytest

from tests.support import assert_rows, at, collect_rows, table, trips
from tripflow.plans import analytics, modelling, text_streams, tips
from tripflow.services import SERVICES

ZONES = [
    (1, "East", "Alder", "Boro Zone"),
    (2, "East", "Birch", None),
    (3, "West", "Birch", None),
    (4, "Unknown", None, None),
]
NEW_YEAR = date(2020, 1, 1)
NEXT_DAY = date(2020, 1, 2)
NAN = float("nan")


@pytest.fixture
def folder(spark, tmp_path):
    """Provide a function that writes zones and per-service trips and returns their directory."""

    def write_dataset(**rows_by_service: list[dict]) -> str:
        schema = (
            "locationid bigint, borough string, zone_name string, service_zone string"
        )
        table(spark, schema, ZONES).write.parquet(str(tmp_path / "taxi_zones.parquet"))
        for service in ("green", "yellow", "fhv"):
            trips_df = trips(spark, SERVICES[service], rows_by_service.get(service, []))
            trips_df.write.parquet(str(tmp_path / f"{service}_trips.parquet"))
        return str(tmp_path)

    return write_dataset


def route(origin, destination, **extra_fields) -> dict:
    return {"pulocationid": origin, "dolocationid": destination, **extra_fields}


def test_daily_aggregates(spark, folder):
    green = [
        {
            "pickup": "2020-01-01 00:00",
            "dropoff": "2020-01-01 00:10",
            "passenger_count": 0,
        },
        {
            "pickup": "2020-01-01 09:00",
            "dropoff": "2020-01-01 08:00",
            "tip_amount": 2.0,
        },
        {
            "pickup": "2020-01-01 23:59:59.9",
            "dropoff": "2020-01-02 00:10",
            "tip_amount": NAN,
        },
        {"pickup": "2020-01-02 00:00", "trip_distance": -1.0},
        {"dropoff": "2020-01-02 00:00", "tip_amount": 99.0},
    ]
    input_dir = folder(green=green, fhv=[{"pickup": "2020-01-02 05:00"}] * 2)
    assert_rows(
        analytics.trips_per_day(spark, input_dir),
        [("green", NEW_YEAR, 3, 2), ("green", NEXT_DAY, 1, 0), ("fhv", NEXT_DAY, 2, 0)],
    )
    assert_rows(
        analytics.daily_maxima(spark, input_dir),
        [("green", NEW_YEAR, 2.0, None, 601), ("green", NEXT_DAY, None, -1.0, None)],
    )
    assert_rows(
        analytics.daily_passenger_counts(spark, input_dir),
        [(NEW_YEAR, 0, 1), (NEW_YEAR, None, 2), (NEXT_DAY, None, 1)],
    )


def test_longest_trip_days_returns_top_ten_and_breaks_ties_by_date(spark, folder):
    fhv = [
        {
            "pickup": f"2020-01-{day:02d} 00:00:00.9",
            "dropoff": f"2020-01-{day:02d} 00:01:30",
        }
        for day in range(1, 13)
    ]
    fhv += [
        {"pickup": "2020-01-12 23:00", "dropoff": "2020-01-13 01:00"},
        {"pickup": "2019-01-01"},
    ]
    tied_rows = [(day + 1, date(2020, 1, day), 1.5) for day in range(1, 10)]
    ranked_df = analytics.longest_trip_days(spark, folder(fhv=fhv))
    assert_rows(ranked_df, [(1, date(2020, 1, 12), 120.0), *tied_rows])


def test_busiest_bases_returns_top_five_without_normalizing_ids(spark, folder):
    bases = [None, None, "b1", "b1", "", "B1", "B1 ", "B2"]
    input_dir = folder(fhv=[{"dispatching_base_num": base} for base in bases])
    expected = [(1, "b1", 2), (2, None, 2), (3, "", 1), (4, "B1", 1), (5, "B1 ", 1)]
    assert_rows(analytics.busiest_bases(spark, input_dir), expected)


def test_busiest_pickup_zone_groups_by_id_not_name(spark, folder):
    january_trips = [route(zone, 1) for zone in (3, 3, 2, 2, 1, None, None, None)]
    input_dir = folder(fhv=[*january_trips, route(99, 1, file_month="2020-02")])
    expected = [("2020-01", 2, "Birch", 2), ("2020-02", 99, None, 1)]
    assert_rows(analytics.busiest_pickup_zone(spark, input_dir), expected)


def test_top_routes_returns_top_five_grouped_by_zone_name_and_direction(spark, folder):
    zone_pairs = [(1, 2), (1, 3), (4, None), (99, 4), (2, 1), (1, 1), (2, 3), (None, 1)]
    assert_rows(
        analytics.top_routes(spark, folder(fhv=[route(*pair) for pair in zone_pairs])),
        [
            (1, "Alder / Birch", 2),
            (2, "Unknown / Unknown", 2),
            (3, "Alder / Alder", 1),
            (4, "Birch / Alder", 1),
            (5, "Birch / Birch", 1),
        ],
    )


def test_top_destinations_per_zone_and_day(spark, folder):
    yellow = [route(1, dest, pickup="2020-01-01 23:59:59.999999") for dest in (1, 2, 3)]
    yellow += [route(1, dest, pickup="2020-01-02 00:00") for dest in (None, 1)] + [
        route(2, 1)
    ]
    expected = [("Alder", NEW_YEAR, "Birch", 2), ("Alder", NEXT_DAY, "Alder", 1)]
    assert_rows(analytics.top_destinations(spark, folder(yellow=yellow)), expected)


def test_top_tip_destinations_keeps_ties_and_removes_duplicates(spark, folder):
    route_tips = [
        (1, 2, 5.0),
        (1, 3, 5.0),
        (1, None, 5.0),
        (1, 1, NAN),
        (2, 1, -1.0),
        (4, 1, None),
    ]
    green = [route(origin, dest, tip_amount=tip) for origin, dest, tip in route_tips]
    expected = [
        ("Alder", "Birch", 5.0),
        ("Alder", "Unknown", 5.0),
        ("Birch", "Alder", -1.0),
    ]
    assert_rows(analytics.top_tip_destinations(spark, folder(green=green)), expected)


def test_service_share_counts_staged_trips_in_two_year_range(spark, folder):
    in_range = ["2019-01-01 00:00", "2020-06-01", "2020-12-31 23:59:59.999999"]
    out_of_range = ["2018-12-31 23:59:59.999999", "2021-01-01 00:00"]
    yellow = [
        route(1, 2, vendorid=1, pickup=time) for time in in_range + out_of_range
    ] * 2
    green = [
        route(1, dest, vendorid=v, pickup=in_range[0])
        for v, dest in ((1, 2), (None, 2), (2, 4))
    ]
    shares_df = modelling.service_share(spark, folder(green=green, yellow=yellow))
    assert_rows(shares_df, [("Green", 1, 0.25), ("Yellow", 3, 0.75)])


def test_fhv_staging_fact_and_monthly_models(spark, folder):
    year_start = "2019-01-01 00:00"
    mid_year = "2019-06-01 00:00"
    year_end = "2019-12-31 23:59:59.999999"
    matched = [
        route(1, 3, pickup=time)
        for time in (year_start, year_start, mid_year, year_end, year_end)
    ]
    unmatched = [
        route(1, dest, pickup=mid_year, dispatching_base_num=" b")
        for dest in (4, 99, None)
    ]
    input_dir = folder(
        fhv=[*matched, *unmatched, route(1, 3), route(1, 3, pickup="2020-01-01 00:00")]
    )
    pickup_times = [at(row["pickup"]) for row in matched]
    assert_rows(
        modelling.stage_fhv_trips(spark, input_dir),
        [(None, time, None, 1, 3, None, None) for time in pickup_times]
        + [(" b", at(mid_year), None, 1, dest, None, None) for dest in (4, 99, None)],
    )
    assert_rows(
        modelling.fact_fhv_trips(spark, input_dir),
        [
            (None, 1, "East", "Alder", 3, "West", "Birch", time, None, None, None)
            for time in pickup_times
        ],
    )
    assert_rows(
        modelling.fhv_trips_per_month(spark, input_dir),
        [
            (date(2019, 1, 1), 2, True),
            (date(2019, 6, 1), 1, False),
            (date(2019, 12, 1), 2, True),
        ],
    )


def test_feature_info_profiles_the_labelled_trips(spark, folder):
    yellow = [
        route(1, None, fare_amount=2.0, tip_amount=0.0, trip_distance=float("inf")),
        route(
            1, None, fare_amount=4.0, tip_amount=1.0, trip_distance=7.0, payment_type=1
        ),
        route(2, None, fare_amount=6.0, tip_amount=1.0),
        route(3, 3, fare_amount=0.0, tip_amount=1.0),
        route(3, 3, fare_amount=9.0, tip_amount=NAN),
    ]
    null_stats = (None,) * 4
    assert_rows(
        tips.tip_feature_info(spark, folder(yellow=yellow)),
        [
            ("passenger_count", *null_stats, None, 3),
            ("trip_distance", 7.0, 7.0, 7.0, None, None, 2),
            ("fare_amount", 2.0, 6.0, 4.0, 2.0, None, 0),
            ("tolls_amount", *null_stats, None, 3),
            ("pulocationid", *null_stats, 2, 0),
            ("dolocationid", *null_stats, 0, 3),
            ("payment_type", *null_stats, 1, 2),
        ],
    )


def test_word_frequencies_are_sorted_by_count_descending(spark, tmp_path):
    bodies = ["Été,été.ÉTÉ", "to-do it's\tTO", None, " - "]
    lines_df = table(spark, "body string", [(body,) for body in bodies])
    lines_df.write.parquet(str(tmp_path / "text_lines.parquet"))
    first, second, *tied_rows = collect_rows(
        text_streams.word_frequencies(spark, str(tmp_path))
    )
    assert [first, second, *sorted(tied_rows)] == [
        ("été", 3),
        ("to", 2),
        ("do", 1),
        ("it's", 1),
    ]
