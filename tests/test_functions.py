"""Tests for column expressions."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform, unix_millis, when, xxhash64

from tests.support import at, evaluate
from tripflow.functions import fields, numbers, text, times, trips

NAN, INF = float("nan"), float("inf")
# This wall-clock time does not exist in the test session's time zone.
DST_GAP_TIME = at("2021-03-14 02:30:45.5")


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.format_time, ["2021-03-14 02:30:45", "1969-12-31 23:59:59"]),
        (times.epoch_seconds, [1_615_689_045, -1]),
        (times.month_of, [date(2021, 3, 1), date(1969, 12, 1)]),
        (
            lambda t: times.floor_time(t, 3600),
            [at("2021-03-14 02:00"), at("1969-12-31 23:00")],
        ),
        (lambda t: unix_millis(times.to_instant(t)), [1_615_689_045_500, -500]),
        (lambda t: times.to_wall_clock(times.to_instant(t)) == t, [True, True]),
    ],
)
def test_time_arithmetic_ignores_session_time_zone(spark, function, expected):
    values = [DST_GAP_TIME, at("1969-12-31 23:59:59.5"), None]
    assert evaluate(spark, "timestamp_ntz", values, function) == [*expected, None]


def test_parses_only_valid_complete_timestamps(spark):
    invalid = [
        "2021-02-30 00:00:00",
        "0000-01-01 00:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01 00:00:60",
        "2021-01-01 00:00",
        "2021-01-01 00:00:00\n",
        "2021-1-1 0:0:0",
    ]
    parsed = evaluate(
        spark, "string", ["2020-02-29 23:59:59", *invalid], times.parse_time
    )
    assert parsed == [at("2020-02-29 23:59:59")] + [None] * len(invalid)


@pytest.mark.parametrize(
    ("kind", "function", "cases"),
    [
        (
            "double",
            numbers.to_money,
            {
                0.00005: Decimal("0.0001"),
                -1.00005: Decimal("-1.0001"),
                1e14: None,
                NAN: None,
            },
        ),
        (
            "double",
            numbers.format_cents,
            {
                2.675: "2.68",
                -0.004: "0.00",
                0.5: "0.50",
                1e40: f"1{'0' * 40}.00",
                INF: None,
            },
        ),
        (
            "string",
            numbers.remainder_of_ten,
            {"-3": 7, " +10 ": 0, "9" * 50: 9, "1.0": None, "-": None, "٣": None},
        ),
        (
            "string",
            lambda value: fields.parse_csv_field(value, "int"),
            {"1.0": 1, "-2": -2, "1.5": None, ".0": None, "3000000000": None},
        ),
        (
            "string",
            lambda value: fields.parse_field(value, "double"),
            {".50": 0.5, "1e3": 1000.0, "5d": None, "nan": None, "$1": None},
        ),
        (
            "string",
            lambda value: fields.parse_field(value, "decimal(18,4)"),
            {
                "5e-5": Decimal("0.0001"),
                "1e-300": 0,
                "1e-99999999": None,
                "1e2147483647": None,
            },
        ),
        (
            "string",
            lambda line: transform(fields.split_csv(line), fields.unquote),
            {
                ",a,": ["", "a", ""],
                '"a,b",,"c ""d"""': ["a,b", "", 'c "d"'],
                'a"b,c"d': ['a"b', 'c"d'],
                'a,"cut, short': ["a", '"cut, short'],
            },
        ),
        (
            "string",
            text.normalized_words,
            {"A-b,c.D\u00a0É\t it's!": ["a", "b", "c", "d", "é", "it's!"], " ": []},
        ),
        (
            "string",
            trips.base_id,
            {
                "B00021": "s/015",
                "B00009": "a/009",
                "B00010": "e/00a",
                "B04096": "e/1000",
                "x 0 ": "s/000",
                "B00-X": None,
                "": None,
            },
        ),
        (
            "int",
            trips.payment_description,
            {1: "Credit card", 6: "Voided trip", 0: None, 7: None},
        ),
    ],
)
def test_scalar_functions(spark, kind, function, cases):
    assert evaluate(spark, kind, [*cases, None], function) == [*cases.values(), None]


def test_surrogate_key_treats_null_part_as_empty_string(spark):
    keys = evaluate(
        spark, "string", ["x", None], lambda part: trips.surrogate_key(lit(2), part)
    )
    assert keys == [hashlib.md5(b"2-x").hexdigest(), hashlib.md5(b"2-").hexdigest()]


def test_to_money_matches_decimal_cast(spark):
    digits = xxhash64("id") % F.pow(10, col("id") % 17).cast("bigint")
    value = digits / F.pow(10, col("id") % 7)
    matches_cast = numbers.to_money(value).eqNullSafe(value.try_cast("decimal(18,4)"))
    assert spark.range(200_000).filter(~matches_cast).isEmpty()


def test_sum_money_matches_decimal_sum(spark):
    unscaled = xxhash64("id") % F.pow(10, col("id") % 19).cast("bigint")
    amount = when(
        col("id") % 7 > 0, (unscaled * lit(Decimal("0.0001"))).cast("decimal(18,4)")
    )
    sums_df = (
        spark.range(100_000)
        .groupBy(col("id") % 7)
        .agg(numbers.sum_money(amount).alias("fast"), F.sum(amount).alias("plain"))
    )
    assert sums_df.schema["fast"].dataType == sums_df.schema["plain"].dataType
    assert all(row.fast == row.plain for row in sums_df.collect())
