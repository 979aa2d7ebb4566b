"""Tests for ranking, joins, cleaning, data quality rules and user-defined functions."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, pandas_udf

from tests.support import assert_rows, get_physical_plan, table, trips
from tripflow.functions.trips import trip_hours
from tripflow.operators import access_logs, custom, quality, ranking, trip_stats
from tripflow.operators.aggregates import vector_sum
from tripflow.operators.joins import lookup_join, side_by_side
from tripflow.operators.placement import allocate_tasks
from tripflow.operators.unions import union_services
from tripflow.services import FHV, GREEN, YELLOW

NAN = float("nan")
ZONE_SCHEMA = "locationid bigint, zone_name string"


def test_first_per_key_deduplicates_in_ascending_order_with_nulls_last(spark):
    rows = [(1, None, "a"), (1, 5, "🚕"), (1, 5, "Ａ"), (None, 2, "x"), (None, 2, "x")]
    deduplicated_df = ranking.first_per_key(
        table(spark, "key int, a int, b string", rows), ["key"]
    )
    assert_rows(deduplicated_df, [(1, 5, "Ａ"), (None, 2, "x")])


def test_get_rows_with_max_keeps_ties_and_ignores_nan(spark):
    df = table(spark, "x double", [(2.0,), (2.0,), (1.0,), (NAN,), (None,)])
    assert_rows(ranking.get_rows_with_max(df, "x"), [(2.0,), (2.0,)])


def test_top_k_by_score_accepts_expression_or_udf(spark):
    @pandas_udf("double")
    def trip_hours_udf(batch):
        return (
            batch["dropoff_datetime"] - batch["pickup_datetime"]
        ).dt.total_seconds() / 3600

    times = {"pickup": "2020-01-01 10:00", "dropoff": "2020-01-01 11:30"}
    df = trips(
        spark, FHV, [times, times | {"sr_flag": "1"}, {"pickup": "2020-01-01 00:00"}]
    )
    for score_fn in (trip_hours, trip_hours_udf):
        top_df = ranking.top_k_by_score(df, score_fn, "hours")
        assert_rows(top_df.select("sr_flag", "hours"), [("1", 1.5)])
    assert ranking.top_k_by_score(
        trips(spark, FHV, [{}]), trip_hours, "hours"
    ).isEmpty()


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [("a", 1, "One")]),
        ("left", [("a", 1, "One"), ("b", 9, None), ("c", None, None)]),
        ("semi", [("a", 1)]),
        ("anti", [("b", 9), ("c", None)]),
    ],
)
@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_lookup_join_result_is_independent_of_broadcast_limit(
    spark, how, expected, broadcast_limit
):
    df = table(spark, "id string, locationid bigint", [("a", 1), ("b", 9), ("c", None)])
    zones_df = table(spark, ZONE_SCHEMA, [(1, "One"), (2, "Two")])
    assert_rows(
        lookup_join(df, zones_df, ["locationid"], how, broadcast_limit), expected
    )


def test_side_by_side_defaults_to_full_outer_join(spark):
    left_df = table(spark, "key int, n int", [(1, 10), (2, 20)])
    right_df = table(spark, "key int, n int", [(2, 21), (3, 31)])
    joined_df = side_by_side({"a": left_df, "b": right_df}, ["key"])
    assert joined_df.columns == ["key", "a_n", "b_n"]
    assert_rows(joined_df, [(1, 10, None), (2, 20, 21), (3, None, 31)])
    assert side_by_side({"a": left_df, "b": right_df}, ["key"], "left").count() == 2


def test_allocate_tasks_packs_small_keys_and_splits_hot_key():
    sizes = {day: 100_000_000 if day == 500 else 200_000 for day in range(1000)}
    task_loads = Counter()
    for day, tasks in allocate_tasks(sizes, cores=100).items():
        assert (len(tasks) > 1) == (day == 500)
        task_loads.update(dict.fromkeys(tasks, sizes[day] // len(tasks)))
    assert sorted(task_loads) == list(range(len(task_loads)))
    assert max(task_loads.values()) <= sum(sizes.values()) / 100


def test_union_can_keep_only_the_common_columns(spark):
    service_dfs = {
        "green": trips(spark, GREEN, [{}]),
        "yellow": trips(spark, YELLOW, [{}, {}]),
    }
    union_df = union_services(service_dfs, common_only=True)
    assert union_df.columns[:3] == ["service", "vendorid", "pickup_datetime"]
    assert "ehail_fee" not in union_df.columns
    assert union_df.count() == 3


def test_priciest_route_compares_means_exactly(spark):
    totals = {1: [0.1, 0.2], 2: [0.15, 0.15, 0.15], 3: [0.15, 0.15, 0.1499]}
    rows = [
        {"pulocationid": zone, "total_amount": sign * total, "file_month": month}
        for month, sign in (("2020-01", 1), ("2020-02", -1))
        for zone, amounts in totals.items()
        for total in amounts
    ]
    zones_df = table(spark, ZONE_SCHEMA, [(1, "B"), (2, "A"), (3, "C")])
    routes_df = trip_stats.priciest_routes(trips(spark, YELLOW, rows), zones_df)
    expected = [("2020-01", "A / Unknown"), ("2020-02", "C / Unknown")]
    assert_rows(routes_df.select("file_month", "route"), expected)


def test_vector_sum_adds_initial_vector_once(spark):
    vectors_df = table(
        spark, "v array<float>", [([x, x, x],) for x in (1, 2, 3)]
    ).repartition(3)
    assert_rows(vector_sum(vectors_df, "v", [1, 2, 3]), [(1, 7.0), (2, 8.0), (3, 9.0)])
    assert_rows(vector_sum(vectors_df, "v"), [(1, 6.0), (2, 6.0), (3, 6.0)])


def test_quality_rules_list_and_count_violations(spark):
    df = table(spark, "id bigint", [(1,), (1,), (7,), (None,), (None,)])
    parent_df = table(spark, "key bigint", [(1,), (1,), (None,)])
    violations_by_rule = {
        quality.NotNull("id"): [(None,), (None,)],
        quality.AcceptedValues("id", (1, 7)): [],
        quality.Relationship("id", parent_df, "key"): [(7,)],
        quality.Unique("id"): [(1, 2)],
    }
    for rule, expected in violations_by_rule.items():
        assert_rows(rule.offenders(df), expected)

    tests = [
        quality.DataTest("m", type(rule).__name__, rule, "warn")
        for rule in violations_by_rule
    ]
    assert_rows(
        quality.build_quality_report({"m": df}, tests).select(
            "test_name", "failures", "status"
        ),
        [
            ("NotNull", 2, "warn"),
            ("AcceptedValues", 0, "pass"),
            ("Relationship", 1, "warn"),
            ("Unique", 1, "warn"),
        ],
    )


def test_reduce_by_key_matches_python_reference(spark):
    rng = random.Random(1)
    keys = (
        [("hot", 0.0)] * 300
        + [(None, NAN), ("", None)]
        + [(str(n), 1.0) for n in range(600)]
    )
    rows = [(*rng.choice(keys), rng.randrange(1, 1000) * 6) for _ in range(30_000)]
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)

    def compute_gcd(left, right):
        return {
            "value": list(
                map(math.gcd, left["value"].to_pylist(), right["value"].to_pylist())
            )
        }

    df = table(spark, "a string, b double, value bigint", rows).repartition(3)
    reduced_df = custom.reduce_by_key(df, ["a", "b"], compute_gcd)
    assert_rows(
        reduced_df, [(*key, math.gcd(*values)) for key, values in groups.items()]
    )


def test_reduce_by_key_handles_key_count_above_buffer_size(spark):
    num_keys = custom.BUFFERED_ROWS + 1
    df = spark.range(0, 3 * num_keys, 1, 1).select(
        (col("id") % num_keys).alias("key"), "id"
    )
    max_ids_df = custom.reduce_by_key(
        df, ["key"], lambda a, b: {"id": pc.max_element_wise(a["id"], b["id"])}
    )
    offsets_df = max_ids_df.groupBy(col("id") - col("key")).count()
    assert_rows(offsets_df, [(2 * num_keys, num_keys)])


def test_add_values_skips_nulls_and_propagates_nan(spark):
    rows = [(1, None), (1, None), (2, None), (2, 1.5), (3, NAN), (3, 1.0)]
    df = table(spark, "key int, amount double", rows)
    sums_df = custom.reduce_by_key(df, ["key"], custom.add_values)
    assert_rows(sums_df, [(1, None), (2, 1.5), (3, NAN)])


def test_batch_scoring_preserves_input_columns(spark):
    df = table(spark, "id bigint, x double", [(2**60 + 1, 2.0), (None, None), (3, NAN)])
    scored_df = custom.score_batches(
        df, lambda batch: batch["x"].to_numpy() * 5, ["id", "x"], "y"
    )
    assert_rows(scored_df, [(2**60 + 1, 2.0, 10.0), (None, None, None), (3, NAN, None)])


def test_flat_map_emits_zero_or_more_rows_per_input_row(spark, monkeypatch):
    def expand_row(row):
        return row["n"] and ((number, str(number)) for number in range(row["n"]))

    monkeypatch.setattr(custom, "BUFFERED_ROWS", 2)
    df = table(spark, "name string, n int", [("none", 0), ("null", None), ("five", 5)])
    schema = "number int, text string"
    expected = [(n, str(n)) for n in range(5)]
    assert_rows(custom.flat_map(df, expand_row, schema), expected)
    passthrough_df = custom.flat_map(df, expand_row, schema, carry=["name"])
    assert_rows(passthrough_df, [("five", *row) for row in expected])


def test_log_parsing_matches_non_greedy_regex_on_fuzzed_lines(spark):
    non_greedy_regex = re.compile(
        r'(.*?) (.*?) (.*?) \[(.*?)\] "(.*?) (.*?) (.*?)" (\d{3}) ([^ ]*)'
    )
    rng = random.Random(2)
    # Concatenate synthetic fragments at random so that delimiters appear inside fields.
    fragments = [" ", " ", "a", " [", '] "', '" 200 ', '" 20 ', "7"]
    lines = ["".join(rng.choices(fragments, k=22)) for _ in range(2000)]
    expected = [
        (*m.groups()[:7], int(m[8]), int(m[9]) if m[9].isdigit() else None)
        for m in filter(None, map(non_greedy_regex.match, lines))
    ]
    assert 100 < len(expected) < len(lines)
    df = table(spark, "raw_line string", [(line,) for line in [*lines, None]])
    assert_rows(access_logs.parse_requests(df), expected)
    unparsable_df = access_logs.get_unparsable_lines(access_logs.parse_lines(df))
    assert unparsable_df.count() == len(lines) + 1 - len(expected)


def test_lookup_above_size_limit_is_not_broadcast(spark):
    large_df = spark.range(10**9)
    assert "Broadcast" not in get_physical_plan(
        lookup_join(spark.range(10**9), large_df, ["id"])
    )
