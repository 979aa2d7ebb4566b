"""Tests for streaming jobs: batching, restarts, late data and state. All messages are synthetic."""

import json
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    StreamingJobHarness,
    assert_matches_sql,
    assert_rows,
    at,
    collect_rows,
    run_sql,
    table,
)
from tripflow.operators.custom import add_values
from tripflow.plans import (
    event_streams,
    event_streams_sql,
    ride_streams,
    ride_streams_sql,
    text_streams,
    text_streams_sql,
)
from tripflow.services import to_ddl
from tripflow.session import temporary_settings
from tripflow.sources.dataset import Dataset
from tripflow.sources.record_sink import folder_writer
from tripflow.streaming import replay, sources
from tripflow.streaming.brokers import FolderBroker
from tripflow.streaming.jobs import (
    ingestion,
    interactions,
    logs,
    orders,
    rides,
    text,
    trips,
)

START = at("2021-03-14 02:00")
MESSAGE_SCHEMA = "topic string, sent_at timestamp_ntz, msg_key binary, msg_value binary"
LOG_SCHEMA = "received_at timestamp_ntz, raw_line string"
LINE_SCHEMA = "received_at timestamp_ntz, body string"
EPOCH_EDGE_TIMES = [at("1969-07-20 20:17"), at("1970-01-01 00:00")]


def time_after_start(seconds: float):
    return START + timedelta(seconds=seconds)


def make_broker(job):
    return FolderBroker(job.spark, job.path("topics"))


def make_topic_job_starter(topic, start_fn, needs_broker=False):
    def start_job(job, received):
        stream_df = received.filter(col("topic") == topic)
        return (
            start_fn(job, stream_df, make_broker(job))
            if needs_broker
            else start_fn(job, stream_df)
        )

    return start_job


def run_with_crash_and_replay(spark, tmp_path, dataset_dir: str, name: str, start_job):
    """Run a job over a table in two interleaved halves, replaying the first after a crash."""
    rows = run_sql(dataset_dir, f"FROM {name}").to_pylist()
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        Dataset(spark, dataset_dir).table(name).schema.toDDL(),
        start_job,
    )
    harness.run(*rows[::2])
    harness.crash_before_last_commit()
    return harness.run(*rows[1::2])


RESUMABLE_JOBS = {
    "ride_messages": (
        ride_streams_sql,
        {
            "decode_json_rides": make_topic_job_starter(
                "rides_json", rides.collect_json_rides
            ),
            "vendor_window_counts": make_topic_job_starter(
                "rides_csv", rides.count_vendor_windows, True
            ),
            "route_rides_by_amount": make_topic_job_starter(
                "rides_brief", rides.route_by_amount, True
            ),
            "broker_topic_relay": make_topic_job_starter(
                "rides_brief", rides.rekey_by_vendor, True
            ),
            "running_vendor_counts": make_topic_job_starter(
                "rides_brief", rides.count_vendors
            ),
            "vendor_minute_counts": make_topic_job_starter(
                "rides_brief", rides.count_vendors_per_minute
            ),
            "running_location_counts": make_topic_job_starter(
                "rides", rides.count_location_keys, True
            ),
        },
    ),
    "access_log": (
        event_streams_sql,
        {
            "parse_access_logs": logs.collect_requests,
            "traffic_by_ip": logs.measure_traffic,
            "requests_per_window": logs.count_requests,
            "response_code_totals": logs.count_response_codes,
        },
    ),
    "interactions": (
        event_streams_sql,
        {
            "mention_targets": interactions.collect_mention_targets,
            "sent_received_window_join": interactions.compare_sent_and_received,
            "contacts_per_minute": interactions.list_contacts,
        },
    ),
    "trade_orders": (event_streams_sql, {"order_side_counts": orders.count_sides}),
    "text_lines": (
        text_streams_sql,
        {
            "running_word_counts": text.count_words,
            "windowed_word_counts": text.count_words_in_windows,
            "expand_text_lines": text.expand_lines,
            "top_hashtags": text.rank_hashtags,
            "top_keywords": text.rank_keywords,
            "blocklist_word_counts": text.count_unblocked_words,
            "remainder_counts_with_restart": text.count_remainders,
            "batch_number_summary": text.summarize_numbers,
        },
    ),
}


@pytest.mark.parametrize(
    ("source", "start", "sql"),
    [
        pytest.param(source, start, getattr(sql_module, name.upper()), id=name)
        for source, (sql_module, jobs) in RESUMABLE_JOBS.items()
        for name, start in jobs.items()
    ],
)
def test_results_match_sql_across_batches_and_crashes(
    spark, tmp_path, awkward_dir, source, start, sql
):
    read_result = run_with_crash_and_replay(spark, tmp_path, awkward_dir, source, start)
    assert_matches_sql(read_result(), awkward_dir, sql)


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (text_streams.windowed_word_counts, text_streams_sql.WINDOWED_WORD_COUNTS),
        (text_streams.top_hashtags, text_streams_sql.TOP_HASHTAGS),
        (
            event_streams.sent_received_window_join,
            event_streams_sql.SENT_RECEIVED_WINDOW_JOIN,
        ),
        (ride_streams.zone_supply_and_demand, ride_streams_sql.ZONE_SUPPLY_AND_DEMAND),
    ],
    ids=["words", "hashtags", "window_join", "outer_window_join"],
)
def test_window_results_are_independent_of_batch_size(
    spark, awkward_dir, monkeypatch, plan, sql
):
    monkeypatch.setattr(sources, "BYTES_PER_CORE_AND_BATCH", 1)
    assert_matches_sql(plan(spark, awkward_dir), awkward_dir, sql)


def test_late_data_handling_is_independent_of_batch_size(spark, data_dir, monkeypatch):
    expected = collect_rows(text_streams.punctual_word_counts(spark, data_dir))
    monkeypatch.setattr(sources, "BYTES_PER_CORE_AND_BATCH", 1)
    with temporary_settings(spark, {replay.STATE_PARTITIONS_SETTING: "3"}):
        assert_rows(text_streams.punctual_word_counts(spark, data_dir), expected)


@pytest.mark.parametrize("lanes", [1, 3])
def test_handover_join_is_independent_of_salting_and_batch_interval(
    spark, awkward_dir, lanes
):
    joined_df = ride_streams.dropoff_pickup_join(
        spark, awkward_dir, lanes=lanes, batch_seconds=600
    )
    assert_matches_sql(joined_df, awkward_dir, ride_streams_sql.DROPOFF_PICKUP_JOIN)


def test_ingestion_writes_rides_exactly_once_and_quarantines_invalid_messages(
    spark, tmp_path, awkward_dir, namespace
):
    lake_dir = tmp_path / "lake"
    ingest = partial(
        ingestion.ingest_rides, lake_folder=str(lake_dir), table=f"{namespace}.rides"
    )
    read_rides = run_with_crash_and_replay(
        spark,
        tmp_path,
        awkward_dir,
        "ride_messages",
        make_topic_job_starter("rides", ingest),
    )
    assert_matches_sql(read_rides(), awkward_dir, ride_streams_sql.RIDE_STREAM_TO_LAKE)
    assert list(lake_dir.glob("year=*/month=*")) == [
        lake_dir / "year=2021" / "month=03"
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "job" / "set_aside" / "batch-*"))
    assert 0 < quarantined_df.count() == 120 - read_rides().count()


def test_log_shipping_is_idempotent_on_batch_replay(spark, tmp_path):
    output_dir = str(tmp_path / "receiver")
    start_job = partial(
        logs.ship_lines, writer_for=partial(folder_writer, spark, output_dir)
    )
    harness = StreamingJobHarness(spark, tmp_path, LOG_SCHEMA, start_job)
    harness.run((time_after_start(3599), " twice"), (time_after_start(3599), " twice"))
    harness.crash_before_last_commit()
    harness.run((time_after_start(3600), ""))
    shipped_df = spark.read.schema(to_ddl(logs.SHIPPED_LINE_COLUMNS)).json(output_dir)
    assert_rows(
        shipped_df, [(START, " twice"), (START, " twice"), (time_after_start(3600), "")]
    )


def test_console_shows_new_rides_and_all_vendor_counts(spark, tmp_path, capsys):
    schema = f"{MESSAGE_SCHEMA}, partition_no int, offset_no bigint"
    harness = StreamingJobHarness(spark, tmp_path, schema, rides.watch_rides)
    harness.run(*(("csv", START, None, b"%d" % vendor) for vendor in range(30)))
    capsys.readouterr()
    harness.run(("csv", START, None, b"7, 2021-03-14 02:30:00", 0, -(2**63)))
    output_lines = capsys.readouterr().out.splitlines()
    assert "rides, batch 1: 1 rows" in output_lines
    assert f"0 | {-(2**63)} | 7 | 2021-03-14 02:30:00{' | null' * 5}" in output_lines
    assert {f"{vendor} | {1 + (vendor == 7)}" for vendor in range(30)} <= set(
        output_lines
    )


def test_custom_state_update_requires_combiner(spark, tmp_path):
    def update_count(values, total):
        return sum(values) + (total or 0)

    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "body string",
        partial(text.count_remainders, rule=update_count),
    )
    with pytest.raises(ValueError, match="combining rule"):
        harness.run(("7",), ("17",), ("2",))
    harness.start = partial(harness.start, combine=add_values)
    assert_rows(harness.run()(), [(7, 2), (2, 1)])
    assert_rows(harness.run(("-3",))(), [(7, 3), (2, 1)])


def test_ranking_retains_counts_for_items_outside_top_k(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, LINE_SCHEMA, partial(text.rank_keywords, k=1)
    )
    assert_rows(harness.run((START, "aaaa bbbb bbbb"))(), [(START, 1, "bbbb", 2)])
    assert_rows(harness.run((START, "cccc"))(), [(START, 1, "bbbb", 2)])
    assert_rows(harness.run((START, "aaaa"))(), [(START, 1, "aaaa", 2)])


def test_pre_epoch_keywords_are_ranked(spark, tmp_path):
    read_ranking = StreamingJobHarness(
        spark, tmp_path, LINE_SCHEMA, text.rank_keywords
    ).run(*((t, "word") for t in EPOCH_EDGE_TIMES))
    assert_rows(read_ranking(), [(time, 1, "word", 1) for time in EPOCH_EDGE_TIMES])


def test_pre_epoch_minute_windows_are_counted_and_evicted(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, MESSAGE_SCHEMA, rides.count_vendors_per_minute
    )
    for time in (*EPOCH_EDGE_TIMES, START, START):
        read_counts = harness.run(("brief", time, None, b'{"vendorId": 1}'))
    assert_rows(
        read_counts(), [*((time, "1", 1) for time in EPOCH_EDGE_TIMES), (START, "1", 2)]
    )
    assert harness.job.status()["minute_counts"]["state_rows"] == 1


def test_pre_epoch_on_time_lines_are_counted_and_evicted(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "posted_at timestamp_ntz, body string",
        text.count_punctual_words,
    )
    for line in (*((time, "word") for time in EPOCH_EDGE_TIMES), (START, None)):
        read_counts = harness.run(line)
    window_starts = [
        time - timedelta(seconds=offset)
        for time in EPOCH_EDGE_TIMES
        for offset in (0, 30)
    ]
    assert_rows(
        read_counts(),
        [(start, start + timedelta(seconds=50), "word", 1) for start in window_starts],
    )
    assert harness.job.status()["closed_windows"]["state_rows"] == 0


def test_log_monitor_recovers_all_reports_after_crash(spark, tmp_path, awkward_dir):
    monitor = run_with_crash_and_replay(
        spark, tmp_path, awkward_dir, "access_log", logs.monitor
    )
    assert_matches_sql(
        monitor.window_counts(), awkward_dir, event_streams_sql.ACCESS_LOG_MONITOR
    )
    assert_matches_sql(
        monitor.window_totals(), awkward_dir, event_streams_sql.REQUESTS_PER_WINDOW
    )
    assert_matches_sql(monitor.traffic(), awkward_dir, event_streams_sql.TRAFFIC_BY_IP)
    response_codes_df = monitor.response_codes()
    assert_matches_sql(
        response_codes_df, awkward_dir, event_streams_sql.RESPONSE_CODE_TOTALS
    )
    line_count = monitor.unparsable().count() + sum(
        count for _, count in collect_rows(response_codes_df)
    )
    assert line_count == run_sql(awkward_dir, "FROM access_log").num_rows
    assert len(list(tmp_path.glob("job/window_counts/batch-*"))) == 2


def test_every_location_count_update_is_published(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        MESSAGE_SCHEMA,
        make_topic_job_starter("rides", rides.count_location_keys, True),
    )
    read_counts = harness.run(
        ("rides", START, b"100", None), ("rides", START, b"200", None)
    )
    assert_rows(read_counts(), [("100", 1), ("200", 1)])
    harness.run(("rides", START, b"100", None))
    published_df = (
        make_broker(harness.job).read("location_counts").select("msg_key", "msg_value")
    )
    assert_rows(published_df, [(b"100", b"1"), (b"200", b"1"), (b"100", b"2")])


def test_routing_splits_at_amount_threshold_and_dead_letters_invalid_messages(
    spark, tmp_path
):
    payloads = [
        b'{"total_amount": %s}' % total for total in (b"39.99", b"40.00", b'"40"')
    ]
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        MESSAGE_SCHEMA,
        make_topic_job_starter("brief", rides.route_by_amount, True),
    )
    harness.run(*(("brief", START, None, payload) for payload in payloads))
    for topic, payload in zip(
        (rides.LOW_AMOUNT, rides.HIGH_AMOUNT, rides.INVALID), payloads
    ):
        assert_rows(
            make_broker(harness.job).read(topic).select("msg_value"), [(payload,)]
        )


def test_routing_rejects_json_that_closes_parser_wrapper_array(spark, tmp_path):
    malformed_json = b'{"vendorId":3,"total_amount":5},null] junk'
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        MESSAGE_SCHEMA,
        make_topic_job_starter("brief", rides.route_by_amount, True),
    )
    assert harness.run(("brief", START, None, malformed_json))().isEmpty()
    assert_rows(
        make_broker(harness.job).read(rides.INVALID).select("msg_value"),
        [(malformed_json,)],
    )


def test_vendor_job_exposes_views_and_publishes_window_counts(spark, tmp_path):
    schema = f"{MESSAGE_SCHEMA}, partition_no int, offset_no bigint"
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        schema,
        make_topic_job_starter("csv", rides.count_vendor_windows, True),
    )
    harness.run(
        ("csv", START, None, b"2, 2021-01-01 00:07:00"), ("csv", START, None, b"2")
    )
    assert_rows(harness.job.sql("SELECT count(*) FROM rides"), [(2,)])
    assert_rows(harness.job.sql("SELECT * FROM vendor_counts"), [(2, 2)])
    assert_rows(
        make_broker(harness.job)
        .read("vendor_window_counts")
        .select("msg_key", "msg_value"),
        [
            (b"2", b"2021-01-01 00:00:00, 2021-01-01 00:10:00, 1"),
            (b"2", b"2021-01-01 00:05:00, 2021-01-01 00:15:00, 1"),
        ],
    )


def test_expired_minute_windows_keep_counts_after_state_eviction(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, MESSAGE_SCHEMA, rides.count_vendors_per_minute
    )
    for second in (59, 3659, 59, 3660, 3660):
        read_counts = harness.run(
            ("brief", time_after_start(second), None, b'{"vendorId": 1}')
        )
    assert_rows(
        read_counts(),
        [
            (time_after_start(0), "1", 2),
            (time_after_start(3600), "1", 1),
            (time_after_start(3660), "1", 2),
        ],
    )
    assert harness.job.status()["minute_counts"]["state_rows"] == 2


def dropoff(event_seconds: float, sent_seconds: float) -> tuple:
    payload = {
        "VendorID": "1",
        "tpep_dropoff_datetime": str(time_after_start(event_seconds)),
    }
    return "rides", time_after_start(sent_seconds), b"75", json.dumps(payload).encode()


def pickup(event_seconds: float, sent_seconds: float) -> tuple:
    payload = {
        "PULocationID": 75,
        "tpep_pickup_datetime": str(time_after_start(event_seconds)),
    }
    return (
        "pickups",
        time_after_start(sent_seconds),
        b"ignored",
        json.dumps(payload).encode(),
    )


def start_handovers(job, received):
    topic_streams = (
        received.filter(col("topic") == topic) for topic in ("rides", "pickups")
    )
    return rides.publish_handovers(job, *topic_streams, make_broker(job))


def test_salting_distributes_skewed_zone_across_partitions(spark):
    dropoffs_df = table(
        spark, MESSAGE_SCHEMA, [dropoff(second, 0) for second in range(60)]
    )
    pickups_df = table(
        spark, MESSAGE_SCHEMA, [pickup(second, 0) for second in range(60)]
    )
    expected = [
        ("1", 75, time_after_start(a), time_after_start(b))
        for a in range(60)
        for b in range(60)
    ]
    streaming_settings = {"spark.sql.adaptive.enabled": "false"}
    with temporary_settings(
        spark, streaming_settings | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        for num_salts, min_partitions, max_rows in ((1, 1, 3600), (4, 5, 1500)):
            joined_df = rides.find_handovers(
                dropoffs_df, pickups_df, replace(rides.HANDOVER_JOIN, lanes=num_salts)
            )
            partition_sizes = Counter(
                collect_rows(joined_df.select(spark_partition_id()))
            )
            assert (
                min_partitions <= len(partition_sizes) <= num_salts**2
                and max(partition_sizes.values()) <= max_rows
            )
            assert_rows(joined_df, expected)


def test_pre_epoch_handovers_are_matched_and_evicted(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, MESSAGE_SCHEMA, start_handovers)
    for time in EPOCH_EDGE_TIMES:
        sent_seconds = (time - START).total_seconds()
        harness.run(dropoff(0, sent_seconds), pickup(0, sent_seconds))
    harness.run(dropoff(50_000, 0), pickup(0, 0))
    assert_rows(harness.run(pickup(0, 0))(), [("1", 75, START, START)] * 2)
    assert (
        harness.job.status()["handovers"]["state_rows"] == 4 * rides.HANDOVER_JOIN.lanes
    )


@pytest.mark.parametrize("lanes", [1, 4])
def test_handover_join_respects_event_and_send_time_bounds(spark, lanes):
    in_range = [pickup(0, 0), pickup(659, 1200), pickup(-659, -1200)]
    out_of_range = [
        pickup(660, 0),
        pickup(-660, 0),
        pickup(1, 1200.001),
        pickup(2, -1260),
    ]
    joined_df = rides.find_handovers(
        table(spark, MESSAGE_SCHEMA, [dropoff(0, 0)]),
        table(spark, MESSAGE_SCHEMA, in_range + out_of_range),
        replace(rides.HANDOVER_JOIN, lanes=lanes),
    )
    assert_rows(
        joined_df, [("1", 75, time_after_start(gap), START) for gap in (0, 659, -659)]
    )


def test_handover_join_allows_five_minutes_of_lateness_then_evicts_state(
    spark, tmp_path
):
    def make_unmatched_messages(sent_seconds: float) -> list[tuple]:
        return [dropoff(50_000, sent_seconds), pickup(90_000, sent_seconds)]

    harness = StreamingJobHarness(spark, tmp_path, MESSAGE_SCHEMA, start_handovers)
    harness.run(dropoff(0, 0), *make_unmatched_messages(1500))
    harness.run(*make_unmatched_messages(1500))
    harness.run(pickup(0, 1200))
    harness.crash_before_last_commit()
    harness.run(*make_unmatched_messages(9000))
    read_matches = harness.run(pickup(1, 1))
    assert_rows(read_matches(), [("1", 75, START, START)])
    # Only the latest messages remain in state: the dropoff in its two time buckets, and the pickup.
    assert (
        harness.job.status()["handovers"]["state_rows"] == 3 * rides.HANDOVER_JOIN.lanes
    )


def test_monthly_zone_counts_accumulate_across_batches(spark, tmp_path):
    zones_df = table(spark, "locationid bigint", [(1,), (2,)])

    def start_job(job, stream_df):
        return trips.count_zone_deliveries(job, {"green": stream_df}, zones_df)

    harness = StreamingJobHarness(
        spark, tmp_path, "file_month string, pulocationid bigint", start_job
    )
    harness.run(("2020-01", 1))
    read_counts = harness.run(("2020-01", None))
    assert_rows(
        read_counts(), [("2020-01", 1, 1), ("2020-01", 2, 0), ("2020-01", None, 1)]
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_approx_distinct_base_count_is_within_tolerance(spark, request, tables):
    dataset_dir = request.getfixturevalue(tables)
    exact_counts = run_sql(
        dataset_dir,
        """
        SELECT date_trunc('month', pickup_datetime)::date AS month, count(*) AS trips,
            count(DISTINCT dispatching_base_num) AS bases
        FROM fhv_trips WHERE month IS NOT NULL GROUP BY month ORDER BY month
        """,
    )
    assert sorted(
        collect_rows(ride_streams.running_distinct_bases(spark, dataset_dir))
    ) == [
        (row["month"], row["trips"], pytest.approx(row["bases"], rel=0.02))
        for row in exact_counts.to_pylist()
    ]


def test_collect_requests_applies_transform_per_batch(spark, tmp_path, caplog):
    start_job = partial(
        logs.collect_requests,
        transform=lambda batch_df: batch_df.groupBy("method").count(),
    )
    harness = StreamingJobHarness(spark, tmp_path, LOG_SCHEMA, start_job)
    log_row = (START, '10.0.0.1 - - [now] "GET / HTTP/1.1" 200 1')
    harness.run(log_row, log_row)
    assert_rows(harness.run(log_row, (START, "junk"))(), [("GET", 2), ("GET", 1)])
    assert "batch 1 has 1 unparsable lines" in caplog.text


def test_watchlist_updates_apply_without_restart(spark, tmp_path):
    watchlist_path = str(tmp_path / "lists")

    def write_watchlist(address: str) -> None:
        watchlist_df = table(
            spark, "list_name string, entry string", [("ips", address)]
        )
        watchlist_df.write.mode("overwrite").parquet(watchlist_path)

    write_watchlist("none")
    harness = StreamingJobHarness(spark, tmp_path, LOG_SCHEMA)
    with harness.live_job() as job:
        load_watchlist = partial(spark.read.parquet, watchlist_path)
        read_matches = logs.match_watched_addresses(
            job, harness.stream(), load_watchlist, ["ips"]
        )
        for second, address in enumerate("ab"):
            write_watchlist(address)
            harness.deliver(
                (time_after_start(second), "a x"), (time_after_start(second), "b")
            )
            job.catch_up()
    assert_rows(
        read_matches(),
        [(time_after_start(0), "a", "ips"), (time_after_start(1), "b", "ips")],
    )


def test_window_join_counts_late_rows_without_keeping_state(spark, tmp_path):
    start_job = interactions.compare_sent_and_received
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "usera string, userb string, event_time timestamp_ntz",
        start_job,
    )
    harness.run(
        ("7", None, time_after_start(19)), ("9", None, time_after_start(100_000))
    )
    read_joined = harness.run((None, "7", time_after_start(19)))
    assert_rows(
        read_joined(), [(time_after_start(end), "7", 1, 1) for end in range(20, 24)]
    )
    assert harness.job.status()["sent_received"]["state_rows"] == 0


def test_closed_window_is_emitted_once_and_drops_late_lines(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "posted_at timestamp_ntz, body string",
        text.count_punctual_words,
    )
    assert harness.run(
        (time_after_start(25), "a a"), (time_after_start(54), None)
    )().isEmpty()
    expected = [(time_after_start(0), time_after_start(50), "a", 3)]
    assert_rows(
        harness.run((time_after_start(26), "a"), (time_after_start(55.5), None))(),
        expected,
    )
    assert_rows(
        harness.run((time_after_start(27), "a late"), (time_after_start(500), None))(),
        expected,
    )
    assert harness.job.status()["closed_windows"]["state_rows"] == 0


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_lines_within_watermark_are_always_counted(spark, request, tables):
    dataset_dir = request.getfixturevalue(tables)
    lines = run_sql(
        dataset_dir,
        """
        SELECT body, epoch(posted_at) AS posted,
            posted_at + INTERVAL 5 SECOND > max(posted_at) OVER (ORDER BY received_at) AS punctual
        FROM text_lines WHERE posted_at IS NOT NULL
        """,
    ).to_pylist()
    max_event_time = max(line["posted"] for line in lines)
    min_counts, max_counts = Counter(), Counter()
    for line in lines:
        last_start = int(line["posted"] // 30 * 30)
        for start in (
            s for s in (last_start - 30, last_start) if line["posted"] < s + 50
        ):
            words = [] if line["body"] is None else line["body"].split(" ")
            keys = [
                (at("1970-01-01") + timedelta(seconds=start), word) for word in words
            ]
            max_counts.update(keys)
            min_counts.update(
                keys if line["punctual"] and start + 55 < max_event_time else []
            )

    rows = collect_rows(text_streams.punctual_word_counts(spark, dataset_dir))
    actual_counts = Counter({(start, word): count for start, _, word, count in rows})
    assert len(actual_counts) == len(rows)
    assert min_counts and min_counts <= actual_counts <= max_counts


def test_latest_hashtags_and_dropped_words_are_queryable(spark, tmp_path):
    def start_job(job, lines_df):
        text.rank_hashtags(job, lines_df)
        text.count_unblocked_words(job, lines_df)

    harness = StreamingJobHarness(
        spark, tmp_path, "received_at timestamp_ntz, body string", start_job
    )
    harness.run((time_after_start(0), "#old a b"))
    harness.run((time_after_start(30), "#New #new c d"))
    latest_df = harness.job.sql(
        "SELECT window_start, tag, occurrences FROM latest_hashtags"
    )
    assert_rows(latest_df, [(time_after_start(30), "#new", 2)])
    assert_rows(harness.job.sql("SELECT * FROM dropped_words"), [(3,)])


def test_relay_streams_stored_messages_without_broker(spark, awkward_dir, monkeypatch):
    monkeypatch.delattr(ride_streams, "FolderBroker")
    relayed_df = ride_streams.broker_topic_relay(spark, awkward_dir)
    assert_matches_sql(relayed_df, awkward_dir, ride_streams_sql.BROKER_TOPIC_RELAY)


@pytest.mark.parametrize(
    ("start", "keys"), [("earliest", [b"1", b"2"]), ("latest", [b"2"])]
)
def test_relay_resumes_from_checkpoint_on_configured_broker(
    spark, tmp_path, monkeypatch, start, keys
):
    fake_broker = FolderBroker(spark, str(tmp_path / "topics"))
    brokers = {"broker.example:9092": fake_broker}
    monkeypatch.setattr(
        ride_streams, "KafkaBroker", lambda _, servers: brokers[servers]
    )
    settings = {
        ride_streams.RELAY_SERVERS_SETTING: "broker.example:9092",
        ride_streams.RELAY_START_SETTING: start,
        ride_streams.RELAY_FOLDER_SETTING: str(tmp_path / "job"),
    }
    with temporary_settings(spark, settings):
        for payload in (b'{"vendorId": 1}', b'{"vendorId": 2}'):
            fake_broker.publish(
                table(spark, MESSAGE_SCHEMA, [("rides_brief", START, None, payload)])
            )
            relayed_df = ride_streams.broker_topic_relay(
                spark, str(tmp_path / "no_tables")
            )
    assert_rows(relayed_df.select("msg_key"), [(key,) for key in keys])


def test_kafka_relay_requires_checkpoint_directory(spark, tmp_path):
    settings = {ride_streams.RELAY_SERVERS_SETTING: "broker.example:9092"}
    with temporary_settings(spark, settings), pytest.raises(
        RuntimeError, match="relay.folder"
    ):
        ride_streams.broker_topic_relay(spark, str(tmp_path))
