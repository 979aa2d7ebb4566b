"""Tests for streaming sources, sinks, brokers, windows, joins, state and replay."""

import os
from collections import Counter
from datetime import timedelta

import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from tests.support import (
    StreamingJobHarness,
    assert_rows,
    at,
    collect_rows,
    table,
    write_lines,
)
from tripflow.operators.aggregates import sum_by
from tripflow.operators.custom import add_values
from tripflow.operators.joins import lookup_join
from tripflow.session import temporary_settings
from tripflow.sources.record_sink import folder_writer
from tripflow.streaming import batch_folders, replay, sinks, sources
from tripflow.streaming.brokers import FolderBroker, KafkaBroker
from tripflow.streaming.job import StreamJob
from tripflow.streaming.joins import WindowJoin
from tripflow.streaming.state import write_state_snapshots, update_state_by_key
from tripflow.streaming.windows import TimeWindows, with_watermark

START = at("2021-03-14 02:00")
MESSAGE_SCHEMA = "topic string, msg_key binary, msg_value binary"


def time_after_start(seconds: float):
    return START + timedelta(seconds=seconds)


def test_row_is_assigned_to_all_overlapping_windows(spark):
    df = table(
        spark,
        "time timestamp_ntz, n int",
        [(time_after_start(420), 1), (time_after_start(600), 2), (None, 4)],
    )
    windows = TimeWindows("time", seconds=600, every=300)
    assert_rows(
        windows.aggregate(df, [], total=F.sum("n")),
        [
            (time_after_start(0), time_after_start(600), 1),
            (time_after_start(300), time_after_start(900), 3),
            (time_after_start(600), time_after_start(1200), 2),
        ],
    )
    assert windows.contents(df).count() == 4


def test_watermark_preserves_window_boundaries_for_arbitrary_slide(spark):
    times = [
        at("0001-01-01 00:01"),
        at("1969-12-31 23:59:59.5"),
        START,
        at("9999-12-31 23:00"),
    ]
    df = table(spark, "time timestamp_ntz", [(time,) for time in times])
    windows = TimeWindows("time", seconds=13, every=7)
    watermarked_df = windows.count(with_watermark(df, "time", 5), [], "rows")
    assert_rows(watermarked_df, collect_rows(windows.count(df, [], "rows")))


def test_stream_lines_uses_file_modification_time(spark, tmp_path):
    def run_job():
        with StreamJob(spark, str(tmp_path / "job")) as job:
            lines_df = sources.stream_lines(spark, str(tmp_path / "in"), "body")
            read_result = sinks.append_rows(job, "lines", lines_df)
            job.wait()
        return read_result()

    for name, mtime in (("new", 1_615_687_200), ("years older", 86_400)):
        write_lines(tmp_path / "in" / name, name)
        os.utime(tmp_path / "in" / name, (mtime, mtime))
        lines_df = run_job()
    assert_rows(lines_df, [(START, "new"), (at("1970-01-02"), "years older")])


def test_each_batch_can_be_unioned_with_static_table(spark, tmp_path):
    static_df = table(spark, "n int", [(7,), (8,), (9,)])

    def summarize_batch(batch_df):
        return batch_df.union(static_df).agg(
            F.count("*").alias("rows"), F.min("n").alias("least")
        )

    def start_job(job, rows):
        return sinks.store_batches(job, "n", rows, summarize_batch, as_text=True)

    harness = StreamingJobHarness(spark, tmp_path, "n int", start_job)
    harness.run((1,), (2,), (3,))
    assert_rows(harness.run((4,), (5,), (6,))(), [(6, 1), (6, 4)])
    (output_file,) = tmp_path.glob("job/n/batch-0000000001/*.txt")
    assert output_file.read_text() == '{"rows":6,"least":4}\n'


def test_old_batches_are_read_from_compacted_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_folders, "BATCHES_PER_MERGE", 2)
    schema = "key int, n bigint"
    batch_store = batch_folders.BatchFolders(
        spark, str(tmp_path), schema, lambda df: sum_by(df, ["key"])
    )
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        batch_store.write(table(spark, schema, [(1, 10**batch_id)]), batch_id)
    assert_rows(batch_store.read_all(), [(1, 1_111_111)])
    assert {path.split("/")[-2] for path in batch_store.read_all().inputFiles()} == {
        "batch-0000000000-0000000003",
        "batch-0000000004-0000000005",
        "batch-0000000006",
    }
    for uncommitted_dir in ("batch-0000000000-0000000003", "batch-0000000006"):
        (tmp_path / uncommitted_dir / "_SUCCESS").unlink()
    assert_rows(batch_store.read_all(), [(1, 111_111)])


def test_sql_returns_new_rows_while_job_is_running(spark, tmp_path, capsys):
    harness = StreamingJobHarness(spark, tmp_path, "n int")
    with harness.live_job() as job:
        job.expose("numbers", sinks.append_rows(job, "numbers", harness.stream()))
        sinks.show_batches(job, "numbers", harness.stream())
        for distinct_count, row in ((1, (1,)), (1, (1,)), (2, (2,))):
            harness.deliver(row)
            job.catch_up()
            assert_rows(
                job.sql("SELECT count(DISTINCT n) FROM numbers"), [(distinct_count,)]
            )
        assert job.status()["numbers"]["active"]
    assert not any(query["active"] for query in job.status().values())
    assert "numbers, batch 2: 1 rows" in capsys.readouterr().out


def test_query_failure_stops_all_queries_in_job(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "n int")
    harness.deliver((1,))
    with pytest.raises(StreamingQueryException):
        with harness.live_job() as job:
            sinks.append_rows(job, "healthy", harness.stream())
            sinks.append_rows(
                job, "failing", harness.stream().filter(raise_error("stop").isNull())
            )
            job.wait()
    assert not spark.streams.active


def test_send_batches_writes_through_record_writer(spark, tmp_path):
    def start_job(job, rows):
        sinks.send_batches(
            job, "out", rows, lambda _: folder_writer(spark, str(tmp_path / "out"))
        )

    harness = StreamingJobHarness(spark, tmp_path, "n int", start_job)
    harness.run((1,))
    harness.run((2,))
    assert_rows(spark.read.json(str(tmp_path / "out")), [(1,), (2,)])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_stream_static_join_matches_batch_join(spark, tmp_path, how):
    lookup_df = table(
        spark, "key int, name string", [(1, "hot"), (1, "again"), (2, "cold")]
    )
    rows = [(1,), (1,), (3,), (None,)]

    def start_job(job, stream_df):
        joined_df = lookup_join(
            stream_df, lookup_df, ["key"], how, broadcast_limit=0, salts=4
        )
        return sinks.append_rows(job, "joined", joined_df)

    harness = StreamingJobHarness(spark, tmp_path, "key int", start_job)
    harness.deliver(*rows)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = harness.run(*rows)()
    assert_rows(
        joined_df,
        collect_rows(table(spark, "key int", rows * 2).join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize(
    ("start", "expected"), [("earliest", b"abc"), ("latest", b"bc")]
)
def test_subscription_honors_starting_offsets_then_resumes(
    spark, tmp_path, start, expected
):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    for payload in (b"a", b"b", b"c"):
        broker.publish(
            table(spark, MESSAGE_SCHEMA, [("in", None, payload), ("other", None, b"x")])
        )
        with StreamJob(spark, str(tmp_path / "job")) as job:
            relayed_df = broker.subscribe(job, "in", start).withColumn(
                "topic", lit("out")
            )
            broker.publish_stream(job, "relay", relayed_df)
            job.wait()
    assert_rows(
        broker.read("out").select("msg_value"), [(bytes([byte]),) for byte in expected]
    )


def test_kafka_options_and_columns(spark):
    broker = KafkaBroker(
        spark, "broker.example:9092", {"kafka.security.protocol": "SSL"}
    )
    assert broker.read_options("rides", "latest") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "rides",
        "startingOffsets": "latest",
    }
    records_df = spark.sql(
        "SELECT X'01' key, X'02' value, 'rides' topic, 3 partition, 4L offset, "
        "timestamp_seconds(1615687200) timestamp, 0 timestampType"
    )
    messages_df = broker.from_records(records_df)
    assert_rows(messages_df, [("rides", 3, 4, START, b"\1", b"\2")])
    assert broker.to_records(messages_df).columns == ["topic", "key", "value"]


@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
def test_window_join_counts_match_python_reference(spark, how):
    events = {"short": ([0, 19.5, 20, 20, 90], 4), "long": ([-3, 18, 61], 45)}
    short_counts, long_counts = (
        Counter(
            int(second // 1) + step
            for second in seconds
            for step in range(1, duration + 1)
        )
        for seconds, duration in events.values()
    )
    window_ends = {
        "inner": short_counts & long_counts,
        "left": short_counts,
        "right": long_counts,
        "outer": short_counts | long_counts,
    }[how]
    input_dfs = (
        table(
            spark,
            "key int, time timestamp_ntz",
            [(1, time_after_start(second)) for second in times],
        )
        for times, _ in events.values()
    )
    window_join = WindowJoin(
        "key", "time", {name: duration for name, (_, duration) in events.items()}, how
    )
    assert_rows(
        window_join.join(*input_dfs),
        [
            (time_after_start(end), 1, short_counts.get(end), long_counts.get(end))
            for end in window_ends
        ],
    )


def test_state_update_can_store_and_remove_arbitrary_state(spark, tmp_path):
    def append_or_clear_state(new_values, state):
        state = (state or "") + "x" * sum(new_values)
        return state if len(state) < 3 else None

    def start_job(job, rows):
        updates_df = update_state_by_key(
            rows, ["key"], append_or_clear_state, "string", add_values
        )
        return write_state_snapshots(job, "trails", updates_df)

    harness = StreamingJobHarness(
        spark, tmp_path, "key string, value bigint", start_job
    )
    assert_rows(
        harness.run(("a", 1), ("a", 1), (None, 1), ("c", 3))(),
        [("a", "xx"), (None, "x")],
    )
    assert_rows(harness.run(("a", 1))(), [(None, "x")])
    assert_rows(harness.run(("a", 1))(), [("a", "x"), (None, "x")])


@pytest.mark.parametrize(
    ("fold", "combine"),
    [
        (sum, add_values),
        (max, lambda a, b: {"value": pc.max_element_wise(a["value"], b["value"])}),
    ],
    ids=["sum", "maximum"],
)
def test_state_update_with_combiner_matches_python_reference_across_restarts(
    spark, tmp_path, fold, combine
):
    def update_state(values, state):
        return fold(values if state is None else [*values, state])

    def start_job(job, rows):
        return write_state_snapshots(
            job,
            "folded",
            update_state_by_key(rows, ["key"], update_state, "long", combine),
        )

    rows = [(n % 3, n * 37 % 101 - 50) for n in range(90)]
    harness = StreamingJobHarness(spark, tmp_path, "key int, value bigint", start_job)
    harness.run(*rows[:40])
    expected = [
        (key, fold(value for row_key, value in rows if row_key == key))
        for key in range(3)
    ]
    assert_rows(harness.run(*rows[40:])(), expected)


def test_hot_key_is_pre_aggregated_before_state_update(spark, tmp_path):
    def start_job(job, rows):
        updates_df = update_state_by_key(
            rows, ["key"], lambda new_values, _: len(new_values), "int", add_values
        )
        return write_state_snapshots(job, "sizes", updates_df)

    harness = StreamingJobHarness(spark, tmp_path, "key int, value bigint", start_job)
    assert_rows(harness.run(*[(1, 1)] * 30_000)(), [(1, 1)])


def batch_ranges(job, rows):
    agg_exprs = (
        F.min("time").alias("low"),
        F.max("time").alias("high"),
        F.count("*").alias("rows"),
    )
    return sinks.store_batches(
        job, "ranges", rows, lambda batch_df: batch_df.agg(*agg_exprs)
    )


def test_ordered_replay_produces_one_batch_per_time_interval(spark):
    df = table(
        spark,
        "time timestamp_ntz",
        [(time_after_start(n * 37 % 120),) for n in range(240)],
    )
    ranges_df = replay.replay(
        df.repartition(3), batch_ranges, cut=replay.split_by_time("time", 10)
    )
    ordered_ranges = collect_rows(ranges_df.orderBy(col("_metadata.file_path")))
    assert len(ordered_ranges) == 12
    assert sum(count for *_, count in ordered_ranges) == 240
    assert all(a[1] < b[0] for a, b in zip(ordered_ranges, ordered_ranges[1:]))


def test_large_table_is_processed_in_bounded_batches(spark, tmp_path, monkeypatch):
    df = table(
        spark,
        "time timestamp_ntz, part int",
        [(time_after_start(n), n % 3) for n in range(9)],
    )
    df.coalesce(1).write.partitionBy("part").parquet(str(tmp_path / "table"))
    monkeypatch.setattr(sources, "BYTES_PER_CORE_AND_BATCH", 1)
    ranges_df = replay.run_to_completion(spark, batch_ranges, str(tmp_path / "table"))
    assert_rows(ranges_df.select("rows"), [(3,)] * 3)
