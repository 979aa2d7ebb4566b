"""Tests for uniformly shuffling rows into shards of exact sizes."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_extra_columns_unchanged,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_rows, get_physical_plan, collect_rows, table
from tripflow.llm import queries, sharding
from tripflow.session import temporary_settings


def assert_exact_shards(sharded_df, num_rows, num_shards):
    sizes = [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert_rows(sharded_df.select("shard", "slot"), expected)


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([3, 0, 2, 4])
    outcome_counts = Counter(
        tuple(sharding.draw_hypergeometric(rng, population, 4)) for _ in range(20_000)
    )
    for outcome, count in outcome_counts.items():
        probability = math.prod(map(math.comb, population, outcome)) / math.comb(9, 4)
        assert sum(outcome) == 4 and count / 20_000 == pytest.approx(
            probability, abs=0.01
        )


def test_separately_sampled_allocation_rows_match_marginals_at_trillion_scale():
    source_sizes = np.array([3 * 10**12, 0, 5, 10**9, 77])
    target_sizes = np.array([10**12, 10**12, 0, source_sizes.sum() - 2 * 10**12])
    matrix = np.array(
        [
            sharding.sample_allocation_row(source_sizes, target_sizes, source, 9)
            for source in range(5)
        ]
    )
    assert (matrix >= 0).all()
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()


def test_shard_is_written_by_multiple_tasks_with_files_in_slot_order(spark, tmp_path):
    path = tmp_path / "shards"
    written_df = sharding.write_shards(spark.range(0, 5003, 1, 12), str(path), shards=3)
    assert_exact_shards(written_df, 5003, 3)
    assert_rows(written_df.select("id"), [(n,) for n in range(5003)])
    files = [
        pq.ParquetFile(file).read() for file in sorted(path.glob("shard=0/*.parquet"))
    ]
    assert len(files) == 4
    assert np.concatenate([file["slot"] for file in files]).tolist() == list(
        range(1668)
    )


def test_shuffle_is_uniform_and_deterministic(spark):
    def shuffle_ids(seed):
        sharded_df = sharding.shuffle_into_shards(spark.range(0, 20_000, 1, 5), 2, seed)
        return np.array(
            [
                row[0]
                for row in sorted(collect_rows(sharded_df), key=lambda row: row[1:])
            ]
        )

    permutation = shuffle_ids(0)
    assert (permutation == shuffle_ids(0)).all() and (
        permutation == shuffle_ids(1)
    ).sum() < 10
    bin_counts = np.histogram2d(permutation, np.arange(20_000), bins=10)[0]
    assert 45 < ((bin_counts - 200) ** 2 / 200).sum() < 130
    assert (np.diff(permutation) > 0).mean() == pytest.approx(0.5, abs=0.01)


def test_identical_rows_in_one_partition_are_distributed_evenly(spark):
    skewed_df = spark.range(6000).select(
        when(col("id") % 3 > 0, col("id")).alias("value")
    )
    sharded_df = sharding.shuffle_into_shards(skewed_df.repartition(4, "value"), 4)
    hot_key_stats_df = (
        sharded_df.filter("value IS NULL")
        .groupBy("shard")
        .agg(F.count("*"), avg("slot"))
    )
    for _, count, mean_slot in collect_rows(hot_key_stats_df):
        assert count == pytest.approx(500, abs=70) and mean_slot == pytest.approx(
            750, abs=70
        )


def test_file_input_is_shuffled_once_and_fails_if_partitioning_changes(spark, tmp_path):
    spark.range(0, 1000, 1, 40).write.parquet(str(tmp_path / "rows"))
    sharded_df = sharding.shuffle_into_shards(
        spark.read.parquet(str(tmp_path / "rows")), 3
    )
    plan = get_physical_plan(sharded_df.select("*"))
    assert plan.count("Exchange") == 1 and "FileScan" in plan
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        with pytest.raises(Exception, match="since it was counted"):
            sharded_df.collect()


def test_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    rows = [(None, None), (1, ""), (2, "é🚕" * 300_000), (3, "twice"), (3, "twice")]
    manifest_df = queries.shard_manifest(
        spark, write_tables(spark, tmp_path, documents=rows)
    )
    encoded_rows = [(doc_id, (content or "").encode()) for doc_id, content in rows]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded_rows
    ]
    assert_rows(manifest_df.drop("shard", "slot"), expected)
    assert_exact_shards(manifest_df, 5, 24)
    sharded_df = sharding.shuffle_into_shards(
        with_clashing_columns(table(spark, TEXT_SCHEMA, rows)), 2
    )
    assert_extra_columns_unchanged(sharded_df, "shard", "slot")


def test_empty_input(spark, tmp_path):
    assert queries.shard_manifest(spark, write_tables(spark, tmp_path)).isEmpty()


def test_sample_documents_are_sharded_evenly(spark, data_dir):
    assert_exact_shards(queries.shard_manifest(spark, data_dir), 1000, 24)
