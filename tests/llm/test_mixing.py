"""Test Poisson resampling of sources to target weights."""

import math
from collections import Counter
from itertools import count

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    SCHEMAS,
    assert_extra_columns_unchanged,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_rows, get_physical_plan, collect_rows, table
from tripflow.llm import mixing, queries


def poisson_pmf(rate, k):
    return (
        math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        if rate
        else float(k == 0)
    )


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["big"] * 8000 + ["small"] * 1500 + [None] * 500
    rows = [
        (doc_id, "nine byte", "en", source) for doc_id, source in enumerate(sources)
    ]
    return table(spark, SCHEMAS["documents"], rows)


def test_poisson_quantile_matches_reference_across_rates(spark):
    def reference_quantile(rate, probability):
        cdf = 0.0
        return next(
            k for k in count() if (cdf := cdf + poisson_pmf(rate, k)) > probability
        )

    rates = (0.0, 1e-4, 0.5, 1.0, 7.3, 80.0, 900.0, 20_000.0)
    cases = [(rate, p) for rate in rates for p in (1e-9, 0.1, 0.5, 0.61, 0.999999)]
    quantile = mixing.poisson_quantile(mixing.poisson_cdf_table(col("rate")), col("p"))
    actual_df = table(spark, "rate double, p double", cases).withColumn("k", quantile)
    assert_rows(actual_df, [(*case, reference_quantile(*case)) for case in cases])


def test_sampling_rates_match_target_weights(docs):
    rates = mixing.compute_sampling_rates(
        docs, {"big": 1, None: 3, "absent": 9}, epochs=2
    )
    expected = [
        ("big", 80_000, 0.25, 0.625),
        ("small", 15_000, 0.0, 0.0),
        (None, 5000, 0.75, 30.0),
    ]
    assert_rows(rates, expected)
    assert_rows(
        mixing.compute_sampling_rates(docs, temperature=1).select("rate"), [(1.0,)] * 3
    )
    with pytest.raises(ValueError):
        mixing.compute_sampling_rates(docs, {"big": -1})


def test_copy_counts_are_poisson_distributed_and_rows_are_shuffled(docs):
    mixed_df = mixing.mix_sources(
        docs, mixing.compute_sampling_rates(docs, {"big": 0.4, "small": 0.6})
    )
    columns = mixed_df.toArrow().to_pydict()
    assert Counter(columns["source"]) == pytest.approx(
        {"big": 4000, "small": 6000}, rel=0.05
    )
    copy_counts = Counter(columns["doc_id"])
    histogram = Counter(copy_counts[doc_id] for doc_id in range(8000))
    assert all(abs(histogram[k] / 8000 - poisson_pmf(0.5, k)) < 0.02 for k in range(5))
    copy_keys = sorted(zip(columns["doc_id"], columns["copy"]))
    assert copy_keys == [
        (doc_id, copy)
        for doc_id in sorted(copy_counts)
        for copy in range(copy_counts[doc_id])
    ]
    assert columns["position"] == sorted(columns["position"])
    assert columns["source"][:1000].count("big") == pytest.approx(400, abs=60)
    assert (
        get_physical_plan(mixed_df).split("Initial Plan")[0].count("+- Exchange") == 1
    )


def test_mixture_depends_on_seed_but_not_partitioning(docs):
    rates = mixing.compute_sampling_rates(docs)
    mixture = collect_rows(mixing.mix_sources(docs, rates))
    assert collect_rows(mixing.mix_sources(docs.repartition(5), rates)) == mixture
    assert collect_rows(mixing.mix_sources(docs, rates, seed=1)) != mixture


def test_distributed_replication_produces_identical_rows(docs, monkeypatch):
    rates = mixing.compute_sampling_rates(docs, {"big": 1, None: 4})
    expected = collect_rows(mixing.mix_sources(docs, rates))
    monkeypatch.setattr(mixing, "COPIES_IN_PLACE", 2)
    distributed_df = mixing.mix_sources(docs, rates)
    assert (
        "Union" in get_physical_plan(distributed_df)
        and collect_rows(distributed_df) == expected
    )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (None, None, None, None),
        (1, "", "en", "a"),
        *[(2, "long " * 50_000, None, "a")] * 2,
    ]
    docs = with_clashing_columns(table(spark, SCHEMAS["documents"], rows))
    rates = mixing.compute_sampling_rates(docs, temperature=1, epochs=12)
    unnumbered_df = mixing.mix_sources(docs, rates, numbered=False)
    assert unnumbered_df.columns == docs.columns
    assert_extra_columns_unchanged(unnumbered_df)
    copy_counts = Counter(row[:4] for row in collect_rows(unnumbered_df))
    assert set(copy_counts) == set(rows) and copy_counts[rows[2]] % 2 == 0
    assert_extra_columns_unchanged(mixing.mix_sources(docs, rates), "copy", "position")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.source_mixture(spark, write_tables(spark, tmp_path)).isEmpty()


def test_sample_mixture_size_approximates_corpus_size(spark, data_dir):
    assert queries.source_mixture(spark, data_dir).count() == pytest.approx(
        1000, rel=0.12
    )
