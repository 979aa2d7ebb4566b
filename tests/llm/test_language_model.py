"""Test the Bloom filter language model against exact n-gram counts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import TEXT_SCHEMA, random_words, text, write_tables
from tests.support import assert_rows, collect_rows, run_sql, table
from tripflow.llm import language_model, queries, sharded_counts
from tripflow.llm.count_stores import LogFrequencyBloomFilter, PackedShards
from tripflow.session import temporary_settings


def tokenize(content):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (content or "").encode().lower()), "end"]


def reference_baseline_scores(docs):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    counts = Counter(
        t
        for doc_id, content in docs
        if not is_held_out(doc_id)
        for t in tokenize(content)
    )
    total = counts.total()
    for doc_id, content in docs:
        tokens = tokenize(content)
        score = sum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            t in counts for t in tokens
        ), total, score


def reference_trigram_scores(train_docs, eval_docs):
    def extract_ngrams(content):
        padded = ["start", "start", *tokenize(content)]
        return [
            (trigram[2:], trigram[1:], trigram)
            for trigram in zip(padded, padded[1:], padded[2:])
        ]

    counts = Counter(
        ngram
        for _, content in train_docs
        for ngrams in extract_ngrams(content)
        for ngram in ngrams
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )
    counts["start",] = counts["start", "start"] = len(train_docs)
    for doc_id, content in eval_docs:
        score = 0.0
        for unigram, *higher_order_ngrams in extract_ngrams(content):
            prob = (counts[unigram] + 1) / smoothed_total
            for ngram in higher_order_ngrams:
                prob = language_model.interpolate(
                    counts[ngram], counts[ngram[:-1]], prob, 8.0
                )
            score += math.log10(prob)
        yield doc_id, score


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(0)
    bloom = LogFrequencyBloomFilter()
    keys, absent_keys = np.split(
        rng.choice(2**32, 40_000, replace=False).astype(np.uint64), 2
    )
    counts = np.append(rng.zipf(2.5, 19_999), 10**12)
    data = np.frombuffer(bloom.pack(keys, counts), np.uint8)
    packed = PackedShards(np.array([0, len(data)]), data)
    ratios = bloom.read(packed, keys) / counts
    assert ratios.min() > 0.7 and (ratios > 1.42).mean() == pytest.approx(
        1 / 16, abs=0.01
    )
    assert (bloom.read(packed, absent_keys) > 0).mean() == pytest.approx(
        1 / 16, abs=0.01
    )
    assert len(data) < 1.1 * len(keys)


def test_smoothed_probabilities_sum_to_one():
    counts = np.array([7, 2, 0, 0])
    lower_order_probs = np.array([0.1, 0.2, 0.3, 0.4])
    assert language_model.interpolate(
        counts, 9, lower_order_probs, 8.0
    ).sum() == pytest.approx(1)
    assert language_model.interpolate(0, 0, lower_order_probs, 8.0) == pytest.approx(
        lower_order_probs
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 30, 0], ids=["broadcast", "in_place"])
def test_high_precision_filter_matches_exact_count_scores(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sharded_counts, "SHARD_TEXT_BYTES", 100)
    docs = [(n, text(n, n % 40, 12)) for n in range(700)] + [
        (None, None),
        (-1, "NEW w1 W2"),
    ]
    precise_bloom = LogFrequencyBloomFilter(base=1.005, hashes=30)
    model = language_model.train_model(
        table(spark, TEXT_SCHEMA, docs[:30]), bloom=precise_bloom
    )
    scores_df = model.score(
        table(spark, TEXT_SCHEMA, docs), broadcast_bytes=broadcast_bytes
    )
    assert_rows(
        scores_df.select("doc_id", "score"), reference_trigram_scores(docs[:30], docs)
    )


def test_sharded_lookup_matches_broadcast_including_false_positives(spark, monkeypatch):
    monkeypatch.setattr(sharded_counts, "SHARD_TEXT_BYTES", 5000)
    monkeypatch.setattr(sharded_counts, "ASKED_TOGETHER_BYTES", 4000)
    docs = table(
        spark, TEXT_SCHEMA, [(n, text(n, n, 200)) for n in range(300)]
    ).repartition(3)
    model = language_model.train_model(docs.filter("doc_id < 100"))
    assert_rows(model.score(docs, broadcast_bytes=0), collect_rows(model.score(docs)))


def test_sharded_lookup_handles_edge_cases_across_arrow_batches(spark, monkeypatch):
    monkeypatch.setattr(sharded_counts, "SHARD_TEXT_BYTES", 2000)
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "w1 w2"),
        (4, "É w3"),
        (4, "É w3"),
        (5, text(1, 300_000)),
    ]
    docs = table(
        spark, TEXT_SCHEMA, edge_cases + [(n, text(n, 30, 20)) for n in range(10, 70)]
    )
    model = language_model.train_model(docs.filter("doc_id > 5"))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        sharded_scores_df = model.score(docs, broadcast_bytes=0)
    assert_rows(sharded_scores_df, collect_rows(model.score(docs)))
    assert model.score(docs.limit(0), broadcast_bytes=0).isEmpty()


def test_empty_shards_return_zero_counts(spark):
    model = language_model.train_model(table(spark, TEXT_SCHEMA, []))
    scores_df = model.score(
        table(spark, TEXT_SCHEMA, [(1, "two words")]), broadcast_bytes=-1
    )
    assert_rows(scores_df, [(1, 3, 0, 0.0, 0.0)])


def test_shard_counts_are_independent_of_arrow_batch_size(spark):
    docs = table(spark, TEXT_SCHEMA, [(n, text(n, 30, 20)) for n in range(60)])
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        small_batch_model = language_model.train_model(docs)
    assert_rows(
        small_batch_model.counts.shards,
        collect_rows(language_model.train_model(docs).counts.shards),
    )


def test_word_order_affects_model_score_but_not_baseline(spark):
    phrases = [text(n, 4) for n in range(30)]
    docs = [
        (n, " ".join(phrases[int(w[1:])] for w in random_words(n, 20, 30)))
        for n in range(101)
    ]
    model = language_model.train_model(table(spark, TEXT_SCHEMA, docs[:100]))
    eval_docs = [docs[100], (101, " ".join(reversed(docs[100][1].split())))]
    original_row, reversed_row = (
        model.score(table(spark, TEXT_SCHEMA, eval_docs)).orderBy("doc_id").collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > original_row.base_score > reversed_row.score


@pytest.mark.parametrize(
    "docs",
    [
        [
            (1, None),
            (3, ""),
            (None, " É é\u00a0A\va "),
            (4, "a"),
            (4, "a"),
            (5, text(1, 300_000)),
        ],
        [
            (
                next(n for n in range(99) if zlib.crc32(b"%d" % n) % 7 == 2),
                "nothing to learn from",
            )
        ],
        [],
    ],
    ids=["odd", "all_held_out", "none"],
)
def test_scores_edge_case_documents(spark, tmp_path, docs):
    scores_df = queries.language_model_scores(
        spark, write_tables(spark, tmp_path, documents=docs)
    )
    assert_rows(scores_df.drop("score"), reference_baseline_scores(docs))
    assert all(
        -math.inf < score <= 0 for (score,) in collect_rows(scores_df.select("score"))
    )


def test_model_outperforms_baseline_on_sample_data(spark, data_dir):
    docs = list(
        zip(
            *run_sql(data_dir, "SELECT doc_id, text FROM documents")
            .to_pydict()
            .values()
        )
    )
    scores_df = queries.language_model_scores(spark, data_dir)
    assert_rows(scores_df.drop("score"), reference_baseline_scores(docs))
    model_score, baseline_score = (
        scores_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert model_score > baseline_score
