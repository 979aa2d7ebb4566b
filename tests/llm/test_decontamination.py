"""Test benchmark decontamination against a brute-force n-gram search."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    SCHEMAS,
    TEXT_SCHEMA,
    assert_extra_columns_unchanged,
    assert_no_python_or_cartesian_nodes,
    text,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_matches_sql, assert_rows, collect_rows, run_sql, table
from tripflow.llm import queries, queries_sql
from tripflow.llm.decontamination import index_benchmark

BENCHMARK_ITEMS = [
    (9, text(1, 20)),
    (10, text(1, 14)),
    (11, "Été 42"),
    (None, "orphan item here"),
]


def extract_words(content):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (content or "").encode().lower()
    )


def reference_contamination_report(docs, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, content in items:
        words = extract_words(content)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, content in docs:
        words = extract_words(content)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        yield doc_id, len(words), len(matched_positions), len(
            matched_ids
        ), digest, contaminated


@pytest.fixture(scope="module")
def items(spark):
    return table(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS)


def test_report_handles_edge_case_documents_and_items(spark, tmp_path):
    items = [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], (12, None), (13, "...")]
    items += [(n, text(n, n - 20)) for n in range(21, 33)]
    texts = [
        None,
        "",
        text(1, 12),
        text(1, 13).upper().replace(" ", "_\n"),
        f"{text(1, 13)} {text(2, 247, 9)}",
        f"{text(1, 13)} {text(2, 248, 9)}",
        "ÉTÉ 42, été 42, ÉTé-42 Été",
        "an orphan item here",
        " ".join(text(n, n - 20) for n in range(21, 33)),
        " ".join(text(n, n - 21) for n in range(22, 33)),
        f"{text(3, 100_000, 9)} {(text(1, 20) + ' gap ') * 3000}",
    ]
    docs = [*enumerate(texts), (3, texts[3]), (None, texts[3])]
    corpus_dir = write_tables(spark, tmp_path, documents=docs, benchmark=items)
    assert_rows(
        queries.contamination_report(spark, corpus_dir),
        reference_contamination_report(docs, items),
    )


def test_removes_contaminated_documents_or_passages(spark, items):
    rows = [
        (1, f"🚕 Before: {text(1, 20)}! After, Été  42."),
        (2, "clean"),
        (None, None),
    ]
    docs = with_clashing_columns(table(spark, TEXT_SCHEMA, rows))
    index = index_benchmark(items)
    filtered_df = index.drop_contaminated(docs)
    redacted_df = index.cut_passages(docs, mark="…")
    assert_rows(filtered_df.select("doc_id", "text"), rows[1:])
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [(1, "🚕 Before: …! After, …."), *rows[1:]],
    )
    assert_extra_columns_unchanged(filtered_df)
    assert_extra_columns_unchanged(redacted_df)
    assert_extra_columns_unchanged(index.mark(docs), "n_words", "contaminated")


def test_result_is_unchanged_without_broadcast_or_with_hash_collisions(
    spark, items, monkeypatch
):
    docs = table(spark, TEXT_SCHEMA, [(1, text(1, 30)), (2, text(2, 30))])
    expected = collect_rows(index_benchmark(items).mark(docs))
    assert_rows(index_benchmark(items, broadcast_bytes=0).mark(docs), expected)
    monkeypatch.setattr(F, "xxhash64", lambda *words: F.hash(*words) % 2)
    assert_rows(index_benchmark(items).mark(docs), expected)


@pytest.mark.parametrize(
    ("docs", "items"), [([], BENCHMARK_ITEMS), ([(1, "text")], [])]
)
def test_report_handles_empty_documents_or_benchmark(spark, tmp_path, docs, items):
    corpus_dir = write_tables(spark, tmp_path, documents=docs, benchmark=items)
    assert_rows(
        queries.contamination_report(spark, corpus_dir),
        reference_contamination_report(docs, items),
    )


def test_report_matches_reference_on_sample_data(spark, data_dir):
    docs, items = (
        zip(*run_sql(data_dir, f"SELECT #1, text FROM {name}").to_pydict().values())
        for name in ("documents", "benchmark")
    )
    report_df = queries.contamination_report(spark, data_dir)
    assert_rows(report_df, reference_contamination_report(docs, items))
    assert_matches_sql(report_df, data_dir, queries_sql.CONTAMINATION_REPORT)
    assert_no_python_or_cartesian_nodes(report_df)
