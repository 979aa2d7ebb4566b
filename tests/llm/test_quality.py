"""Tests for quality metrics and adaptive limits. The low-quality texts are synthetic."""

import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    SCHEMAS,
    assert_extra_columns_unchanged,
    assert_no_python_or_cartesian_nodes,
    random_words,
    text,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_rows, collect_rows, run_sql, table
from tripflow.llm import quality, queries

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_text_counts(content):
    words = re.findall(WORD_PATTERN, content or "")
    lines = [
        line for line in (content or "").split("\n") if re.search(WORD_PATTERN, line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", content or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_text_with_symbols(seed, num_symbols):
    return " ".join(
        word + "#" * (n < num_symbols) for n, word in enumerate(random_words(seed, 100))
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Return a symbol-free news source, a symbol-heavy null source and three candidate outliers."""
    rows = [(n, make_text_with_symbols(n, 0), "en", "news") for n in range(200)]
    rows += [
        (n, make_text_with_symbols(n, 25 + n % 10), "en", None) for n in range(200, 240)
    ]
    rows += [
        (-1, make_text_with_symbols(-1, 30), "en", "news"),
        (-2, make_text_with_symbols(-2, 30), "en", "tiny"),
    ]
    return table(
        spark,
        SCHEMAS["documents"],
        [*rows, (-3, make_text_with_symbols(-3, 6), "en", "news")],
    )


def test_limits_are_per_source_and_small_sources_fall_back_to_language(docs):
    evaluated_df = quality.evaluate_quality(quality.compute_quality_metrics(docs))
    rejected_df = evaluated_df.filter("NOT kept").select("doc_id", "outliers")
    assert_rows(rejected_df, [(-1, ["symbols"]), (-2, ["symbols"])])
    assert_no_python_or_cartesian_nodes(quality.compute_quality_metrics(docs))


def test_limits_from_merged_sketches_are_iqr_fences(docs):
    splits = [
        quality.compute_quality_metrics(docs.filter(f"pmod(doc_id, 2) = {parity}"))
        for parity in (0, 1)
    ]
    even_df, odd_df = map(quality.sketch_signals, splits)
    limits_df = quality.fit_adaptive_limits(
        quality.merge_sketches(even_df.union(odd_df))
    )
    expected = [("news", 0.06), ("tiny", 0.06), (None, 0.32 + 3 * (0.32 - 0.27))]
    assert_rows(limits_df.select("key.source", "symbols.high"), expected)


def test_filter_preserves_columns_and_keeps_unknown_groups(spark, docs):
    limits_df = quality.fit_adaptive_limits(
        quality.sketch_signals(quality.compute_quality_metrics(docs))
    )
    noisy_text = make_text_with_symbols(0, 90)
    rows = [
        (1, noisy_text, "en", "news"),
        *[(2, noisy_text, None, "new")] * 2,
        (3, None, "en", "news"),
    ]
    new_docs_df = with_clashing_columns(table(spark, SCHEMAS["documents"], rows))
    filtered_df = quality.filter_within_limits(new_docs_df, limits_df)
    assert_rows(filtered_df.select("doc_id"), [(2,), (2,)])
    assert_extra_columns_unchanged(filtered_df)


def test_each_signal_flags_its_outlier(spark):
    outlier_texts = {
        "word_length": " ".join(word * 3 for word in random_words(1, 100)),
        "symbols": make_text_with_symbols(2, 20),
        "capitals": text(3, 100).upper(),
        "echoed_words": " ".join(f"{word} {word}" for word in random_words(4, 50)),
        "duplicate_lines": "\nmenu\n".join(text(seed, 20) for seed in range(10)),
        "repeated_words": f"{text(5, 14)} {text(6, 72)} {text(5, 14)}",
    }
    rows = enumerate(
        [*outlier_texts.values(), *(text(seed, 100) for seed in range(60))]
    )
    evaluated_df = quality.evaluate_quality(
        quality.compute_quality_metrics(table(spark, SCHEMAS["documents"], rows))
    )
    expected = [(doc_id, [signal]) for doc_id, signal in enumerate(outlier_texts)]
    assert_rows(evaluated_df.filter("NOT kept").select("doc_id", "outliers"), expected)


def test_edge_case_texts(spark, tmp_path):
    nine_words = text(1, 9)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "a\u00a0b 🚕é <#>\n\n \n \nx\nx\nx \nx\r",
        "echo " * 8,
        "echo " * 9,
        text(2, 19),
        text(2, 20),
        f"{nine_words} {text(3, 42)}\n{nine_words}",
        f"{nine_words} {text(3, 41)}\n{nine_words}",
        f"{text(4, 100_000)}\n{text(4, 20_000)}",
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[8])]
    evaluated_df = queries.quality_verdicts(
        spark, write_tables(spark, tmp_path, documents=rows)
    )
    assert_rows(
        evaluated_df.drop("kept", "outliers"),
        [(n, *reference_text_counts(t)) for n, t in rows],
    )
    assert evaluated_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_empty_input(spark, tmp_path):
    assert queries.quality_verdicts(spark, write_tables(spark, tmp_path)).isEmpty()


def test_sample_documents_match_reference_counts_and_agree_with_labels(spark, data_dir):
    evaluated_df = queries.quality_verdicts(spark, data_dir)
    docs = run_sql(
        data_dir, "FROM documents LEFT JOIN labels USING (doc_id)"
    ).to_pylist()
    expected = [(doc["doc_id"], *reference_text_counts(doc["text"])) for doc in docs]
    assert_rows(evaluated_df.drop("kept", "outliers"), expected)
    predictions = dict(
        collect_rows(evaluated_df.filter("NOT base_failed").select("doc_id", "kept"))
    )
    confusion_matrix = Counter(
        (doc["quality"], predictions.get(doc["doc_id"])) for doc in docs
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
