"""Test winnowing-based line deduplication against a brute-force search of all runs of lines."""

import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import inline

from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_extra_columns_unchanged,
    text,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_rows, evaluate, run_sql, table
from tripflow.llm import queries
from tripflow.llm.line_dedup import Winnowing, remove_repeated_runs


def reference_line_dedup(docs, run_length, max_words=50):
    seen = set()
    for doc_id, content in sorted(docs):
        lines = content.split("\n")
        nonblank_indices = [
            n for n, line in enumerate(lines) if line.strip(" \t\r\f\v")
        ]
        removed = set()
        for start, length in product(
            range(len(nonblank_indices)), range(1, run_length + 1)
        ):
            run_indices = nonblank_indices[start : start + length]
            key = tuple(lines[n].strip(" \t\r\f\v") for n in run_indices)
            n_words = len(re.findall(r"(?a)\S+", " ".join(key)))
            if len(key) < length or (length < run_length and n_words <= max_words):
                continue
            if key in seen:
                removed.update(range(run_indices[0], run_indices[-1] + 1))
            seen.add(key)
        for prev_idx, next_idx in zip(nonblank_indices, nonblank_indices[1:]):
            if {prev_idx, next_idx} <= removed:
                removed.update(range(prev_idx, next_idx))
        yield doc_id, "\n".join(
            x for n, x in enumerate(lines) if n not in removed
        ), len(removed)


@pytest.mark.parametrize(("gram", "window"), [(1, 1), (2, 2), (1, 4), (3, 3)])
def test_removes_duplicate_runs_and_keeps_other_lines(spark, gram, window):
    rng = random.Random(gram + window)
    lines = ["a", " a\t", "b", "c", "d", "e", "f", "", " "]
    docs = [(n, "\n".join(rng.choices(lines, k=rng.randrange(30)))) for n in range(150)]
    winnowing = Winnowing(gram, window)
    deduped_df = remove_repeated_runs(
        table(spark, TEXT_SCHEMA, docs).repartition(4), winnowing
    )
    assert_rows(
        deduped_df.drop("removed_lines"), reference_line_dedup(docs, winnowing.run)
    )


@pytest.mark.parametrize(("gram", "window"), [(2, 2), (3, 3)])
def test_deduplicates_short_runs_exceeding_max_words(spark, gram, window):
    rng = random.Random(gram)
    lines = ["", *(text(n, 1 + n % 7) for n in range(14))]
    docs = [(n, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for n in range(150)]
    winnowing = Winnowing(gram, window)
    deduped_df = remove_repeated_runs(
        table(spark, TEXT_SCHEMA, docs), winnowing, max_words=6
    )
    assert_rows(
        deduped_df.drop("removed_lines"), reference_line_dedup(docs, winnowing.run, 6)
    )


def test_deduplicates_one_or_two_line_passages_over_fifty_words(spark):
    line = text(1, 51)
    line_pair = f"{text(2, 25)}\n{text(3, 26)}"
    line_at_limit = text(4, 50).replace(" ", " \t")
    pair_at_limit = f"{text(5, 25)}\n{text(6, 25)}"
    originals = [f"title\n{line}", line_pair, line_at_limit, pair_at_limit]
    cases = [
        *((original, original) for original in originals),
        (line, ""),
        (f"own\n {line}\r\nend", "own\nend"),
        (f"title\n{line}", ""),
        (line_pair.replace("\n", "\n\n"), ""),
        (text(3, 26), text(3, 26)),
        (line_at_limit, line_at_limit),
        (pair_at_limit, pair_at_limit),
        (f"{text(7, 300)}\n{text(7, 300)}", text(7, 300)),
    ]
    docs = table(
        spark, TEXT_SCHEMA, [(n, content) for n, (content, _) in enumerate(cases)]
    )
    deduped_df = remove_repeated_runs(docs).select("doc_id", "text")
    assert_rows(deduped_df, [(n, expected) for n, (_, expected) in enumerate(cases)])


def test_fingerprints_are_sparse_and_cover_every_window(spark):
    (fingerprints,) = evaluate(
        spark, "array<bigint>", [list(range(3000))], Winnowing(2, 9).fingerprints
    )
    indices = [entry["line"] for entry in fingerprints]
    assert len(indices) == pytest.approx(3000 * 2 / 10, rel=0.1)
    assert (
        max(next_idx - prev_idx for prev_idx, next_idx in zip(indices, indices[1:]))
        <= 9
    )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    cases = [
        ((None, "a\nb\nc\nlast"), "last"),
        ((1, None), None),
        ((2, ""), ""),
        ((3, "a\nb\nc"), "a\nb\nc"),
        ((3, "a\nb\nc"), "a\nb\nc"),
        ((4, "own\n\na\r\n\nb\nc\n"), "own\n\n"),
        ((4, "a\nb"), "a\nb"),
        ((5, "same\n" * 1000), "same\n"),
        ((6, f"{long_text}\nend\n{long_text}"), f"{long_text}\nend"),
    ]
    docs = with_clashing_columns(table(spark, TEXT_SCHEMA, [row for row, _ in cases]))
    deduped_df = remove_repeated_runs(docs)
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(row[0], expected) for row, expected in cases],
    )
    assert_rows(
        deduped_df.filter("doc_id = 4").select(inline("removed_lines")), [(2, 6)]
    )
    assert_extra_columns_unchanged(deduped_df, "removed_lines")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.deduplicated_lines(spark, write_tables(spark, tmp_path)).isEmpty()


def test_line_dedup_matches_reference_on_sample_data(spark, data_dir):
    docs = zip(
        *run_sql(data_dir, "SELECT doc_id, text FROM documents").to_pydict().values()
    )
    assert_rows(
        queries.deduplicated_lines(spark, data_dir), reference_line_dedup(docs, 3)
    )
