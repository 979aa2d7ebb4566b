"""Tests for secret scanning. All keys, tokens and passwords here are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from tests.llm.corpus import (
    TEXT_SCHEMA,
    assert_extra_columns_unchanged,
    assert_no_python_or_cartesian_nodes,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_rows, evaluate, get_physical_plan, run_sql, table
from tripflow.llm import queries
from tripflow.llm.secret_scan import SecretScanner, peak_entropy

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
RANDOM_TOKEN = "qZ7xK2mVw9RbT4nLs8YdP3hG"


def reference_findings(content):
    findings = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, content or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in findings)
    counts = Counter(kind for *_, kind in findings)
    return (
        *(counts[kind] for kind, *_ in REFERENCE_PATTERNS),
        hashlib.sha256(spans.encode()).hexdigest(),
    )


def scan_secret_kinds(spark, texts, scanner=SecretScanner()):
    findings_per_text = evaluate(spark, "string", texts, scanner.findings)
    return [[finding["kind"] for finding in findings] for findings in findings_per_text]


def test_incremental_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    rng = random.Random(3)
    tokens = [
        "".join(rng.choices("aaabbcdef", k=length))
        for length in (7, 8, 9, 10, 20, 40, 9000)
    ]
    expected = [
        max((entropy(t[n : n + 8]) for n in range(len(t) - 7)), default=None)
        for t in tokens
    ]
    actual = evaluate(
        spark, "string", tokens, lambda token: peak_entropy(token, "abcdef", 8)
    )
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + string.digits, "0123456789ABCDEF"]
)
def test_detects_random_tokens_despite_padding(spark, alphabet):
    rng = random.Random(4)
    texts = [
        f"see {'x' * 200}{''.join(rng.choices(alphabet, k=32))} here"
        for _ in range(200)
    ]
    assert scan_secret_kinds(spark, texts).count(["entropy"]) >= 196


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + string.digits,
        string.ascii_uppercase + "234567",
    ],
    ids=["lower_case", "upper_case", "base32"],
)
def test_detects_short_single_case_tokens(spark, alphabet):
    rng = random.Random(5)
    min_detections = {20: 970, 24: 985, 32: 995}
    tokens = [
        "".join(rng.choices(alphabet, k=length))
        for length in min_detections
        for _ in range(1000)
    ]
    kinds_per_token = scan_secret_kinds(
        spark, [f"see {token} here" for token in tokens]
    )
    detections = Counter(
        len(token)
        for token, kinds in zip(tokens, kinds_per_token)
        if "entropy" in kinds
    )
    assert all(
        detections[length] >= count for length, count in min_detections.items()
    ), detections


def test_ignores_long_single_case_words(spark):
    words = ["uncharacteristically", "electroencephalography", "yellowtripdata202101"]
    assert scan_secret_kinds(spark, [*words, *map(str.upper, words)]) == [[]] * 6


def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(spark):
    false_positives = [
        "ThequickBrownFoxJumpsOverLazyDog",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        f"sha256-{RANDOM_TOKEN}",
        f"{RANDOM_TOKEN}EXAMPLE",
    ]
    assert (
        scan_secret_kinds(spark, false_positives, SecretScanner(allow_list=()))
        == [["entropy"]] * 4
    )
    assert (
        scan_secret_kinds(spark, [*false_positives, "internationalizations"])
        == [[]] * 5
    )
    assert scan_secret_kinds(spark, [f"token={false_positives[3]}"]) == [["assign"]]


def test_redaction_masks_overlapping_findings_once(spark):
    rows = [
        (1, f"🚕 token = '{'0f' * 10}' and {RANDOM_TOKEN}."),
        (2, "clean"),
        (None, None),
    ]
    docs_df = with_clashing_columns(table(spark, TEXT_SCHEMA, rows))
    redacted_df = SecretScanner().redact(docs_df)
    expected = [(1, "🚕 token = '[SECRET]' and [SECRET]."), *rows[1:]]
    assert_rows(redacted_df.select("doc_id", "text"), expected)
    assert_extra_columns_unchanged(redacted_df)
    assert_extra_columns_unchanged(SecretScanner().scan(docs_df), "secrets")


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    cases = [
        (f"🚕 Password\" : '{'x' * 12}'", 1, 0, 0, "assign:2:27"),
        (f"password = {'x' * 11}", 0, 0, 0, ""),
        (
            f"token={'0' * 16} apikey:AKIA{'Z' * 13}",
            2,
            0,
            1,
            "assign:0:22,hex:6:22,assign:23:47",
        ),
        (f"token=x secret=AKIA{'Z' * 14}", 1, 1, 0, "assign:8:33,access:15:33"),
    ]
    rows = [(doc_id, content) for doc_id, (content, *_) in enumerate(cases)]
    findings_df = queries.secret_findings(
        spark, write_tables(spark, tmp_path, documents=rows)
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, *counts, spans) in enumerate(cases)
    ]
    assert_rows(findings_df, expected)


def test_edge_case_texts(spark, tmp_path):
    texts = [
        None,
        "",
        f"é🚕 API_KEY\" : '{'ab12' * 4}' passwd={'x' * 11} Password={'x' * 12}",
        f"token=secret: {'y' * 12} ſecret={'y' * 12} token\t={'y' * 12}",
        f"secret=AKIA{'Z' * 14} AKIA{'Z' * 13} AKIA{'1' * 16} {'a' * 15} {'A' * 16}",
        f"{'f' * 16} word " * 20_000,
        "0" * 100_000,
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, f"token:{RANDOM_TOKEN}")]
    findings_df = queries.secret_findings(
        spark, write_tables(spark, tmp_path, documents=rows)
    )
    assert_rows(
        findings_df.drop("spans"),
        [(doc_id, *reference_findings(content)) for doc_id, content in rows],
    )
    assert_rows(
        findings_df.filter("doc_id IS NULL").select("spans"),
        [("assign:0:30,entropy:6:30",)],
    )


def test_empty_input(spark, tmp_path):
    assert queries.secret_findings(spark, write_tables(spark, tmp_path)).isEmpty()


def test_sample_documents_are_scanned_without_shuffle(spark, data_dir):
    findings_df = queries.secret_findings(spark, data_dir)
    docs = run_sql(data_dir, "FROM documents").to_pylist()
    assert_rows(
        findings_df.drop("spans"),
        [(d["doc_id"], *reference_findings(d["text"])) for d in docs],
    )
    assert_no_python_or_cartesian_nodes(findings_df)
    assert "Exchange" not in get_physical_plan(findings_df)
