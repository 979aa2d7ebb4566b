"""Test the corpus CLI commands. The toxic word, password and URLs are synthetic."""

from pathlib import Path

import pytest

from tests.llm.corpus import text, write_tables
from tests.support import assert_rows, collect_rows, table, write_lines
from tripflow import cli
from tripflow.llm.commands import COMMANDS

FOOTER = "\nhome\nabout\ncontact"
TEXTS = [
    text(0, 40) + FOOTER,
    text(0, 40) + FOOTER,
    f"{text(2, 40)} grobnak",
    f"{text(3, 40)} grobnak",
    "password=correcthorsebattery",
    *(text(seed, 40) for seed in range(5, 20)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_tables(
        spark,
        corpus_dir,
        documents=[
            (n, content, "en", f"site{n % 2}") for n, content in enumerate(TEXTS)
        ],
        labels=[(n, 1, int("grobnak" in content)) for n, content in enumerate(TEXTS)],
        pages=[
            (1, "http://bets.test/"),
            (2, "http://news.test/"),
            (3, "http://news.test/ads/1"),
        ],
        benchmark=[(1, text(7, 13))],
    )
    return corpus_dir


@pytest.fixture
def run(spark, folder, tmp_path_factory):
    def run_command(command, *options, source="documents"):
        output = tmp_path_factory.mktemp("output") / "rows"
        arguments = [command, folder / f"{source}.parquet", output, *options]
        assert cli.main(list(map(str, arguments)), spark, COMMANDS) == 0
        return spark.read.parquet(str(output))

    return run_command


def dropped(df):
    return set(range(len(TEXTS))) - {
        doc_id for (doc_id,) in collect_rows(df.select("doc_id"))
    }


def get_changed_texts(df):
    return {
        doc_id: content
        for doc_id, content in collect_rows(df.select("doc_id", "text"))
        if content != TEXTS[doc_id]
    }


def test_filter_commands_drop_expected_documents(run, folder):
    assert dropped(run("filter-quality")) == {4}
    assert dropped(run("drop-toxic", "--labels", folder / "labels.parquet")) == {2, 3}
    assert dropped(run("dedup-documents", "--threshold", 0.5)) == {1}
    assert dropped(
        run("decontaminate", "--benchmark", folder / "benchmark.parquet")
    ) == {7}


def test_rewrite_commands_update_expected_texts(run, folder):
    assert get_changed_texts(run("redact-secrets")) == {4: "password=[SECRET]"}
    assert get_changed_texts(run("dedup-lines")) == {1: ""}
    redacted_df = run(
        "decontaminate", "--benchmark", folder / "benchmark.parquet", "--cut-passages"
    )
    assert get_changed_texts(redacted_df) == {7: TEXTS[7].removeprefix(text(7, 13))}


def test_filter_urls_applies_classifier_and_rules(spark, run, tmp_path):
    hosts = enumerate(["bets", "news"] * 20)
    examples = [(f"http://{host}.test/{n}", host == "bets") for n, host in hosts]
    table(spark, "url string, unwanted boolean", examples).write.parquet(
        str(tmp_path / "examples")
    )
    write_lines(tmp_path / "rules.csv", "verdict,host,path", "block,news.test,/ads/")
    options = [
        "--labelled",
        tmp_path / "examples",
        "--rules-csv",
        tmp_path / "rules.csv",
    ]
    assert_rows(run("filter-urls", *options, source="pages").select("page_id"), [(2,)])


def test_scoring_mixing_and_sharding(run, folder):
    assert dropped(run("score", "--train-on", folder / "documents.parquet")) == set()
    mixed_df = run("mix", "--weights", "site0=1", "--epochs", 10)
    assert dropped(mixed_df) == set(range(1, 20, 2))
    assert_rows(
        run("shard", "--shards", 2).groupBy("shard").count(), [(0, 10), (1, 10)]
    )
