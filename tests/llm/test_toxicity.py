"""Tests for learning sentence toxicity scores from document labels. The insults are made-up words."""

import math
import zlib

import pytest

from tests.llm.corpus import (
    SCHEMAS,
    TEXT_SCHEMA,
    assert_extra_columns_unchanged,
    text,
    with_clashing_columns,
    write_tables,
)
from tests.support import assert_rows, collect_rows, run_sql, table
from tripflow.llm import queries
from tripflow.llm.toxicity import ToxicityModel, TrainingConfig, train_model

INSULTS = ["Grobnak", "vurshling", "vurshlings", "vurshlet"]


def make_labelled_docs(spark, num_docs=200):
    """Build five-sentence documents and their labels. Every fifth document contains one insult."""
    docs = []
    for n in range(num_docs):
        sentences = [text(5 * n + position, 8, 300) for position in range(5)]
        sentences[n % 4] += f" {INSULTS[n % 4]}" * (n % 5 == 0)
        docs.append((n, ". ".join(sentences)))
    labels = [(n, 1, int(n % 5 == 0)) for n in range(num_docs)]
    edge_case_docs = [(None, "w1"), (-1, None), docs[0]]
    edge_case_labels = [(None, 1, 1), (1, 1, None), (-1, 1, 1)]
    return (
        with_clashing_columns(table(spark, TEXT_SCHEMA, docs + edge_case_docs)),
        with_clashing_columns(
            table(spark, SCHEMAS["labels"], labels + edge_case_labels)
        ),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(*make_labelled_docs(spark))


def test_locates_toxic_sentences_without_sentence_labels(spark, model):
    content = "🚕 w1 w2. w3 GROBNAK, w4! w5\nw6 vurshy\nw7"
    ((score, sentences),) = collect_rows(
        model.assess(table(spark, TEXT_SCHEMA, [(1, content)])).select(
            "score", "toxic_sentences"
        )
    )
    assert [content[s["start"] : s["end"]] for s in sentences] == [
        "w3 GROBNAK, w4!",
        "w6 vurshy",
    ]
    assert score == pytest.approx(1 - math.prod(1 - s["score"] for s in sentences))


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    assert ToxicityModel.load(spark, str(tmp_path / "model.json")) == model


def test_document_length_does_not_affect_toxicity(spark, model):
    long_text = text(1, 200_000, 300)
    rows = [
        (1, long_text),
        (2, f"{long_text} grobnak"),
        (None, None),
        (4, ""),
        *[(5, "grobnak")] * 2,
    ]
    docs_df = with_clashing_columns(table(spark, TEXT_SCHEMA, rows))
    filtered_df = model.drop_toxic(docs_df)
    assert_rows(filtered_df.select("doc_id"), [(1,), (None,), (4,)])
    assert_extra_columns_unchanged(filtered_df)
    assert_extra_columns_unchanged(model.assess(docs_df), "score")
    assert_rows(model.assess(filtered_df).select("score"), [(0.0,)] * 3)


def test_toxicity_threshold_is_inclusive(spark):
    docs_df = table(spark, TEXT_SCHEMA, [(1, "grobnak")])
    model = ToxicityModel({"grobnak": 4.0})
    assert model.drop_toxic(
        docs_df, threshold=model.assess(docs_df).first().score
    ).isEmpty()


def test_training_respects_config_limits(spark):
    assert (
        train_model(*make_labelled_docs(spark), TrainingConfig(max_examples=1)).weights
        == {}
    )
    assert (
        len(train_model(*make_labelled_docs(spark), TrainingConfig(max_cues=1)).weights)
        == 1
    )
    assert (
        train_model(
            *make_labelled_docs(spark), TrainingConfig(max_occurrences=0)
        ).weights
        == {}
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {n for n in range(200) if zlib.crc32(str(n).encode()) % 4 == 2}
    docs = [(n, text(n, 9) + " grobnak" * (n in held_out_ids)) for n in range(200)]
    labels = [(n, 1, int(n in held_out_ids)) for n in range(200)]
    input_dir = write_tables(
        spark, tmp_path, documents=[*docs, (None, None)], labels=labels
    )
    expected = [(n, n in held_out_ids, 0.0, 0, "") for n in [*range(200), None]]
    assert_rows(queries.toxicity_scores(spark, input_dir), expected)


def test_empty_input(spark, tmp_path):
    assert queries.toxicity_scores(spark, write_tables(spark, tmp_path)).isEmpty()


def test_held_out_recall_on_sample_documents(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir)
    predictions = dict(
        collect_rows(scores_df.filter("held_out").select("doc_id", "predicted"))
    )
    labels = run_sql(data_dir, "FROM labels").to_pylist()
    for label, min_recall in ((0, 0.97), (1, 0.85)):
        doc_ids = [row["doc_id"] for row in labels if row["toxic"] == label]
        class_predictions = [
            predictions[doc_id] for doc_id in doc_ids if doc_id in predictions
        ]
        assert class_predictions.count(label) >= min_recall * len(class_predictions) > 0
