"""End-to-end tests for the corpus pipeline. The toxic term is a made-up word."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import assert_extra_columns_unchanged, text, write_tables
from tests.support import collect_rows
from tripflow.llm.frames import store
from tripflow.sources.dataset import Dataset


def count_doc_ids(docs_df):
    return Counter(doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id")))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, text(n, 60), "en", "big" if n % 10 else None) for n in range(100, 400)]
    edge_cases = [(None, text(1, 100_000), None, "big"), (500, None, None, None)]
    toxic = [(n, f"{text(n, 60)}. grobnak", "en", "big") for n in range(2, 30)]
    # This document is dropped before deduplication, so its clean near-duplicate must be retained.
    toxic.append((0, f"{clean[5][1]} grobnak", "en", "big"))
    duplicates = [(600, clean[0][1]), (601, f"{clean[1][1]} more"), (602, ""), clean[2]]
    contaminated = [(700, f"{text(700, 50)} {text(9000, 15)}")]
    input_dir = write_tables(
        spark,
        tmp_path,
        documents=clean + edge_cases + toxic + duplicates + contaminated,
        labels=[(row[0], 1, 0) for row in clean[:200]]
        + [(row[0], 1, 1) for row in toxic[:20]],
        benchmark=[(1, text(9000, 15))],
    )
    docs_df = Dataset(spark, input_dir).table("documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        results[name] = store(stage(spark, docs_df, input_dir))
        assert results[name].dtypes == docs_df.dtypes
        docs_df = results[name]

    def count_row_ids(*groups):
        return Counter(row[0] for rows in groups for row in rows)

    assert count_doc_ids(results["toxicity"]) == count_row_ids(
        clean, edge_cases, duplicates, contaminated
    )
    assert count_doc_ids(results["near_dedup"]) == count_row_ids(
        clean, edge_cases, contaminated
    )
    assert count_doc_ids(results["decontamination"]) == count_row_ids(clean, edge_cases)
    assert docs_df.filter("source IS NULL").count() > 3 * 31

    sharded_df = corpus_pipeline.run(spark, input_dir)
    assert count_doc_ids(sharded_df) == count_doc_ids(docs_df)
    sizes = [size for _, size in collect_rows(sharded_df.groupBy("shard").count())]
    assert len(sizes) == 24 and max(sizes) - min(sizes) <= 1
    assert_extra_columns_unchanged(sharded_df, "shard", "slot")


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()
