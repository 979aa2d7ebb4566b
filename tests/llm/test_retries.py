"""Tests that results are unchanged when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from tests.support import assert_rows, collect_rows
from tripflow.llm import queries
from tripflow.sources.dataset import Dataset


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mixture,
        queries.shard_manifest,
        queries.toxicity_scores,
        queries.language_model_scores,
        queries.near_duplicate_classes,
    ],
)
def test_retried_read_tasks_produce_same_results(spark, data_root, monkeypatch, query):
    input_dir = str(data_root / "sf0.001")
    read_table = Dataset.table

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("this task is lost for the test")

    def read_flaky_table(dataset, name):
        df = read_table(dataset, name)
        return df.mapInArrow(fail_first_attempt, df.schema)

    expected = collect_rows(query(spark, input_dir))
    monkeypatch.setattr(Dataset, "table", read_flaky_table)
    assert_rows(query(spark, input_dir), expected)
