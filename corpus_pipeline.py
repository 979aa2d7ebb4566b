"""Pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables, and processes the full output of the previous stage. Every stage except the
last returns its input columns, including extra columns of any name. Texts are never truncated, and
empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tripflow import cli
from tripflow.llm import decontamination, mixing, near_dedup, queries, sharding
from tripflow.llm.frames import store
from tripflow.sources.dataset import Dataset
from tripflow.storage import temporary_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on ``docs`` and drop flagged rows. Null and empty texts are kept."""
    model = queries.fit_toxicity(docs, Dataset(spark, sf_dir))
    return model.drop_toxic(docs, threshold=queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts without words form one cluster."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null texts are kept."""
    index = decontamination.index_benchmark(Dataset(spark, sf_dir).table("benchmark"))
    return index.drop_contaminated(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, in proportion to the square root of its size."""
    return mixing.mix_sources(docs, mixing.compute_sampling_rates(docs), numbered=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite random ``shard`` and ``slot`` columns, assigning duplicates separately."""
    return sharding.shuffle_into_shards(docs, queries.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = Dataset(spark, sf_dir).table("documents")
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_folder(spark, "corpus_stages") as staging_dir:
        for _, stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir), staging_dir)
        return store(final_stage(spark, docs, sf_dir))


def build(spark: SparkSession, data_dir: str, output: str) -> None:
    """Run the pipeline on the tables in ``data_dir`` and write Parquet partitioned by shard."""
    sharded_df = run(spark, data_dir).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(output)


if __name__ == "__main__":
    sys.exit(cli.main(commands=[build]))
