"""Parquet-to-Parquet CLI commands for the corpus operators. Output is never overwritten."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripflow.cli.batch import parse_key_values
from tripflow.llm import (
    decontamination,
    language_model,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    secret_scan,
    sharding,
    toxicity,
    url_filter,
)


def filter_urls(
    spark: SparkSession,
    pages: str,
    output: str,
    *,
    labelled: str,
    rules_csv: str | None = None,
) -> None:
    """Filter pages by URL using explicit rules and rules mined from labelled examples.

    The examples have columns url and unwanted. The rules CSV has a header row with columns
    verdict, host and path.
    """
    mined_rules = url_filter.mine_rules(spark.read.parquet(labelled))
    if rules_csv:
        listed_rules = spark.read.csv(rules_csv, header=True)
    else:
        listed_rules = url_filter.create_listed_rules(spark, [])
    url_filter.drop_blocked(
        spark.read.parquet(pages), listed_rules, mined_rules
    ).write.parquet(output)


def filter_quality(
    spark: SparkSession, docs: str, output: str, *, reach: float = 3.0
) -> None:
    """Drop documents whose quality metrics are outliers for their language and source."""
    df = spark.read.parquet(docs)
    limits = quality.fit_adaptive_limits(
        quality.sketch_signals(quality.compute_quality_metrics(df)), reach
    )
    quality.filter_within_limits(df, limits).write.parquet(output)


def drop_toxic(
    spark: SparkSession, docs: str, output: str, *, labels: str, threshold: float = 0.3
) -> None:
    """Train a classifier on a labelled subset (doc_id, toxic) and drop toxic documents."""
    df = spark.read.parquet(docs)
    model = toxicity.train_model(df, spark.read.parquet(labels))
    model.drop_toxic(df, threshold=threshold).write.parquet(output)


def redact_secrets(
    spark: SparkSession, docs: str, output: str, *, allow: Sequence[str] = ()
) -> None:
    """Redact credentials. High-entropy strings that match an allowlist regex are preserved."""
    scanner = secret_scan.SecretScanner(allow_list=(*secret_scan.ALLOW_LIST, *allow))
    scanner.redact(spark.read.parquet(docs)).write.parquet(output)


def dedup_lines(
    spark: SparkSession, docs: str, output: str, *, gram: int = 2, window: int = 2
) -> None:
    """Deduplicate runs of gram + window - 1 lines or over 50 words, keeping the first of each."""
    winnowing = line_dedup.Winnowing(gram, window)
    line_dedup.remove_repeated_runs(spark.read.parquet(docs), winnowing).write.parquet(
        output
    )


def dedup_documents(
    spark: SparkSession, docs: str, output: str, *, threshold: float = 0.8
) -> None:
    """Remove exact and near duplicates, keeping one document per cluster."""
    similarity = near_dedup.Similarity.at(threshold)
    near_dedup.drop_near_duplicates(spark.read.parquet(docs), similarity).write.parquet(
        output
    )


def decontaminate(
    spark: SparkSession,
    docs: str,
    output: str,
    *,
    benchmark: str,
    cut_passages: bool = False,
) -> None:
    """Drop documents that overlap benchmark items (item_id, text), or only the matched passages."""
    index = decontamination.index_benchmark(spark.read.parquet(benchmark))
    remove_contamination = (
        index.cut_passages if cut_passages else index.drop_contaminated
    )
    remove_contamination(spark.read.parquet(docs)).write.parquet(output)


def score(
    spark: SparkSession, docs: str, output: str, *, train_on: str, order: int = 3
) -> None:
    """Score documents with an n-gram language model trained on another corpus."""
    model = language_model.train_model(spark.read.parquet(train_on), order=order)
    model.score(spark.read.parquet(docs)).write.parquet(output)


def mix(
    spark: SparkSession,
    docs: str,
    output: str,
    *,
    weights: Sequence[str] = (),
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> None:
    """Resample sources to SOURCE=WEIGHT proportions, defaulting to temperature sampling."""
    df = spark.read.parquet(docs)
    mix_weights = {
        source: float(weight) for source, weight in parse_key_values(weights).items()
    }
    rates = mixing.compute_sampling_rates(df, mix_weights or None, temperature, epochs)
    mixing.mix_sources(df, rates, seed).write.parquet(output)


def shard(
    spark: SparkSession, docs: str, output: str, *, shards: int, seed: int = 0
) -> None:
    """Shuffle rows uniformly into shard directories with equal row counts."""
    sharding.write_shards(spark.read.parquet(docs), output, shards, seed)


COMMANDS = (
    filter_urls,
    filter_quality,
    drop_toxic,
    redact_secrets,
    dedup_lines,
    dedup_documents,
    decontaminate,
    score,
    mix,
    shard,
)
