"""Predefined queries that run each corpus operator on a directory of tables.

Each takes ``(spark, data_dir)``. The tables are ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url) and ``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    transform,
    try_element_at,
)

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
from tripflow.llm.frames import text_or_empty
from tripflow.sources.dataset import Dataset
from tripflow.storage import get_shared_dir, unique_path

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
SHARDS = 24
# Size of the length prefix before each text in a shard's records.
RECORD_HEADER_BYTES = 8
TOXICITY_THRESHOLD = 0.3
TOXICITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
HELD_OUT_FOLD = 2


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(HELD_OUT_FOLD)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to rules mined from labels.

    Pages are joined to labels using the last number in the URL path as the document ID. A page is
    marked unwanted if that document is toxic or low quality.
    """
    dataset = Dataset(spark, data_dir)
    pages = dataset.table("pages").select("page_id", "url")
    path_numbers = regexp_extract_all(
        url_filter.extract_path(col("url")), lit("[0-9]+"), 0
    )
    labelled_pages = (
        pages.withColumn(
            "doc_id", try_element_at(path_numbers, lit(-1)).try_cast("bigint")
        )
        .select("doc_id", "url")
        .join(dataset.table("labels").select("doc_id", "quality", "toxic"), "doc_id")
        .withColumn("unwanted", (col("toxic") == 1) | (col("quality") == 0))
    )
    listed_rules = url_filter.create_listed_rules(spark, URL_RULES)
    mined_rules = url_filter.mine_rules(labelled_pages)
    return url_filter.classify_urls(pages, listed_rules, mined_rules).drop("url")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled, corpus-sized mixture, weighting each source by the square root of its size."""
    docs = Dataset(spark, data_dir).table("documents")
    return mixing.mix_sources(docs, mixing.compute_sampling_rates(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality metrics against the limits for its language and source."""
    return quality.evaluate_quality(
        quality.compute_quality_metrics(Dataset(spark, data_dir).table("documents"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shuffled shards with balanced row counts and return a manifest."""
    docs = Dataset(spark, data_dir).table("documents")
    sharded_docs = sharding.write_shards(
        docs, unique_path(get_shared_dir(spark), "shards"), SHARDS
    )
    return sharded_docs.select(
        "doc_id",
        (octet_length(text_or_empty("text")).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of three lines or more than 50 words from each document."""
    docs = Dataset(spark, data_dir).table("documents")
    return line_dedup.remove_repeated_runs(docs).select(
        "doc_id", "text", "n_removed_lines"
    )


def fit_toxicity(docs: DataFrame, dataset: Dataset) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out fold."""
    return toxicity.train_model(
        docs, dataset.table("labels").filter(~_is_held_out(TOXICITY_FOLDS))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and report its toxic sentences as ``start:end`` spans."""
    dataset = Dataset(spark, data_dir)
    docs = dataset.table("documents")
    scored_docs = fit_toxicity(docs, dataset).assess(docs, threshold=TOXICITY_THRESHOLD)
    return scored_docs.select(
        "doc_id",
        _is_held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _listed(col("toxic_sentences"), "start", "end").alias("toxic_sentences"),
    )


def _listed(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a comma-separated string, with fields joined by colons."""
    entries = transform(
        structs, lambda entry: concat_ws(":", *(entry[f] for f in fields))
    )
    return array_join(entries, ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of pattern matches, plus all secret spans, for each document.

    Pattern spans cover the whole match, so the span of an assignment starts at the key name.
    """
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    scanner = secret_scan.SecretScanner(whole_matches=True)
    scanned_docs = scanner.scan(Dataset(spark, data_dir).table("documents"))
    return scanned_docs.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(_listed(filter_by_kind(*kinds), "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _listed(col("secrets"), "kind", "start", "end").alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model, excluding the held-out fold, and score every document with it."""
    docs = Dataset(spark, data_dir).table("documents")
    model = language_model.train_model(docs.filter(~_is_held_out(LANGUAGE_MODEL_FOLDS)))
    return model.score(docs).select(
        "doc_id",
        _is_held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word overlap with benchmark passages and the items it matches."""
    dataset = Dataset(spark, data_dir)
    marked_docs = decontamination.index_benchmark(dataset.table("benchmark")).mark(
        dataset.table("documents")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return marked_docs.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its minimum document ID."""
    docs = Dataset(spark, data_dir).table("documents")
    return near_dedup.find_duplicate_clusters(docs).select("doc_id", "class_id")
