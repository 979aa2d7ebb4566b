"""Toxicity detection with multiple-instance learning: train on document labels, score sentences.

A document is toxic if any of its sentences is. A logistic model scores each sentence, and the
scores are aggregated per document with noisy-OR: 1 - product(1 - score). Fitting the document
scores to the labels lets the model identify toxic sentences without sentence-level labels.

Features are lower-cased words and their stems. A sentence with no known feature scores exactly 0,
so length alone never makes a document toxic, and one insult is not diluted by a long text. Scores
depend only on the text: null and empty texts score 0, and duplicate rows get the same score.

Training ignores null ids and labels. Examples are deduplicated by id and by text, and count as
toxic if any duplicate is labelled toxic. Unless both classes are present, the model is empty and
every score is 0. A score equal to the threshold is toxic, and empty input gives empty output. Input
columns are preserved unless an output column has the same name.
"""

import json
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    flatten,
    log,
    make_valid_utf8,
    size,
    when,
    xxhash64,
)

from tripflow import storage
from tripflow.llm.frames import unique_column_name, store, text_or_empty, uniform_hash
from tripflow.llm.hashing import iter_text_blocks

STEM_LENGTHS = range(4, 9)
# The logit of a sentence before any feature weights are added.
BIAS_TERM = -4.0
_WORD_PATTERN = re.compile(r"\w+")
# Sentences end at terminal punctuation or a newline. Long ones are split into 64-word chunks.
_SENTENCE_PATTERN = re.compile(r"\w++(?:[^\w.!?。！？\n]++\w++){0,63}[.!?。！？]*")
# The positive gradient decays exponentially as a weight grows, so a full step would overshoot.
_DAMPING = 0.15
_MIN_WEIGHT = 1e-3
_BLOCK_BYTES = 4 << 20
_SCORE_SCHEMA = "score double, sentences array<struct<start:int,end:int,score:double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for training.

    At most ``max_examples`` labelled documents are sampled by id hash. The vocabulary is limited
    to the ``max_cues`` words and stems most associated with the toxic label. Only occurrences of
    these features are collected to the driver; if there are more than ``max_occurrences``, the
    examples are downsampled to approximately that limit. The L1 ``penalty`` must be positive.
    """

    max_examples: int = 50_000
    max_cues: int = 20_000
    max_occurrences: int = 2_000_000
    penalty: float = 0.5
    steps: int = 300


def _extract_words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _extract_features(word: str) -> list[str]:
    """Return the word and its stems, which are prefixes marked with a trailing hyphen."""
    return [
        word,
        *(word[:length] + "-" for length in STEM_LENGTHS if length <= len(word)),
    ]


def _make_sentence_finder(
    feature_map: Mapping[str, float],
) -> Callable[[str], Iterator[tuple]]:
    """Build a function that yields each sentence with known features, and their mapped values."""
    prefix_length = STEM_LENGTHS[0]
    prefixes = {feature[:prefix_length] for feature in feature_map}

    def find_sentences(text: str) -> Iterator[tuple[re.Match, list]]:
        # Most texts contain no known features, so check first to skip sentence splitting.
        values_by_word = {
            word: values
            for word in set(_extract_words(text))
            if word[:prefix_length] in prefixes
            and (
                values := [
                    feature_map[feature]
                    for feature in _extract_features(word)
                    if feature in feature_map
                ]
            )
        }
        for sentence in _SENTENCE_PATTERN.finditer(text) if values_by_word else ():
            if words := values_by_word.keys() & _extract_words(sentence[0]):
                yield sentence, [
                    value for word in sorted(words) for value in values_by_word[word]
                ]

    return find_sentences


def _hazard(weight_sum):
    """Return -log(1 - score) from a sentence's summed weights. Noisy-OR is a sum of hazards."""
    return np.logaddexp(0, BIAS_TERM + weight_sum) - np.logaddexp(0, BIAS_TERM)


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence classifier with positive feature weights, fitted by :func:`train_model`."""

    weights: Mapping[str, float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a JSON file in descending order, for inspection or reloading."""
        sorted_weights = dict(sorted(self.weights.items(), key=lambda entry: -entry[1]))
        storage.write_text_file(
            spark, path, json.dumps(sorted_weights, ensure_ascii=False, indent=0)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls(json.loads(storage.read_text_file(spark, path)))

    def assess(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.3
    ) -> DataFrame:
        """Add the document ``score`` and the ``toxic_sentences`` scoring at least ``threshold``.

        Each sentence is a struct of ``start`` and ``end`` offsets, in code points, and ``score``.
        """
        temp_col = unique_column_name(docs, "assessment")
        scored_df = docs.withColumn(temp_col, self._assessment(text_col, threshold))
        output_columns = {
            "score": col(temp_col)["score"],
            "toxic_sentences": col(temp_col)["sentences"],
        }
        return scored_df.withColumns(output_columns).drop(temp_col)

    def drop_toxic(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.3
    ) -> DataFrame:
        """Return the documents that score below ``threshold``."""
        return docs.filter(self._assessment(text_col, threshold)["score"] < threshold)

    def _assessment(self, text_col: str, threshold: float) -> Column:
        find_sentences = _make_sentence_finder(dict(self.weights))
        sentence_type = pa.struct(
            {"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
        )
        result_type = pa.struct(
            {"score": pa.float64(), "sentences": pa.list_(sentence_type)}
        )

        def assess_text(text: pa.Scalar) -> dict:
            total_hazard, toxic_sentences = 0.0, []
            for match, weights in find_sentences(text.as_py()):
                total_hazard += (hazard := _hazard(sum(weights)))
                if (score := 1 - math.exp(-hazard)) >= threshold:
                    toxic_sentences.append((*match.span(), score))
            return {"score": 1 - math.exp(-total_hazard), "sentences": toxic_sentences}

        @arrow_udf(_SCORE_SCHEMA)
        def assess_texts(texts: pa.Array) -> pa.Array:
            return pa.array(list(map(assess_text, texts)), result_type)

        return assess_texts(make_valid_utf8(text_or_empty(text_col)))


def _sample_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return the distinct texts of up to ``limit`` labelled ids. The limit bounds the broadcast."""
    sampled_labels = (
        labels.dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(limit)
    )
    return (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per block and label."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        for is_toxic in (False, True):
            counts = Counter()
            for text in (
                block["text"].filter(pc.equal(block["toxic"], is_toxic)).to_pylist()
            ):
                counts.update(
                    set(
                        chain.from_iterable(
                            map(_extract_features, set(_extract_words(text)))
                        )
                    )
                )
            yield pa.record_batch(
                {
                    "cue": pa.array(counts.keys(), pa.string()),
                    "toxic": pa.repeat(is_toxic, len(counts)),
                    "documents": pa.array(counts.values(), pa.int64()),
                }
            )


def _select_features(
    examples: DataFrame, toxic_fraction: float, limit: int
) -> list[str]:
    """Select features that at least triple the odds of toxicity, ranked by likelihood ratio."""
    toxic_count = col("in_toxic")
    clean_count = col("in_clean")

    def log_likelihood_term(count: Column, prior: float) -> Column:
        return when(
            count > 0, count * log(count / (toxic_count + clean_count) / prior)
        ).otherwise(0.0)

    ranked_df = (
        examples.mapInArrow(
            _count_features, "cue string, toxic boolean, documents bigint"
        )
        .groupBy("cue")
        .agg(
            F.sum(when(col("toxic"), col("documents")).otherwise(0)).alias("in_toxic"),
            F.sum(when(col("toxic"), 0).otherwise(col("documents"))).alias("in_clean"),
        )
        .filter(
            (toxic_count >= 2)
            & (toxic_count / toxic_fraction >= 3 * clean_count / (1 - toxic_fraction))
        )
        .orderBy(
            (
                log_likelihood_term(toxic_count, toxic_fraction)
                + log_likelihood_term(clean_count, 1 - toxic_fraction)
            ).desc(),
            "cue",
        )
    )
    return [row["cue"] for row in ranked_df.limit(limit).collect()]


def _build_sentence_bags(examples: DataFrame, features: list[str]) -> DataFrame:
    """Return each example's label, sampling hash (``draw``) and feature indices per sentence."""
    find_sentences = _make_sentence_finder(
        {feature: index for index, feature in enumerate(features)}
    )

    @arrow_udf("array<array<int>>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        bags = [
            [indices for _, indices in find_sentences(text.as_py())] for text in texts
        ]
        return pa.array(bags, pa.list_(pa.list_(pa.int32())))

    sampling_hash = uniform_hash("text")
    return examples.select(
        "toxic", sampling_hash.alias("draw"), encode_texts("text").alias("sentences")
    )


def _fit_weights(bags: pa.Table, n_features: int, config: TrainingConfig) -> np.ndarray:
    """Maximise the penalised noisy-OR likelihood over non-negative weights.

    Toxic documents contribute the positive part of the gradient; clean documents and the penalty
    contribute the negative part. Each step multiplies a weight by a power of their ratio. This
    multiplicative update needs no learning rate, even when feature frequencies differ by orders of
    magnitude, and shrinks redundant features. A leak term absorbs toxic labels that no feature
    explains, so they do not bias the weights.
    """
    is_toxic = bags["toxic"].to_numpy()
    sentences = bags["sentences"].combine_chunks()
    bag_indices = pc.list_parent_indices(sentences).to_numpy()
    sentence_indices = pc.list_parent_indices(sentences.flatten()).to_numpy()
    feature_indices = sentences.flatten().flatten().to_numpy().astype(np.intp)

    def sum_by_feature(sentence_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            feature_indices, sentence_values[sentence_indices], n_features
        )

    weights, leak = np.ones(n_features), 1.0
    for _ in range(config.steps):
        weight_sums = np.bincount(
            sentence_indices, weights[feature_indices], len(bag_indices)
        )
        hazard = leak + np.bincount(bag_indices, _hazard(weight_sums), len(is_toxic))
        toxic_grad = is_toxic / np.expm1(np.clip(hazard, 1e-9, 50))
        slope = 1 / (1 + np.exp(-BIAS_TERM - weight_sums))
        pos_grad = sum_by_feature(slope * toxic_grad[bag_indices])
        neg_grad = sum_by_feature(slope * ~is_toxic[bag_indices])
        weights *= (pos_grad / (neg_grad + config.penalty)) ** _DAMPING
        leak *= (toxic_grad.sum() / ((~is_toxic).sum() + config.penalty)) ** _DAMPING
    return np.where(weights > _MIN_WEIGHT, weights, 0.0)


def train_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a sentence classifier to document-level ``labels``, where true or 1 means toxic."""
    texts = docs.select(
        col(id_col).alias("id"), make_valid_utf8(text_or_empty(text_col)).alias("text")
    )
    binary_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("boolean").alias("toxic")
    )
    with storage.temporary_folder(docs.sparkSession, "toxicity") as temp_dir:
        examples = store(
            _sample_examples(texts, binary_labels, config.max_examples), temp_dir
        )
        toxic_fraction = examples.agg(avg(col("toxic").cast("int"))).first()[0]
        if toxic_fraction in (None, 0, 1):
            return ToxicityModel({})
        features = _select_features(examples, toxic_fraction, config.max_cues)
        bags = store(_build_sentence_bags(examples, features), temp_dir)
        n_occurrences = bags.agg(F.sum(size(flatten("sentences")))).first()[0]
        sample = bags.filter(
            col("draw") * n_occurrences < config.max_occurrences
        ).toArrow()
    weights = _fit_weights(sample.sort_by("draw"), len(features), config)
    return ToxicityModel(
        {
            feature: weight
            for feature, weight in zip(features, weights.tolist())
            if weight
        }
    )
