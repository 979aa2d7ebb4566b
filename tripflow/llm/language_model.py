"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

Tokenization lowercases ASCII letters, splits on ASCII whitespace and appends an end-of-text token.
All training n-grams are counted without pruning, so the filter grows with the number of n-grams.
Scoring recovers each count through repeated membership probes. An n-gram's count is capped by the
counts of its sub-n-grams, which corrects most false positives. Exact word counts are stored
alongside the filter to provide a unigram baseline with add-one smoothing.

Null text is treated as empty and contains only the end-of-text token. Duplicate rows are each
counted in training and receive the same score. IDs are passed through unchanged. A model trained on
an empty corpus scores every text as 0, and empty input produces empty output. Texts are never
truncated, and other columns are ignored regardless of their names.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tripflow.llm.count_stores import ExactCounts, LogFrequencyBloomFilter
from tripflow.llm.frames import text_or_empty
from tripflow.llm.hashing import GOLDEN_RATIO_64, mix, run_start_offsets, hash_words
from tripflow.llm.sharded_counts import CountReader, ShardedCounts, count_keys

_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
_END_OF_TEXT = np.uint64(1)
_UNIGRAM_STORE = 0


def _lag_within_text(values: np.ndarray, starts: np.ndarray, fill_value) -> np.ndarray:
    """Lag values by one token, using ``fill_value`` for the first token of each text."""
    lagged = np.roll(values, 1)
    lagged[starts] = fill_value
    return lagged


def _ngram_keys(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return keys of the n-grams ending at each token (n <= ``order``), and tokens per text."""
    word_hashes, n_words = hash_words(pc.ascii_lower(texts))
    tokens = np.insert(word_hashes, np.cumsum(n_words), _END_OF_TEXT)
    n_tokens = n_words + 1
    keys = [tokens]
    for length in range(2, order + 1):
        keys.append(
            mix(
                _lag_within_text(keys[-1], run_start_offsets(n_tokens), length)
                * GOLDEN_RATIO_64
                + tokens
            )
        )
    return keys, n_tokens


def _lookup_distinct_keys(reader: CountReader, keys: np.ndarray) -> np.ndarray:
    """Look up counts for ``keys``, reading each distinct key once in storage order."""
    unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
    return reader(unique_keys)[inverse_indices]


def interpolate(counts, context_counts, lower_order_prob, novelty: float):
    """Return a token's conditional probability, interpolated with ``lower_order_prob``.

    Uses Witten-Bell smoothing. The number of distinct words following a context is estimated from
    the context count using Heaps' law, so the filter only needs to store counts.
    """
    backoff_weight = novelty * np.maximum(context_counts, 1) ** 0.75
    return (counts + backoff_weight * lower_order_prob) / (
        context_counts + backoff_weight
    )


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model of ``n_tokens`` tokens (``vocabulary`` distinct); see :func:`train_model`."""

    counts: ShardedCounts
    order: int
    n_tokens: int
    vocabulary: int

    def score(
        self,
        docs: DataFrame,
        doc_id: str = "doc_id",
        text: str = "text",
        novelty: float = 8.0,
        broadcast_bytes: int = 256 << 20,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

        ``base_score`` and ``score`` are log10 probabilities of the full text under the unigram
        baseline and the n-gram model. A higher ``novelty`` gives long contexts less weight.
        A model larger than ``broadcast_bytes`` is queried in place instead of being broadcast,
        with identical results.
        """
        order, n_texts = self.order, self.counts.n_texts
        smoothed_total = self.n_tokens + self.vocabulary + 1

        def score_block(
            block: pa.RecordBatch, readers: Sequence[CountReader]
        ) -> pa.RecordBatch:
            exact_reader, bloom_reader = readers
            keys, n_tokens = _ngram_keys(block["text"], order)
            starts = run_start_offsets(n_tokens)
            exact_counts = _lookup_distinct_keys(exact_reader, keys[0])
            counts = _lookup_distinct_keys(bloom_reader, keys[0])
            probability = np.minimum((counts + 1) / smoothed_total, 1.0)
            for ngrams in keys[1:]:
                context_counts = _lag_within_text(counts, starts, n_texts)
                counts = np.minimum(
                    _lookup_distinct_keys(bloom_reader, ngrams),
                    np.minimum(counts, context_counts),
                )
                probability = interpolate(counts, context_counts, probability, novelty)
            return pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": n_tokens,
                    "n_known": np.add.reduceat(
                        exact_counts > 0, starts, dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(
                        np.log10((exact_counts + 1) / smoothed_total), starts
                    ),
                    "score": np.add.reduceat(np.log10(probability), starts),
                }
            )

        texts = docs.select(
            col(doc_id).alias("doc_id"), text_or_empty(text).alias("text")
        )
        schema = StructType(
            [texts.schema["doc_id"], *StructType.fromDDL(_SCORE_SCHEMA)]
        ).toNullable()
        return self.counts.consult(texts, score_block, schema, broadcast_bytes)


def train_model(
    docs: DataFrame,
    text: str = "text",
    order: int = 3,
    bloom: LogFrequencyBloomFilter = LogFrequencyBloomFilter(),
) -> LanguageModel:
    """Train a model by counting all n-grams up to ``order`` into a Bloom filter sized to fit."""
    if order < 1:
        raise ValueError("the order must be at least 1")

    def extract_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        keys, _ = _ngram_keys(texts, order)
        return keys[0], np.concatenate(keys)

    counts = count_keys(
        docs.select(text_or_empty(text).alias("text")),
        extract_keys,
        (ExactCounts(), bloom),
    )
    unigram_shards = counts.shards.filter(col("store") == _UNIGRAM_STORE)
    n_tokens, vocab_size = unigram_shards.agg(F.sum("total"), F.sum("distinct")).first()
    return LanguageModel(counts, order, n_tokens or 0, vocab_size or 0)
