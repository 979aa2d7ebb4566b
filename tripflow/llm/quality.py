"""Document quality filters with adaptive limits per language and source.

Signal distributions vary by group: German words are longer than English ones, and a code forum has
more symbols than a newspaper. Each signal is therefore aggregated into a KLL quantile sketch per
language and source, and a document is rejected when it falls outside its group's interquartile
range (IQR) fences. Unlike a percentile cutoff, these fences reject nothing from a clean group.
Sketches can be persisted and merged, so a new crawl updates the limits without rereading old ones.

Null and empty texts are rejected. A null language or source forms its own group. Duplicate rows are
counted separately and get the same result. Limits are inclusive, and empty input yields empty
output. Texts are never truncated. Other columns, regardless of name, are ignored during evaluation
and preserved during filtering.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    count,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tripflow.llm.arrays import bind, total_span_length, indexes, merge_spans, span
from tripflow.llm.frames import (
    join_derived_columns,
    unique_column_name,
    store,
    text_or_empty,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
# Texts that fail these base checks are rejected in every group and excluded from the sketches.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Quartiles are exact up to this many documents. Above it, the random rank error is about 0.1%.
SKETCH_SIZE = 2048


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio of two counts.

    ``least_spread`` is a lower bound on the IQR, needed for example when a signal is zero in most
    documents. Low values count as outliers only if ``two_sided`` is set.
    """

    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    def of(self, counts: Column) -> Column:
        return try_divide(counts[self.part], counts[self.whole])


SIGNALS: Mapping[str, Signal] = {
    "word_length": Signal("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Signal("n_symbols", "n_words", 0.02),
    "capitals": Signal("n_capitals", "word_chars", 0.05),
    "echoed_words": Signal("n_echoes", "n_words", 0.05),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.08),
}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any n-gram that occurs more than once."""
    n_windows = size(words) - (REPEAT_WINDOW - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_repeated(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                *(get(sorted_ngrams, i + step)["words"] for step in (-1, 1))
            )

        return F.filter(sorted_ngrams, is_repeated)["start"]

    # Most texts have no repeated n-grams, so check the hashes first to skip the sort.
    hashes = transform(indexes(n_windows), lambda start: xxhash64(*get_ngram(start)))
    starts = bind(
        sort_array(transform(indexes(n_windows), build_entry)), find_repeat_starts
    )
    spans = transform(starts, lambda start: span(start, start + REPEAT_WINDOW))
    may_repeat = size(array_distinct(hashes)) < n_windows
    return when(may_repeat, total_span_length(merge_spans(spans))).otherwise(0)


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by all signals. The text must not be null.

    Lines are split on line feeds and counted only if they contain a word. Characters are counted as
    code points. ``n_echoes`` is the number of words equal to the preceding word.
    """

    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": bind(words, _count_repeated_words),
            "n_lines": size(lines),
            "n_echoes": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(struct(words.alias("words"), lines.alias("lines")), compute_counts)


def _fails_base_checks(counts: Column) -> Column:
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | too_repetitive


def _find_outlier_signals(counts: Column, limits: Column) -> Column:
    """Return the names of out-of-range signals, or an empty array if the group has no limits."""
    names = (
        when(
            ~signal.of(counts).between(limits[name]["low"], limits[name]["high"]), name
        )
        for name, signal in SIGNALS.items()
    )
    return array_compact(array(*names))


def _group_key(lang_col: str, source_col: str) -> Column:
    return struct(
        col(lang_col).cast("string").alias("lang"),
        col(source_col).cast("string").alias("source"),
    )


def compute_quality_metrics(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Return one row per document with only ``doc_id``, the group ``key`` and ``counts``."""
    return docs.select(
        col(id_col).alias("doc_id"),
        _group_key(lang_col, source_col).alias("key"),
        text_counts(text_or_empty(text_col)).alias("counts"),
    )


def sketch_signals(measured: DataFrame) -> DataFrame:
    """Count the documents that pass the base checks and sketch their signals, per group."""
    counts = col("counts")
    sketches = (
        kll_sketch_agg_double(signal.of(counts), SKETCH_SIZE).alias(name)
        for name, signal in SIGNALS.items()
    )
    valid_docs = measured.filter(~_fails_base_checks(counts))
    return valid_docs.groupBy("key").agg(count("*").alias("documents"), *sketches)


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches by ``key``, for example across several crawls."""
    merged = (kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in SIGNALS)
    return sketches.groupBy("key").agg(F.sum("documents").alias("documents"), *merged)


def fit_adaptive_limits(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Compute ``low`` and ``high`` per group and signal, ``iqr_multiplier`` IQRs past the quartiles.

    Groups with fewer than ``min_documents`` documents fall back to their language's limits.
    """
    group_sketches = store(sketches)
    lang_sketches = store(
        merge_sketches(group_sketches.withColumn("key", struct("key.lang")))
    )

    def compute_signal_limits(name: str, fallback: Column) -> Column:
        sketch = when(col("documents") >= min_documents, col(name)).otherwise(
            fallback[name]
        )
        q1, q3 = (kll_sketch_get_quantile_double(sketch, lit(q)) for q in (0.25, 0.75))
        margin = iqr_multiplier * greatest(q3 - q1, lit(SIGNALS[name].least_spread))
        low = q1 - margin if SIGNALS[name].two_sided else lit(0.0)
        return struct(low.alias("low"), (q3 + margin).alias("high"))

    def compute_limits(fallback: Column) -> dict[str, Column]:
        return {name: compute_signal_limits(name, fallback) for name in SIGNALS}

    return store(
        join_derived_columns(
            group_sketches, struct("key.lang"), lang_sketches, compute_limits
        )
    )


def evaluate_quality(measured: DataFrame, limits: DataFrame | None = None) -> DataFrame:
    """Return each document's counts along with ``base_failed``, ``kept`` and ``outliers``.

    If ``limits`` is omitted, limits are fitted on these documents; texts are still read only once.
    """
    if limits is None:
        measured = store(measured)
        limits = fit_adaptive_limits(sketch_signals(measured))
    counts = col("counts")
    evaluated = join_derived_columns(
        measured,
        col("key"),
        limits,
        lambda group_limits: {"outliers": _find_outlier_signals(counts, group_limits)},
    )
    return evaluated.select(
        "doc_id",
        "key.*",
        "counts.*",
        _fails_base_checks(counts).alias("base_failed"),
        (~_fails_base_checks(counts) & (size("outliers") == 0)).alias("kept"),
        "outliers",
    )


def filter_within_limits(
    docs: DataFrame,
    limits: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality` with the given limits."""
    kept_col = unique_column_name(docs, "kept")

    def build_kept_column(group_limits: Column) -> dict[str, Column]:
        def passes_checks(counts: Column) -> Column:
            return ~_fails_base_checks(counts) & (
                size(_find_outlier_signals(counts, group_limits)) == 0
            )

        return {kept_col: bind(text_counts(text_or_empty(text_col)), passes_checks)}

    return (
        join_derived_columns(
            docs, _group_key(lang_col, source_col), limits, build_kept_column
        )
        .filter(col(kept_col))
        .drop(kept_col)
    )
