"""Detect and remove benchmark contamination in training documents.

Text is tokenized by lowercasing A to Z and splitting on non-alphanumeric ASCII characters. Each
sequence of ``window`` words in a benchmark item is a test n-gram; a shorter item is a single
n-gram. The n-gram hashes are broadcast as a set and probed at every word position during the
document scan. Only hash matches are processed further, and each is verified against the n-gram
text, so hash collisions cannot cause false positives.

Results depend only on the text: document IDs are not read, and duplicate rows get the same result.
Null or empty text is never contaminated. Items without words match nothing; items with a null ID
still match but are omitted from ``item_ids``. An empty benchmark leaves every document clean, and
empty input produces empty output. Text is never truncated, and the contamination threshold is
inclusive. Input columns are preserved unless an added column has the same name.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tripflow.llm.arrays import (
    SPAN_ARRAY_TYPE,
    bind,
    total_span_length,
    indexes,
    match_spans,
    merge_spans,
    replace_spans,
    span,
)
from tripflow.llm.frames import (
    join_derived_columns,
    digest,
    lower_ascii,
    filter_by_keys,
    store,
    text_or_empty,
)

# Java matches a class of individual characters in one lookup, five times as fast as using ranges.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"
# Per-row overhead in a broadcast hash table, excluding the values.
_ENTRY_BYTES = 48


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower_ascii(text), lit(WORD_PATTERN), 0)


def _explode_word_windows(tokenized: DataFrame, window: int) -> DataFrame:
    """Explode ``words`` into sliding windows, one row per ``start`` offset.

    ``ahead`` holds up to ``window`` words from that offset, and ``n_words`` the total word count.
    """
    return (
        tokenized.withColumn("n_words", F.size("words"))
        .withColumn("start", explode(indexes(col("n_words"))))
        .withColumn("ahead", F.slice("words", col("start") + 1, window))
        .drop("words")
    )


def _hash_window_prefix(prefix_length: Column) -> Column:
    return xxhash64(F.slice("ahead", 1, prefix_length))


def _probe_size(length: Column, window: int) -> Column:
    """Return the prefix length used to index an n-gram.

    Short n-grams are indexed by their first 1, 2, 4, ... words to avoid one probe per length.
    """
    sizes = lit([window, *(1 << n for n in range(window.bit_length()))])
    return array_max(F.filter(sizes, lambda size: size <= length))


@dataclass(frozen=True)
class BenchmarkIndex:
    """An index of benchmark n-grams, built by :func:`index_benchmark`.

    A document is contaminated if it has matches covering at least ``min_percent`` of its words.
    """

    hashes: DataFrame
    ngrams: DataFrame
    window: int
    probe_sizes: list[int]

    def mark(
        self, docs: DataFrame, text_col: str = "text", min_percent: float = 5
    ) -> DataFrame:
        """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` columns.

        Offsets in ``hit_spans`` are word positions.
        """
        hits = store(self._hits(docs, text_col))
        empty_item_ids = array().cast(hits.schema["item_ids"].dataType)

        def build_columns(match: Column) -> dict[str, Column]:
            n_words = coalesce(
                match["n_words"],
                regexp_count(text_or_empty(text_col), lit(WORD_PATTERN)),
            )
            return {
                "n_words": n_words.cast("long"),
                "n_hit": coalesce(match["n_hit"], lit(0)),
                "hit_spans": coalesce(match["spans"], array().cast(SPAN_ARRAY_TYPE)),
                "item_ids": coalesce(match["item_ids"], empty_item_ids),
                "contaminated": coalesce(
                    _meets_contamination_threshold(match, min_percent), lit(False)
                ),
            }

        return join_derived_columns(
            docs, digest(text_or_empty(text_col)), hits, build_columns
        )

    def drop_contaminated(
        self, docs: DataFrame, text_col: str = "text", min_percent: float = 5
    ) -> DataFrame:
        """Drop documents that meet the contamination threshold."""
        hits = self._hits(docs, text_col)
        contaminated_keys = hits.filter(
            _meets_contamination_threshold(struct("n_hit", "n_words"), min_percent)
        ).select("key")
        return filter_by_keys(
            docs, digest(text_or_empty(text_col)), store(contaminated_keys), "anti"
        )

    def cut_passages(
        self, docs: DataFrame, text_col: str = "text", mark: str = ""
    ) -> DataFrame:
        """Replace each matched passage with ``mark``, leaving the remaining text unchanged."""

        def replace_passages(match: Column) -> dict[str, Column]:
            def to_char_spans(words: Column) -> Column:
                return transform(
                    match["spans"],
                    lambda hit: span(
                        words[hit["start"]]["start"], words[hit["end"] - 1]["end"]
                    ),
                )

            spans = when(
                match.isNotNull(),
                bind(match_spans(col(text_col), WORD_PATTERN), to_char_spans),
            )
            return {text_col: replace_spans(col(text_col), spans, mark)}

        hits = store(self._hits(docs, text_col).select("key", "spans"))
        return join_derived_columns(
            docs, digest(text_or_empty(text_col)), hits, replace_passages
        )

    def _hits(self, docs: DataFrame, text_col: str) -> DataFrame:
        """Return one row per distinct text that contains a benchmark n-gram."""
        tokenized = docs.select(
            digest(text_or_empty(text_col)).alias("key"),
            _extract_words(text_or_empty(text_col)).alias("words"),
        )
        ngram_text = array_join(F.slice("ahead", 1, col("length")), " ").alias("ngram")
        end = col("start") + col("length")
        verified_hits = (
            _explode_word_windows(tokenized, self.window)
            .withColumn("probe_size", explode(lit(self.probe_sizes)))
            .withColumn("hash", _hash_window_prefix(col("probe_size")))
            .join(self.hashes, "hash")
            .filter(end <= col("n_words"))
            .select("key", "n_words", span(col("start"), end).alias("hit"), ngram_text)
            .join(self.ngrams, "ngram")
        )
        hits_by_text = verified_hits.groupBy("key", "n_words").agg(
            collect_set("hit").alias("hits"),
            collect_set("item_ids").alias("item_lists"),
        )
        return hits_by_text.select(
            "key",
            "n_words",
            merge_spans(col("hits")).alias("spans"),
            sort_array(array_distinct(flatten("item_lists"))).alias("item_ids"),
        ).withColumn("n_hit", total_span_length(col("spans")))


def _meets_contamination_threshold(counts: Column, min_percent: float) -> Column:
    return 100 * counts["n_hit"] >= min_percent * counts["n_words"].cast("long")


def index_benchmark(
    items: DataFrame,
    id_col: str = "item_id",
    text_col: str = "text",
    window: int = 13,
    broadcast_bytes: int = 256 << 20,
) -> BenchmarkIndex:
    """Build an n-gram index from benchmark items.

    The hash set and the n-gram table are each broadcast if their measured size is within
    ``broadcast_bytes``. Otherwise they use a sort-merge join, which gives the same result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    tokenized = items.select(
        col(id_col).alias("item_id"),
        _extract_words(text_or_empty(text_col)).alias("words"),
    )
    ngrams = store(
        _explode_word_windows(tokenized, window)
        .filter(F.size("ahead") == least("n_words", lit(window)))
        .groupBy("ahead")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumns({"ngram": array_join("ahead", " "), "length": F.size("ahead")})
        .withColumn("probe_size", _probe_size(col("length"), window))
        .withColumn("hash", _hash_window_prefix(col("probe_size")))
        .drop("ahead")
    )
    value_bytes = octet_length(to_json(struct("ngram", "item_ids"))) + 8 * F.size(
        "item_ids"
    )
    ngram_count, ngram_bytes, probe_sizes = ngrams.agg(
        count("*"), F.sum(value_bytes), collect_set("probe_size")
    ).first()

    def apply_join_hint(df: DataFrame, extra_bytes: int) -> DataFrame:
        can_broadcast = ngram_count * _ENTRY_BYTES + extra_bytes <= broadcast_bytes
        return broadcast(df) if can_broadcast else df.hint("merge")

    return BenchmarkIndex(
        hashes=apply_join_hint(ngrams.select("hash", "length").distinct(), 0),
        ngrams=apply_join_hint(ngrams.select("ngram", "item_ids"), ngram_bytes or 0),
        window=window,
        probe_sizes=sorted(probe_sizes) or [window],
    )
