"""Corpus-wide deduplication of runs of consecutive lines using winnowing.

Lines are hashed, ``gram`` consecutive hashes form a gram, and the minimum of every ``window``
consecutive grams is selected as a fingerprint (Schleimer, Wilkerson and Aiken, 2003). Two copies of
a run of ``gram + window - 1`` lines are guaranteed to share a fingerprint at the same offset. Each
occurrence of a fingerprint is joined only to its first occurrence in the corpus, avoiding an
all-pairs join, and the match is extended in both directions. Extending by ``window - 1`` lines is
sufficient because longer runs contain additional fingerprints with overlapping matches. Runs that
do not match the first occurrence may still duplicate each other, so they are compared by content.

A single line can be a whole paragraph, so shorter runs also qualify if they contain more than
``max_words`` whitespace-separated words. Each such passage acts as its own fingerprint. There are
no false negatives: a line is removed if and only if it belongs to a run of either kind that has an
earlier occurrence.

Occurrences are ordered by document ID (nulls last), then text hash, then line number. Rows with the
same ID and text are treated as one document and get the same result. Lines are split on line feeds
and trimmed before comparison. Blank lines are ignored during matching and are removed only inside
a duplicate run. Null and empty texts are unchanged, texts are never truncated, and empty input
produces empty output. Other columns are preserved unless their names collide with an added column.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    forall,
    get,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tripflow.llm.arrays import (
    SPAN_ARRAY_TYPE,
    split_around_spans,
    bind,
    total_span_length,
    indexes,
    merge_spans,
    span,
)
from tripflow.llm.frames import (
    join_derived_columns,
    store,
    text_or_empty,
    with_group_aggregates,
)
from tripflow.storage import temporary_folder

MAX_REPEATED_WORDS = 50


@dataclass(frozen=True)
class Winnowing:
    """A fingerprinting scheme that detects every duplicate run of at least ``run`` lines."""

    gram: int = 2
    window: int = 2

    def __post_init__(self) -> None:
        if min(self.gram, self.window) < 1:
            raise ValueError("gram and window must be at least 1")

    @property
    def run(self) -> int:
        return self.gram + self.window - 1

    def fingerprints(self, hashes: Column) -> Column:
        """Return the selected grams as structs of ``fingerprint``, ``line`` and ``context``.

        The context holds the gram's line hashes plus ``window - 1`` more on each side, padded
        with nulls at the text boundaries.
        """

        def select_fingerprints(grams: Column) -> Column:
            def window_argmin(start: Column) -> Column:
                positions = (start + offset for offset in range(self.window))
                entries = (
                    struct(grams[pos].alias("gram"), pos.alias("at"))
                    for pos in positions
                )
                return array_min(array(*entries))["at"]

            def build_fingerprint(pos: Column) -> Column:
                context = (
                    get(hashes, pos + n) for n in range(1 - self.window, self.run)
                )
                return struct(
                    grams[pos].alias("fingerprint"),
                    pos.alias("line"),
                    array(*context).alias("context"),
                )

            min_positions = transform(
                indexes(size(grams) - self.window + 1), window_argmin
            )
            return transform(array_distinct(min_positions), build_fingerprint)

        def hash_gram(start: Column) -> Column:
            return xxhash64(*(hashes[start + offset] for offset in range(self.gram)))

        return bind(
            transform(indexes(size(hashes) - self.gram + 1), hash_gram),
            select_fingerprints,
        )

    def extend(self, context: Column, other: Column) -> Column:
        """Return the span where two contexts match, extending outward from the gram's start."""

        def find_first_mismatch(positions: range) -> Column:
            mismatches = (
                when(context[n] == other[n], None).otherwise(n) for n in positions
            )
            return coalesce(*mismatches, lit(positions.stop))

        anchor = self.window - 1
        backwards = range(anchor - 1, -1, -1)
        forwards = range(anchor, anchor + self.run)
        return span(find_first_mismatch(backwards) + 1, find_first_mismatch(forwards))


def _document_key(doc_id: str, text: str) -> Column:
    return struct(
        col(doc_id).isNull().alias("unnamed"),
        col(doc_id).alias("id"),
        xxhash64(text_or_empty(text)).alias("text"),
    )


def _split_and_trim_lines(text: Column) -> Column:
    return transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r\f\v")))


def _find_duplicate_runs(
    fingerprints: DataFrame, winnowing: Winnowing, temp_dir: str
) -> DataFrame:
    """Return the ``place`` (document key, first line) and ``length`` of previously seen runs."""
    first_seen = F.min(struct("key", "line", "context"))
    duplicates = with_group_aggregates(
        fingerprints,
        "fingerprint",
        temp_dir,
        col("copies") > 1,
        copies=count("*"),
        first=first_seen,
    )
    shift, match = col("shift"), col("match")
    first_line = col("line") + shift - (winnowing.window - 1)
    runs = store(
        duplicates.filter(struct("key", "line") != struct("first.key", "first.line"))
        .withColumn("match", winnowing.extend(col("context"), col("first.context")))
        .withColumn("shift", explode(indexes(lit(winnowing.window))))
        .select(
            struct("key", first_line.alias("line")).alias("place"),
            shift.between(match["start"], match["end"] - winnowing.run).alias(
                "matched"
            ),
            F.slice("context", shift + 1, winnowing.run).alias("content"),
        )
        .filter(forall("content", lambda line: line.isNotNull())),
        temp_dir,
    )
    unmatched = with_group_aggregates(
        runs.filter(~col("matched")),
        "content",
        temp_dir,
        col("copies") > 1,
        copies=count("*"),
        first=F.min("place"),
    )
    content_duplicates = unmatched.filter(col("place") != col("first"))
    positions = (
        runs.filter("matched").select("place").union(content_duplicates.select("place"))
    )
    return positions.withColumn("length", lit(winnowing.run))


def _extract_long_passages(
    hashes: Column, word_counts: Column, length: int, max_words: int
) -> Column:
    """Return ``content``, ``line`` and ``length`` structs for runs of over ``max_words`` words."""

    def exceeds_word_limit(start: Column) -> Column:
        return sum(word_counts[start + offset] for offset in range(length)) > max_words

    def build_passage(start: Column) -> Column:
        content = array(*(hashes[start + offset] for offset in range(length)))
        return struct(
            content.alias("content"), start.alias("line"), lit(length).alias("length")
        )

    return transform(
        F.filter(indexes(size(hashes) - length + 1), exceeds_word_limit), build_passage
    )


def _find_duplicate_passages(
    hashed_docs: DataFrame, lengths: range, max_words: int, temp_dir: str
) -> DataFrame:
    """Like :func:`_find_duplicate_runs`, for runs of these lengths over ``max_words`` words."""
    passage_arrays = (
        _extract_long_passages(col("hashes"), col("words"), n, max_words)
        for n in lengths
    )
    passages = hashed_docs.select("key", inline(concat(*passage_arrays)))
    duplicates = with_group_aggregates(
        passages.select(struct("key", "line").alias("place"), "length", "content"),
        "content",
        temp_dir,
        col("copies") > 1,
        copies=count("*"),
        first=F.min("place"),
    )
    return duplicates.filter(col("place") != col("first")).select("place", "length")


def remove_repeated_runs(
    docs: DataFrame,
    winnowing: Winnowing = Winnowing(),
    doc_id: str = "doc_id",
    text: str = "text",
    max_words: int = MAX_REPEATED_WORDS,
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, keeping first occurrences and all rows.

    A duplicate run is removed if it has at least ``winnowing.run`` lines or more than
    ``max_words`` words. Adds ``removed_lines`` (the removed spans, as line indices into the
    original text) and ``n_removed_lines``.
    """
    lines = array_remove(_split_and_trim_lines(text_or_empty(text)), "")
    hashes = transform(lines, lambda line: xxhash64(line))
    # Cap each line's word count at max_words + 1, since only exceeding the limit matters.
    word_counts = transform(
        lines, lambda line: size(split(line, r"\s+", max_words + 1))
    )
    key = _document_key(doc_id, text)
    start = col("place.line")
    fingerprints = inline(bind(col("hashes"), winnowing.fingerprints))
    with temporary_folder(docs.sparkSession, "line_dedup") as temp_dir:
        hashed_docs = store(
            docs.select(key, hashes, word_counts).toDF("key", "hashes", "words"),
            temp_dir,
        )
        duplicates = _find_duplicate_runs(
            store(hashed_docs.select("key", fingerprints), temp_dir),
            winnowing,
            temp_dir,
        )
        if short_lengths := range(1, winnowing.run):
            duplicates = duplicates.union(
                _find_duplicate_passages(
                    hashed_docs, short_lengths, max_words, temp_dir
                )
            )
        deletions = store(
            duplicates.groupBy(col("place.key").alias("key"))
            .agg(collect_set(span(start, start + col("length"))).alias("runs"))
            .withColumn("runs", merge_spans(col("runs")))
        )

    def derive_removed_lines(match: Column) -> dict[str, Column]:
        def to_original_spans(line_indices: Column) -> Column:
            return transform(
                match["runs"],
                lambda run: span(
                    line_indices[run["start"]], line_indices[run["end"] - 1] + 1
                ),
            )

        nonblank_indices = transform(
            _split_and_trim_lines(col(text)), lambda line, n: when(line != "", n)
        )
        spans = when(
            match.isNotNull(), bind(array_compact(nonblank_indices), to_original_spans)
        )
        return {"removed_lines": coalesce(spans, array().cast(SPAN_ARRAY_TYPE))}

    removed_spans = col("removed_lines")
    deduped_text = array_join(
        flatten(split_around_spans(split(text, "\n"), removed_spans)), "\n"
    )
    return join_derived_columns(docs, key, deletions, derive_removed_lines).withColumns(
        {
            text: when(size(removed_spans) > 0, deduped_text).otherwise(col(text)),
            "n_removed_lines": total_span_length(removed_spans),
        }
    )
