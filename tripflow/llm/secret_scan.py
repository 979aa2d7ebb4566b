"""Detect credentials in text using known patterns and entropy.

Known formats are matched with regular expressions. In addition, every long run of token characters
is a candidate. A sliding window scans each substring that belongs to a single character class, and
the candidate is flagged if any window reaches that class's entropy threshold. Unlike the entropy of
the whole run, windowed entropy is not diluted by a readable prefix or padding. An allow-list then
suppresses high-entropy false positives; it never suppresses matches of known patterns.

The scan is a single per-row expression with no shuffle, so duplicate rows yield duplicate results.
Null and empty texts have no findings. Findings with the same start offset are ordered by kind, in
declaration order. Texts are never truncated, and empty input yields empty output. Existing columns
are preserved unless they have the same name as the output column.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tripflow.llm.arrays import bind, indexes, match_spans, merge_spans, replace_spans
from tripflow.llm.frames import text_or_empty

ENTROPY_KIND = "entropy"


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. Capture ``group`` must have at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with an entropy threshold of ``min_bits`` over ``window`` characters.

    If ordinary words can reach the threshold, ``marker`` is a pattern that a run must also contain.
    """

    alphabet: str
    window: int
    min_bits: float
    marker: str | None = None

    def has_random_run(self, text: Column) -> Column:
        def is_random(run: Column) -> Column:
            is_high_entropy = (
                peak_entropy(run, self.alphabet, self.window, self.min_bits)
                >= self.min_bits
            )
            return (
                run.rlike(self.marker) & is_high_entropy
                if self.marker
                else is_high_entropy
            )

        pattern = _build_run_pattern(self.alphabet, self.window)
        return exists(regexp_extract_all(text, lit(pattern), 0), is_random)


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretPattern("hex", r"[0-9a-f]{16,}", min_length=16),
)
# Random windows average 3.45 bits in hexadecimal and 4.04 in base64; long words stay below 3.8.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=24, min_bits=3.0),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=20, min_bits=3.8
    ),
    # Single-case alphanumerics, including base32, average 3.8 bits and rarely fall below 3.3.
    # Words can reach that too, but have no digit before a letter, even with a numeric suffix.
    CharacterClass(
        string.ascii_lowercase + string.digits, 20, min_bits=3.3, marker="[0-9][a-z]"
    ),
    CharacterClass(
        string.ascii_uppercase + string.digits, 20, min_bits=3.3, marker="[0-9][A-Z]"
    ),
)
# Entropy candidates that contain any of these patterns are treated as false positives.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^[0-9+/_-]+$",  # numbers and dates
    r"^sha(256|384|512)-",  # published integrity hashes
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",  # placeholders and sequential characters
    r"^(?!.*[A-Z][a-z]?[A-Z])[A-Za-z/_-]+$",  # words, paths and camel-case names
    r"^[A-Z]+_[A-Z_]+$",  # constant names
)


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def peak_entropy(
    run: Column, alphabet: str, window_size: int, early_stop_bits: float = math.inf
) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits, of a run of alphabet characters.

    Entropy is log2(window_size) - sum(c * log2(c)) / window_size over the character counts c. Each
    step changes only two counts, so the sum is updated incrementally. The search stops at the first
    window that reaches ``early_stop_bits``. Returns null if the run is shorter than the window.
    """

    def entropy_term(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def to_entropy(total: Column) -> Column:
        return math.log2(window_size) - total / window_size

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def find_min_total(codes: Column) -> Column:
        def advance_window(state: Column, i: Column) -> Column:
            counts = state["counts"]
            incoming = codes[i]
            outgoing = get(codes, i - window_size)
            increase = entropy_term(counts[incoming] + 1) - entropy_term(
                counts[incoming]
            )
            decrease = coalesce(
                entropy_term(counts[outgoing]) - entropy_term(counts[outgoing] - 1),
                lit(0.0),
            )
            total = state["total"] + when(incoming == outgoing, 0.0).otherwise(
                increase - decrease
            )

            def update_count(count: Column, code: Column) -> Column:
                return (
                    count
                    + (code == incoming).cast("int")
                    - code.eqNullSafe(outgoing).cast("int")
                )

            min_total = when(i >= window_size - 1, least(state["least"], total))
            next_state = build_state(transform(counts, update_count), total, min_total)
            return when(to_entropy(state["least"]) >= early_stop_bits, state).otherwise(
                next_state
            )

        initial_state = build_state(
            array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None).cast("double")
        )
        return aggregate(indexes(size(codes)), initial_state, advance_window)["least"]

    codes = transform(
        split(run, ""), lambda character: instr(lit(alphabet), character) - 1
    )
    return to_entropy(bind(codes, find_min_total))


@dataclass(frozen=True)
class SecretScanner:
    """A configurable pattern and entropy scanner. ``allow_list`` contains regular expressions.

    A finding spans only the secret or, with ``whole_matches``, the entire regex match, including a
    prefix such as ``password=``. In both cases the minimum length applies to the secret itself.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def findings(self, text: Column) -> Column:
        """Return secrets as (``start``, ``end``, ``kind``) structs, with offsets in code points."""
        matches_by_kind = [
            (pattern.kind, self._known(text, pattern)) for pattern in self.shapes
        ]
        if self.classes:
            matches_by_kind.append((ENTROPY_KIND, self._random(text)))

        def label_matches(rank: int, kind: str, matches: Column) -> Column:
            return transform(
                matches,
                lambda match: struct(
                    match["start"].alias("start"),
                    lit(rank).alias("rank"),
                    match["end"].alias("end"),
                    lit(kind).alias("kind"),
                ),
            )

        all_findings = concat(
            *(label_matches(rank, *entry) for rank, entry in enumerate(matches_by_kind))
        )
        return transform(
            sort_array(all_findings), lambda finding: finding.dropFields("rank")
        )

    def scan(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``secrets`` column with each document's findings."""
        return docs.withColumn("secrets", self.findings(text_or_empty(text_col)))

    def redact(
        self, docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]"
    ) -> DataFrame:
        """Replace each secret with ``mask``. Overlapping findings are merged into one mask."""
        spans = merge_spans(self.findings(text_or_empty(text_col)))
        return docs.withColumn(text_col, replace_spans(col(text_col), spans, mask))

    def _known(self, text: Column, secret_pattern: SecretPattern) -> Column:
        matches = match_spans(
            text, secret_pattern.pattern, secret_pattern.group, self.whole_matches
        )
        return F.filter(
            matches, lambda match: length(match["value"]) >= secret_pattern.min_length
        )

    def _random(self, text: Column) -> Column:
        def is_secret(candidate: Column) -> Column:
            value = candidate["value"]
            is_allowed = _any(value.rlike(pattern) for pattern in self.allow_list)
            return ~is_allowed & _any(
                char_class.has_random_run(value) for char_class in self.classes
            )

        combined_alphabet = "".join(char_class.alphabet for char_class in self.classes)
        pattern = _build_run_pattern(
            combined_alphabet, min(char_class.window for char_class in self.classes)
        )
        return F.filter(match_spans(text, pattern), is_secret)


def _any(conditions) -> Column:
    return reduce(lambda acc, condition: acc | condition, conditions, lit(False))
