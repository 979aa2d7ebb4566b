"""Column expressions for matching, tokenizing and cleaning text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    split,
    translate,
    trim,
)

# Punctuation that separates tokens in word counts.
WORD_DELIMITERS = ",.-"
# Punctuation stripped from keywords, along with ASCII whitespace.
KEYWORD_PUNCTUATION = '.,/#$%^&*()-_+=~!"'
ASCII_WHITE_SPACE = " \t\n\v\f\r"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only spaces."""
    return trim(text) == ""


def key_text(key: Column) -> Column:
    """Encode a key as a string for null-safe equality comparisons."""
    return coalesce(concat(lit("="), key.cast("string")), lit("null"))


def split_on_spaces(text: Column) -> Column:
    """Split on single spaces without normalizing. Consecutive spaces produce empty tokens."""
    return split(text, " ")


def normalized_words(text: Column) -> Column:
    """Lowercase and tokenize text on Unicode whitespace, commas, periods and hyphens."""
    space_delimited = translate(text, WORD_DELIMITERS, " " * len(WORD_DELIMITERS))
    return regexp_extract_all(lower(space_delimited), lit(r"(?U)\S+"), 0)


def strip_punctuation(text: Column) -> Column:
    """Remove keyword punctuation and ASCII whitespace. Digits are preserved."""
    return translate(text, KEYWORD_PUNCTUATION + ASCII_WHITE_SPACE, "")
