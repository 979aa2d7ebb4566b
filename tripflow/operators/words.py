"""Tokenize the text in the ``body`` column into one row per word, hashtag, keyword or number."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, length, lower

from tripflow.functions.numbers import parse_bounded_integer
from tripflow.functions.text import split_on_spaces, strip_punctuation

MAX_NUMBER_DIGITS = 12
NUMBERED_WORDS_SCHEMA = "word_no int, word string"

# Python treats the four separator control characters as whitespace, but Unicode does not.
_NON_WHITESPACE_PATTERN = re.compile(r"[\S\x1c-\x1f]+")


def words(lines: DataFrame, name: str = "word") -> DataFrame:
    """Split lines on single spaces into one row per raw token, including empty tokens."""
    return lines.withColumn(name, explode(split_on_spaces(col("body")))).drop("body")


def numbered_words(line: dict) -> Iterable[tuple[int, str]]:
    """Split one row's ``body`` on Unicode whitespace and enumerate the tokens from 1."""
    return enumerate(_NON_WHITESPACE_PATTERN.findall(line["body"] or ""), 1)


def hashtags(lines: DataFrame) -> DataFrame:
    """Extract tokens that start with ``#`` into a lowercased ``tag`` column."""
    tokens = words(lines.filter(col("body").contains("#")), "tag")
    return tokens.filter(col("tag").startswith("#")).withColumn("tag", lower("tag"))


def keywords(lines: DataFrame, min_length: int = 4) -> DataFrame:
    """Extract lowercased tokens of at least ``min_length`` characters, then strip punctuation."""
    tokens = words(lines.withColumn("body", lower("body")), "keyword")
    long_tokens = tokens.filter(length("keyword") >= min_length)
    return long_tokens.withColumn("keyword", strip_punctuation(col("keyword")))


def numbers(lines: DataFrame) -> DataFrame:
    """Extract integer tokens of up to 12 digits into a ``number`` column."""
    number = parse_bounded_integer(col("number"), MAX_NUMBER_DIGITS)
    return (
        words(lines, "number")
        .withColumn("number", number)
        .filter(col("number").isNotNull())
    )
