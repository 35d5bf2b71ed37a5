"""Tokenizers.

The classifiers use *words*: runs of ASCII word characters, so ``late,`` and ``#late`` both become
``late``. The topic models use *terms*: longer, letters-only tokens in any script, because their
output must be human-readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, regexp_extract_all

from aisleseat.functions.stop_words import ENGLISH_STOP_WORDS, TOPIC_STOP_WORDS


def word_tokens(text: Column | str) -> Column:
    """Lowercase the text and extract runs of ``a-z``, ``0-9`` and ``_``."""
    return _extract_lowercase_matches(text, r"\w+")


def whitespace_tokens(text: Column | str) -> Column:
    """Lowercase the text and split it on ASCII whitespace, dropping empty tokens."""
    return _extract_lowercase_matches(text, r"\S+")


def letter_tokens(text: Column | str, min_length: int = 4) -> Column:
    """Extract whitespace-delimited tokens consisting of ``min_length`` or more Unicode letters.

    Tokens containing digits or punctuation are dropped entirely rather than cleaned.
    """
    return _extract_lowercase_matches(text, rf"(?<!\S)\p{{L}}{{{min_length},}}+(?!\S)")


def drop_stop_words(tokens: Column | str, stop_words: Sequence[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(*stop_words))


def classifier_words(
    text: Column | str, stop_words: Sequence[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Tokenize text for the classifiers and remove stop words."""
    return drop_stop_words(word_tokens(text), stop_words)


def topic_terms(
    text: Column | str, stop_words: Sequence[str] = TOPIC_STOP_WORDS
) -> Column:
    """Tokenize text for the topic models and remove stop words."""
    return drop_stop_words(letter_tokens(text), stop_words)


def _extract_lowercase_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(lower(text), lit(pattern), 0)
