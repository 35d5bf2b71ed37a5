"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    transform,
    translate,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def text_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the text is pure ASCII."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: Column | str) -> Column:
    return regexp_count(text_or_empty(text), lit(WORD)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even inside a higher-order function."""
    return transform(array(value), lambda bound: body(bound))[0]
