"""Convert sentiment labels to numeric ratings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, when

from aisleseat.functions.numeric import is_finite, parse_number

# Maps each sentiment label to its numeric rating.
SENTIMENT_RATINGS = {"negative": 1.0, "neutral": 2.5, "positive": 5.0}
SENTIMENTS = tuple(SENTIMENT_RATINGS)

_PADDED_NUMBER = r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"


def recode_sentiment(
    label: Column, ratings: Mapping[str, float] = SENTIMENT_RATINGS
) -> Column:
    """Replace every sentiment name in the label with its rating (case-sensitive)."""
    for name, rating in ratings.items():
        label = replace(label, lit(name), lit(str(rating)))
    return label


def sentiment_rating(
    label: Column, ratings: Mapping[str, float] = SENTIMENT_RATINGS
) -> Column:
    """Parse the recoded label as a finite number, or return null.

    For example, ``' negative'`` maps to 1.0 and ``'3'`` to 3.0, while ``'Positive'`` and
    ``'very positive'`` map to null. Exact matches, by far the most common case, skip parsing.
    """
    exact_matches = [when(label == name, rating) for name, rating in ratings.items()]
    parsed_rating = parse_number(
        recode_sentiment(label, ratings), _PADDED_NUMBER, "double"
    )
    return coalesce(*exact_matches, when(is_finite(parsed_rating), parsed_rating))
