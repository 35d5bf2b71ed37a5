"""Strict number parsing and formatting.

Spark's built-in casts trim whitespace and accept values such as ``1d`` or ``NaN``. These parsers
validate the format first and return null for invalid input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import DataType

UNSIGNED = r"\A[0-9]+\z"
SIGNED = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def parse_number(text: Column, pattern: str, data_type: DataType | str) -> Column:
    """Cast ``text`` to ``data_type`` if it matches ``pattern`` and fits, otherwise return null."""
    return when(text.rlike(pattern), text.try_cast(data_type))


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def six_decimals(share: Column | str) -> Column:
    """Format a value in [0, 1] to six decimal places, rounding half up. Null becomes ``NaN``.

    The initial rounding removes floating-point summation error, which would otherwise determine
    the rounding direction of exact ties.
    """
    decimal_value = F.round(share, 13).cast("decimal(14, 13)")
    return coalesce(decimal_value.cast("decimal(7, 6)").cast("string"), lit("NaN"))
