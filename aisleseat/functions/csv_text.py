"""Parse CSV file contents stored in a string column.

Spark's CSV reader expects files and silently repairs malformed records. These expressions preserve
each record's raw text and identify parse errors. All regex quantifiers are possessive, so matching
takes linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StructType,
)

from aisleseat.functions.numeric import DECIMAL, SIGNED, UNSIGNED, parse_number

# Ordered from narrowest to widest: each type can be widened to any later one.
INFERRED_TYPES = ("int", "bigint", "double", "string")

_RECORD = r'(?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))++'
_FIELD_AFTER_COMMA = r',((?:[^",]++|"[^"]*+"?+)*+)'
_QUOTED_CONTENT = r'\A"((?:[^"]++|"")*+)"?'
_BALANCED_QUOTES = r'\A(?:[^"]++|"[^"]*+")*+\z'


def split_lines(text: Column | str) -> Column:
    """Split unquoted CSV text on LF or CRLF, keeping empty lines."""
    return split(text, r"\r?\n")


def split_records(text: Column | str) -> Column:
    """Split CSV text into raw records, respecting quoted fields.

    A line break inside quotes stays in its record, an unclosed quote extends to the end of the
    file, and empty lines are skipped.
    """
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column | str) -> Column:
    """Return the first raw record, or an empty string, without scanning the whole file."""
    return regexp_extract(text, _RECORD, 0)


def split_fields(record: Column | str) -> Column:
    """Split a raw record into fields and unquote them."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1
    )
    return transform(raw_fields, _unquote_field)


def has_unclosed_quote(record: Column) -> Column:
    """Check whether the record ends inside a quoted field, as in a truncated file."""
    return ~record.rlike(_BALANCED_QUOTES)


def cast_fields(fields: Column, schema: StructType) -> dict[str, Column]:
    """Cast fields to the columns of ``schema``. Empty, missing and invalid fields become null."""
    return {
        column.name: _cast_field(get(fields, position), column.dataType)
        for position, column in enumerate(schema)
    }


def has_invalid_number(fields: Column, schema: StructType) -> Column:
    """Check whether a numeric column from ``cast_fields`` is null despite a non-empty raw field."""
    is_invalid = lit(False)
    for position, column in enumerate(schema):
        if isinstance(column.dataType, NumericType):
            is_invalid |= (get(fields, position) != "") & col(column.name).isNull()
    return is_invalid


def narrowest_type(value: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits, or null if empty."""
    return (
        when(value == "", None)
        .when(~value.rlike(DECIMAL), INFERRED_TYPES.index("string"))
        .when(
            parse_number(value, SIGNED, "bigint").isNull(),
            INFERRED_TYPES.index("double"),
        )
        .when(
            value.try_cast("bigint").between(-(2**31), 2**31 - 1),
            INFERRED_TYPES.index("int"),
        )
        .otherwise(INFERRED_TYPES.index("bigint"))
    )


def quote_field(value: Column) -> Column:
    """Quote a CSV field if it contains a comma, quote or line break. Null becomes empty."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike('[,"\r\n]'), quoted).otherwise(coalesce(value, lit("")))


def _unquote_field(field: Column) -> Column:
    content = replace(regexp_replace(field, _QUOTED_CONTENT, "$1"), lit('""'), lit('"'))
    return when(field.startswith('"'), content).otherwise(field)


def _cast_field(field: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return parse_number(field, UNSIGNED, data_type)
    if isinstance(data_type, FractionalType):
        return parse_number(field, DECIMAL, data_type)
    return when(field != "", field)
