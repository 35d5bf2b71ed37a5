"""Small helpers for arrays and sparse vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    element_at,
    flatten,
    size,
    sort_array,
    transform,
    unwrap_udt,
)


def join_as_string(items: Column | str, separator: str = ",") -> Column:
    """Join an array of any primitive type into a delimited string."""
    column = col(items) if isinstance(items, str) else items
    return array_join(column.cast("array<string>"), separator)


def contains_all(items: Column | str, required: Column | str) -> Column:
    """Check whether ``items`` contains every element of the non-empty array ``required``.

    Checking the first and last elements short-circuits most cases, avoiding the hash set that
    ``array_except`` builds for each row.
    """
    has_first, has_last = (
        array_contains(items, element_at(required, i)) for i in (1, -1)
    )
    return (
        has_first
        & has_last
        & ((size(required) <= 2) | (size(array_except(required, items)) == 0))
    )


def collect_union(arrays: Column | str) -> Column:
    """Aggregate a group's arrays into a sorted, deduplicated array. Intended for small groups."""
    return sort_array(array_distinct(flatten(collect_list(arrays))))


def sparse_entries(vector: Column | str) -> Column:
    """Return the non-zero entries of a sparse count vector as ``(position, count)`` structs."""
    vector_struct = unwrap_udt(vector)
    return arrays_zip(vector_struct["indices"], vector_struct["values"]).cast(
        "array<struct<position: int, count: bigint>>"
    )


def format_sparse_entries(entries: Column | str) -> Column:
    """Format ``(position, count)`` structs in sparse notation, e.g. ``29:1 750:2``."""
    formatted = transform(
        entries, lambda entry: concat_ws(":", entry.position, entry["count"])
    )
    return array_join(formatted, " ")
