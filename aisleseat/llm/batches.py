"""Helpers for processing text in chunks, keeping Python memory bounded for any batch or text size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from aisleseat.llm.columns import text_bytes

SEGMENT_BYTES = 2**18

_WHITE_SPACE = re.compile(rb"\s")


def map_texts(
    text: Column | str, func: Callable[[bytes], object], return_type: str
) -> Column:
    """Apply ``func`` to each full UTF-8 encoded text in an Arrow UDF, treating null as empty."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return arrow_udf(map_batch, spark_type)(text_bytes(text))


def split_batches(
    batches: Iterable[pa.RecordBatch], text: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes in the non-null ``text`` column."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[text]).to_numpy(), dtype=np.int64
        )
        for start, stop in find_group_bounds(end_offsets // size):
            yield batch.slice(start, stop - start)


def split_text_segments(text: bytes) -> Iterator[bytes]:
    """Split text at whitespace into segments of about ``SEGMENT_BYTES``, keeping words intact."""
    start = 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + SEGMENT_BYTES)
        stop = separator.end() if separator else len(text)
        yield text[start:stop]
        start = stop


def find_group_bounds(*columns: np.ndarray) -> Sequence[tuple[int, int]]:
    """Return ``(start, stop)`` for each group of consecutive rows that are equal in all columns."""
    size = len(columns[0])
    is_boundary = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return (
        list(pairwise([0, *(np.flatnonzero(is_boundary) + 1).tolist(), size]))
        if size
        else []
    )
