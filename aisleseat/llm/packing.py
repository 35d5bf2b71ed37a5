"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the context window are split, into full windows plus a remainder. The
pieces are hash-partitioned into shards of a fixed size, so every shard has the corpus's length
distribution. Shards are packed in parallel, at a cost of about one partially filled window each.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    floor,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from aisleseat.llm.columns import let
from aisleseat.llm.tokenizing import ID_TYPE, tokenize
from aisleseat.operators.joins import get_shuffle_partitions
from aisleseat.operators.ordering import number_copies


@dataclass(frozen=True)
class Packing:
    """Packs tokenized documents, each followed by ``end_id``, into sequences of ``window`` tokens.

    Token ids are stored in binary columns as unsigned 32-bit little-endian integers. A null or
    empty text yields only the end token. All rows are packed, including those with a null id, and
    the ``copy`` number distinguishes pieces of duplicate rows. The result is independent of input
    partitioning and row order.
    """

    tokenizer_file: str
    end_id: int
    window: int = 4096
    pieces_per_shard: int = 4096
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if min(self.window, self.pieces_per_shard) < 1:
            raise ValueError("window and pieces_per_shard must be positive")

    def pack(self, docs: DataFrame) -> DataFrame:
        """Split documents into ``pieces`` and assign their positions, ready for ``sequences``."""
        return self.place(self.pieces(docs), self.shards_for(docs))

    def shards_for(self, docs: DataFrame) -> int:
        """Return the worst-case shard count (one token per byte), to avoid tokenizing twice."""
        max_pieces = floor(zeroifnull(octet_length(self.text_col)) / self.window) + 1
        return math.ceil(
            (docs.agg(F.sum(max_pieces)).first()[0] or 1) / self.pieces_per_shard
        )

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Return one row per piece: document id, ``doc_tokens``, ``start``, ``length``, ``ids``."""
        bytes_per_token = ID_TYPE.itemsize

        def split_tokens(ids: Column) -> Column:
            num_tokens = (octet_length(ids) / bytes_per_token).cast("bigint")

            def to_piece(start: Column) -> Column:
                first_byte = (start * bytes_per_token + 1).cast("int")
                return struct(
                    num_tokens.alias("doc_tokens"),
                    start.alias("start"),
                    least(num_tokens - start, lit(self.window)).alias("length"),
                    substring(ids, first_byte, self.window * bytes_per_token).alias(
                        "ids"
                    ),
                )

            return transform(
                sequence(lit(0), num_tokens - 1, lit(self.window)), to_piece
            )

        df = tokenize(
            docs, self.tokenizer_file, self.end_id, self.id_col, self.text_col
        )
        return df.select(
            col("id").alias(self.id_col), inline(let(col("ids"), split_tokens))
        )

    def place(self, pieces: DataFrame, num_shards: int) -> DataFrame:
        """Add each piece's ``copy`` number, ``sequence_id`` and ``offset`` within the sequence.

        Only ``length`` is required, so drop ``ids`` to plan a packing without shuffling tokens.
        """
        numbered = number_copies(pieces)
        placement_schema = StructType.fromDDL("sequence_id bigint, offset bigint")
        columns, window = numbered.columns, self.window

        def pack_shard(shard: pa.Table) -> pa.Table:
            ordered = shard.sort_by([("length", "descending"), ("_lot", "ascending")])
            window_ids, offsets = np.array(
                list(best_fit(ordered["length"].to_pylist(), window))
            ).T
            sequence_ids = window_ids * num_shards + ordered["_shard"][0].as_py()
            packed = ordered.select(columns).append_column(
                "sequence_id", pa.array(sequence_ids)
            )
            return packed.append_column("offset", pa.array(offsets))

        row_hash = xxhash64(*columns)
        sharded = numbered.withColumns(
            {"_lot": row_hash, "_shard": pmod(row_hash, num_shards).cast("int")}
        )
        partitioned = sharded.repartitionById(
            get_shuffle_partitions(pieces.sparkSession), "_shard"
        )
        schema = StructType([*numbered.schema, *placement_schema])
        return partitioned.groupBy("_shard").applyInArrow(pack_shard, schema)

    def sequences(self, packed: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return ``n_tokens``, ``ids`` and the positions of the ``pieces`` per ``sequence_id``.

        The ids are padded to the window size unless the token count is a power of two.
        """
        piece = struct("offset", "length", self.id_col, "copy", "start", "ids")
        grouped = packed.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(piece)).alias("pieces"),
        )
        length = col("n_tokens")
        size = (
            when(bit_count(length) == 1, length).otherwise(self.window)
            * ID_TYPE.itemsize
        )
        ids = aggregate(
            "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
        )
        padding = lit(np.array([pad_id], ID_TYPE).tobytes())
        return grouped.select(
            "sequence_id",
            "n_tokens",
            call_function("rpad", ids, size.cast("int"), padding).alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )


def best_fit(lengths: Iterable[int], window: int) -> Iterator[tuple[int, int]]:
    """Assign each length to the fullest window that fits it, yielding the window id and offset."""
    windows, num_windows = _OpenWindows(window), 0
    for length in lengths:
        if not 0 < length <= window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {window}"
            )
        if capacity := windows.tightest(length):
            window_id = windows.take(capacity)
        else:
            capacity = window
            window_id = num_windows
            num_windows = num_windows + 1
        windows.put(capacity - length, window_id)
        yield window_id, window - capacity


class _OpenWindows:
    """Windows indexed by remaining capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, window: int):
        self._first_leaf = 1 << window.bit_length()
        self._most = [0] * (2 * self._first_leaf)
        self._numbers: list[list[int]] = [[] for _ in range(window)]

    def tightest(self, length: int) -> int:
        """Return the smallest remaining capacity that fits ``length``, or 0 if there is none."""
        if self._most[1] < length:
            return 0
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most[2 * node] < length)
        return node - self._first_leaf

    def take(self, capacity: int) -> int:
        window_id = self._numbers[capacity].pop()
        self._update(capacity)
        return window_id

    def put(self, capacity: int, window_id: int) -> None:
        self._numbers[capacity].append(window_id)
        self._update(capacity)

    def _update(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        self._most[node] = capacity if self._numbers[capacity] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])
