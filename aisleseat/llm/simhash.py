"""Near-duplicate detection with SimHash (Charikar, 2002).

Similar texts get fingerprints with a small Hamming distance. The texts are read once, and later
stages process only distinct fingerprints, so any number of documents with the same fingerprint
cost the same as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad
from xxhash import xxh64_intdigest

from aisleseat.llm.batches import map_texts, split_text_segments
from aisleseat.llm.clusters import assign_component_ids
from aisleseat.llm.documents import (
    distinct_documents,
    document_key,
    filter_documents_by_key,
)
from aisleseat.llm.hamming_join import BITS, find_hamming_links
from aisleseat.operators.joins import salted_join
from aisleseat.operators.staging import write_work_table


@dataclass(frozen=True)
class SimHashDedup:
    """Groups documents into connected components of fingerprints within ``max_distance`` bits.

    Text is split on ASCII whitespace, with A to Z lowercased. Every shingle of ``shingle_words``
    words, including duplicates, is hashed with XXH64, and a fingerprint bit is set if it is set in
    more than half of the hashes. A shorter text forms a single shingle. A text that is null or has
    no words gets fingerprint zero, which is matched like any other.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError(
                "shingle_words must be positive, and max_distance not negative"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, hex ``fingerprint`` and ``component_id``. Duplicates are kept.

        ``component_id`` is the smallest id in the group, and is null only if all its ids are null.
        """
        return self._grouped(docs).select(
            col("key.id").alias(self.id_col),
            lower(lpad(F.hex("node"), BITS // 4, "0")).alias("fingerprint"),
            "component_id",
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Keep the rows whose id is their group's ``component_id``, preserving all columns.

        Rows with the same id and text are deduplicated.
        """
        duplicates = self._grouped(docs).where(
            ~col("key.id").eqNullSafe(col("component_id"))
        )
        distinct = distinct_documents(docs, self.id_col, self.text_col)
        return filter_documents_by_key(
            distinct, duplicates.select("key").distinct(), "left_anti"
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        fingerprint_fn = partial(
            fingerprint, shingle_words=self.shingle_words, seed=self.seed
        )
        node = map_texts(self.text_col, fingerprint_fn, "bigint").alias("node")
        key = document_key(self.id_col, self.text_col)
        fingerprints = write_work_table(docs.select(key, node), "fingerprints")

        distinct = fingerprints.groupBy("node").agg(F.min("key.id").alias("first_id"))
        nodes = write_work_table(distinct, "nodes")
        components = assign_component_ids(
            nodes, find_hamming_links(nodes, self.max_distance)
        )
        return salted_join(fingerprints, components, ["node"], spread_by="key")


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Compute the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer."""
    bit_counts = np.zeros(BITS, np.int64)
    num_hashes = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_hashes += len(hashes)
    return int(np.packbits(2 * bit_counts > num_hashes).view("<i8")[0])


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text, one segment at a time."""
    words: list[bytes] = []
    total_words = 0
    for segment in split_text_segments(text):
        segment_words = segment.lower().split()
        total_words += len(segment_words)
        words = words[max(len(words) - size + 1, 0) :] + segment_words
        yield map(b" ".join, zip(*(words[start:] for start in range(size))))
    if 0 < total_words < size:
        yield iter([b" ".join(words)])
