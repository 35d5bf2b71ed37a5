"""Exact deduplication: group documents by a 128-bit hash, then compare them byte by byte.

Candidate duplicates are found from the hashes alone. The texts are shuffled once, by document key,
to fetch and compare the candidates, so a hash collision never merges different texts. Skew from
large groups is handled by partial aggregation before each shuffle and by salting each join.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5, min_by, sha2, struct, unhex

from aisleseat.llm.columns import ascii_lower, text_or_empty
from aisleseat.llm.documents import (
    distinct_documents,
    document_key,
    filter_documents_by_key,
)
from aisleseat.operators.joins import salted_join
from aisleseat.operators.staging import write_work_table


def content_hash(content: Column) -> Column:
    return unhex(md5(content))


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicate documents by text, keeping the one with the ``smallest`` or ``largest`` id.

    With ``fold_case``, texts are compared after lowercasing A-Z. Null text is treated as empty.
    A document with a null id is kept only if none of its duplicates has an id. Rows with the same
    id and text count as one document; rows that share only the id are different documents.
    """

    keep: Literal["smallest", "largest"] = "smallest"
    fold_case: bool = False
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if self.keep not in ("smallest", "largest"):
            raise ValueError(f"keep must be 'smallest' or 'largest', not {self.keep!r}")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each document's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

        ``text_sha256`` hashes the normalized text, so it identifies the group even if ids change.
        """
        texts = docs.select(self.id_col, self.text_col)
        digest = sha2("content", 256).alias("text_sha256")
        hashes = write_work_table(
            self._hashed(texts).select("key", "hash", digest), "hashes"
        )
        candidate_keys = _suspects(hashes)
        singletons = hashes.join(
            candidate_keys.hint("merge"), "key", "left_anti"
        ).withColumns({"keeper": col("key"), "group_size": lit(1).cast("bigint")})

        candidate_docs = filter_documents_by_key(
            distinct_documents(texts, self.id_col, self.text_col), candidate_keys
        )
        contents = write_work_table(self._hashed(candidate_docs), "contents")
        content_groups = self._classes(contents).select("*", digest)
        verified = salted_join(
            contents, content_groups, ["hash", "content"], spread_by="key"
        )
        return singletons.unionByName(verified.drop("content")).select(
            col("key.id").alias(self.id_col),
            col("keeper.id").alias("keep_id"),
            "group_size",
            (col("key") == col("keeper")).alias("kept"),
            "text_sha256",
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Return the deduplicated rows with all their original columns."""
        candidate_keys = _suspects(
            write_work_table(self._hashed(docs).drop("content"), "hashes")
        )
        distinct_docs = distinct_documents(docs, self.id_col, self.text_col)
        content_groups = self._classes(
            self._hashed(filter_documents_by_key(distinct_docs, candidate_keys))
        )
        duplicate_keys = candidate_keys.join(
            content_groups.select(col("keeper").alias("key")), "key", "left_anti"
        )
        return filter_documents_by_key(distinct_docs, duplicate_keys, "left_anti")

    def _hashed(self, texts: DataFrame) -> DataFrame:
        text = text_or_empty(self.text_col)
        content = (ascii_lower(text) if self.fold_case else text).cast("binary")
        keyed = texts.select(
            document_key(self.id_col, self.text_col), content.alias("content")
        )
        return keyed.withColumn("hash", content_hash(col("content")))

    def _classes(self, contents: DataFrame) -> DataFrame:
        """Return the canonical key (``keeper``) and ``group_size`` per ``hash`` and ``content``."""
        smallest_key = min_by("key", struct(col("key.id").isNull(), "key"))
        canonical_key = F.max("key") if self.keep == "largest" else smallest_key
        return contents.groupBy("hash", "content").agg(
            canonical_key.alias("keeper"), count("*").alias("group_size")
        )


def _suspects(hashes: DataFrame) -> DataFrame:
    """Return the keys of candidate duplicates: documents whose hash appears in multiple rows."""
    repeated_hashes = (
        hashes.groupBy("hash").count().where(col("count") > 1).select("hash")
    )
    candidates = salted_join(
        hashes, repeated_hashes, ["hash"], "left_semi", spread_by="key"
    )
    return write_work_table(candidates.select("key").distinct(), "suspects")
