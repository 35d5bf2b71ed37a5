"""Build document keys and use them to deduplicate and filter document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct, to_json, xxhash64


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite ``key`` from the ``id`` and a hash of the text.

    Unlike the id alone, the key is never null and distinguishes texts with duplicate or null ids.
    """
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash")).alias(
        "key"
    )


def distinct_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deduplicate documents into one ``row`` struct per ``key``, partitioned by that key.

    Among rows with the same id and text, keep the one whose other columns sort first as JSON.
    """
    keyed_docs = docs.select(document_key(id_col, text_col), struct("*").alias("row"))
    tiebreaker = to_json(col("row").dropFields(text_col))
    # Match the nullable type of keys read from Parquet. Otherwise a join would cast the key and
    # shuffle the texts again.
    key = col("key").cast(keyed_docs.schema["key"].dataType.toNullable()).alias("key")
    return keyed_docs.groupBy(key).agg(min_by("row", tiebreaker).alias("row"))


def filter_documents_by_key(
    distinct_docs: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi- or anti-join ``distinct_documents`` output with ``keys`` and return the original rows.

    The sort-merge join reuses the existing partitioning, so any number of filters within one
    query share a single shuffle of the texts.
    """
    return distinct_docs.join(keys.select("key").hint("merge"), "key", how).select(
        "row.*"
    )
