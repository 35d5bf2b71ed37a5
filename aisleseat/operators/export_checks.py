"""Data quality checks for raw CSV exports, stored one file per row as ``(file_id, csv_text)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    when,
)

from aisleseat.functions import csv_text
from aisleseat.sources.exports import STATUS_OK, split_files, has_post_header
from aisleseat.sources.tables import LABELLED_POSTS


def audit_post_files(files: DataFrame) -> DataFrame:
    """Report each file's header validity, record quality counts and whether it is a duplicate.

    ``multiline`` counts well-formed records that a line-based reader would split. A file is
    ``resent`` if one with a smaller id has the same content; that check shuffles only hashes.
    """
    records = _explode_records(files, has_post_header("csv_text").alias("header_ok"))
    is_record = col("position") > 0
    is_valid = _is_well_formed(lit(len(LABELLED_POSTS)))
    text = get("fields", LABELLED_POSTS.names.index("text"))
    audit = records.groupBy("file_id", "header_ok").agg(
        count_if(is_record).alias("records"),
        count_if(is_record & ~is_valid).alias("malformed"),
        count_if(is_record & is_valid & col("raw").contains("\n")).alias("multiline"),
        count_if(is_record & is_valid & (text == "")).alias("no_text"),
    )
    originals = files.groupBy(sha2("csv_text", 256)).agg(
        F.min("file_id").alias("original")
    )
    joined = audit.join(originals, col("file_id") == col("original"), "left")
    return joined.select(*audit.columns, col("original").isNull().alias("resent"))


def validate_files(
    files: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each file's id and name, its ``records`` and ``rejected`` counts, and its ``fault``.

    Counts exclude the header. The fault is ``empty`` for a file without a header, otherwise the
    most frequent rejection reason for the header or records, and null for a valid file.
    """
    is_record = col("record_no") > 1
    status = col("status")
    reason = (
        when(~is_record & (col("raw") == ""), "empty").otherwise(status).alias("status")
    )
    counts = parse(files).groupBy("file_id", reason).agg(count_if(is_record).alias("n"))
    summary = counts.groupBy("file_id").agg(
        F.min(when(status != STATUS_OK, struct(-col("n"), status)))["status"].alias(
            "fault"
        ),
        F.sum("n").alias("records"),
        F.sum(when(status != STATUS_OK, col("n"))).alias("rejected"),
    )
    metadata = files.select(
        "file_id", "file_name", col("landed_at").cast("date").alias("landed_on")
    )
    return metadata.join(summary, "file_id", "left").fillna(0, ["records", "rejected"])


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file from its well-formed records."""
    num_fields = size(csv_text.split_fields(csv_text.first_record("csv_text"))).alias(
        "width"
    )
    is_header = col("position") == 0
    valid_fields = when(is_header | _is_well_formed(col("width")), col("fields"))
    values = (
        _explode_records(files, num_fields)
        .select(
            "file_id", "position", posexplode(valid_fields).alias("column", "value")
        )
        .withColumn("type", when(~is_header, csv_text.narrowest_type(col("value"))))
    )
    # Group by the name first, because aggregating a string would make Spark sort all values.
    name = when(is_header, col("value")).alias("name")
    column_stats = values.groupBy("file_id", "column", name).agg(
        F.max("type").alias("type"), count("type").alias("filled")
    )
    type_name = get(lit(list(csv_text.INFERRED_TYPES)), F.max("type"))
    return column_stats.groupBy("file_id", (col("column") + 1).alias("column_no")).agg(
        F.max("name").alias("column_name"),
        coalesce(type_name, lit("string")).alias("inferred_type"),
        F.sum("filled").alias("filled"),
    )


def _explode_records(files: DataFrame, metadata_col: Column) -> DataFrame:
    """Explode files into ``raw`` records with their ``position`` and ``fields``.

    An empty file produces one null row.
    """
    records = split_files(
        files, csv_text.split_records("csv_text"), ["file_id", metadata_col]
    )
    return records.withColumn("fields", csv_text.split_fields("raw"))


def _is_well_formed(num_fields: Column) -> Column:
    return (size("fields") == num_fields) & ~csv_text.has_unclosed_quote(col("raw"))
