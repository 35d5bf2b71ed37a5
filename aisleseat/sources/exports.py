"""Parse raw CSV exports, stored one file per row, into validated and typed records.

Both parsers assign every record a ``status``, which is ``ok`` or the first validation failure.
Accepted records contain their typed values and rejected records contain their raw text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    ifnull,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from aisleseat.functions import csv_text
from aisleseat.sources.merge_table import MergeTable
from aisleseat.sources.tables import LABELLED_POSTS, ORDER_LINES

STATUS_OK = "ok"
QUARANTINE_SCHEMA = (
    "file_id bigint, record_no bigint, file_name string, status string, raw string"
)
RECORDS_PER_CHUNK = 500

_FILE_COLUMNS = ("file_id", "file_name", "landed_at")


def has_post_header(text: Column | str) -> Column:
    """Check that a file's header exactly matches the labelled post columns, quoted or not."""
    header = csv_text.first_record(text)
    names_match = csv_text.split_fields(header) == lit(LABELLED_POSTS.names)
    return names_match & ~csv_text.has_unclosed_quote(header)


def split_files(
    files: DataFrame, raw_records: Column, keep_cols: Sequence[Column | str]
) -> DataFrame:
    """Explode each file into one row per ``raw`` record, with its zero-based ``position``.

    A file with no records yields one row with null ``raw`` and ``position``. To avoid skew, records
    are repartitioned in small chunks before any expensive processing, so even a file with a third
    of all records is spread across all tasks.
    """
    starts = sequence(
        lit(0), greatest(size("pieces") - 1, lit(0)), lit(RECORDS_PER_CHUNK)
    )
    chunks = transform(
        starts, lambda start: F.slice("pieces", start + 1, RECORDS_PER_CHUNK)
    )
    file_records = files.select(*keep_cols, raw_records.alias("pieces"))
    file_cols = file_records.columns[:-1]
    n_partitions = max(
        files.rdd.getNumPartitions(), files.sparkSession.sparkContext.defaultParallelism
    )
    return (
        file_records.select(*file_cols, posexplode(chunks).alias("run", "pieces"))
        .repartition(n_partitions, "file_id", "run")
        .select(*file_cols, "run", posexplode_outer("pieces").alias("at", "raw"))
        .select(
            *file_cols,
            (col("run") * RECORDS_PER_CHUNK + col("at")).alias("position"),
            "raw",
        )
    )


def parse_post_files(files: DataFrame) -> DataFrame:
    """Parse post exports into one row per record, numbered within its file by ``record_no``.

    The header is record 1. It is emitted only when invalid or missing, so even an empty file
    produces a rejected row.
    """
    header_ok = has_post_header("csv_text")
    records = _split_numbered_records(
        files, csv_text.split_records("csv_text"), header_ok
    )
    return _validate_records(
        records.withColumn("fields", csv_text.split_fields("raw")),
        LABELLED_POSTS,
        unclosed=csv_text.has_unclosed_quote(col("raw")),
        no_key="no_tweet_id",
    )


def parse_order_files(files: DataFrame) -> DataFrame:
    """Parse order exports into one row per non-empty line; ``record_no`` is the line number.

    These files use no quoting. Headers are handled as in ``parse_post_files``.
    """
    header_ok = col("csv_text").rlike(rf"\A{','.join(ORDER_LINES.names)}(?:\r?\n|\z)")
    lines = _split_numbered_records(files, csv_text.split_lines("csv_text"), header_ok)
    return _validate_records(
        lines.withColumn("fields", split("raw", ",")),
        ORDER_LINES,
        unclosed=lit(False),
        no_key="no_order",
    )


@dataclass(frozen=True)
class LoadResult:
    """Parsed records, materialized so that ``accepted`` and ``quarantined`` do not reparse them."""

    records: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.records.where(col("status") == STATUS_OK).drop("status", "raw")

    @property
    def quarantined(self) -> DataFrame:
        rejected = self.records.where(col("status") != STATUS_OK)
        return rejected.select("file_id", "record_no", "file_name", "status", "raw")


def write_load(records: DataFrame, path: str) -> LoadResult:
    """Write parsed records to a new directory, partitioned by status.

    ``status=ok`` holds the typed records and the other partitions are the quarantine. A single
    write commits them all, so no record can end up in both or in neither.
    """
    records.write.partitionBy("status").parquet(path, mode="errorifexists")
    return LoadResult(records.sparkSession.read.schema(records.schema).parquet(path))


def quarantine_table(spark: SparkSession, path: str) -> MergeTable:
    """Return a table that accumulates and deduplicates rejected records across loads."""
    return MergeTable(spark, path, QUARANTINE_SCHEMA, lambda rows: rows.distinct())


def _split_numbered_records(
    files: DataFrame, raw_records: Column, header_ok: Column
) -> DataFrame:
    """Return the numbered, non-empty data records, plus the header if it is invalid."""
    records = split_files(
        files, raw_records, [*_FILE_COLUMNS, header_ok.alias("header_ok")]
    )
    should_keep = when(col("position") > 0, col("raw") != "").otherwise(
        ~col("header_ok")
    )
    return records.where(should_keep).withColumns(
        {
            "record_no": zeroifnull("position").cast("long") + 1,
            "raw": ifnull("raw", lit("")),
        }
    )


def _validate_records(
    records: DataFrame, schema: StructType, unclosed: Column, no_key: str
) -> DataFrame:
    fields = col("fields")
    status = (
        when(~col("header_ok"), "bad_header")
        .when(unclosed, "unclosed_quote")
        .when(size(fields) != len(schema), "bad_width")
        .when(get(fields, 0) == "", no_key)
        .when(csv_text.has_invalid_number(fields, schema), "bad_number")
        .otherwise(STATUS_OK)
    )
    validated = records.withColumns(csv_text.cast_fields(fields, schema)).withColumn(
        "status", status
    )
    is_valid = col("status") == STATUS_OK
    return validated.select(
        *_FILE_COLUMNS,
        "record_no",
        *(when(is_valid, col(name)).alias(name) for name in schema.names),
        when(~is_valid, col("raw")).alias("raw"),
        "status",
    )
