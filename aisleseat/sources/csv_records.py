"""Parallel reader for CSV files with line breaks inside quoted fields.

Spark can split a text file at any line, but a task cannot know whether its first line continues a
quoted field. Lines are therefore staged in chunks, and each chunk's final quote state is computed
for both possible initial states: outside quotes and inside quotes. Chaining these transitions
gives the actual initial state of every chunk. Each chunk is then split into records independently,
and records that span chunk boundaries are reassembled from their fragments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lag,
    lit,
    ltrim,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from aisleseat.sources.storage import new_work_dir

CHUNK_BYTES = 2**18

# A quote opens a field only at its start. All quantifiers are possessive to avoid stack overflows.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_OUTSIDE_QUOTES_PATTERN = rf'\A(?:(?:{_QUOTED_PATTERN}"|(?!"))[^,\n]*+[,\n])*+\z'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}"?+)?+[^,\n]*+'
_RECORD_PATTERN = rf"(?!\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\n?+"

_CHUNK_KEY = ["file", "start", "number"]


class CsvError(ValueError):
    """Raised when a CSV input cannot be read in the format a job requires."""


def has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside quotes, stopping at the first match."""
    line = col("value")
    has_open_quote = line.contains('"') & _ends_inside_quotes(concat(line, lit("\n")))
    return not spark.read.text(path).where(has_open_quote).isEmpty()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``record`` after each file's header as raw text without its line ending.

    Lines end in LF or CRLF, and empty lines are skipped. An unclosed quote extends to the end of
    its file. The files are read once, and the result does not depend on how they are split.
    """
    staging_dir = new_work_dir(spark, "csv")

    def materialize(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{staging_dir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{staging_dir}/{name}")

    chunks = materialize(_with_quote_states(_read_chunks(spark, path)), "chunks")
    boundaries = materialize(_find_boundary_chunks(chunks), "edges")
    headers = [
        header for (header,) in boundaries.select("header").dropna().distinct().take(2)
    ]
    if len(headers) > 1 or any("\r" in header for header in headers):
        raise CsvError(
            f"the files of {path} must share one header, ending in LF or CRLF"
        )

    annotated = chunks.select(*_CHUNK_KEY, "text").join(boundaries, _CHUNK_KEY, "left")
    complete = _pieces(annotated).where(col("part_of").isNull()).select("piece")
    fragments = _pieces(annotated.dropna("all", subset=["head_of", "tail_of"])).dropna(
        subset=["part_of"]
    )
    sorted_pieces = sort_array(collect_list(struct("start", "number", "piece")))[
        "piece"
    ]
    reassembled = fragments.groupBy("file", "part_of").agg(
        when(count("piece") == count("*"), array_join(sorted_pieces, "")).alias("piece")
    )
    record = rtrim("piece", lit("\r\n")).alias("record")
    return (
        complete.union(reassembled.select("piece"))
        .select(record)
        .where(col("record") != "")
    )


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read chunks of whole lines. The split offset ``start``, then ``number``, give their order."""

    def chunk_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_offset = 0
        for batch in batches:
            cum_bytes = np.cumsum(
                pc.binary_length(batch["line"]).to_numpy(), dtype=np.int64
            )
            keys = [
                batch["file"].to_numpy(),
                batch["start"].to_numpy(),
                cum_bytes // CHUNK_BYTES,
            ]
            starts = np.append(0, np.flatnonzero(np.diff(keys).any(axis=0)) + 1)
            chunks = pa.ListArray.from_arrays(
                np.append(starts, len(batch)), batch["line"]
            )
            columns = [
                *batch.take(starts).columns[:2],
                row_offset + starts,
                pc.binary_join(chunks, b""),
            ]
            yield pa.record_batch(columns, names=[*_CHUNK_KEY, "text"])
            row_offset += len(batch)

    lines = spark.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        concat("value", lit("\n")).cast("binary").alias("line"),
    )
    binary_chunks = lines.mapInArrow(
        chunk_lines, "file bigint, start bigint, number bigint, text binary"
    )
    return binary_chunks.withColumn("text", col("text").cast("string"))


def _with_quote_states(chunks: DataFrame) -> DataFrame:
    first_line = regexp_extract("text", r"[^\r\n][^\n]*+", 0)
    return chunks.select(
        "*",
        _ends_inside_quotes(col("text")).alias("opens"),
        _ends_inside_quotes(_text_with_opening_quote()).alias("stays_open"),
        _text_with_opening_quote().rlike(rf"\A{_RECORD_PATTERN}\z").alias("one_piece"),
        nullif(rtrim(first_line, lit("\r")), lit("")).alias("first_line"),
    )


def _find_boundary_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunks that start with their file's ``header``, or start or end mid-record.

    ``head_of`` and ``tail_of`` identify the records spanning the chunk's start and end. The window
    functions process only a few bytes per chunk.
    """
    file_window = Window.partitionBy("file").orderBy("start", "number")
    opens_quote = col("opens").cast("int")
    flip_count = F.sum(opens_quote).over(file_window)
    # A chunk with the same final quote state for both initial states resets the running state.
    flips_at_reset = when(col("opens") == col("stays_open"), col("flips") - opens_quote)
    ends_inside = (
        col("flips") - zeroifnull(F.max(flips_at_reset).over(file_window))
    ) % 2 == 1
    starts_inside = lag("ends_inside", default=False).over(file_window)
    starts_span = col("ends_inside") & ~(col("starts_inside") & col("one_piece"))
    span_id = count_if(starts_span).over(file_window)
    is_first = count("first_line").over(file_window) == 1
    return (
        chunks.withColumn("flips", flip_count)
        .withColumn("ends_inside", ends_inside)
        .withColumn("starts_inside", starts_inside)
        .select(
            *_CHUNK_KEY,
            when(col("starts_inside"), span_id - starts_span.cast("int")).alias(
                "head_of"
            ),
            when(col("ends_inside"), span_id).alias("tail_of"),
            when(is_first, replace("first_line", lit('"'))).alias("header"),
        )
        .dropna("all", subset=["head_of", "tail_of", "header"])
    )


def _pieces(chunks: DataFrame) -> DataFrame:
    """Split chunks into one row per ``piece``: a complete record or a record fragment.

    For fragments, ``part_of`` identifies the spanning record. A header's first piece is null.
    """
    starts_inside = col("head_of").isNotNull()
    has_header = col("header").isNotNull()
    text = when(starts_inside, _text_with_opening_quote()).otherwise(
        ltrim("text", lit("\r\n"))
    )
    with_pieces = chunks.withColumn(
        "pieces", regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
    )
    exploded = with_pieces.withColumn("size", size("pieces")).select(
        "*", posexplode_outer("pieces")
    )

    is_first = col("pos") == 0
    is_last = col("pos") == col("size") - 1
    span_id = when(is_first & starts_inside, col("head_of")).when(
        is_last, col("tail_of")
    )
    piece = (
        when(is_first & has_header, None)
        .when(is_first & starts_inside, substr("col", lit(2)))
        .otherwise(col("col"))
    )
    return exploded.select(*_CHUNK_KEY, span_id.alias("part_of"), piece.alias("piece"))


def _ends_inside_quotes(lines: Column) -> Column:
    return ~lines.rlike(_ENDS_OUTSIDE_QUOTES_PATTERN)


def _text_with_opening_quote() -> Column:
    """Prepend a quote so that a chunk's text parses as if it starts inside a quoted field."""
    return concat(lit('"'), "text")
