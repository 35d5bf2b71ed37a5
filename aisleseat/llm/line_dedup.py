"""Deduplicate passages by splitting texts into content-defined chunks of lines.

A chunk ends at each local minimum of a rolling hash over the last few line hashes
(Bjørner, Blass and Gurevich, 2010). This avoids single-line chunks and makes boundaries depend
only on nearby lines, so a passage is chunked the same way wherever it appears, except at its ends.

Those ends, and passages too short to contain a whole chunk, are found by bimodal chunking (Kruus,
Ungureanu and Dubnicki, 2010): each new chunk is split again into overlapping, minimum-size line
shingles, called *slivers* here. Duplicate chunks are matched whole, so only the slivers that cross
their boundaries are checked.

Only built-in Spark expressions are used. Chunks and slivers are counted by hash, and only those
with a duplicate hash are compared byte for byte. The texts are shuffled once, by document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from aisleseat.llm.columns import let
from aisleseat.llm.documents import document_key
from aisleseat.operators.joins import salted_join
from aisleseat.operators.staging import write_work_table


def chunk_hash(lines: Column) -> Column:
    return xxhash64(lines)


def sliver_hash(*line_hashes: Column) -> Column:
    return xxhash64(*line_hashes)


@dataclass(frozen=True)
class LineDedup:
    """Removes chunks that are duplicated anywhere in the corpus.

    A chunk has at least ``min_lines`` lines, and ``2 * min_lines - 1`` on average. Blank lines are
    not counted and attach to the preceding line. The rolling hash covers ``window`` lines. With
    ``keep_first``, the earliest occurrence in the document with the smallest id is kept; null ids
    sort first.

    Duplicate slivers are removed only if the surrounding run of duplicate lines exceeds
    ``passage_words`` words. A duplicate passage of that length is therefore removed entirely,
    regardless of chunk boundaries, if it is a single line, a whole text or at least ``min_lines``
    lines. In shorter passages, only whole chunks are removed.

    Lines are split on line feeds and compared without normalisation. Null and empty texts are
    unchanged. Rows with the same id and text are treated as one document and get the same result.
    """

    window: int = 2
    min_lines: int = 2
    keep_first: bool = True
    id_col: str = "doc_id"
    text_col: str = "text"
    passage_words: int = 50

    def __post_init__(self) -> None:
        if not 1 <= self.window <= 64 or self.min_lines < 1:
            raise ValueError("window must be 1 to 64, and min_lines at least 1")
        if self.passage_words < 0:
            raise ValueError("passage_words must not be negative")

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, deduplicated text and zero-based ``removed_lines``."""
        key = document_key(self.id_col, self.text_col)
        texts = docs.select(key, col(self.text_col).alias("text"))
        candidates = self._suspects(texts)
        duplicates = candidates.join(
            self._spared(texts, candidates), "key", "left"
        ).select(
            "key",
            _duplicate_line_numbers(whole=True).alias("in_chunks"),
            sort_array(array_union(*map(_duplicate_line_numbers, (True, False)))).alias(
                "repeated"
            ),
        )

        def deduplicate(lines: Column) -> Column:
            def build_result(removed: Column) -> Column:
                return struct(
                    _remove_lines(lines, removed).alias("text"),
                    removed.alias("removed"),
                )

            passage_lines = self._long_runs(lines, col("repeated"))
            return let(
                sort_array(array_union("in_chunks", passage_lines)), build_result
            )

        unchanged = struct("text", array().cast("array<int>").alias("removed"))
        result = when(
            F.size("repeated") > 0, let(_split_lines(), deduplicate)
        ).otherwise(unchanged)
        joined = texts.join(duplicates, "key", "left").select(
            "key.id", inline(array(result))
        )
        return joined.toDF(self.id_col, self.text_col, "removed_lines")

    def chunks(self, lines: Column) -> Column:
        """Split an array of lines into chunks with a zero-based ``start``, ``size`` and ``hash``.

        Each chunk lists the slivers that start in it as ``inner`` or ``crossing``. Slivers have the
        same three fields.
        """

        def chunk_lines(nonblank: Column, hashes: Column) -> Column:
            def build_chunks(ends: Column) -> Column:
                def build_chunk(end: Column, index: Column) -> Column:
                    first = zeroifnull(get(ends, index - 1))
                    stop = coalesce(get(nonblank, end), nonblank[end - 1] + 1)
                    span = _make_span(nonblank[first], stop)
                    inner, crossing = self._slivers(lines, nonblank, hashes, first, end)
                    hashed_span = span.withField(
                        "hash", chunk_hash(_slice_lines(lines, span))
                    )
                    return hashed_span.withField("inner", inner).withField(
                        "crossing", crossing
                    )

                return transform(ends, build_chunk)

            line_count = F.size(nonblank)
            is_single_chunk = (line_count < self.min_lines) & self._is_passage(
                array_join(lines, "\n")
            )
            ends = when(is_single_chunk, array(line_count)).otherwise(
                let(self._rolled(hashes), self._ends)
            )
            return let(ends, build_chunks)

        def hash_and_chunk(nonblank: Column) -> Column:
            hashes = transform(nonblank, lambda number: xxhash64(lines[number]))
            return let(hashes, lambda bound_hashes: chunk_lines(nonblank, bound_hashes))

        line_numbers = sequence(lit(0), F.size(lines) - 1)
        return let(
            F.filter(line_numbers, lambda number: lines[number].rlike(r"\S")),
            hash_and_chunk,
        )

    def _slivers(
        self,
        lines: Column,
        nonblank: Column,
        hashes: Column,
        first: Column,
        end: Column,
    ) -> tuple[Column, Column]:
        """Return the slivers within ``nonblank[first:end]`` and those that cross ``end``.

        A sliver is ``min_lines`` consecutive lines, or one line of over ``passage_words`` words.
        """

        def build_slivers(starts: Column, size: int) -> Column:
            def build_sliver(i: Column) -> Column:
                hash_value = sliver_hash(
                    *(hashes[i + offset] for offset in range(size))
                )
                return _make_span(nonblank[i], nonblank[i + size - 1] + 1).withField(
                    "hash", hash_value
                )

            return transform(starts, build_sliver)

        size = self.min_lines
        indices = sequence(first, end - 1)
        long_lines = F.filter(indices, lambda i: self._is_passage(lines[nonblank[i]]))
        inner = F.filter(indices, lambda i: i + size <= end)
        crossing = F.filter(
            indices, lambda i: (i + size).between(end + 1, F.size(nonblank))
        )
        return concat(
            build_slivers(inner, size), build_slivers(long_lines, 1)
        ), build_slivers(crossing, size)

    def _rolled(self, hashes: Column) -> Column:
        """Compute the cyclic polynomial rolling hash (Buzhash) at each line."""

        def hash_window(_: Column, index: Column) -> Column:
            window_hashes = [
                zeroifnull(get(hashes, index - lag)) for lag in range(self.window)
            ]
            rotated = (
                _rotate_left(value, lag) for lag, value in enumerate(window_hashes)
            )
            return reduce(lambda left, right: left.bitwiseXOR(right), rotated)

        return transform(hashes, hash_window)

    def _ends(self, rolling_hashes: Column) -> Column:
        """Return each chunk's exclusive end offset. Only the first of tied hashes is a minimum."""
        line_count = F.size(rolling_hashes)

        def get_end_offset(value: Column, index: Column) -> Column:
            is_boundary = line_count - index > self.min_lines
            for offset in range(1, self.min_lines):
                is_boundary &= value < get(rolling_hashes, index - offset)
                is_boundary &= value <= get(rolling_hashes, index + offset)
            return when(
                (index + 1 >= self.min_lines)
                & (is_boundary | (index + 1 == line_count)),
                index + 1,
            )

        return array_compact(transform(rolling_hashes, get_end_offset))

    def _suspects(self, texts: DataFrame) -> DataFrame:
        """Collect the candidate ``spans`` with a duplicate hash for each document that has any.

        ``whole`` is true for chunks and false for slivers.
        """
        exploded = texts.select("key", inline(let(_split_lines(), self.chunks)))
        chunks = write_work_table(exploded, "chunks")
        inner_hash = xxhash64("inner.hash")
        first_id = when(F.min(inner_hash) == F.max(inner_hash), F.min("key.id")).alias(
            "first_id"
        )
        duplicate_hashes = _find_duplicate_hashes(chunks, first_id)
        counted_chunks = salted_join(
            chunks, duplicate_hashes, ["hash"], "left", spread_by="key"
        )
        counted_chunks = write_work_table(counted_chunks, "counted")

        is_later_copy = col("key.id") > col("first_id")
        slivers_to_check = when(is_later_copy, col("crossing")).otherwise(
            concat("inner", "crossing")
        )
        slivers = counted_chunks.select("key", inline(slivers_to_check))
        slivers = salted_join(
            slivers,
            _find_duplicate_hashes(slivers),
            ["hash"],
            "left_semi",
            spread_by="key",
        )

        def select_spans(df: DataFrame, whole: bool) -> DataFrame:
            span = struct("start", "size", "hash", lit(whole).alias("whole"))
            return df.select("key", span.alias("span"))

        spans = select_spans(counted_chunks.where(col("count") > 1), True).union(
            select_spans(slivers, False)
        )
        candidates = spans.groupBy("key").agg(collect_set("span").alias("spans"))
        return write_work_table(candidates, "suspects")

    def _spared(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Compare candidates byte for byte and return the spans to keep, grouped by document."""

        def add_passages(lines: Column) -> Column:
            def add_passage(span: Column) -> Column:
                passage = array_join(_slice_lines(lines, span), "\n").cast("binary")
                return span.withField("passage", passage)

            return transform("spans", add_passage)

        passages = texts.join(candidates, "key").select(
            "key", inline(let(_split_lines(), add_passages))
        )
        location = struct("key", "start", "size")
        passage_groups = passages.groupBy("hash", "whole", "passage").agg(
            F.min(location).alias("first"), F.max(location).alias("last")
        )
        if not self.keep_first:
            passage_groups = passage_groups.where(col("first") == col("last"))
        retained_spans = collect_list(struct("start", "size", "whole")).alias("spared")
        return (
            passage_groups.select("first.*", "whole").groupBy("key").agg(retained_spans)
        )

    def _long_runs(self, lines: Column, line_numbers: Column) -> Column:
        """Filter sorted ``line_numbers`` to consecutive runs of over ``passage_words`` words."""

        def find_boundaries(step: int) -> Column:
            return F.filter(
                line_numbers,
                lambda n, i: ~get(line_numbers, i + step).eqNullSafe(n + step),
            )

        def is_long(run: Column) -> Column:
            return self._is_passage(
                array_join(transform(run, lambda n: lines[n]), "\n")
            )

        runs = zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda first, last: sequence(first, last),
        )
        return flatten(F.filter(runs, is_long))

    def _is_passage(self, text: Column) -> Column:
        """Check whether the text exceeds ``passage_words`` words, stopping as soon as it does."""
        return text.rlike(rf"^\s*+(?:\S++\s++){{{self.passage_words}}}+\S")


def _find_duplicate_hashes(spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each ``hash`` that occurs more than once, with its ``count`` and ``extra_aggs``."""
    return (
        spans.groupBy("hash")
        .agg(count("*").alias("count"), *extra_aggs)
        .where("count > 1")
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _make_span(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), (stop - start).alias("size"))


def _slice_lines(lines: Column, span: Column) -> Column:
    """Return the lines covered by a span.

    Avoids ``slice``, which would copy all lines for every span inside a higher-order function.
    """
    line_numbers = sequence(span["start"], span["start"] + span["size"] - 1)
    return transform(line_numbers, lambda number: lines[number])


def _duplicate_line_numbers(whole: bool) -> Column:
    """Return the line numbers of candidate spans not retained: chunks if ``whole``, else slivers.

    Spans are packed into integers, since ``array_except`` takes quadratic time on structs.
    """

    def pack_spans(spans_col: str) -> Column:
        selected = F.filter(spans_col, lambda span: span["whole"] == whole)
        packed_spans = transform(
            selected, lambda span: span["start"] * 2**32 + span["size"]
        )
        return coalesce(packed_spans, array())

    def expand_span(packed: Column) -> Column:
        start = shiftright(packed, 32).cast("int")
        size = (packed % 2**32).cast("int")
        return sequence(start, start + size - 1)

    return flatten(
        transform(array_except(pack_spans("spans"), pack_spans("spared")), expand_span)
    )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    remaining = array_except(sequence(lit(0), F.size(lines) - 1), line_numbers)
    return array_join(transform(remaining, lambda number: lines[number]), "\n")


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
