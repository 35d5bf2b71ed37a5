"""Term counts, indexed vocabularies and count vectors.

*Documents* are rows with an array column ``terms``. A vocabulary grows with its corpus, so it is
always kept as a DataFrame rather than a list on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from aisleseat.operators.joins import join_lookup, join_totals
from aisleseat.operators.ordering import number_rows, top_rows
from aisleseat.operators.staging import materialize


def term_occurrences(documents: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Explode documents into one row per ``term`` occurrence."""
    # For an inner explode Spark adds a filter on the array, which would tokenize every text again.
    occurrences = documents.select(*keep_cols, explode_outer("terms").alias("term"))
    return occurrences.where(col("term").isNotNull())


def term_counts(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each ``term`` per group, as ``freq``."""
    return (
        term_occurrences(documents, by)
        .groupBy(*by, "term")
        .agg(count("*").alias("freq"))
    )


def most_frequent_terms(counts: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``n`` most frequent terms per group, with their ``rank``."""
    return top_rows(counts, n, [desc("freq"), "term"], by)


def build_vocabulary(documents: DataFrame, max_terms: int | None = None) -> DataFrame:
    """Return each term with its ``term_id``, ``freq`` and document frequency (``documents``).

    Ids start at 0 in descending ``freq`` order, so ``max_terms`` keeps the most frequent terms.
    """
    all_and_distinct_terms = documents.select(
        posexplode(array("terms", array_distinct("terms"))).alias("listing", "terms")
    )
    counts = (
        term_occurrences(all_and_distinct_terms, ["listing"])
        .groupBy("term")
        .agg(
            count_if(col("listing") == 0).alias("freq"),
            count_if(col("listing") == 1).alias("documents"),
        )
    )
    vocabulary = number_rows(counts, "term_id", [desc("freq"), "term"])
    if max_terms is not None:
        vocabulary = vocabulary.where(col("term_id") < max_terms)
    return vocabulary.select("term", "term_id", "freq", "documents")


def count_vectors(
    documents: DataFrame, vocabulary: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Build a sparse count vector per document.

    ``entries`` holds ``(position, count)`` structs in ascending term id order. ``key_cols``
    identifies a document. Out-of-vocabulary terms are skipped, and a document with no known terms
    keeps its row with an empty array.
    """
    occurrences = documents.select(*key_cols, explode_outer("terms").alias("term"))
    encoded = join_lookup(
        occurrences, vocabulary.select("term", "term_id"), ["term"], "left"
    )
    grouped = encoded.groupBy(*key_cols).agg(
        sort_array(collect_list("term_id")).alias("ids")
    )

    ids, starts = col("ids"), col("starts")
    run_starts = transform(
        ids, lambda id_, i: when(~id_.eqNullSafe(get(ids, i - 1)), i)
    )
    entries = transform(
        starts,
        lambda start, run_index: struct(
            ids[start].alias("position"),
            (coalesce(get(starts, run_index + 1), size(ids)) - start).alias("count"),
        ),
    )
    runs = grouped.withColumn("starts", array_compact(run_starts))
    return runs.select(*key_cols, entries.alias("entries"))


def vocabulary_coverage(
    documents: DataFrame, vocabulary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute vocabulary coverage per group. ``vocabulary`` must have one row per ``term``."""
    with_ids = materialize(
        documents.select(*by, "terms", monotonically_increasing_id().alias("document"))
    )
    occurrences = with_ids.select(
        *by, "document", posexplode_outer("terms").alias("at", "term")
    )
    flagged = join_lookup(
        occurrences,
        vocabulary.select("term", lit(True).alias("known")),
        ["term"],
        "left",
    )
    is_known = col("known").isNotNull()
    post_count = count_if(zeroifnull("at") == 0)
    return flagged.groupBy(*by).agg(
        post_count.alias("posts"),
        count("term").alias("occurrences"),
        count("known").alias("known_occurrences"),
        try_divide(count("known"), count("term")).alias("coverage"),
        count_distinct(when(~is_known, col("term"))).alias("unknown_terms"),
        (post_count - count_distinct(when(is_known, col("document")))).alias(
            "empty_vectors"
        ),
    )


def distinctive_terms(
    documents: DataFrame, group_col: str, first: str, second: str
) -> DataFrame:
    """Return each term's count in two groups and the ``ratio`` of its relative frequencies.

    The ratio is ``first`` over ``second``. Add-one smoothing keeps it finite for terms that appear
    in only one group.
    """
    freq_cols = [f"{first}_freq", f"{second}_freq"]
    counts = materialize(
        term_occurrences(documents, [group_col])
        .groupBy("term")
        .agg(
            count_if(col(group_col) == first).alias(freq_cols[0]),
            count_if(col(group_col) == second).alias(freq_cols[1]),
        )
    )
    totals = counts.agg(
        *(F.sum(col(name) + 1).alias(f"all_{name}") for name in freq_cols)
    )
    first_share, second_share = (
        (col(name) + 1) / col(f"all_{name}") for name in freq_cols
    )
    ratio = (first_share / second_share).alias("ratio")
    return join_totals(counts, totals).select("term", *freq_cols, ratio)
