"""Text reports, as DataFrames of ``(line_no, line)``.

Reports are human-readable and built from summaries, such as a top ten or one row per class, so
they are small enough to sort in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    collect_list,
    concat_ws,
    flatten,
    format_string,
    lit,
    posexplode,
    printf,
    sort_array,
    struct,
    when,
)

from aisleseat.functions.arrays import join_as_string
from aisleseat.functions.csv_text import quote_field
from aisleseat.functions.numeric import six_decimals
from aisleseat.operators.metrics import measure_list
from aisleseat.operators.ratings import ContrastSide
from aisleseat.operators.staging import create_literal_df, union_all

# Format string for each metric in the classification report, in output order.
_MEASURE_LINES = {
    "accuracy": "Accuracy = %s",
    "precision": "Precision(%2$s) : %1$s",
    "recall": "Recall(%2$s) : %1$s",
    "fpr": "FPR(%2$s): %1$s",
    "f1": "F1-Score(%2$s): %1$s",
    "weighted_precision": "Weighted precision: %s",
    "weighted_recall": "Weighted recall: %s",
    "weighted_f1": "Weighted F1 score: %s",
    "weighted_fpr": "Weighted false positive rate: %s",
}


def build_section(
    df: DataFrame, lines: Sequence[Column], order_by: Sequence[str] = ()
) -> DataFrame:
    """Build a report section from the non-null ``lines`` of each row, sorted by ``order_by``."""
    entries = sort_array(collect_list(struct(*order_by, array(*lines).alias("lines"))))
    text = df.agg(array_compact(flatten(entries["lines"])).alias("lines"))
    numbered = text.select(posexplode("lines").alias("line_no", "line"))
    return numbered.withColumn("line_no", col("line_no") + 1)


def build_static_section(spark: SparkSession, *lines: str) -> DataFrame:
    """Build a report section from literal lines, such as a heading."""
    return create_literal_df(
        spark, enumerate(lines, start=1), "line_no int, line string"
    )


def concat_sections(*sections: DataFrame) -> DataFrame:
    """Concatenate sections into a single section, renumbering the lines from 1."""
    lines = union_all(
        section.withColumn("_part", lit(i)) for i, section in enumerate(sections)
    )
    return build_section(lines, [col("line")], ["_part", "line_no"])


def classification_report(matrix: DataFrame) -> DataFrame:
    """Format a materialized confusion matrix with its accuracy, per-class and weighted metrics."""
    cells = sort_array(collect_list(struct("prediction", "n")))["n"]
    matrix_rows = matrix.groupBy("label").agg(join_as_string(cells, " ").alias("cells"))
    metric_index = (
        array_position(lit(list(_MEASURE_LINES)), col("metric")).cast("int") - 1
    )
    metrics = measure_list(matrix).withColumn("place", metric_index)
    template = lit(list(_MEASURE_LINES.values()))[col("place")]
    metric_line = printf(template, six_decimals("value"), "label")
    return concat_sections(
        build_section(matrix.limit(1), [lit("Confusion Matrix:")]),
        build_section(matrix_rows, [col("cells")], ["label"]),
        build_section(metrics, [metric_line], ["place", "label"]),
    )


def topic_report(topics: DataFrame, sides: Sequence[ContrastSide]) -> DataFrame:
    """Format the topics of each side under a heading.

    Each topic consists of a ``TOPIC:`` line, its weighted terms and a blank line.
    """
    spark = topics.sparkSession
    if not sides:
        return build_static_section(spark, "No airline has a rating.")
    last_rank = F.max("rank").over(Window.partitionBy("side", "topic"))
    terms = topics.withColumn("is_last", col("rank") == last_rank)
    lines = [
        when(col("rank") == 1, "TOPIC:"),
        format_string("%s\t%s", "term", "weight"),
        when(col("is_last"), ""),
    ]
    sections = []
    for side, name, rating in sides:
        heading = (
            f"Topics of the {side}-rated airline, {name} (mean rating {rating:.6f})"
        )
        sections.append(build_static_section(spark, heading))
        sections.append(
            build_section(terms.where(col("side") == side), lines, ["topic", "rank"])
        )
    return concat_sections(*sections)


def basket_report(top_results: DataFrame, n_rejected: int = 0) -> DataFrame:
    """Format the top itemsets and top rules as comma-separated lines under separate headings."""
    spark = top_results.sparkSession
    confidence = when(col("confidence").isNotNull(), six_decimals("confidence"))
    consequent_str = col("consequent").cast("string")
    consequent = when(consequent_str.isNotNull(), quote_field(consequent_str))
    line = concat_ws(
        ",", format_string("[%s]", "itemset"), consequent, "freq", confidence
    )
    notes = (
        [f"Records set aside for lack of an order id: {n_rejected}"]
        if n_rejected
        else []
    )
    return concat_sections(
        build_static_section(spark, "Most frequent itemsets (products,baskets)"),
        build_section(
            top_results.where(col("section") == "itemsets"), [line], ["rank"]
        ),
        build_static_section(
            spark, "Most confident rules (antecedent,consequent,baskets,confidence)"
        ),
        build_section(top_results.where(col("section") == "rules"), [line], ["rank"]),
        build_static_section(spark, *notes),
    )
