"""Report the top itemsets and association rules from a CSV of order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from aisleseat.functions.arrays import join_as_string
from aisleseat.operators.baskets import build_baskets
from aisleseat.operators.itemsets import MIN_SUPPORT, frequent_itemsets, top_itemsets
from aisleseat.operators.reports import basket_report
from aisleseat.operators.rules import MIN_CONFIDENCE, association_rules, top_rules
from aisleseat.operators.staging import materialize
from aisleseat.sources.csv_files import read_csv, write_csv
from aisleseat.sources.text_files import require_new_folder, write_report

# The leading underscore makes Spark skip this subdirectory when reading the report.
QUARANTINE_DIR = "_set_aside"

_ID_COLUMNS = ("order_id", "product_id")


def top_itemsets_and_rules(
    order_lines: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    n: int = 10,
) -> DataFrame:
    """Return the top ``n`` itemsets by frequency and rules by confidence, as two sections.

    In the ``rules`` section, the ``itemset`` column holds the antecedent. Numeric product IDs are
    joined with commas and string IDs with ``|``.
    """
    separator = "|" if dict(order_lines.dtypes)["product_id"] == "string" else ","
    itemsets = frequent_itemsets(materialize(build_baskets(order_lines)), min_support)
    ranked_itemsets = top_itemsets(itemsets, n).select(
        lit("itemsets").alias("section"),
        "rank",
        join_as_string("itemset", separator).alias("itemset"),
        "freq",
    )
    ranked_rules = top_rules(association_rules(itemsets, min_confidence), n).select(
        lit("rules").alias("section"),
        "rank",
        join_as_string("antecedent", separator).alias("itemset"),
        "consequent",
        "freq",
        "confidence",
    )
    return ranked_itemsets.unionByName(ranked_rules, allowMissingColumns=True).select(
        *ranked_rules.columns
    )


def run_basket_analysis(
    spark: SparkSession,
    input_csv: str,
    output_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    multiline: bool = True,
) -> DataFrame:
    """Write the report to a new directory and return the ``top_itemsets_and_rules`` result.

    An ID column is cast to ``bigint`` only if every value is a canonical integer; otherwise it
    stays a string, so ``007`` and ``7`` remain distinct. Records without an order ID are excluded
    from baskets, counted in the report and written to ``QUARANTINE_DIR`` in the output directory.
    If ``multiline`` is false, every line is treated as a record.
    """
    require_new_folder(spark, output_dir)
    order_lines = read_csv(spark, input_csv, StructType(), _ID_COLUMNS, multiline)
    is_orphan = col("order_id").isNull()
    orphan_count, *non_bigint_counts = order_lines.agg(
        count_if(is_orphan), *map(_count_non_bigint_values, _ID_COLUMNS)
    ).first()
    id_casts = {
        name: col(name).cast("bigint")
        for name, count in zip(_ID_COLUMNS, non_bigint_counts)
        if not count
    }

    results = materialize(
        top_itemsets_and_rules(
            order_lines.withColumns(id_casts), min_support, min_confidence
        )
    )
    write_report(basket_report(results, orphan_count), output_dir)
    if orphan_count:
        write_csv(order_lines.where(is_orphan), f"{output_dir}/{QUARANTINE_DIR}")
    return results


def _count_non_bigint_values(name: str) -> Column:
    """Count the values in a column that do not round-trip through ``bigint``."""
    value = col(name)
    # Failed casts are very slow, so only cast values that look like integers.
    number = when(value.rlike("^-?[0-9]{1,19}$"), value.try_cast("bigint"))
    return count_if(~number.cast("string").eqNullSafe(value))
