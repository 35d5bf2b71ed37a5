"""Loading, auditing and merging raw CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from aisleseat.functions.arrays import join_as_string
from aisleseat.jobs.itemset_store import ItemsetStore
from aisleseat.jobs.post_archive import PostArchive
from aisleseat.operators.export_checks import (
    audit_post_files,
    infer_column_types,
    validate_files,
)
from aisleseat.operators.joins import join_totals
from aisleseat.operators.staging import materialize, union_all
from aisleseat.sources.csv_files import read_csv, write_csv_file
from aisleseat.sources.exports import parse_order_files, parse_post_files, write_load
from aisleseat.sources.storage import resolve_output_dir
from aisleseat.sources.tables import (
    LABELLED_POSTS,
    ORDER_LINES,
    read_table,
    repartition_if_small,
)


def post_csv_load(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load the post exports into a typed table, quarantining invalid files and records."""
    records = parse_post_files(read_table(spark, data_dir, "post_files"))
    load_result = write_load(records, resolve_output_dir(spark, store))
    return load_result.accepted.select("file_id", *LABELLED_POSTS.names)


def order_csv_load(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Load the order exports into typed and quarantine tables, and return each line's status."""
    records = parse_order_files(read_table(spark, data_dir, "order_files"))
    load_result = write_load(records, resolve_output_dir(spark, store))
    data_rows = load_result.records.where(col("record_no") > 1)
    return data_rows.select(
        "file_id", col("record_no").alias("line_no"), "status", *ORDER_LINES.names
    )


def post_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit post exports for bad headers, malformed or multi-line records, and duplicate files."""
    return audit_post_files(read_table(spark, data_dir, "post_files"))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each post export to detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, "post_files"))


def daily_export_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation errors per export file, with daily totals, to identify a failing source."""
    parsers = {"post_files": parse_post_files, "order_files": parse_order_files}
    validation_results = union_all(
        validate_files(read_table(spark, data_dir, name), parser).withColumn(
            "export", lit(name)
        )
        for name, parser in parsers.items()
    )
    files = materialize(validation_results)
    group_cols = ["export", "landed_on"]
    totals = files.groupBy(group_cols).agg(
        count("*").alias("files_of_day"),
        count_if(col("fault").isNotNull()).alias("faulty_files_of_day"),
        F.sum("records").alias("records_of_day"),
        F.sum("rejected").alias("rejected_of_day"),
    )
    return join_totals(files, totals, group_cols)


def post_archive_csv_transfer(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Export all labelled posts to a single CSV file and read it back in parallel."""
    posts = repartition_if_small(read_table(spark, data_dir, "airline_posts"))
    path = write_csv_file(posts, resolve_output_dir(spark, store))
    return read_csv(spark, path, LABELLED_POSTS, required=LABELLED_POSTS.names)


def post_archive_upsert(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Upsert new and relabelled posts from the exports into the archive, one row per post."""
    archive = PostArchive(spark, resolve_output_dir(spark, store))
    archive.seed(read_table(spark, data_dir, "airline_posts"))
    archive.apply(read_table(spark, data_dir, "post_files"))
    return archive.read().select(
        "tweet_id",
        "action",
        "file_id",
        "airline",
        "airline_sentiment",
        "airline_sentiment_confidence",
        "text",
    )


def incremental_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    delivery: int | None = None,
) -> DataFrame:
    """Add the order exports to the stored baskets and report changes in the frequent itemsets.

    The baseline is the initial order history, regardless of how many batches were applied.
    """
    itemset_store = ItemsetStore(spark, resolve_output_dir(spark, store))
    itemset_store.seed(read_table(spark, data_dir, "order_lines"))
    itemset_store.apply(read_table(spark, data_dir, "order_files"), delivery)
    return itemset_store.changes_since(0).withColumn(
        "itemset", join_as_string("itemset")
    )
