"""Schemas and Parquet readers for the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LABELLED_POSTS = _schema(
    tweet_id=LongType(),
    airline_sentiment=StringType(),
    airline_sentiment_confidence=DoubleType(),
    negativereason=StringType(),
    negativereason_confidence=DoubleType(),
    airline=StringType(),
    airline_sentiment_gold=StringType(),
    name=StringType(),
    negativereason_gold=StringType(),
    retweet_count=IntegerType(),
    text=StringType(),
    tweet_coord=StringType(),
    tweet_created=StringType(),
    tweet_location=StringType(),
    user_timezone=StringType(),
)
INCOMING_POSTS = _schema(
    tweet_id=LongType(),
    airline=StringType(),
    name=StringType(),
    retweet_count=IntegerType(),
    text=StringType(),
    tweet_coord=StringType(),
    tweet_created=StringType(),
    tweet_location=StringType(),
    user_timezone=StringType(),
    received_at=TimestampNTZType(),
)
ORDER_LINES = _schema(
    order_id=LongType(),
    product_id=LongType(),
    add_to_cart_order=IntegerType(),
    reordered=IntegerType(),
)
ORDER_HEADERS = _schema(
    order_id=LongType(), user_id=LongType(), placed_at=TimestampNTZType()
)
PRODUCT_CATALOG = _schema(
    product_id=LongType(),
    product_name=StringType(),
    aisle=StringType(),
    category=StringType(),
)
LANDED_FILES = _schema(
    file_id=LongType(),
    file_name=StringType(),
    landed_at=TimestampNTZType(),
    csv_text=StringType(),
)

SCHEMAS = {
    "airline_posts": LABELLED_POSTS,
    "incoming_posts": INCOMING_POSTS,
    "order_lines": ORDER_LINES,
    "order_headers": ORDER_HEADERS,
    "product_catalog": PRODUCT_CATALOG,
    "post_files": LANDED_FILES,
    "order_files": LANDED_FILES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream, processing existing files and then new ones as they arrive.

    ``files_per_batch`` limits the size of each micro-batch while processing a backlog.
    """
    # The file source treats a plain path as a directory, but a glob can also match a single file.
    glob = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(glob)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores to parallelise expensive per-row work.

    An input that already has enough partitions is returned unchanged, avoiding a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
