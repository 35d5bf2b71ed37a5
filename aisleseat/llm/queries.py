"""Queries that apply each corpus operator to a full table. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, size

from aisleseat.llm import settings
from aisleseat.llm.html_text import extract_text
from aisleseat.llm.language import learn_profiles
from aisleseat.llm.quality import QualityTrainer
from aisleseat.llm.url_filter import UrlFilter, build_rule_table
from aisleseat.sources.tables import repartition_if_small

PIECE_COLUMNS = (
    "doc_id start length ids_crc32 doc_tokens sequence_id offset copy".split()
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove multi-line passages that already appear in an earlier document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return settings.LINE_DEDUP.remove_repeats(docs).select(
        "doc_id",
        "text",
        size("removed_lines").cast("bigint").alias("n_removed_lines"),
        array_join(col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring case, and mark the largest id in each group as kept."""
    return settings.EXACT_DEDUP.groups(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rules = build_rule_table(spark, settings.URL_RULES)
    return UrlFilter(rules).verdicts(read_corpus_table(spark, data_dir, "pages"))


def source_mix_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    quotas = settings.SOURCE_MIX.quotas(read_corpus_table(spark, data_dir, "documents"))
    num_words = (col("size") * col("copies")).alias("taken")
    return quotas.select(
        "doc_id", "size", "source_size", "target", num_words, "source", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    packing = settings.build_packing()
    pieces = (
        packing.pieces(repartition_if_small(docs))
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return packing.place(pieces, packing.shards_for(docs)).select(*PIECE_COLUMNS)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on two thirds of the documents and predict on all of them."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    held_out = _in_fold(1, of=3)
    predictions = learn_profiles(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "fit"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on four fifths of the labels and score all documents."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    held_out = _in_fold(0, of=5)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    scores = QualityTrainer().fit(docs, labels).score(docs)
    predicted = (col("score") >= settings.MIN_QUALITY).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    texts = extract_text(
        repartition_if_small(read_corpus_table(spark, data_dir, "pages"))
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity."""
    return settings.EMBEDDING_DEDUP.groups(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and group near-duplicates."""
    groups = settings.SIMHASH_DEDUP.groups(
        repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the id's CRC32, so other tools can reproduce the split.

    A null id belongs to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
