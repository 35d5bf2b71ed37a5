"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the previous stage's full
output. All but the last preserve the input columns. See each stage's operator docstring for how
it handles nulls, empty texts, ties and duplicate rows.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. Each stage's table is saved in
the output directory, and a restarted run resumes after the last completed stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from aisleseat.llm import settings
from aisleseat.llm.language import learn_profiles
from aisleseat.llm.queries import PIECE_COLUMNS, read_corpus_table
from aisleseat.session import build_session
from aisleseat.sources.storage import Folder, resolve_output_dir
from aisleseat.sources.tables import repartition_if_small


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``.

    ``lang`` is used only to train the profiles; unlabelled documents are classified the same way.
    """
    docs = repartition_if_small(docs)
    return learn_profiles(docs).keep_recognised(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest ID."""
    return settings.EXACT_DEDUP.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the smallest ID in each cluster."""
    return settings.SIMHASH_DEDUP.drop_near_copies(repartition_if_small(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their ID."""
    return settings.SOURCE_MIX.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every chunk of each input row with its token ``ids`` and position in a sequence.

    ``copy`` distinguishes repeated occurrences of a document.
    """
    packed = settings.build_packing().pack(repartition_if_small(docs))
    return packed.withColumn("ids_crc32", crc32("ids")).select(*PIECE_COLUMNS, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet and read back by the next stage. Stages already
    completed in the ``store`` directory are skipped, so use a separate directory for each corpus.
    """
    output_dir = resolve_output_dir(spark, store)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = Folder(spark, f"{output_dir}/{name}")
        if not stage_dir.published():
            stage_dir.publish("table", stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(f"{stage_dir.path}/{stage_dir.published()[0]}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="where each stage keeps its table")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
