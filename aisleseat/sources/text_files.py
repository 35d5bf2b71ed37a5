"""I/O for small text files: reports and the settings of saved models."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aisleseat.sources.storage import Folder


def require_new_folder(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists. Jobs call this at startup to fail fast."""
    if Folder(spark, path).exists():
        raise FileExistsError(f"output folder {path} already exists")


def write_report(lines: DataFrame, path: str) -> None:
    """Write a report's ``(line_no, line)`` rows, in order, as one text file in a new directory."""
    require_new_folder(lines.sparkSession, path)
    sorted_lines = lines.repartition(1).sortWithinPartitions("line_no").select("line")
    sorted_lines.write.mode("errorifexists").text(path)


def write_settings(spark: SparkSession, settings: Mapping, path: str) -> None:
    """Write ``settings`` as a single line of JSON to a new directory."""
    json_df = spark.range(1, numPartitions=1).select(
        lit(json.dumps(settings)).alias("line")
    )
    json_df.write.mode("errorifexists").text(path)


def read_settings(spark: SparkSession, path: str) -> dict:
    """Read the JSON settings saved by ``write_settings``."""
    return json.loads(spark.read.text(path).first().value)
