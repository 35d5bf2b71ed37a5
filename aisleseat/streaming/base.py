"""Base class for streaming jobs."""

from __future__ import annotations

import warnings
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aisleseat.session import CLEANUP_SETTING


class StreamJob(ABC):
    """A streaming job that merges each micro-batch into tables.

    ``state_dir`` must be on shared storage. It holds the tables and the streaming checkpoint, so
    a job restarted with the same directory resumes where it stopped. Spark then replays the
    in-flight batch. The replay is idempotent because writes are versioned by batch ID and reads
    use the table state from before that batch.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including stateful ones, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of prepared rows into the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches so far. Safe to read while the stream is running."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the stream with a trigger such as ``processingTime="1 minute"``."""
        cleanup_enabled = self.spark.conf.get(CLEANUP_SETTING, "false") == "true"
        if not cleanup_enabled and "availableNow" not in trigger:
            warnings.warn(
                f"set {CLEANUP_SETTING}, or every batch's checkpoints stay",
                stacklevel=2,
            )
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", f"{self.state_dir}/checkpoint")
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the stream, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()
