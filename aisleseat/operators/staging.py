"""Helpers for materializing reused intermediate results.

Results are written to the shared checkpoint directory rather than executor memory or disk, so they
survive executor loss and their random values are never recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aisleseat.sources.storage import ensure_checkpoint_dir, new_work_dir

# Each concurrent fit caches its own copy of the training data.
DEFAULT_PARALLELISM = 2

Task = TypeVar("Task")
Result = TypeVar("Result")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating the lineage."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a selection of materialized data for reuse across jobs, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_work_table(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, which provides column pruning and size statistics."""
    return write_table(rows, f"{new_work_dir(rows.sparkSession, name)}/table")


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialized DataFrame with its row count and size in bytes, for choosing a join strategy."""

    rows: DataFrame
    count: int
    size: int

    def select(self, *columns: Column | str) -> SizedDataFrame:
        """Rename or drop columns, keeping the original size as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))


def materialize_with_size(rows: DataFrame) -> SizedDataFrame:
    """Materialize and count ``rows``, estimating their in-memory size from their JSON length."""
    materialized = materialize(rows)
    row_bytes = octet_length(to_json(struct("*")))
    count, size = materialized.agg(F.count("*"), zeroifnull(F.sum(row_bytes))).first()
    return SizedDataFrame(materialized, count, size)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model parameters, without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    func: Callable[[Task], Result],
    tasks: Iterable[Task],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Result]:
    """Run independent sequences of Spark jobs concurrently, in the caller's job group.

    An iterative fit leaves the cluster idle between steps, so overlapping fits improves utilization.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), task) for task in tasks
        ]
        return [future.result() for future in futures]
