"""A sort-merge range join that matches keys to their prefixes.

Keys that share a prefix form an interval in sort order, and any two such intervals are either
disjoint or nested. Sorting the interval endpoints together with the keys therefore lets a single
sweep find all matches: it pushes a prefix at the start of its interval, pops it at the end, and
emits the current stack for each key.

The sorted events are range-partitioned into roughly equal sizes, splitting runs of equal keys if
needed. Each partition is swept independently, after re-pushing the prefixes that are still open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    concat,
    explode,
    last,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from aisleseat.operators.joins import get_shuffle_partitions
from aisleseat.operators.staging import union_all, write_work_table

# Sentinel bytes that never occur in UTF-8 and sort after any suffix a string could have.
_KEY_END, _INTERVAL_END = b"\xfe", b"\xff"
_PUSH, _LOOK, _POP = 1, 0, -1


def match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each probe's ``item`` and its ``stack`` of matching values, shortest prefix first.

    ``probes`` has a string ``key`` and an ``item`` of any type. ``prefixes`` has a unique string
    ``prefix`` and a ``value`` of any type. None of these columns may be null.
    """
    lookups = probes.select(*_sweep_event_columns("key", _KEY_END, _LOOK), "item")
    pushes = prefixes.select(
        *_sweep_event_columns("prefix", b"", _PUSH), "prefix", "value"
    )
    pops = prefixes.select(
        *_sweep_event_columns("prefix", _INTERVAL_END, _POP), "prefix"
    )
    ordered = union_all([lookups, pushes, pops]).repartitionByRange(
        "position", xxhash64("item")
    )
    staged_events = write_work_table(
        ordered.withColumn("range", spark_partition_id()), "events"
    )
    events = union_all([staged_events, _propagate_open_prefixes(staged_events)])

    window = Window.partitionBy("range").orderBy("position")
    cumulative = window.rowsBetween(Window.unboundedPreceding, 0)
    step = col("step")
    depth = F.sum("step").over(cumulative).alias("depth")
    (max_depth,) = events.where(step != _LOOK).select(depth).agg(F.max("depth")).first()

    # Each stack slot holds the value most recently pushed at that depth.
    slots = [
        last(when(col("depth") == level, col("value")), ignorenulls=True).over(
            cumulative
        )
        for level in range(1, (max_depth or 1) + 1)
    ]
    partitioned = events.repartitionById(
        get_shuffle_partitions(probes.sparkSession), "range"
    )
    with_slots = partitioned.select("*", depth).withColumn("slots", array(*slots))
    stack = F.slice("slots", 1, col("depth").cast("int"))
    return with_slots.where(step == _LOOK).select("item", stack.alias("stack"))


def _sweep_event_columns(text_col: str, sentinel: bytes, step: int) -> list[Column]:
    position = concat(col(text_col).cast("binary"), lit(sentinel))
    return [position.alias("position"), lit(step).alias("step")]


def _propagate_open_prefixes(events: DataFrame) -> DataFrame:
    """Emit an extra push event for each prefix in every later partition that its interval spans."""
    spans = (
        events.where(col("step") != _LOOK)
        .groupBy("prefix")
        .agg(
            F.min("range").alias("first"),
            F.max("range").alias("last"),
            any_value("value", ignoreNulls=True).alias("value"),
        )
    )
    later_range = explode(sequence(col("first") + 1, "last")).alias("range")
    cross_partition = spans.where(col("last") > col("first"))
    return cross_partition.select(
        *_sweep_event_columns("prefix", b"", _PUSH), "value", later_range
    )
