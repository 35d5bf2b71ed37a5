"""Mix sources to target weights by upsampling or downsampling whole documents.

Each source gets a sampling rate: its target word count divided by its actual word count. A document
is emitted floor(rate) times, plus once more with a probability equal to the fractional part.
Sampling uses a hash of the id, so it is deterministic across reruns and task retries.

The texts are read once to count words, and are never shuffled as long as the sampling plan can be
broadcast. Sources are not collected to the driver, so they can be as numerous as web domains.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from aisleseat.functions.draws import DEFAULT_SEED, hash_uniform
from aisleseat.llm.columns import word_count
from aisleseat.operators.joins import join_lookup
from aisleseat.operators.ordering import number_rows, running_totals
from aisleseat.operators.staging import materialize, write_work_table

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        source = col("source")
        cases = (
            when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(default_weight)))

    return add_weights


def cycled_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, "place", [asc_nulls_last("source")])
        weight_index = (col("place") % len(weights)).cast("int")
        return numbered.withColumn("weight", lit(list(weights))[weight_index]).drop(
            "place"
        )

    return add_weights


@dataclass(frozen=True)
class SourceMix:
    """Allocates ``total_share`` of the corpus's word count across its sources by weight.

    Each source's sampling rate is capped at ``max_rate``, and any shortfall is redistributed to
    the others by weight. Sources with no words or no positive weight are excluded. Small sources
    have high sampling variance, so each source tries ``draws`` seeds and uses the one that gets
    closest to its target. With one draw, the probabilities equal the fractional rates exactly.

    A null text has zero words, and a null source is treated as a regular source. Duplicate rows
    are counted. Rows of a source with the same id, including null, get the same number of copies.
    """

    weighting: Weighting
    total_share: float = 1.0
    max_rate: float = 3.0
    draws: int = 16
    seed: int = DEFAULT_SEED
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        if min(self.total_share, self.max_rate, self.draws) <= 0:
            raise ValueError("total_share, max_rate and draws must be positive")

    def quotas(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, source, ``size`` in words and number of ``copies`` in the mix.

        Also includes the source-level ``source_size``, ``target`` and ``rate``.
        """
        sizes = self._sizes(docs)
        return join_lookup(sizes, self._plan(sizes), ["group"]).select(
            col("id").alias(self.id_col),
            col("group.source").alias(self.source_col),
            "size",
            "source_size",
            "target",
            "rate",
            self._copies(col("draw")).alias("copies"),
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Resample the rows of ``docs`` to the target mix, preserving all columns."""
        keyed = docs.select(*self._identity(), struct("*").alias("row"))
        with_plan = join_lookup(keyed, self._plan(self._sizes(docs)), ["group"])
        repeats = array_repeat(lit(True), self._copies(col("draw")))
        return with_plan.select("row", explode(repeats)).select("row.*")

    def _identity(self) -> list[Column]:
        """Return the id and join key. Wrapping the source in a struct makes the join null-safe."""
        join_key = struct(col(self.source_col).alias("source"))
        return [col(self.id_col).alias("id"), join_key.alias("group")]

    def _sizes(self, docs: DataFrame) -> DataFrame:
        size = word_count(self.text_col).alias("size")
        return write_work_table(docs.select(*self._identity(), size), "sizes")

    def _copies(self, draw: Column) -> Column:
        base_copies = floor("rate")
        uniform = hash_uniform(struct(draw, "id"), "mix", self.seed)
        return (base_copies + (uniform < col("rate") - base_copies).cast("int")).cast(
            "int"
        )

    def _plan(self, sizes: DataFrame) -> DataFrame:
        """Return ``source_size``, ``target``, ``rate`` and best ``draw`` per source ``group``."""

        def compute_error(draw: int) -> Column:
            words = F.sum(col("size") * self._copies(lit(draw)))
            return struct(
                F.abs(words - col("target")).alias("by"), lit(draw).alias("draw")
            )

        rates = self._rates(sizes)
        best_draw = array_min(array(*map(compute_error, range(self.draws))))["draw"]
        with_rates = join_lookup(sizes, rates, ["group"])
        return with_rates.groupBy(rates.columns).agg(best_draw.alias("draw"))

    def _rates(self, sizes: DataFrame) -> DataFrame:
        totals = sizes.groupBy("group.source").agg(F.sum("size").alias("source_size"))
        weight = greatest(col("weight").cast("double"), lit(0.0))
        limit = col("source_size") * float(self.max_rate)
        weighted = self.weighting(materialize(totals))
        sources = materialize(weighted.withColumns({"weight": weight, "limit": limit}))

        target = least("limit", col("weight") * self._words_per_weight(sources))
        rate = least(zeroifnull(try_divide(target, "source_size")), lit(self.max_rate))
        join_key = struct("source").alias("group")
        return sources.select(
            join_key, "source_size", target.alias("target"), rate.alias("rate")
        )

    def _words_per_weight(self, sources: DataFrame) -> float:
        """Find the words per unit of weight at which the capped targets sum to the word budget.

        This is water-filling: sources reach their limits in order of limit / weight. Assuming the
        first k are capped gives a lower bound, which is exact for the correct k.
        """
        total_words, total_weight = sources.agg(
            F.sum("source_size"), F.sum("weight")
        ).first()
        if not total_weight:
            return 0.0
        cumulative = running_totals(
            sources.where(col("weight") > 0),
            {"limits": "limit", "weights": "weight"},
            [col("limit") / col("weight"), "source"],
        )
        remaining_words = total_words * self.total_share - (
            col("limits") - col("limit")
        )
        remaining_weight = total_weight - col("weights") + col("weight")
        return cumulative.agg(
            F.max(try_divide(remaining_words, remaining_weight))
        ).first()[0]
