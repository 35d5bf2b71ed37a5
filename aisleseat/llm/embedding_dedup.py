"""Near-duplicate detection by cosine similarity of embeddings.

Identical vectors are first collapsed into one node, weighted by their count. Random-hyperplane LSH
then finds candidates for exact comparison, and matches are grouped into connected components.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from aisleseat.functions.draws import DEFAULT_SEED
from aisleseat.llm.clusters import assign_component_ids
from aisleseat.llm.cosine_join import CosineJoin
from aisleseat.operators.joins import salted_join
from aisleseat.operators.staging import write_work_table


@dataclass(frozen=True)
class EmbeddingDedup:
    """Link vectors whose cosine similarity, in double precision, is at least ``min_cosine``.

    The number of hash tables is chosen so that a pair exactly at the threshold is missed with
    probability at most ``miss_rate`` at any input size. Closer pairs are missed far less often.

    Vectors are compared only if they have the same dimension and, if ``label_col`` is set, the same
    label. Vectors that are null, empty or zero, contain a null or non-finite element, or have a null
    label are never linked. Each row counts as a separate vector, so duplicate rows link to each other.
    """

    min_cosine: float = 0.98
    miss_rate: float = 1e-6
    block_size: int = 512
    seed: int = DEFAULT_SEED
    id_col: str = "vec_id"
    vector_col: str = "embedding"
    label_col: str | None = None

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine < 1 and 0 < self.miss_rate < 1 and self.block_size > 0
        ):
            raise ValueError(
                "min_cosine and miss_rate must be within (0, 1), block_size positive"
            )

    def groups(self, vectors: DataFrame) -> DataFrame:
        """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for each row.

        ``n_links`` counts directly linked rows. ``component_id`` is the smallest id in the row's
        connected component, including its own. Rows with that id are marked as ``kept``.
        """
        rows = self._rows(vectors)
        valid_rows = rows.where("usable").select("id", "scope", "vector")
        distinct_vectors = valid_rows.groupBy("scope", "vector").agg(
            F.min("id").alias("first_id"), count("*").alias("weight")
        )
        # Join rows back to their nodes on a 128-bit hash to avoid shuffling the vectors again.
        digest = struct(*(xxhash64(lit(salt), "scope", "vector") for salt in range(2)))
        indexed = distinct_vectors.withColumns(
            {"node": monotonically_increasing_id(), "digest": digest}
        )
        nodes = write_work_table(indexed, "nodes")

        cosine_join = CosineJoin(
            self.min_cosine, self.miss_rate, self.block_size, self.seed
        )
        links = write_work_table(
            cosine_join.links(nodes.drop("first_id", "digest")), "links"
        )
        degrees = links.groupBy("node").agg(F.sum("partners").alias("partners"))
        components = assign_component_ids(nodes, links).join(degrees, "node", "left")
        row_digests = valid_rows.select("id", digest.alias("digest"))
        members = salted_join(row_digests, components, ["digest"], spread_by="id")
        n_links = zeroifnull("partners") + col("weight") - 1
        valid_results = members.select("id", n_links.alias("n_links"), "component_id")
        invalid_results = rows.where(~col("usable")).select("id", lit(0), "id")
        return valid_results.union(invalid_results).select(
            col("id").alias(self.id_col),
            "n_links",
            "component_id",
            col("id").eqNullSafe(col("component_id")).alias("kept"),
        )

    def _rows(self, vectors: DataFrame) -> DataFrame:
        vector = col(self.vector_col)
        label = col(self.label_col) if self.label_col else lit(0)
        is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
        is_valid = label.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
        return vectors.select(
            col(self.id_col).alias("id"),
            struct(label.alias("label"), size(vector).alias("width")).alias("scope"),
            vector.alias("vector"),
            coalesce(is_valid, lit(False)).alias("usable"),
        )
