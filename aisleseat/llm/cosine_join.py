"""Cosine similarity self-join using random-hyperplane LSH (Charikar, 2002).

Each hash table maps a vector to the signs of its projections onto a few random directions, and
vectors that share a bucket in any table are compared exactly. Only signatures are shuffled to find
the buckets. Large buckets are split into blocks, and each pair of blocks (a *tile*) is compared with
one matrix product. A tile emits a count and one link per vector rather than all matching pairs.

To avoid comparing the same near-duplicates in every table, vectors in dense buckets are first
grouped into dense clusters (the ``crowd`` column), keyed by the smallest node in those buckets.
Each cluster is compared once, and pairs within it are skipped in all hash tables. Its *core*, the
vectors within half the threshold angle of its centre, is fully connected by the triangle
inequality, so a tight cluster takes linear time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from aisleseat.llm.cosine_tiles import (
    compare_tiles,
    row_cosines,
    compute_lsh_signatures,
)
from aisleseat.operators.joins import salted_join, get_shuffle_partitions
from aisleseat.operators.staging import write_work_table

DENSE_BUCKET_THRESHOLD = 8

# Signature bits beyond log2 of the vector count, so that unrelated vectors rarely collide.
_EXTRA_BITS = 3
_MAX_TABLES = 256
_ROUNDING_TOLERANCE = 1e-9
# A bucket is keyed by its smallest node and its hash table. Dense clusters use table -1.
_BUCKET_KEYS = ["pivot", "table"]
_CORE_TABLE = -1


@dataclass(frozen=True)
class CosineJoin:
    """LSH self-join with a false negative rate of at most ``miss_rate`` at ``min_cosine``."""

    min_cosine: float
    miss_rate: float
    block_size: int
    seed: int

    def table_shape(self, count: int) -> tuple[int, int]:
        """Return the number of hash tables and bits per table for ``count`` vectors."""
        same_sign_prob = 1 - math.acos(self.min_cosine) / math.pi
        for num_bits in range(count.bit_length() + _EXTRA_BITS, 0, -1):
            num_tables = math.ceil(
                math.log(self.miss_rate) / math.log1p(-(same_sign_prob**num_bits))
            )
            if num_tables <= _MAX_TABLES:
                break
        return num_tables, num_bits

    def links(self, nodes: DataFrame) -> DataFrame:
        """Return ``node``-to-``root`` links, with partial sums of neighbour weights in ``partners``.

        ``nodes`` must be a materialized table of ``node``, ``vector``, ``weight`` and ``scope``.
        Nodes are only compared within the same ``scope``.
        """
        signatures = write_work_table(self._signed(nodes), "signatures")
        collisions = write_work_table(_find_bucket_collisions(signatures), "members")
        cluster_id = F.min(
            when(col("size") > DENSE_BUCKET_THRESHOLD, col("pivot"))
        ).alias("crowd")
        with_vectors = (
            collisions.groupBy("node").agg(cluster_id).join(nodes.drop("scope"), "node")
        )
        candidates = write_work_table(
            with_vectors.join(signatures.drop("scope"), "node"), "visitors"
        )
        clusters = write_work_table(self._crowds(candidates), "crowds")

        # Within a bucket, nodes in the same ``party`` group need not be compared with each other.
        candidates = candidates.withColumn("party", coalesce("crowd", "node"))
        lsh_members = collisions.drop("size").join(
            candidates.select("node", "party"), "node"
        )
        memberships = lsh_members.unionByName(clusters.drop("weight"))
        return self._compare(memberships, candidates).unionByName(
            _build_core_links(clusters)
        )

    def _signed(self, nodes: DataFrame) -> DataFrame:
        (num_tables, num_bits), seed = self.table_shape(nodes.count()), self.seed

        def hash_vectors(vectors: pa.Array) -> pa.Array:
            return compute_lsh_signatures(vectors, num_tables, num_bits, seed)

        signatures = arrow_udf(hash_vectors, "array<bigint>")("vector")
        return nodes.select("node", "scope", signatures.alias("signatures"))

    def _crowds(self, candidates: DataFrame) -> DataFrame:
        """Return a bucket membership row for each node in a dense cluster.

        Core nodes share one ``party`` group, and every other node gets its own.
        """
        clustered = candidates.where(col("crowd").isNotNull())
        centres = clustered.select(
            col("node").alias("crowd"), col("vector").alias("centre")
        )
        cosine = arrow_udf(row_cosines, "double")("vector", "centre")
        in_core = (
            cosine > math.cos(math.acos(self.min_cosine) / 2) + _ROUNDING_TOLERANCE
        )
        return salted_join(clustered, centres, ["crowd"], spread_by="node").select(
            "node",
            "weight",
            col("crowd").alias("pivot"),
            lit(-1).alias("table"),
            when(in_core, _CORE_TABLE).otherwise(col("node")).alias("party"),
        )

    def _blocks(self, memberships: DataFrame) -> DataFrame:
        """Compute the number of ``blocks`` for each bucket with more than one ``party`` group.

        The first ``outer`` blocks hold the nodes outside the ``largest`` group. The remaining blocks
        hold that group and are only compared with the outer blocks.
        """
        buckets = (
            memberships.groupBy(*_BUCKET_KEYS, "party")
            .count()
            .groupBy(_BUCKET_KEYS)
            .agg(
                max_by("party", struct("count", "party")).alias("largest"),
                F.max("count").alias("inside"),
                (F.sum("count") - F.max("count")).alias("outside"),
            )
        )
        inner_rows = col("inside")
        outer_rows = col("outside")
        num_outer = ceil(outer_rows / self.block_size)
        num_blocks = num_outer + ceil(inner_rows / self.block_size)
        return buckets.where(outer_rows > 0).withColumns(
            {
                "outer": num_outer,
                "blocks": num_blocks,
                "rows": inner_rows * num_outer + outer_rows * num_blocks,
            }
        )

    def _compare(self, memberships: DataFrame, candidates: DataFrame) -> DataFrame:
        buckets = write_work_table(self._blocks(memberships), "buckets")
        is_inner = col("party") == col("largest")
        node_hash = xxhash64("node")
        num_outer = col("outer")
        num_blocks = col("blocks")
        block = when(
            is_inner, num_outer + pmod(node_hash, num_blocks - num_outer)
        ).otherwise(pmod(node_hash, num_outer))
        num_tiles = when(is_inner, num_outer).otherwise(num_blocks)
        assignment = struct(
            *_BUCKET_KEYS, block.alias("block"), num_tiles.alias("meets")
        )
        bucketed = salted_join(memberships, buckets, _BUCKET_KEYS, spread_by="node")
        assignments = bucketed.groupBy("node").agg(
            collect_list(assignment).alias("visits")
        )

        block_rows = assignments.join(candidates, "node").select("*", inline("visits"))
        paired = block_rows.withColumn(
            "other", explode(sequence(lit(0), col("meets") - 1))
        )
        tile_id = shiftleft(least("block", "other"), 32) + greatest("block", "other")
        prior_keys = F.slice(
            array_prepend("signatures", col("party")), 1, col("table") + 1
        )
        columns = ["node", "weight", "vector", *_BUCKET_KEYS, "block", "other"]
        tile_rows = paired.select(
            *columns, tile_id.alias("tile"), prior_keys.alias("earlier")
        )

        # Most tiles hold only two vectors, so send them to Python in batches of about two blocks.
        num_batches = math.ceil(
            (buckets.agg(F.sum("rows")).first()[0] or 1) / (2 * self.block_size)
        )
        batch_id = pmod(xxhash64(*_BUCKET_KEYS, "tile"), num_batches).alias("parcel")
        partitioned = tile_rows.select("*", batch_id).repartition(
            get_shuffle_partitions(memberships.sparkSession), "parcel"
        )
        min_cosine = self.min_cosine

        def compare_batch(batch: pa.Table) -> pa.Table:
            return compare_tiles(batch, min_cosine)

        output_schema = "node bigint, root bigint, partners bigint"
        return partitioned.groupBy("parcel").applyInArrow(compare_batch, output_schema)


def _find_bucket_collisions(signatures: DataFrame) -> DataFrame:
    """Return one row per ``node`` and bucket it shares with other nodes, with the bucket ``size``."""
    join_keys = ["scope", "table", "signature"]
    entries = signatures.select(
        "node", "scope", posexplode("signatures").alias("table", "signature")
    )
    buckets = entries.groupBy(join_keys).agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    collisions = salted_join(
        entries, buckets.where(col("size") > 1), join_keys, spread_by="node"
    )
    return collisions.select("node", *_BUCKET_KEYS, "size")


def _build_core_links(clusters: DataFrame) -> DataFrame:
    core = clusters.where(col("party") == _CORE_TABLE)
    totals = core.groupBy("pivot").agg(
        F.min("node").alias("root"), F.sum("weight").alias("whole")
    )
    degree = (col("whole") - col("weight")).alias("partners")
    return salted_join(core, totals, ["pivot"], spread_by="node").select(
        "node", "root", degree
    )
