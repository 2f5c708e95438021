"""Verify that the documents in a near-duplicate cluster are all similar, without pairwise comparisons.

The centre ``C`` of a cluster is the set of shingles that occur in most of its members. If two members together miss
``m`` of those and have ``e`` extra shingles, their intersection is at least ``|C| - m`` and their union at most
``|C| + e``. Their Jaccard similarity therefore reaches ``t`` whenever ``m + t * e <= (1 - t) * |C|``, and all members
that use less than half of that budget form a clique. The bound holds for any centre; a good one only makes the clique
larger.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
)

from riskloom.llm.shingles import Shingles
from riskloom.llm.staging import broadcast_if_small, drops_its_steps, materialize
from riskloom.llm.words import list_array, split_batches

# Exclude members exactly on the bound, so that rounding errors cannot cause false positives.
ROUNDING_MARGIN = 1e-6
SHINGLE_SET_SCHEMA = "doc_id bigint, family bigint, copies bigint, held array<bigint>"


@drops_its_steps
def proven_cliques(
    texts: DataFrame, members: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Find the members of each cluster that are guaranteed to be pairwise similar.

    ``members`` has one row per ``doc_id`` with its cluster id (``family``), its number of exact ``copies`` and the
    ``digest`` of its representative text. Returns ``doc_id``, the clique's smallest id as ``family``, and ``links``,
    the number of documents represented by the clique's other members.
    """
    shingle_sets = materialize(
        _shingle_sets(
            texts.join(broadcast_if_small(materialize(members), lit(64)), "doc_id"),
            shingle_words,
        )
    )
    centres = broadcast_if_small(
        _compute_cluster_centres(shingle_sets), 48 + 8 * size("centre")
    )
    overlap = size(array_intersect("held", "centre"))
    budget_used = size("centre") + threshold * size("held") - (1 + threshold) * overlap
    within_bound = 2 * budget_used + ROUNDING_MARGIN < (1 - threshold) * size("centre")
    clique_members = materialize(
        shingle_sets.join(centres, "family")
        .filter(within_bound)
        .select("doc_id", "family", "copies")
        .distinct()
    )
    totals = materialize(
        clique_members.groupBy("family").agg(
            F.min("doc_id").alias("first"), F.sum("copies").alias("total")
        )
    )
    return materialize(
        clique_members.join(broadcast_if_small(totals, lit(56)), "family").select(
            "doc_id",
            col("first").alias("family"),
            (col("total") - col("copies")).alias("links"),
        )
    )


def _shingle_sets(members: DataFrame, shingle_words: int) -> DataFrame:
    """Return the distinct shingles of each document's representative text in the ``held`` column."""

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = Shingles.of(batch["text"], shingle_words)
            hash_lists = list_array(shingles.offsets, shingles.hashes.view(np.int64))
            shingled_batch = batch.select(["doc_id", "family", "copies"]).append_column(
                "held", hash_lists
            )
            yield shingled_batch.filter(
                shingles.digests()[0] == batch["digest"].to_numpy()
            )

    return members.mapInArrow(compute_shingles, SHINGLE_SET_SCHEMA).withColumn(
        "held", array_distinct("held")
    )


def _compute_cluster_centres(shingle_sets: DataFrame) -> DataFrame:
    """Compute each cluster's ``centre``: the shingles that occur in more than half of its members.

    This keeps the centre under twice the mean size of the members' shingle sets.
    """
    cluster_sizes = materialize(
        shingle_sets.groupBy("family").agg(count("*").alias("members"))
    )
    shingle_counts = (
        shingle_sets.select("family", explode("held").alias("shingle"))
        .groupBy("family", "shingle")
        .count()
    )
    shared_shingles = materialize(shingle_counts.filter("count > 1")).join(
        broadcast_if_small(cluster_sizes, lit(48)), "family"
    )
    return materialize(
        shared_shingles.filter("2 * count > members")
        .groupBy("family")
        .agg(collect_list("shingle").alias("centre"))
    )
