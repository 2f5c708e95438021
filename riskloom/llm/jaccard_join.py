"""A self-join on the Jaccard similarity of word shingles, with Bayesian pruning (Satuluri and Parthasarathy, 2012).

1. Exact duplicates are collapsed into one representative with a copy count.
2. Representatives whose MinHash signatures match in an LSH band are candidates.
3. Candidates are sorted so that similar ones are adjacent, and partitioned into cells of bounded size. Two cells that
   share a band form a tile. Each tile is one unit of work, so a huge near-duplicate cluster is spread over many tasks.
4. Each tile compares the signatures of its candidate pairs incrementally, prunes a pair as soon as the posterior
   probability of reaching the threshold falls below the tolerance, and verifies the rest exactly.
5. Pairs are never materialized as rows. A tile emits a link count and one spanning forest edge per document.
6. When tiles of adjacent cells reveal a huge cluster, its members are verified against the cluster's centre. Pairs
   within the resulting clique skip further tiles; all other pairs are still compared.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, make_valid_utf8, struct

from riskloom.llm.cliques import proven_cliques
from riskloom.llm.components import connected_components
from riskloom.llm.shingles import (
    Shingles,
    band_keys,
    matches_needed,
    prune_candidate_pairs,
)
from riskloom.llm.staging import (
    broadcast_if_small,
    drops_its_steps,
    limit_python_batches,
    materialize,
    with_joined_fields,
)
from riskloom.llm.tiles import all_visits, find_candidates, assign_adjacent_tiles
from riskloom.llm.words import list_array, split_batches

CELL_DOCUMENTS = 512
HOT_BUCKET_CELLS = 8
# Any two members of a clique are linked, so small cells with few pairs are enough to detect one.
CLIQUE_CELL_DOCUMENTS = 64
BAND_HIT_RATE = 0.25
MAX_BAND_ROWS = 16
SKETCH_SCHEMA = (
    "doc_id bigint, digest bigint, check bigint, shingles bigint, bands array<bigint>"
)


def similarity_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-8,
    cell_documents: int = CELL_DOCUMENTS,
) -> DataFrame:
    """Link documents whose sets of lower-cased word shingles have a Jaccard similarity of at least ``threshold``.

    Returns every row with ``n_links``, the number of other documents it is linked to, and ``class_id``, the smallest
    ``doc_id`` in its connected component. Every link is verified. LSH banding misses a pair exactly at the threshold
    with a probability of at most ``tolerance``, and pruning drops a pair once its posterior falls below that.

    A text shorter than a shingle is treated as one shingle. Null and blank texts have no links and form their own
    class, and long texts are never truncated. A row without a ``doc_id`` has no links and a null class. Rows with the
    same ``doc_id`` are one document, represented by the text with the greatest digest. Other columns are preserved
    unless they share a name with an output.
    """
    linked = _find_linked_documents(
        documents, shingle_words, threshold, tolerance, cell_documents, count_all=True
    )

    def build_outputs(_: Column) -> Column:
        return struct(
            coalesce("root", "doc_id").alias("class_id"),
            coalesce("links", lit(0)).alias("n_links"),
        )

    return with_joined_fields(documents, linked, build_outputs, "class_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-8,
    cell_documents: int = CELL_DOCUMENTS,
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each class of ``similarity_classes``, and rows without an id.

    Link counts are not needed here, so a huge near-duplicate cluster, even a sparsely connected one, is first
    connected cell by cell and then compared only with the documents outside it.
    """
    linked = _find_linked_documents(
        documents, shingle_words, threshold, tolerance, cell_documents, count_all=False
    )
    duplicates = linked.filter("root != doc_id")
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def band_layout(threshold: float, tolerance: float) -> tuple[int, int]:
    """Return the LSH band count and rows per band for a false negative rate within ``tolerance`` at the threshold."""
    if not (0 < threshold <= 1 and 0 < tolerance < 1):
        raise ValueError(
            "The threshold must lie in (0, 1] and the tolerance in (0, 1)."
        )
    if threshold == 1:
        return 1, MAX_BAND_ROWS
    rows_per_band = min(
        max(1, math.floor(math.log(BAND_HIT_RATE, threshold))), MAX_BAND_ROWS
    )
    return math.ceil(math.log(tolerance, 1 - threshold**rows_per_band)), rows_per_band


@drops_its_steps
def _find_linked_documents(
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    tolerance: float,
    cell_documents: int,
    count_all: bool,
) -> DataFrame:
    """Return each linked ``doc_id`` with its number of ``links`` and the ``root`` of its class.

    If ``count_all`` is false, links that cannot change any class may be left uncounted.
    """
    num_bands, rows_per_band = band_layout(threshold, tolerance)
    min_matches = matches_needed(threshold, num_bands * rows_per_band, tolerance)
    limit_python_batches(documents.sparkSession)
    valid_docs = documents.filter(col("doc_id").isNotNull() & col("text").rlike(r"\S"))
    texts = valid_docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )

    def compute_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = Shingles.of(batch["text"], shingle_words)
            keys = band_keys(
                shingles.minhashes(num_bands * rows_per_band), rows_per_band
            )
            key_lists = list_array(np.arange(len(keys) + 1) * num_bands, keys.ravel())
            columns = [
                batch["doc_id"],
                *shingles.digests(),
                np.diff(shingles.offsets),
                key_lists,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "digest", "check", "shingles", "bands"]
            )

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = _select_representative_rows(tile, shingle_words)
        shingles = Shingles.of(tile["text"].combine_chunks(), shingle_words)
        minhashes = shingles.minhashes(num_bands * rows_per_band)
        left, right = _candidate_pairs(
            band_keys(minhashes, rows_per_band),
            tile["cell"].to_numpy(),
            tile["kin"].to_numpy(),
        )
        unpruned = prune_candidate_pairs(minhashes, left, right, min_matches)
        left, right = left[unpruned], right[unpruned]
        is_similar = shingles.similarities(left, right) >= threshold
        return _summarize_links(tile, left[is_similar], right[is_similar])

    def join_tiles(assignments: DataFrame) -> DataFrame:
        tiles = texts.join(broadcast_if_small(assignments, lit(88)), "doc_id").groupBy(
            "low_cell", "high_cell"
        )
        return materialize(
            tiles.applyInArrow(
                join_tile, "doc_id bigint, links bigint, neighbour bigint"
            )
        )

    raw_sketches = texts.mapInArrow(compute_sketches, SKETCH_SCHEMA)
    max_sketch = F.max(struct("digest", "check", "shingles", "bands")).alias("sketch")
    sketches = materialize(
        raw_sketches.groupBy("doc_id").agg(max_sketch).select("doc_id", "sketch.*")
    )
    duplicate_groups = sketches.groupBy("digest", "check")
    representatives = materialize(
        duplicate_groups.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )

    candidates = find_candidates(
        sketches.join(representatives.select("doc_id", "copies"), "doc_id")
    )
    hot_bucket_docs = candidates.documents.filter(
        col("crowd") > HOT_BUCKET_CELLS * cell_documents
    )
    if hot_bucket_docs.isEmpty():
        edges = join_tiles(all_visits(candidates, cell_documents))
    else:
        cell_size = (
            min(cell_documents, CLIQUE_CELL_DOCUMENTS) if count_all else cell_documents
        )
        cluster_edges = join_tiles(assign_adjacent_tiles(hot_bucket_docs, cell_size))
        clusters = _find_large_clusters(cluster_edges, cell_documents)
        if count_all:
            members = clusters.join(
                hot_bucket_docs.select("doc_id", "digest", "copies"), "doc_id"
            )
            clusters = proven_cliques(texts, members, shingle_words, threshold)
            cluster_edges = clusters.select(
                "doc_id", "links", col("family").alias("neighbour")
            )
        edges = cluster_edges.union(
            join_tiles(
                all_visits(
                    candidates, cell_documents, clusters.select("doc_id", "family")
                )
            )
        )

    roots = connected_components(edges.select("doc_id", "neighbour")).withColumnRenamed(
        "node", "doc_id"
    )
    link_count = coalesce("links", lit(0)) + col("copies") - 1
    results = materialize(
        representatives.join(
            edges.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left"
        )
        .join(roots, "doc_id", "left")
        .select(
            "digest",
            "check",
            link_count.alias("links"),
            coalesce("root", "doc_id").alias("root"),
        )
        .filter("links > 0")
    )
    members = sketches.join(broadcast_if_small(results, lit(80)), ["digest", "check"])
    return broadcast_if_small(
        materialize(members.select("doc_id", "links", "root")), lit(48)
    )


def _find_large_clusters(edges: DataFrame, min_size: int) -> DataFrame:
    """Return the cluster id (``family``) of each ``doc_id`` in a large connected component of ``edges``."""
    members = connected_components(edges.select("doc_id", "neighbour")).toDF(
        "doc_id", "family"
    )
    large_clusters = materialize(
        members.groupBy("family").count().filter(col("count") >= min_size)
    )
    return members.join(large_clusters, "family", "left_semi").unionByName(
        large_clusters.selectExpr("family", "family AS doc_id")
    )


def _select_representative_rows(tile: pa.Table, shingle_words: int) -> pa.Table:
    """Deduplicate by ``doc_id``, keeping a row whose text matches the sketch's digest."""
    ids = tile["doc_id"].to_numpy()
    if len(np.unique(ids)) == len(ids):
        return tile
    digests, _ = Shingles.of(tile["text"].combine_chunks(), shingle_words).digests()
    matching_rows = np.flatnonzero(digests == tile["digest"].to_numpy())
    return tile.take(matching_rows[np.unique(ids[matching_rows], return_index=True)[1]])


def _candidate_pairs(
    keys: np.ndarray, cells: np.ndarray, cluster_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs from different clusters that share a band key, across a tile's two cells or within its only cell."""
    low = np.flatnonzero(cells == cells.min())
    high = np.flatnonzero(cells == cells.max())
    is_candidate = np.zeros((len(low), len(high)), bool)
    for band in keys.T:
        is_candidate |= band[low, None] == band[high]
    is_candidate &= cluster_ids[low, None] != cluster_ids[high]
    left, right = np.nonzero(
        np.triu(is_candidate, 1) if cells.min() == cells.max() else is_candidate
    )
    return low[left], high[right]


def _summarize_links(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return each linked document's ``links`` count, including copies, and its component's label as ``neighbour``."""
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    link_counts = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    np.add.at(link_counts, src, tile["copies"].to_numpy()[dst])
    while np.any(labels[left] != labels[right]):
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    ids = tile["doc_id"].to_numpy()
    return pa.table(
        {"doc_id": ids, "links": link_counts, "neighbour": ids[labels]}
    ).filter(link_counts > 0)
