"""Exact top-k search by inner product, with norm-sorted vectors and SVD-rotated partial sums (Li et al., 2017).

Vectors are sorted by descending norm and partitioned into blocks. The first block gives each query a score threshold,
and a later block is searched only if the query's norm times the block's largest norm reaches it. Within a block, the
vectors are rotated onto their singular directions, so that the leading components dominate the inner product. Their
partial sum plus the Cauchy-Schwarz bound on the rest prunes most vectors, and only the remaining candidates are scored
exactly, in integer arithmetic.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.staging import broadcast_if_small, drops_its_steps, materialize
from riskloom.llm.words import ranges
from riskloom.operators.numbering import number_rows

BLOCK_COMPONENTS = 1 << 20
STRIP_QUERIES = 1024
VECTORS_PER_CHUNK = 1024
CANDIDATES_PER_BATCH = 4096
MAX_DIMENSIONS = 4096
MAX_NORM = 2.0**31
LEADING_ENERGY = 0.85
ROUNDING_TOLERANCE = 1e-9
NO_SCORE = np.iinfo(np.int64).min + 1
HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, or null if that is null, not finite or beyond 2^31."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < MAX_NORM, floor(scaled))

    return transform(vector, quantize_component)


@drops_its_steps
def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the ``k`` highest inner products for each query, or all of them if there are fewer vectors.

    Both DataFrames have a ``vec_id`` and an integer ``vector``. Returns ``query_id``, a one-based ``rank``, ``vec_id``
    and ``score``. Ties are broken by the smaller id.

    Rows without an id are skipped, as are vectors that are null, contain a null or have a norm large enough to
    overflow a score (2^31). Vectors with fewer dimensions, including empty ones, are zero-padded. Duplicate ids are
    resolved by keeping the lexicographically greatest vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, vectors = materialize(_get_valid_vectors(queries)), materialize(
        _get_valid_vectors(vectors)
    )
    (query_count, query_dims), (vector_count, vector_dims) = (
        df.agg(count("*"), F.max(size("vector"))).first() for df in (queries, vectors)
    )
    dimensions = max(query_dims or 1, vector_dims or 1)
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(f"Vectors may have at most {MAX_DIMENSIONS} components.")
    search = _BlockSearch(*_singular_directions(vectors, dimensions), k, exclude_own_id)

    block_rows = max(block_components // dimensions, k + 1)
    numbered = number_rows(vectors, [desc("length"), "vec_id"], "number")
    blocks = numbered.withColumn("block", expr(f"(number - 1) div {block_rows}")).drop(
        "number"
    )
    # Each block is replicated per query batch, so once every core has a batch, batches grow to the size of a block.
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_batches = max(
        1,
        min(num_cores, math.ceil(query_count / STRIP_QUERIES)),
        math.ceil(query_count / block_rows),
    )
    queries = queries.withColumn("batch", pmod(xxhash64("vec_id"), lit(num_batches)))

    def search_tiles(query_df: DataFrame, block_df: DataFrame) -> DataFrame:
        tiles = block_df.join(
            query_df.select("block", col("batch").alias("guests")).distinct(), "block"
        )
        grouped = query_df.groupBy("block", "batch").cogroup(
            tiles.groupBy("block", "guests")
        )
        return grouped.applyInArrow(
            lambda query_table, vector_table: search.tile(query_table, vector_table),
            HIT_SCHEMA,
        )

    initial_queries = queries.withColumns(
        {"block": lit(0).cast("bigint"), "floor": lit(NO_SCORE)}
    )
    hits = materialize(search_tiles(initial_queries, blocks.filter("block = 0")))
    if vector_count > block_rows:
        min_scores = hits.groupBy(col("query_id").alias("vec_id")).agg(
            F.min("score").alias("floor")
        )
        max_norms = materialize(
            blocks.groupBy("block").agg(F.max("length").alias("longest"))
        )
        query_block_pairs = (
            queries.join(min_scores, "vec_id")
            .withColumn(
                "block",
                explode(
                    sequence(
                        lit(1).cast("bigint"), lit((vector_count - 1) // block_rows)
                    )
                ),
            )
            .join(broadcast_if_small(max_norms, lit(48)), "block")
            .filter(
                col("length") * col("longest") * (1 + ROUNDING_TOLERANCE)
                >= col("floor")
            )
        )
        hits = hits.unionByName(
            search_tiles(query_block_pairs, blocks.filter("block > 0"))
        )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    non_null_df = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    ).dropna()
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = non_null_df.withColumn("length", sqrt(squared_norm)).filter(
        col("length") < MAX_NORM
    )
    return (
        valid_df.groupBy("vec_id")
        .agg(F.max(struct("vector", "length")).alias("kept"))
        .select("vec_id", "kept.*")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    flat_indices = ranges(
        np.arange(len(vectors)) * dimensions, pc.list_value_length(vectors).to_numpy()
    )
    matrix.ravel()[flat_indices] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _singular_directions(vectors: DataFrame, dimensions: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors, by descending singular value, and the number of leading components."""

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dimensions, dimensions))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], dimensions).astype(float)
            gram += matrix.T @ matrix
        flat_indices = np.flatnonzero(np.tril(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "value": gram.ravel()[flat_indices]}
        )

    partial_grams = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    gram_entries = (
        partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    lower_triangle = np.zeros((dimensions, dimensions))
    lower_triangle.ravel()[gram_entries["cell"].to_numpy()] = gram_entries[
        "value"
    ].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(lower_triangle)
    num_leading = (
        np.count_nonzero(
            np.cumsum(eigenvalues[::-1]) < LEADING_ENERGY * eigenvalues.sum()
        )
        + 1
    )
    return np.ascontiguousarray(eigenvectors[:, ::-1]), num_leading


@dataclass(frozen=True)
class _BlockSearch:
    """Top-k search of one block of vectors for one batch of queries."""

    rotation: np.ndarray
    leading: int
    k: int
    exclude_own_id: bool

    def tile(self, query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        vector_table = vector_table.sort_by(
            [("length", "descending"), ("vec_id", "ascending")]
        )
        block = self._prepared(vector_table)
        offsets = range(0, len(query_table), STRIP_QUERIES)
        return pa.concat_tables(
            self._scan(query_table.slice(offset, STRIP_QUERIES), block)
            for offset in offsets
        )

    def _scan(self, query_table: pa.Table, block: tuple[np.ndarray, ...]) -> pa.Table:
        query_ids, queries, query_norms, query_bounds = self._prepared(query_table)
        (ids, vectors, norms, bounds), min_scores = (
            block,
            query_table["floor"].to_numpy(),
        )
        best_scores = np.full((len(queries), self.k), NO_SCORE)
        best_ids = np.zeros((len(queries), self.k), np.int64)

        start = 0
        while start < len(vectors):
            stop = start + min(max(start, self.k + 1), VECTORS_PER_CHUNK)
            upper_bounds = query_norms * norms[start]
            thresholds = (
                np.maximum(min_scores, best_scores[:, -1])
                - ROUNDING_TOLERANCE * upper_bounds
            )
            active = np.flatnonzero(upper_bounds >= thresholds)
            if not len(active):
                break
            rows, columns = np.nonzero(
                query_bounds[active] @ bounds[start:stop].T >= thresholds[active, None]
            )
            rows, columns = active[rows], columns + start
            scores = np.empty(len(rows), np.int64)
            for offset in range(0, len(rows), CANDIDATES_PER_BATCH):
                batch = slice(offset, offset + CANDIDATES_PER_BATCH)
                scores[batch] = np.einsum(
                    "ij,ij->i", queries[rows[batch]], vectors[columns[batch]]
                )
            is_hit = scores >= np.maximum(min_scores, best_scores[:, -1])[rows]
            if self.exclude_own_id:
                is_hit &= query_ids[rows] != ids[columns]
            self._merge(
                best_scores,
                best_ids,
                rows[is_hit],
                scores[is_hit],
                ids[columns[is_hit]],
            )
            start = stop

        filled = np.nonzero(best_scores > NO_SCORE)
        return pa.table(
            {
                "query_id": query_ids[filled[0]],
                "vec_id": best_ids[filled],
                "score": best_scores[filled],
            }
        )

    def _prepared(self, table: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the ids, vectors, norms and bound vectors of a table.

        A bound vector holds the leading rotated components and the norm of the rest, so the inner product of two is
        an upper bound on the exact score.
        """
        vectors = _to_matrix(table["vector"], len(self.rotation))
        rotated = vectors.astype(float) @ self.rotation
        bounds = np.column_stack(
            [
                rotated[:, : self.leading],
                np.linalg.norm(rotated[:, self.leading :], axis=1),
            ]
        )
        return table["vec_id"].to_numpy(), vectors, table["length"].to_numpy(), bounds

    def _merge(
        self,
        best_scores,
        best_ids,
        rows: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        updated_rows = np.unique(rows)
        rows = np.concatenate([np.repeat(updated_rows, self.k), rows])
        scores = np.append(best_scores[updated_rows], scores)
        ids = np.append(best_ids[updated_rows], ids)
        order = np.lexsort((ids, -scores, rows))
        top_k = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(self.k)
        ]
        best_scores[updated_rows], best_ids[updated_rows] = scores[top_k], ids[top_k]
