"""Partition the candidate pairs of a similarity join into bounded-size tiles without enumerating the pairs.

Documents that share a band key form an LSH bucket. They are sorted so that similar documents are adjacent, then split
into cells. A tile is a pair of cells, keyed by ``low_cell`` and ``high_cell``, so each document pair belongs to exactly
one tile. A document is replicated only to the tiles that may contain its candidates.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
)

from riskloom.llm.staging import broadcast_if_small, drops_its_steps, materialize
from riskloom.operators.numbering import number_rows

SHINGLES_PER_DOCUMENT = 1024
CELLS_PER_LIST = 1024


class Candidates(NamedTuple):
    """The ``members`` of all non-singleton buckets, and their ``documents`` with the sort keys for cell assignment."""

    members: DataFrame
    documents: DataFrame


@drops_its_steps
def find_candidates(sketches: DataFrame) -> Candidates:
    """Find the documents that share an LSH bucket and compute their sort keys.

    ``sketches`` has one row per ``doc_id`` with its ``bands``, ``digest``, ``copies`` and number of ``shingles``.
    The sort order follows the smallest id within two hops between buckets. It affects the number of tiles, but not
    which matches are found.
    """
    bands_df = sketches.select("doc_id", explode("bands").alias("band"))
    buckets_df = bands_df.groupBy("band").agg(
        F.min("doc_id").alias("leader"), count("*").alias("bucket_size")
    )
    members_df = materialize(
        bands_df.join(
            broadcast_if_small(
                materialize(buckets_df.filter("bucket_size > 1")), lit(56)
            ),
            "band",
        )
    )
    first_hop_df = materialize(
        members_df.groupBy("doc_id").agg(
            F.min("leader").alias("home"), F.max("bucket_size").alias("crowd")
        )
    )
    second_hop_df = first_hop_df.select(
        col("doc_id").alias("home"), col("home").alias("region")
    )
    documents = first_hop_df.join(second_hop_df, "home").join(
        sketches.select("doc_id", "digest", "copies", "shingles"), "doc_id"
    )
    return Candidates(members_df.select("band", "doc_id"), materialize(documents))


@drops_its_steps
def all_visits(
    candidates: Candidates, cell_documents: int, families: DataFrame | None = None
) -> DataFrame:
    """Return one row per document and tile that it is assigned to.

    ``families`` maps some ``doc_id``s to a ``family``, a cluster identified by the id of one of its members. Documents
    in the same family need not be compared. If they still share a tile, the ``kin`` column identifies them: two
    documents have the same ``kin`` exactly when they are in the same family.
    """
    if families is None:
        documents = candidates.documents.withColumn("family", lit(None).cast("bigint"))
    else:
        documents = materialize(candidates.documents.join(families, "doc_id", "left"))
    cells_df = _assign_cells(documents, ["family", "region", "home"], cell_documents)
    member_cells_df = candidates.members.join(
        broadcast_if_small(cells_df.select("doc_id", "cell", "family"), lit(56)),
        "doc_id",
    )

    # Shuffle each bucket's cells as bounded-size arrays, and merge each document's arrays before exploding them.
    cell_groups = member_cells_df.groupBy(
        "band",
        col("family").alias("kin"),
        floor(col("cell") / CELLS_PER_LIST).alias("list"),
    )
    candidate_cells_df = (
        member_cells_df.join(
            materialize(
                cell_groups.agg(sort_array(collect_set("cell")).alias("others"))
            ),
            "band",
        )
        .filter("coalesce(family != kin, true)")
        .groupBy("doc_id", "list")
        .agg(explode(array_distinct(flatten(collect_set("others")))).alias("other"))
    )
    return materialize(
        _assign_tiles(candidate_cells_df.join(cells_df, "doc_id"), col("other"))
    )


def assign_adjacent_tiles(documents: DataFrame, cell_documents: int) -> DataFrame:
    """Like ``all_visits`` for a subset of candidates, but pair each cell only with itself and the two adjacent cells."""
    cells_df = _assign_cells(documents, ["region", "home"], cell_documents).withColumn(
        "family", lit(None).cast("bigint")
    )
    return materialize(
        _assign_tiles(
            cells_df.withColumn("step", explode(lit([-1, 0, 1]))),
            col("cell") + col("step"),
        )
    )


def _assign_cells(
    documents: DataFrame, sort_cols: list[str], cell_documents: int
) -> DataFrame:
    """Assign each document to a ``cell``. Long documents take up multiple slots, based on their shingle count."""
    slot = explode(sequence(lit(1), ceil(col("shingles") / SHINGLES_PER_DOCUMENT)))
    numbered_df = number_rows(
        documents.withColumn("seat", slot), [*sort_cols, "doc_id", "seat"], "number"
    ).filter("seat = 1")
    return numbered_df.withColumn("cell", expr(f"(number - 1) div {cell_documents:d}"))


def _assign_tiles(documents: DataFrame, other_cell: Column) -> DataFrame:
    tile_cols = [
        least("cell", other_cell).alias("low_cell"),
        greatest("cell", other_cell).alias("high_cell"),
    ]
    return documents.select(
        "doc_id",
        "digest",
        "copies",
        "cell",
        coalesce("family", "doc_id").alias("kin"),
        *tile_cols,
    )
