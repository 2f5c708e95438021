"""Substring deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues such that any two positions reach covered residues after the
same number of steps, fewer than the period. Two identical word windows therefore contain, at the same offset, a shorter
anchor that starts at a covered position in both. Only those anchors are hashed and shuffled: 4 in 13 positions by
default. Each duplicate anchor is extended in both directions to every full window that contains it, and identical
windows are the matches. Grouping the windows, rather than extending pairs of occurrences, finds every match with
linear work even if a third of the corpus shares a passage.
"""

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from riskloom.llm.parcels import (
    PACKET_SCHEMA,
    Columns,
    ShuffleRouter,
    coalesce_batches,
    take_rows,
)
from riskloom.llm.staging import (
    drops_its_steps,
    limit_python_batches,
    materialize,
    total_text_bytes,
    with_joined_fields,
)
from riskloom.llm.words import (
    MIX_MULTIPLIERS,
    Words,
    binary_array,
    flat_bytes,
    gram_hashes,
    group_start_mask,
    list_array,
    mix,
    sizes_to_offsets,
    ranges,
    split_batches,
    text_slices,
)

RECORDS_PER_GROUP = 500_000
BYTES_PER_ANCHOR = 20
LOCATION_FIELDS = (("doc_id", "<i8"), ("position", "<i4"))
OCCURRENCE_FIELDS = (
    ("key", "<u8"),
    ("check", "<u4"),
    *LOCATION_FIELDS,
    ("flagged", "?"),
)
OUTPUT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>"


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover every residue modulo ``period`` (at most 32)."""
    if not 1 <= period <= 32:
        raise ValueError("The period must be between 1 and 32.")
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in itertools.combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


@drops_its_steps
def remove_repeated_substrings(
    documents: DataFrame,
    window: int = 20,
    period: int = 13,
    records_per_group: int = RECORDS_PER_GROUP,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the input.

    Occurrences are ordered by ``doc_id``, then by position. Returns every row with its deduplicated ``text``, plus
    ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based word indices, end exclusive). Words are removed with
    their trailing whitespace; all other bytes are preserved. Windows are compared by 96-bit hashes.

    A null text stays null and has no words, and long texts are searched without truncation. Rows with a null ``doc_id``
    are excluded from matching and left unchanged. Rows that share a ``doc_id`` are not ordered relative to each other,
    and a window removed from one is removed from all. Other columns are preserved unless an output has the same name.
    """
    if period > window:
        raise ValueError("The period cannot be longer than the window.")
    cover = difference_cover(period)
    anchor_length = window - period + 1
    limit_python_batches(documents.sparkSession)
    texts_df = documents.select(col("doc_id").cast("bigint"), "text").dropna()
    num_groups = max(
        1, math.ceil(total_text_bytes(texts_df) / BYTES_PER_ANCHOR / records_per_group)
    )

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        covered = np.isin(np.arange(period), cover)[ranges(0, words.counts()) % period]
        starts = np.flatnonzero(covered & (words.remaining() >= anchor_length))
        keys = gram_hashes(words.hashes(), starts, anchor_length)
        return _build_occurrences(batch, words, starts, keys, np.zeros_like(keys))

    def extend_anchors(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        anchor_starts, doc_indices = _to_batch_word_indices(
            words, batch["positions"], anchor_length
        )
        is_candidate = _coverage_mask(
            np.maximum(anchor_starts - period + 1, words.offsets[doc_indices]),
            anchor_starts + 1,
            len(words.starts),
        )
        starts = np.flatnonzero(is_candidate & (words.remaining() >= window))
        hashes = words.hashes()
        keys, checksums = (
            gram_hashes(hashes, starts, window, multiplier)
            for multiplier in MIX_MULTIPLIERS
        )
        return _build_occurrences(batch, words, starts, keys, checksums)

    shared_anchors_df = _find_duplicate_positions(
        texts_df, extract_anchors, num_groups, records_per_group, with_first=True
    )
    candidates_df = texts_df.join(shared_anchors_df, "doc_id")
    duplicates_df = _find_duplicate_positions(
        candidates_df, extend_anchors, num_groups, records_per_group, with_first=False
    )

    @arrow_udf(OUTPUT_SCHEMA)
    def remove_windows(text: pa.Array, starts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(text[rows], starts[rows], window)
                for rows in text_slices(text)
            ]
        )

    def build_outputs(text: Column) -> Column:
        return remove_windows(text, col("positions"))

    return with_joined_fields(
        documents,
        duplicates_df,
        build_outputs,
        "text",
        "n_words",
        "n_removed",
        "removed_spans",
    )


def _find_duplicate_positions(
    texts_df: DataFrame,
    extract_occurrences,
    num_groups: int,
    records_per_group: int,
    with_first: bool,
) -> DataFrame:
    """Return the ``positions`` of duplicate keys per document, including first occurrences if ``with_first`` is set.

    Each task flags its local duplicates first and shuffles only the first occurrence of a key to that key's group. The
    rest are already flagged and are partitioned by location instead, so hot keys do not cause skew.
    """
    key_router = ShuffleRouter(OCCURRENCE_FIELDS, num_groups)
    doc_router = ShuffleRouter(LOCATION_FIELDS, num_groups)

    def partition_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for occurrences in coalesce_batches(
            map(extract_occurrences, split_batches(batches)), "key", records_per_group
        ):
            occurrences, is_first = _flag_duplicates(occurrences, with_first)
            location_hash = mix(
                mix(occurrences["doc_id"].view(np.uint64))
                + occurrences["position"].astype(np.uint64)
            )
            yield from key_router.pack(
                key_router.address_of(
                    np.where(is_first, occurrences["key"], location_hash)
                ),
                occurrences,
            ).to_batches()

    def find_duplicates(packets: pa.Table) -> pa.Table:
        occurrences, _ = _flag_duplicates(key_router.unpack(packets), with_first)
        duplicates = take_rows(occurrences, occurrences["flagged"])
        return doc_router.pack(
            doc_router.address_of(mix(duplicates["doc_id"].view(np.uint64))), duplicates
        )

    def collect_positions(packets: pa.Table) -> pa.Table:
        locations = doc_router.unpack(packets)
        locations = take_rows(
            locations, np.lexsort((locations["position"], locations["doc_id"]))
        )
        starts = np.flatnonzero(group_start_mask(locations["doc_id"]))
        positions = list_array(
            np.append(starts, len(locations["position"])), locations["position"]
        )
        return pa.table({"doc_id": locations["doc_id"][starts], "positions": positions})

    # Routing depends on row order, so sort within partitions to keep task retries deterministic.
    occurrence_packets_df = texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        partition_occurrences, PACKET_SCHEMA
    )
    duplicate_packets_df = (
        key_router.deliver(occurrence_packets_df)
        .groupBy("address")
        .applyInArrow(find_duplicates, PACKET_SCHEMA)
    )
    grouped = doc_router.deliver(duplicate_packets_df).groupBy("address")
    return materialize(
        grouped.applyInArrow(collect_positions, "doc_id bigint, positions array<int>")
    )


def _flag_duplicates(
    occurrences: Columns, with_first: bool
) -> tuple[Columns, np.ndarray]:
    """Return the occurrences sorted by key with duplicates flagged, and a mask of each key's first occurrence.

    Occurrences of the same key at the same location count once.
    """
    order = np.argsort(occurrences["key"])
    is_unique = group_start_mask(occurrences["key"][order])
    is_unique[:-1] &= is_unique[1:]
    tied = order[~is_unique]
    order[~is_unique] = tied[
        np.lexsort(
            [occurrences[name][tied] for name in ("position", "doc_id", "check", "key")]
        )
    ]
    occurrences = take_rows(occurrences, order)
    occurrences = take_rows(
        occurrences,
        group_start_mask(
            occurrences["key"],
            occurrences["check"],
            occurrences["doc_id"],
            occurrences["position"],
        ),
    )
    is_first = group_start_mask(occurrences["key"], occurrences["check"])
    occurrences["flagged"] |= ~is_first
    if with_first:
        occurrences["flagged"][:-1] |= ~is_first[1:]
    return occurrences, is_first


def _build_occurrences(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, keys, checksums
) -> Columns:
    doc_indices = words.owners()[starts]
    return {
        "key": keys,
        "check": checksums.astype(np.uint32),
        "doc_id": batch["doc_id"].to_numpy()[doc_indices],
        "position": (starts - words.offsets[doc_indices]).astype(np.int32),
        "flagged": np.zeros(len(starts), bool),
    }


def _to_batch_word_indices(
    words: Words, positions: pa.Array, span_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return batch-level word and document indices for the positions with at least ``span_length`` words remaining."""
    doc_indices = np.repeat(
        np.arange(len(positions)),
        pc.list_value_length(positions).fill_null(0).to_numpy(),
    )
    word_indices = words.offsets[doc_indices] + positions.flatten().to_numpy()
    in_bounds = word_indices + span_length <= words.offsets[doc_indices + 1]
    return word_indices[in_bounds], doc_indices[in_bounds]


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any ``[start, end)`` interval."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _remove_spans(texts: pa.Array, window_starts: pa.Array, window: int) -> pa.Array:
    words, (data, text_offsets) = Words.of(texts), flat_bytes(texts)
    starts, _ = _to_batch_word_indices(words, window_starts, window)
    removed = np.flatnonzero(_coverage_mask(starts, starts + window, len(words.starts)))
    doc_indices = words.owners()[removed]
    run_starts = np.flatnonzero(
        group_start_mask(removed - np.arange(len(removed)), doc_indices)
    )
    span_starts = removed[run_starts]
    span_docs = doc_indices[run_starts]
    span_ends = span_starts + np.diff(run_starts, append=len(removed))

    span_bytes = (
        np.minimum(
            np.append(words.starts, len(data))[span_ends], text_offsets[span_docs + 1]
        )
        - words.starts[span_starts]
    )
    span_offsets = np.searchsorted(span_docs, np.arange(len(texts) + 1))
    deduped_data = np.delete(data, ranges(words.starts[span_starts], span_bytes))
    deduped_texts = binary_array(
        deduped_data, text_offsets - sizes_to_offsets(span_bytes)[span_offsets]
    )
    span_bounds = [
        (bound - words.offsets[span_docs]).astype(np.int32)
        for bound in (span_starts, span_ends)
    ]
    fields = {
        "text": pc.if_else(
            texts.is_valid(), deduped_texts.cast(pa.binary()).view(pa.string()), None
        ),
        "n_words": words.counts(),
        "n_removed": np.bincount(doc_indices, minlength=len(texts)),
        "removed_spans": list_array(
            span_offsets, pa.StructArray.from_arrays(span_bounds, ["start", "end"])
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
