"""Decision trees stored as flat arrays for broadcasting and traversal inside tasks."""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

NO_SPLIT = -1
TRAVERSAL_BATCH_CELLS = 16_384
TRAVERSAL_BATCH_PATIENTS = 2_048


class Candidates(NamedTuple):
    """Split candidates: each term's distinct values, stored as ``counts`` thresholds starting at offset ``firsts``.

    A patient's bin (cell) for a term is the index of the candidate matching their value, so a candidate sends left all
    bins up to and including its own. Trees break ties by taking the first candidate, which is a value from their own
    training rows. All folds can therefore share the candidates without leakage from held-out patients.
    """

    term: np.ndarray
    threshold: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, values: Sequence[tuple[int, float]]) -> "Candidates":
        """Build candidates from distinct (term index, value) pairs."""
        term, threshold = map(np.array, zip(*sorted(values)))
        counts = np.bincount(term)
        return cls(term, threshold, counts.cumsum() - counts, counts)

    def cells(self, inputs: np.ndarray) -> np.ndarray:
        """Map inputs to bin indices. Both arrays have shape (terms, patients)."""
        per_term = zip(self.firsts, np.split(self.threshold, self.firsts[1:]), inputs)
        bins = [
            offset + thresholds.searchsorted(values)
            for offset, thresholds, values in per_term
        ]
        return np.array(bins, np.min_scalar_type(len(self.term)))

    def sums_going_left(self, histograms: np.ndarray) -> np.ndarray:
        """Compute each candidate's left-child sums from the per-bin sums along the last axis."""
        per_term = np.split(histograms, self.firsts[1:], axis=-1)
        return np.concatenate(
            [histogram.cumsum(axis=-1) for histogram in per_term], axis=-1
        )


class Level(NamedTuple):
    """The nodes at one depth of a tree. The next level has two children per split node, in the same order."""

    split: np.ndarray
    cover: np.ndarray
    value: np.ndarray

    @classmethod
    def of_leaves(cls, cover: np.ndarray, value: np.ndarray) -> "Level":
        """Create a level containing only leaf nodes."""
        return cls(np.full(len(cover), NO_SPLIT), cover, value)


class Trees(NamedTuple):
    """An ensemble with one array entry per node. Its output is ``offset + sum(leaf values) / divisor``.

    A patient goes left if the input ``term`` is at most ``threshold``. A leaf is its own left and right child, and
    ``cover`` is the training weight that reached a node.
    """

    roots: np.ndarray
    term: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    offset: float = 0.0
    divisor: int = 1

    @classmethod
    def of_levels(cls, candidates: Candidates, levels: Sequence[Level]) -> "Trees":
        """Build a single tree from its levels."""
        split, cover, value = map(np.concatenate, zip(*levels))
        is_split = split != NO_SPLIT
        left = np.where(
            is_split, 2 * is_split.cumsum() - 1, np.arange(len(split))
        ).astype(np.int32)
        term = candidates.term[split].astype(np.int32)
        threshold = np.where(is_split, candidates.threshold[split], np.inf)
        return cls(
            np.zeros(1, np.int32), term, threshold, left, left + is_split, cover, value
        )

    @classmethod
    def joined(cls, ensembles: Sequence["Trees"]) -> "Trees":
        """Concatenate the trees of several ensembles into one ensemble."""
        shifted, start = [], 0
        for trees in ensembles:
            shifted.append(
                trees._replace(
                    roots=trees.roots + start,
                    left=trees.left + start,
                    right=trees.right + start,
                )
            )
            start += len(trees.term)
        *arrays, _, _ = zip(*shifted)
        return cls(*map(np.concatenate, arrays))

    def leaf_values(self, inputs: np.ndarray) -> np.ndarray:
        """Return leaf values of shape (trees, patients) for inputs of shape (terms, patients)."""
        n_patients = inputs.shape[1]
        patient_idx = np.arange(n_patients)
        children = np.column_stack([self.left, self.right]).astype(np.intp).ravel()
        batch_size = max(1, TRAVERSAL_BATCH_CELLS // n_patients)
        flat_inputs = inputs.ravel()
        row_offsets = self.term * np.intp(n_patients)
        values = []
        for start in range(0, len(self.roots), batch_size):
            node = np.repeat(
                self.roots[start : start + batch_size, None], n_patients, axis=1
            )
            prev_node = None
            while not np.array_equal(node, prev_node):
                goes_right = flat_inputs.take(
                    row_offsets.take(node) + patient_idx
                ) > self.threshold.take(node)
                node, prev_node = children.take(node + node + goes_right), node
            values.append(self.value.take(node))
        return np.vstack(values)

    def output(self, inputs: np.ndarray) -> np.ndarray:
        """Compute the ensemble's output for each patient."""
        batches = np.array_split(
            inputs, math.ceil(inputs.shape[1] / TRAVERSAL_BATCH_PATIENTS), axis=1
        )
        return (
            self.offset
            + np.concatenate([self.leaf_values(batch).sum(axis=0) for batch in batches])
            / self.divisor
        )


def pack_bits(masks: Iterable[np.ndarray], size: int) -> np.ndarray:
    """Pack up to eight boolean arrays into one byte per element, most significant bit first."""
    packed = np.zeros(size, np.uint8)
    for mask in masks:
        packed += packed
        packed += mask.view(np.uint8)
    return packed
