"""Synthetic binned patient data and a spy that counts the tree learners' histogram updates."""

from types import SimpleNamespace

import numpy as np

from riskloom.learning.training_set import BinnedBlock
from riskloom.learning.trees import Candidates


def make_binned_patients(count: int) -> tuple[Candidates, BinnedBlock]:
    """Generate patients in fold 2 with one numeric feature and two one-hot encoded features of 12 levels each."""
    rng = np.random.default_rng(5)
    indicators = [
        np.arange(12)[:, None] == rng.integers(12, size=count) for _ in range(2)
    ]
    inputs = np.vstack([rng.integers(200, size=count), *indicators]).astype(float)
    label = (rng.random(count) < 0.2 + 0.6 * (inputs[0] > 170)).astype(np.uint8)
    candidates = Candidates.of(
        [
            (term, value)
            for term, values in enumerate(inputs)
            for value in np.unique(values)
        ]
    )
    return candidates, BinnedBlock(
        label, np.full(count, 2), np.arange(1, count + 1), candidates.cells(inputs)
    )


def spy_on_histogram_updates(monkeypatch) -> list[int]:
    """Patch ``np.add.at`` and return a list that records the size of each subsequent histogram update."""
    add_at, sizes = np.add.at, []

    def add_at_spy(histogram, indices, values):
        sizes.append(len(indices))
        add_at(histogram, indices, values)

    monkeypatch.setattr(np, "add", SimpleNamespace(at=add_at_spy))
    return sizes
