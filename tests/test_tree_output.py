import tracemalloc

import numpy as np

from riskloom.learning.trees import Candidates, Level, Trees


def test_ensemble_scoring_has_bounded_peak_memory():
    levels = [
        Level(np.array([0]), np.ones(1), np.zeros(1)),
        Level.of_leaves(np.ones(2), np.array([0.0, 1.0])),
    ]
    trees = Trees.joined(
        [Trees.of_levels(Candidates.of([(0, 0.0), (0, 1.0)]), levels)] * 200
    )
    features = np.arange(30_000.0)[None] % 2
    tracemalloc.start()
    try:
        output = trees.output(features)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(output, 200 * features[0]) and peak_bytes < 10_000_000
