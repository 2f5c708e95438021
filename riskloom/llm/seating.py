"""Sampling routines for a Gibbs sampler over the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the number of tables per dish. The arrangements of ``c``
customers at ``t`` tables have total weight ``S(c, t)``, a generalized Stirling number, so the conditional probability
of ``t`` is proportional to ``S(c, t) * weight ** t`` (Teh, 2006; Buntine and Hutter, 2012). Sampling ``t`` reseats all
customers of a dish at once in O(sqrt(c)) time. All samples are deterministic functions of 64-bit seeds, so results are
reproducible across task retries and repartitioning.
"""

import numpy as np

from riskloom.llm.words import group_start_mask, mix, sizes_to_offsets, ranges

TABULATED_CUSTOMERS = 512
WINDOW_DEVIATIONS = 7
VALUES_PER_BATCH = 1 << 18


def sample_uniform(seeds: np.ndarray) -> np.ndarray:
    """Draw one uniform sample from the open interval (0, 1) per seed."""
    return ((mix(seeds) >> np.uint64(12)) + 0.5) / 2.0**52


def sample_gamma(shapes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Draw one gamma sample per shape and seed (Marsaglia and Tsang, 2000). Shapes must be positive."""
    samples, pending, state = (
        sample_uniform(seeds) ** (1 / shapes),
        np.arange(len(shapes)),
        mix(seeds),
    )
    while len(pending):
        u_radius, u_angle, u_accept = (
            sample_uniform(state + np.uint64(offset)) for offset in (1, 2, 3)
        )
        normal = np.sqrt(-2 * np.log(u_radius)) * np.cos(2 * np.pi * u_angle)
        scale = shapes[pending] + 2 / 3
        cube = np.maximum(1 + normal / np.sqrt(9 * scale), 1e-100) ** 3
        accepted = np.log(u_accept) < normal**2 / 2 + scale * (1 - cube + np.log(cube))
        samples[pending[accepted]] *= (scale * cube)[accepted]
        pending, state = pending[~accepted], mix(state[~accepted])
    return np.maximum(samples, np.finfo(float).tiny)


class TableCountDistribution:
    """The conditional distribution of the number of tables that serve a dish, for a discount between 0 and 1."""

    def __init__(self, discount: float):
        self._discount = discount
        self._tabulated = np.zeros((TABULATED_CUSTOMERS + 1, TABULATED_CUSTOMERS + 1))
        log_stirling = np.zeros(1)
        for customers in range(1, TABULATED_CUSTOMERS):
            log_existing_table = log_stirling + np.log(
                customers - discount * np.arange(1, customers + 1)
            )
            log_stirling = np.logaddexp(
                np.append(log_existing_table, -np.inf), np.append(-np.inf, log_stirling)
            )
            self._tabulated[customers + 1, 1 : customers + 1] = np.diff(log_stirling)
        # Beyond the lookup table, approximate the ratio from the saddle point of the generating function
        # (1 - (1 - z)^d)^t. That point depends only on the mean number of customers per table, so its height and
        # second-order term can be interpolated.
        grid = np.geomspace(1e-3, 45 / (1 - discount), 4096)
        saddle_point = -np.expm1(-grid)
        height = -np.expm1(-discount * grid)
        log_size = np.log(saddle_point * discount / height) + (1 - discount) * grid
        log_size_slope = np.exp(-grid) / saddle_point + 1 - discount / height
        log_variance = log_size + np.log(saddle_point * log_size_slope) + grid
        self._log_sizes = np.append(0, log_size)
        self._heights = np.append(0, height)
        self._second_order = np.append(
            0, (np.gradient(log_variance - np.log(height), log_size) - 3) / 2
        )

    def log_ratio(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return ``log(S(c, t + 1) / S(c, t))`` for ``1 <= t < c``."""
        ratios = self._tabulated[
            np.minimum(customers, TABULATED_CUSTOMERS),
            np.minimum(tables, TABULATED_CUSTOMERS),
        ]
        untabulated = np.flatnonzero(customers > TABULATED_CUSTOMERS)
        count = tables[untabulated]
        log_size = np.log(customers[untabulated] / tables[untabulated])
        height, term = (
            np.interp(log_size, self._log_sizes, curve)
            for curve in (self._heights, self._second_order)
        )
        # The second-order term vanishes when one table has nearly all customers, where the first-order term is exact.
        ratios[untabulated] = np.log(height / (self._discount * count)) + term * (
            1 - height
        ) / (1 + count * (1 - height))
        return ratios

    def draw(
        self, customers: np.ndarray, log_weights: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Sample the table count for each dish. Every dish must have at least two customers."""
        mode = self._mode(customers, log_weights)
        # The variance is at most the mean, so the probability mass outside this window is negligible.
        half_width = (WINDOW_DEVIATIONS * (np.sqrt(mode) + 1)).astype(np.int64)
        low = np.maximum(mode - half_width, 1)
        sizes = np.minimum(mode + half_width, customers) - low + 1
        samples = np.empty(len(customers), np.int64)
        batch_starts = np.flatnonzero(
            group_start_mask(np.cumsum(sizes) // VALUES_PER_BATCH)
        )
        for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
            size = sizes[batch]
            offsets = sizes_to_offsets(sizes[batch])
            prev_tables = np.maximum(ranges(low[batch], size) - 1, 1)
            log_ratios = self.log_ratio(
                np.repeat(customers[batch], size), prev_tables
            ) + np.repeat(log_weights[batch], size)
            log_probs = np.cumsum(log_ratios)
            cum_mass = np.append(
                0,
                np.cumsum(
                    np.exp(
                        log_probs
                        - np.repeat(
                            log_probs[offsets[:-1] + mode[batch] - low[batch]], size
                        )
                    )
                ),
            )
            target = cum_mass[offsets[:-1]] + sample_uniform(seeds[batch]) * np.diff(
                cum_mass[offsets]
            )
            samples[batch] = low[batch] + np.clip(
                np.searchsorted(cum_mass, target) - 1 - offsets[:-1], 0, size - 1
            )
        return samples

    def _mode(self, customers: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
        low = np.ones_like(customers)
        high = customers.copy()
        active = np.arange(len(customers))
        while len(active):
            middle = (low[active] + high[active]) // 2
            increasing = (
                self.log_ratio(customers[active], middle) + log_weights[active] > 0
            )
            low[active[increasing]], high[active[~increasing]] = (
                middle[increasing] + 1,
                middle[~increasing],
            )
            active = active[low[active] < high[active]]
        return low
