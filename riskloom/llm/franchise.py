"""A parallel Gibbs sampler for the table counts of a hierarchical Pitman-Yor bigram model (Teh, 2006).

In the Chinese restaurant franchise, each context word has a restaurant whose customers are the tokens that follow it.
All restaurants share one parent, in which each of their tables is a customer. The parent's base distribution is
uniform over the vocabulary.

Bigrams are partitioned into shards of bounded size. A sweep samples a gamma variable per context and the parent's
distribution over words. Given those, the bigrams are independent, so all shards are resampled in parallel. The table
counts are then aggregated by word, and the parent is resampled. No task has to hold all the bigrams of a context,
however frequent the word.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.parcels import (
    Columns,
    compress,
    concat_columns,
    decompress,
    take_rows,
)
from riskloom.llm.seating import TableCountDistribution, sample_gamma
from riskloom.llm.staging import drops_its_steps, materialize
from riskloom.llm.token_blocks import Block, KeyedSums, split_block_columns
from riskloom.llm.words import distinct, mix, sizes_to_offsets

# Bigrams that occur more than once, stored as indices into a word list.
BIGRAM_DTYPE = np.dtype([("context", "<i8"), ("word", "<i8"), ("count", "<i8")])
# A singleton bigram always has exactly one table, so it is only counted: once for its context and once for its word.
WORD_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("count", "<i8"),
        ("lone_tables", "<i8"),
        ("lone_customers", "<i8"),
    ]
)
SHARD_SCHEMA = "address bigint, dishes binary, words binary"
SAMPLER_STATE_FIELDS = ("tables", "customers", "parent_tables")
RESTAURANT_DRAW, DISH_DRAW, PARENT_DRAW, PARENT_DISH_DRAW, WORD_SHARE_DRAW = range(5)


@dataclass(frozen=True)
class PitmanYorSettings:
    """Discount and strength of the context and parent processes, and the number of sweeps to run."""

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 10.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("Discounts must lie between 0 and 1.")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "Strengths and the number of samples must be positive, and the burn-in not negative."
            )

    def seeds(self, keys: np.ndarray, sweep: int, draw_type: int) -> np.ndarray:
        """Derive an independent seed per key for the given sweep and draw type."""
        return keys ^ mix(
            mix(np.array([self.seed]).view(np.uint64))
            + np.uint64(8 * sweep + draw_type)
        )


class ParentState(NamedTuple):
    """The parent restaurant's totals after a sweep. ``shares`` is the sum of its sampled, unnormalized word weights."""

    sweep: int
    tokens: float = 0
    vocabulary: float = 0
    customers: float = 0
    tables: float = 0
    shares: float = 0

    @property
    def name(self) -> str:
        return f"sweep_{self.sweep}"


def pair_keys(
    keys: np.ndarray, context_indices: np.ndarray, word_indices: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit key for each bigram, given as a pair of indices into the word ``keys``."""
    return mix(mix(keys)[context_indices] + keys[word_indices])


def _merge_shards(handed_in: pa.Table) -> pa.Table:
    """Merge several shards into one with a shared, deduplicated word list."""
    bigram_lists = [
        decompress(BIGRAM_DTYPE, [payload.as_py()]) for payload in handed_in["dishes"]
    ]
    word_lists = [
        decompress(WORD_DTYPE, [payload.as_py()]) for payload in handed_in["words"]
    ]
    word_offsets = sizes_to_offsets(
        np.array([len(words["key"]) for words in word_lists])
    )[:-1]
    index_shifts = np.repeat(
        word_offsets, [len(bigrams["count"]) for bigrams in bigram_lists]
    )
    unique_indices, inverse = distinct(
        keys := np.concatenate([words.pop("key") for words in word_lists])
    )
    words = {
        name: np.bincount(inverse, counts)
        for name, counts in concat_columns(word_lists).items()
    }
    words["key"] = keys[unique_indices]
    bigrams = concat_columns(bigram_lists)
    bigrams |= {
        field: inverse[bigrams[field] + index_shifts] for field in ("context", "word")
    }
    bigrams = compress(BIGRAM_DTYPE, take_rows(bigrams, np.argsort(bigrams["context"])))
    return pa.table(
        {
            "address": handed_in["address"][:1],
            "dishes": [bigrams],
            "words": [compress(WORD_DTYPE, words)],
        }
    )


@dataclass(frozen=True)
class Sampler:
    """Gibbs sampler over a fixed number of shards (``menus``). The state between sweeps is a few sums per word."""

    settings: PitmanYorSettings
    menus: int

    def summed_tables(self, prev_parents: list[ParentState], shard: Block) -> Columns:
        """Return a shard's bigram keys with ``tables`` summed over the sweeps that followed ``prev_parents``.

        Table counts are not stored; they are recomputed with the same seeds.
        """
        bigrams = shard.read("dishes", BIGRAM_DTYPE)
        keys = shard.read("words", WORD_DTYPE)["key"]
        tables = sum(
            self._draw_tables(shard, bigrams, keys, parent) for parent in prev_parents
        )
        bigram_keys = pair_keys(keys, bigrams["context"], bigrams["word"])
        return take_rows(
            {"key": bigram_keys, "tables": tables}, np.argsort(bigram_keys)
        )

    def word_states(self, sampled_parents: list[ParentState], shard: Block) -> Columns:
        """Return the words a shard owns, with their ``count`` and ``SAMPLER_STATE_FIELDS`` after each sampled sweep."""
        columns = {"key": shard.read("words", WORD_DTYPE)["key"]}
        for parent in sampled_parents:
            state = self.sums().read(shard, parent.name)
            columns |= {"count": state["count"]} | {
                f"{parent.name}_{name}": state[name] for name in SAMPLER_STATE_FIELDS
            }
        return take_rows(columns, state["owned"])

    def sums(self) -> KeyedSums:
        """Return the aggregation that sums per-word counts across shards."""
        return KeyedSums(
            ["count", "tables", "customers"],
            self.menus,
            self.menus,
            ["parent_tables"],
            elect=True,
        )

    def seat_restaurants(
        self, prev_parent: ParentState | None, shard: Block
    ) -> Columns:
        """Resample the table counts of a shard's bigrams, and sum them by context and by word."""
        bigrams = shard.read("dishes", BIGRAM_DTYPE)
        words = shard.read("words", WORD_DTYPE)
        if prev_parent is None:
            tables = np.floor(bigrams["count"] ** self.settings.discount)
        else:
            tables = self._draw_tables(shard, bigrams, words["key"], prev_parent)
        return words | {
            "tables": words["lone_tables"]
            + np.bincount(bigrams["context"], tables, len(words["key"])),
            "customers": words["lone_customers"]
            + np.bincount(bigrams["word"], tables, len(words["key"])),
        }

    def _draw_tables(
        self, shard: Block, bigrams: Columns, keys: np.ndarray, prev_parent: ParentState
    ) -> np.ndarray:
        settings = self.settings
        sweep = prev_parent.sweep + 1
        state = self.sums().read(shard, prev_parent.name) | {"key": keys}
        context_indices, word_indices = (
            np.flatnonzero(np.bincount(bigrams[field])) for field in ("context", "word")
        )
        context_weights = np.empty(len(keys))
        word_weights = np.empty(len(keys))
        shapes = (
            settings.strength / settings.discount + state["tables"][context_indices]
        )
        context_weights[context_indices] = settings.discount * sample_gamma(
            shapes, settings.seeds(keys[context_indices], sweep, RESTAURANT_DRAW)
        )
        # The parent's mass not assigned to any table is approximated by its mean, which is uniform over words.
        base_mass = (
            settings.parent_strength + settings.parent_discount * prev_parent.tables
        )
        word_weights[word_indices] = self._word_shares(
            take_rows(state, word_indices), prev_parent.sweep
        ) + base_mass / (prev_parent.vocabulary + 1)
        weights = (
            context_weights[bigrams["context"]]
            * word_weights[bigrams["word"]]
            / (prev_parent.shares + base_mass)
        )
        seeds = settings.seeds(
            pair_keys(keys, bigrams["context"], bigrams["word"]), sweep, DISH_DRAW
        )
        return TableCountDistribution(settings.discount).draw(
            bigrams["count"], np.log(weights), seeds
        )

    def seat_parent(
        self, prev_parent: ParentState | None, words: Columns
    ) -> tuple[Columns, list[float]]:
        """Resample the parent's table counts for ``words`` and return them with partial sums of the parent's totals."""
        settings = self.settings
        sweep = prev_parent.sweep + 1 if prev_parent else 0
        tables = np.minimum(words["customers"], 1)
        to_resample = np.flatnonzero(words["customers"] > 1)
        if prev_parent is not None:
            shape = np.array(
                [
                    settings.parent_strength / settings.parent_discount
                    + prev_parent.tables
                ]
            )
            gamma_sample = sample_gamma(
                shape, settings.seeds(np.zeros(1, np.uint64), sweep, PARENT_DRAW)
            )
            log_weights = np.repeat(
                np.log(
                    settings.parent_discount
                    * gamma_sample
                    / (prev_parent.vocabulary + 1)
                ),
                len(to_resample),
            )
            seeds = settings.seeds(words["key"][to_resample], sweep, PARENT_DISH_DRAW)
            tables[to_resample] = TableCountDistribution(settings.parent_discount).draw(
                words["customers"][to_resample], log_weights, seeds
            )
        word_weights = self._word_shares(words | {"parent_tables": tables}, sweep)
        word_stats = (
            words["count"],
            words["count"] > 0,
            words["customers"],
            tables,
            word_weights,
        )
        return {"parent_tables": tables}, [values.sum() for values in word_stats]

    def _word_shares(self, state: Columns, sweep: int) -> np.ndarray:
        """Sample the parent's unnormalized Dirichlet word weights as gamma variables. Unseen words get 0."""
        shapes = (
            state["customers"] - self.settings.parent_discount * state["parent_tables"]
        )
        seen = shapes > 0
        word_weights = np.zeros(len(shapes))
        word_weights[seen] = sample_gamma(
            shapes[seen],
            self.settings.seeds(state["key"][seen], sweep, WORD_SHARE_DRAW),
        )
        return word_weights


@drops_its_steps
def sample_seatings(
    sampler: Sampler, handed_in: DataFrame, by_pair: KeyedSums, by_word: KeyedSums
) -> tuple:
    """Merge the input shards by address, initialize sweep 0 with typical table counts, and run the Gibbs sweeps.

    ``handed_in`` follows ``SHARD_SCHEMA``. Returns the ``ParentState`` after each sampled sweep, and the model as two
    request DataFrames: each bigram's summed table counts for ``by_pair``, and each word's states for ``by_word``.
    """
    shards = materialize(
        handed_in.groupBy("address").applyInArrow(_merge_shards, SHARD_SCHEMA)
    )
    parents, states = [], {}
    for _ in range(sampler.settings.burn_in + sampler.settings.samples + 1):
        previous = parents[-1] if parents else None
        parts = split_block_columns(shards, "dishes", "words") | (
            {previous.name: states[previous.name]} if previous else {}
        )
        requests = sampler.sums().requests(
            partial(sampler.seat_restaurants, previous), parts
        )
        state, totals = sampler.sums().answer(
            requests, partial(sampler.seat_parent, previous)
        )
        parents.append(
            ParentState(len(parents), *(row.total for row in sorted(totals.collect())))
        )
        states[parents[-1].name] = state

    sampled_parents, previous = (
        parents[-sampler.settings.samples :],
        parents[-sampler.settings.samples - 1 : -1],
    )
    parts = split_block_columns(shards, "dishes", "words") | {
        parent.name: states[parent.name] for parent in previous
    }
    table_requests = by_pair.requests(
        partial(sampler.summed_tables, previous), parts, reply=False
    )
    parts = split_block_columns(shards, "words") | {
        parent.name: states[parent.name] for parent in sampled_parents
    }
    word_requests = by_word.requests(
        partial(sampler.word_states, sampled_parents), parts, reply=False
    )
    return sampled_parents, materialize(table_requests), materialize(word_requests)
