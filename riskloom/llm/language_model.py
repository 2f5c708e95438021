"""Document scoring with a hierarchical Pitman-Yor language model fitted on the whole corpus.

The corpus is materialized once as token blocks, its bigrams are counted, and ``franchise`` samples their Chinese
restaurant process (CRP) table assignments. Each block then looks up its own words and bigrams and scores its texts.
Nothing is pruned: the model includes every word and bigram in the training rows and stays distributed over the cluster.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from riskloom.llm.franchise import (
    BIGRAM_DTYPE,
    SHARD_SCHEMA,
    SAMPLER_STATE_FIELDS,
    WORD_DTYPE,
    ParentState,
    PitmanYorSettings,
    Sampler,
    pair_keys,
    sample_seatings,
)
from riskloom.llm.parcels import Columns, compress, take_rows
from riskloom.llm.staging import drops_its_steps, materialize
from riskloom.llm.token_blocks import (
    Block,
    KeyedSums,
    split_block_columns,
    map_blocks,
    token_blocks,
)
from riskloom.llm.words import distinct, sizes_to_offsets

BLOCK_TOKENS = 750_000
BLOCKS_PER_SHARD = 12
SMOOTHING_PSEUDOCOUNT = 0.1
SCORE_SCHEMA = (
    "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double, perplexity double"
)


class _CorpusAggregates(NamedTuple):
    """Corpus-wide aggregates that each block looks up: bigram counts, CRP table counts and per-word sampler state."""

    pairs: KeyedSums
    tables: KeyedSums
    words: KeyedSums


@drops_its_steps
def score_documents(
    documents: DataFrame,
    training: Column,
    settings: PitmanYorSettings = PitmanYorSettings(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Fit the model on the rows where ``training`` is true, and score the full text of every row.

    Tokens are words with A-Z lower-cased, identified by 64-bit hashes, plus one end-of-text token. Returns one row per
    input row: ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, ``score`` (the
    log10 probability, from predictive probabilities averaged over the posterior samples), ``perplexity``, and the
    baseline ``base_score``, the log10 probability under a unigram model with add-0.1 smoothing. All out-of-vocabulary
    words share one extra vocabulary entry.

    A null or empty text has only the end-of-text token, and texts are never truncated. A null ``training`` is treated
    as false, and without training rows every token has probability 1. Ids are passed through, so they may be null or
    duplicated, and duplicate rows are each counted. Other columns are ignored.
    """
    is_training = coalesce(training, lit(False)).alias("training")
    blocks = token_blocks(
        documents.select(col("doc_id").cast("bigint"), is_training, "text"),
        block_tokens,
    )
    n_blocks = max(1, blocks.count())
    sweeps = [
        ParentState(settings.burn_in + sample + 1) for sample in range(settings.samples)
    ]
    state_columns = [
        f"{sweep.name}_{name}" for sweep in sweeps for name in SAMPLER_STATE_FIELDS
    ]
    sums = _CorpusAggregates(
        KeyedSums(["count"], n_blocks, n_blocks, elect=True),
        KeyedSums(["tables"], math.ceil(n_blocks / 2), n_blocks),
        KeyedSums(["count", *state_columns], math.ceil(n_blocks / 4), n_blocks),
    )

    corpus = split_block_columns(blocks, "documents", "tokens", "words")
    corpus["pairs"], totals = sums.pairs.answer(
        sums.pairs.requests(_count_pairs, corpus), _count_repeated_pairs
    )
    n_repeated_pairs = sum(row.total for row in totals.collect())
    sampler = Sampler(
        settings,
        math.ceil(max(n_blocks / BLOCKS_PER_SHARD, n_repeated_pairs / block_tokens)),
    )
    shard_counts = map_blocks(
        partial(_emit_shard_counts, sums, sampler.menus), SHARD_SCHEMA, corpus
    )
    sampled, pair_tables, word_states = sample_seatings(
        sampler, shard_counts, sums.tables, sums.words
    )
    corpus["tables"] = _look_up_table_counts(sums, corpus, pair_tables)
    word_requests = sums.words.requests(
        lambda block: block.read("words"), split_block_columns(blocks, "words")
    )
    corpus["seatings"], _ = sums.words.answer(word_requests.union(word_states))
    return map_blocks(
        partial(_score_block, settings, sums, sampled), SCORE_SCHEMA, corpus
    )


@drops_its_steps
def _look_up_table_counts(
    sums: _CorpusAggregates, corpus: dict[str, DataFrame], pair_tables: DataFrame
) -> DataFrame:
    """Look up the CRP table counts of each block's repeated bigrams.

    The requests are large, so they are materialized first to avoid holding their shuffle data and the blocks' at once.
    """
    requests = materialize(sums.tables.requests(partial(_repeated_pairs, sums), corpus))
    return sums.tables.answer(requests.union(pair_tables))[0]


def _pairs(block: Block) -> tuple[Columns, np.ndarray]:
    """Return a block's distinct bigrams sorted by key, and the bigram index of each token.

    An end-of-text token also serves as the initial context of the next text.
    """
    words = block.read("tokens")["word"]
    contexts = np.roll(words, 1)
    keys = pair_keys(block.read("words")["key"], contexts, words)
    unique_rows, pair_ids = distinct(keys)
    return (
        take_rows({"key": keys, "context": contexts, "word": words}, unique_rows),
        pair_ids,
    )


def _training_token_mask(block: Block) -> np.ndarray:
    documents = block.read("documents")
    return np.repeat(documents["training"], documents["length"])


def _count_pairs(block: Block) -> Columns:
    pairs, pair_ids = _pairs(block)
    return {
        "key": pairs["key"],
        "count": np.bincount(
            pair_ids[_training_token_mask(block)], minlength=len(pairs["key"])
        ),
    }


def _count_repeated_pairs(pairs: Columns) -> tuple[Columns, list[float]]:
    return {}, [np.count_nonzero(pairs["count"] > 1)]


def _emit_shard_counts(sums: _CorpusAggregates, menus: int, block: Block) -> pa.Table:
    """Emit a block's word counts and the repeated bigrams it owns, addressed to its sampler shard."""
    (pairs, pair_ids), totals, keys = (
        _pairs(block),
        sums.pairs.read(block, "pairs"),
        block.read("words")["key"],
    )
    singletons = take_rows(
        pairs, np.flatnonzero(totals["owned"] & (totals["count"] == 1))
    )
    words = {
        "key": keys,
        "count": np.bincount(
            pairs["word"][pair_ids[_training_token_mask(block)]], minlength=len(keys)
        ),
        "lone_tables": np.bincount(singletons["context"], minlength=len(keys)),
        "lone_customers": np.bincount(singletons["word"], minlength=len(keys)),
    }
    bigrams = compress(
        BIGRAM_DTYPE,
        take_rows(
            pairs | totals, np.flatnonzero(totals["owned"] & (totals["count"] > 1))
        ),
    )
    return pa.table(
        {
            "address": [block.address % menus],
            "dishes": [bigrams],
            "words": [compress(WORD_DTYPE, words)],
        }
    )


def _repeated_pairs(sums: _CorpusAggregates, block: Block) -> Columns:
    return {
        "key": _pairs(block)[0]["key"].compress(
            sums.pairs.read(block, "pairs")["count"] > 1
        )
    }


def _score_block(
    settings: PitmanYorSettings,
    sums: _CorpusAggregates,
    sampled: list[ParentState],
    block: Block,
) -> pa.Table:
    documents = block.read("documents")
    words = sums.words.read(block, "seatings")
    (pairs, pair_ids), pair_counts = (
        _pairs(block),
        sums.pairs.read(block, "pairs")["count"],
    )
    mean_tables = np.minimum(pair_counts, 1.0)
    mean_tables[pair_counts > 1] = sums.tables.read(block, "tables")["tables"] / len(
        sampled
    )
    mass = pair_counts - settings.discount * mean_tables
    for parent in sampled:
        tables, parent_counts, parent_tables = (
            words[f"{parent.name}_{name}"] for name in SAMPLER_STATE_FIELDS
        )
        uniform_mass = (
            settings.parent_strength + settings.parent_discount * parent.tables
        ) / (parent.vocabulary + 1)
        discounted_counts = parent_counts - settings.parent_discount * parent_tables
        parent_probs = (discounted_counts + uniform_mass) / (
            settings.parent_strength + parent.customers
        )
        backoff_weights = (settings.strength + settings.discount * tables) / len(
            sampled
        )
        mass += backoff_weights[pairs["context"]] * parent_probs[pairs["word"]]

    def sum_by_document(pair_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            pair_values[pair_ids], sizes_to_offsets(documents["length"])[:-1]
        )

    # Every token is the context of exactly one other, so a word's context count equals its unigram count.
    counts = words["count"]
    train_tokens = sampled[0].tokens
    vocab_size = sampled[0].vocabulary
    scores = sum_by_document(
        np.log10(mass / (settings.strength + counts)[pairs["context"]])
    )
    baseline = np.log10(
        (counts + SMOOTHING_PSEUDOCOUNT)
        / (train_tokens + SMOOTHING_PSEUDOCOUNT * (vocab_size + 1))
    )
    return pa.table(
        {
            "doc_id": pa.array(documents["doc_id"], mask=~documents["has_id"]),
            "training": documents["training"],
            "n_tokens": documents["length"],
            "n_known": sum_by_document(np.minimum(counts, 1)[pairs["word"]]),
            "train_tokens": np.full(len(scores), int(train_tokens)),
            "base_score": sum_by_document(baseline[pairs["word"]]),
            "score": scores,
            "perplexity": 10 ** (-scores / documents["length"]),
        }
    )
