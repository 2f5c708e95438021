"""Document quality scoring with a Bradley-Terry model and a quantile threshold for filtering.

A document's strength is a linear function of features of its full text. The probability that one document is preferred
to another is the logistic function of their strength difference, so the model is fitted by logistic loss on the feature
differences of preference pairs. Strengths are only defined up to an additive constant, so the threshold is a quantile
of all documents' strengths.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, exp, lit, when

from riskloom.llm.samples import balanced_sample
from riskloom.llm.staging import drops_its_steps, limit_python_batches, materialize
from riskloom.llm.words import (
    Words,
    flat_bytes,
    gram_hashes,
    group_start_mask,
    text_slices,
)
from riskloom.operators.quantiles import rank_values, value_counts

KEEP_SCORE = 0.7
MAX_EXAMPLES = 10_000
PAIRS_PER_EXAMPLE = 8
L2_PENALTY = 1.0
STRENGTH_DECIMALS = 6
FEATURES = (
    *(
        "lower_case",
        "upper_case",
        "digits",
        "spaces",
        "line_breaks",
        "sentence_marks",
        "symbols",
    ),
    *(
        "letterless_words",
        "stuttered_words",
        "repeated_words",
        "most_repeated_word",
        "repeated_triples",
    ),
    *("word_length", "length"),
)
BYTE_KINDS = 7


@dataclass(frozen=True)
class Ranker:
    """A linear model of document strength on standardized features."""

    center: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, winners: np.ndarray, losers: np.ndarray
    ) -> "Ranker":
        """Fit on preference pairs given as winner and loser row indices. With no pairs, all strengths are 0."""
        if not len(winners):
            return cls(np.zeros(len(FEATURES)), np.zeros(len(FEATURES)))
        scale = np.where(features.std(axis=0) > 1e-9, features.std(axis=0), 1)
        differences = (features[winners] - features[losers]) / scale
        pair_weights = np.full(len(winners), len(features) / len(winners))
        return cls(
            features.mean(axis=0),
            fit_logistic(differences, pair_weights, L2_PENALTY) / scale,
        )

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Return the Bradley-Terry strength of each row."""
        return (
            ((features - self.center) * self.weights)
            .sum(axis=1)
            .round(STRENGTH_DECIMALS)
        )


@drops_its_steps
def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 42,
) -> DataFrame:
    """Train a ranker to prefer a ``quality`` of 1 over 0 in ``labels``, and score every text.

    Pairs are sampled from at most ``max_examples`` labelled documents. The threshold is the exact ``drop_share``
    quantile of all documents' strengths. ``drop_share`` defaults to the expected fraction of low-quality documents in
    the corpus, from a logistic regression of the labels on the strengths. Returns one row per input row: ``doc_id``,
    ``strength``, a ``score`` from 0 to 1 that equals 0.7 at the threshold, and ``predicted``, which is 1 at or above
    that score.

    A null text is scored as an empty one, and texts are never truncated. Documents tied with the lowest-scoring
    retained document are also retained. Unless both classes have examples, all documents tie. Labels that are null, not
    0 or 1, or have no matching document are ignored, and conflicting labels resolve to the lower value. Ids may be null
    or duplicated; every row is scored. Other columns are ignored.
    """
    if drop_share is not None and not 0 <= drop_share <= 1:
        raise ValueError("The share to drop must lie between 0 and 1.")
    limit_python_batches(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    features, is_positive, sample_weights = _sample_training_examples(
        texts, labels, max_examples, seed
    )
    ranker = Ranker.fit(features, *preference_pairs(is_positive, seed))
    strength = _apply_feature_udf(
        "double", lambda rows: pa.array(ranker.strengths(rows))
    )
    strengths = materialize(texts.select("doc_id", strength.alias("strength")))
    if drop_share is None:
        low_quality_prob = _low_quality_probability(
            ranker.strengths(features), is_positive, sample_weights
        )
        drop_share = strengths.agg(avg(low_quality_prob)).first()[0] or 0.0

    margin = col("strength") - _compute_drop_threshold(strengths, drop_share)
    score = KEEP_SCORE / (KEEP_SCORE + (1 - KEEP_SCORE) * exp(-margin))
    return strengths.withColumn("score", score).withColumn(
        "predicted", (col("score") >= KEEP_SCORE).cast("int")
    )


def preference_pairs(
    is_positive: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return winner and loser indices that pair each example with several random examples of the opposite class."""
    rows_by_class = [np.flatnonzero(is_positive), np.flatnonzero(~is_positive)]
    n_pairs = (
        PAIRS_PER_EXAMPLE * len(is_positive) if all(map(len, rows_by_class)) else 0
    )
    rng = np.random.default_rng(seed)
    winners, losers = (
        rng.permutation(np.resize(rows, n_pairs)) for rows in rows_by_class
    )
    return winners, losers


def fit_logistic(
    rows: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the ``w`` that minimizes the weighted sum of ``log(1 + exp(-row @ w))`` plus ``penalty * w @ w / 2``."""

    def loss(candidate: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, -rows @ candidate)
            + penalty * candidate @ candidate / 2
        )

    coefs = np.zeros(rows.shape[1])
    for _ in range(100):
        residuals = np.exp(-np.logaddexp(0, rows @ coefs))
        hessian = (
            rows.T * (sample_weights * residuals * (1 - residuals))
        ) @ rows + penalty * np.eye(len(coefs))
        step = np.linalg.solve(
            hessian, rows.T @ (sample_weights * residuals) - penalty * coefs
        )
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-9:
            break
    return coefs


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute the ``FEATURES`` of each text: byte-level and word-level ratios, followed by log lengths."""
    words, (data, offsets), n_texts = Words.of(texts), flat_bytes(texts), len(texts)
    kind_lookup = np.full(256, BYTE_KINDS - 1, np.uint8)
    byte_groups = (
        [*range(97, 123), *range(128, 256)],
        range(65, 91),
        range(48, 58),
        b" \t",
        b"\n\r",
        b".,",
    )
    for kind, values in enumerate(byte_groups):
        kind_lookup[list(values)] = kind
    kinds, sizes = kind_lookup[data], np.diff(offsets)
    byte_counts = np.bincount(
        np.repeat(np.arange(n_texts) * BYTE_KINDS, sizes) + kinds,
        minlength=n_texts * BYTE_KINDS,
    )

    hashes = words.hashes()
    text_ids = words.owners()
    remaining = words.remaining()
    has_no_letters = np.minimum.reduceat(kinds, words.starts) > 1
    is_adjacent_repeat = (remaining > 1) & (hashes == np.roll(hashes, -1))
    trigram_starts = np.flatnonzero(remaining >= 3)
    word_counts = [
        np.bincount(text_ids[has_no_letters], minlength=n_texts),
        np.bincount(text_ids[is_adjacent_repeat], minlength=n_texts),
        *_count_repeats(hashes, text_ids, n_texts),
        _count_repeats(
            gram_hashes(hashes, trigram_starts, 3), text_ids[trigram_starts], n_texts
        )[0],
    ]
    # Smooth short texts towards plain lower-case text, since a single capital or comma is weak evidence.
    byte_ratios = byte_counts.reshape(n_texts, BYTE_KINDS) / (sizes[:, None] + 30)
    byte_ratios[:, 0] += 30 / (sizes + 30)
    mean_word_length = (np.bincount(text_ids, words.sizes, n_texts) + 25) / (
        words.counts() + 5
    )
    word_ratios = np.array(word_counts).T / (words.counts()[:, None] + 5)
    return np.column_stack(
        [byte_ratios, word_ratios, np.log(mean_word_length), np.log1p(sizes)]
    )


def _count_repeats(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of items that duplicate an earlier one and the maximum repeats of any item."""
    keys = np.sort(
        text_ids.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16)
    )
    starts = np.flatnonzero(group_start_mask(keys))
    group_text_ids = (keys[starts] >> np.uint64(48)).astype(np.int64)
    repeats = np.diff(starts, append=len(keys)) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, group_text_ids, repeats)
    return np.bincount(group_text_ids, repeats, n_texts), max_repeats


def _apply_feature_udf(
    result_type: str, postprocess: Callable[[np.ndarray], pa.Array]
) -> Column:
    @arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return postprocess(
            np.concatenate([text_features(texts[rows]) for rows in text_slices(texts)])
        )

    return process_batch("text")


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return the features, positive-class mask and inverse sampling weights of a balanced sample of labelled texts."""
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sample = balanced_sample(
        materialize(valid_labels.join(texts, "doc_id", "left_semi")),
        "quality",
        max_examples,
        seed,
    )
    vector = _apply_feature_udf("array<double>", lambda rows: pa.array(list(rows)))
    examples = (
        texts.join(broadcast(sample), "doc_id")
        .select(*sample.columns, vector.alias("vector"))
        .groupBy(*sample.columns)
        .agg(F.min("vector").alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    is_positive = examples["quality"].to_numpy() == 1
    sample_weights = examples["class_size"].to_numpy() / np.where(
        is_positive, is_positive.sum(), (~is_positive).sum()
    )
    return (
        pc.list_flatten(examples["vector"]).to_numpy().reshape(-1, len(FEATURES)),
        is_positive,
        sample_weights,
    )


def _low_quality_probability(
    strengths: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> Column:
    """Return an expression for the probability of label 0 given a row's ``strength``."""
    if is_positive.all() or not is_positive.any():
        return lit(0.0)
    signed_features = (
        np.column_stack([strengths, np.ones(len(is_positive))])
        * np.where(is_positive, 1, -1)[:, None]
    )
    slope, intercept = map(
        float, fit_logistic(signed_features, sample_weights, L2_PENALTY / 100)
    )
    return 1 / (1 + exp(slope * col("strength") + intercept))


def _compute_drop_threshold(strengths: DataFrame, drop_share: float) -> float:
    """Return the strength midway between the bottom ``drop_share`` fraction of rows and the rest."""
    ranked = rank_values(
        value_counts(strengths.select(col("strength").alias("value")), []),
        [],
        STRENGTH_DECIMALS,
    )
    dropped = col("n_before") + col("n") <= F.round(col("n_group") * drop_share)
    lower, upper = ranked.agg(
        F.max(when(dropped, col("value"))), F.min(when(~dropped, col("value")))
    ).first()
    if lower is None:
        return upper or 0.0
    return lower + 1 if upper is None else (lower + upper) / 2
