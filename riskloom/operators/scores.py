"""Exact classifier metrics from score counts.

Stored probabilities have six decimal places, so ``count_scores`` reduces a group of any size to at most 1,000,001 rows,
with partial aggregation before the shuffle. All windows run over those counts, never over raw predictions.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    sequence,
    try_divide,
    when,
)
from pyspark.sql.window import WindowSpec

from riskloom.functions.classification import RATES, confusion_rates
from riskloom.functions.numbers import MILLION, ratio_or_zero, total

METRICS = (*RATES, "roc_auc", "pr_auc", "brier_score")
GRID_STEPS = 20
THRESHOLD_GRID = tuple(Decimal(step) / GRID_STEPS for step in range(1, GRID_STEPS))


def count_scores(
    predictions_df: DataFrame,
    keys: Sequence[str],
    score: str = "predicted_probability",
    label: str = "true_label",
    decision: str = "predicted_class",
) -> DataFrame:
    """Count ``positives``, ``negatives`` and true and false positives (``tp``, ``fp``) per group and ``score``."""
    is_positive = col(label) == 1
    is_predicted_positive = col(decision) == 1
    return predictions_df.groupBy(
        *keys, col(score).cast("decimal(7,6)").alias("score")
    ).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        count_if(is_positive & is_predicted_positive).alias("tp"),
        count_if(~is_positive & is_predicted_positive).alias("fp"),
    )


def descending_score_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by descending score."""
    return Window.partitionBy(*keys).orderBy(desc("score"))


def sweep_scores(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute cumulative counts using each score as a threshold.

    Adds the number of positives (``hits``) and negatives (``alarms``) at or above the threshold, and the group totals
    ``n_positive`` and ``n_negative``.
    """
    cumulative_window = descending_score_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = descending_score_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "hits": F.sum("positives").over(cumulative_window),
            "alarms": F.sum("negatives").over(cumulative_window),
            "n_positive": F.sum("positives").over(group_window),
            "n_negative": F.sum("negatives").over(group_window),
        }
    )


def share_of_pairs(pair_count: Column) -> Column:
    """Sum ``pair_count`` over score counts and divide by the number of positive-negative pairs."""
    return try_divide(
        F.sum(pair_count), F.sum("positives").cast("double") * F.sum("negatives")
    )


def roc_auc() -> Column:
    """Aggregate ``sweep_scores`` output into ROC AUC, counting tied positive-negative pairs as half."""
    return share_of_pairs(col("negatives") * (col("hits") - col("positives") / 2))


def squared_error() -> Column:
    """Aggregate score counts into the sum of squared errors between score and label."""
    scaled_score = (col("score") * MILLION).cast("double")
    positive_error = MILLION - scaled_score
    return F.sum(
        positive_error * positive_error * col("positives")
        + scaled_score * scaled_score * col("negatives")
    ) / float(MILLION**2)


def score_metrics(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return confusion counts and all metrics for each group. Spark prunes metrics that are not selected.

    ``pr_auc`` is average precision, a stepwise sum; ``pr_auc_trapezoid`` applies the trapezoidal rule to the same
    points, starting at precision 1. ``roc_auc`` and ``pr_auc_trapezoid`` are null for single-class groups.
    """
    positives = col("positives")
    negatives = col("negatives")
    cumulative_tp = col("hits")
    row_count = positives + negatives
    predicted_positives = cumulative_tp + col("alarms")
    precision = cumulative_tp / predicted_positives
    previous_precision = coalesce(
        try_divide(cumulative_tp - positives, predicted_positives - row_count), lit(1.0)
    )
    n = F.sum(row_count)
    n_positive = F.sum(positives)
    n_negative = F.sum(negatives)
    trapezoid_sum = F.sum(positives * (precision + previous_precision) / 2)
    return (
        sweep_scores(counts_df, keys)
        .groupBy(*keys)
        .agg(
            n.alias("n"),
            (n_negative - F.sum("fp")).alias("tn"),
            F.sum("fp").alias("fp"),
            (n_positive - F.sum("tp")).alias("fn"),
            F.sum("tp").alias("tp"),
            roc_auc().alias("roc_auc"),
            ratio_or_zero(
                F.sum(positives.cast("double") * cumulative_tp / predicted_positives),
                n_positive,
            ).alias("pr_auc"),
            when(n_negative > 0, try_divide(trapezoid_sum, n_positive)).alias(
                "pr_auc_trapezoid"
            ),
            (squared_error() / n).alias("brier_score"),
            (F.sum(col("score").cast("double") * row_count) / n).alias(
                "mean_probability"
            ),
            (n_positive / n).alias("prevalence"),
        )
        .withColumns(confusion_rates())
    )


def threshold_grid(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return confusion counts and rates per group and grid ``threshold``.

    Scores at or above a threshold are predicted positive. ``counts_df`` must have ``score``, ``positives`` and
    ``negatives``. It is aggregated into 21 score buckets before being exploded by threshold.
    """
    buckets_df = counts_df.groupBy(
        *keys, floor(col("score") * GRID_STEPS).alias("reached")
    ).agg(F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives"))
    is_predicted_positive = col("reached") >= col("step")
    return (
        buckets_df.withColumn("step", explode(sequence(lit(1), lit(GRID_STEPS - 1))))
        .groupBy(
            *keys, (col("step") / GRID_STEPS).cast("decimal(3,2)").alias("threshold")
        )
        .agg(
            total("positives", is_predicted_positive).alias("tp"),
            total("negatives", is_predicted_positive).alias("fp"),
            total("negatives", ~is_predicted_positive).alias("tn"),
            total("positives", ~is_predicted_positive).alias("fn"),
        )
        .withColumns(
            {
                **confusion_rates(),
                "false_positive_rate": ratio_or_zero(col("fp"), expr("fp + tn")),
            }
        )
    )
