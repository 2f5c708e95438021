"""Pairwise model comparison using DeLong's test of ROC AUCs on the same patients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from riskloom.functions.numbers import total
from riskloom.operators.scores import sweep_scores
from riskloom.plans.runs import (
    MODEL_TYPE_COL,
    deduplicate_predictions,
    filter_to_latest_runs,
    exclude_baseline,
)
from riskloom.session import materialize

MODEL_PAIR_KEYS = ["model_a", "model_b"]
Z_CRITICAL_95 = 1.96


def paired_model_comparison(runs_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Return both ROC AUCs and a 95% confidence interval for their difference for each pair of latest runs.

    Each pair is evaluated on patients that both models scored with the same label, and requires at least two per
    class. A patient's placement value is the fraction of the opposite class that a model ranks correctly relative to
    that patient, with ties counted as half.
    """
    is_positive = col("true_label") == 1
    n = col("n")
    paired_df = with_placements_df = materialize(
        _paired_scores(runs_df, predictions_df)
    )
    for side in "ab":
        counts_df = paired_df.groupBy(
            *MODEL_PAIR_KEYS, col(f"score_{side}").alias("score")
        ).agg(
            total(n, is_positive).alias("positives"),
            total(n, ~is_positive).alias("negatives"),
        )
        # Double the placement counts to keep them integers, so equivalent models tie exactly.
        doubled_placements = array(
            expr("2 * hits - positives"), expr("2 * (n_negative - alarms) + negatives")
        )
        placements_df = sweep_scores(counts_df, MODEL_PAIR_KEYS).select(
            *MODEL_PAIR_KEYS,
            col("score").alias(f"score_{side}"),
            doubled_placements.alias(side),
        )
        with_placements_df = with_placements_df.join(
            placements_df, [*MODEL_PAIR_KEYS, f"score_{side}"]
        )
        with_placements_df = with_placements_df.withColumn(
            side, col(side)[col("true_label")].cast("decimal(12,0)")
        )

    placement_diff = col("a") - col("b")
    n_positive = total(n, is_positive)
    n_negative = total(n, ~is_positive)

    def mean_placement(doubled_placement: Column) -> Column:
        return try_divide(
            total(n * doubled_placement, is_positive).cast("double"),
            2.0 * n_positive * n_negative,
        )

    def variance_of_mean(
        in_class: Column, class_size: Column, other_class_size: Column
    ) -> Column:
        sum_squares, sum_diffs = (
            total(n * term, in_class).cast("double")
            for term in (placement_diff * placement_diff, placement_diff)
        )
        centered_sum_squares = greatest(
            sum_squares - try_divide(sum_diffs * sum_diffs, class_size), lit(0.0)
        )
        return try_divide(
            centered_sum_squares,
            (2.0 * other_class_size) ** 2 * (class_size - 1) * class_size,
        )

    positive_class_variance = variance_of_mean(is_positive, n_positive, n_negative)
    standard_error = sqrt(
        positive_class_variance + variance_of_mean(~is_positive, n_negative, n_positive)
    )
    return (
        with_placements_df.groupBy(*MODEL_PAIR_KEYS)
        .agg(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            mean_placement(col("a")).alias("auc_a"),
            mean_placement(col("b")).alias("auc_b"),
            standard_error.alias("standard_error"),
            (mean_placement(placement_diff) - Z_CRITICAL_95 * standard_error).alias(
                "ci_low"
            ),
            (mean_placement(placement_diff) + Z_CRITICAL_95 * standard_error).alias(
                "ci_high"
            ),
        )
        .filter("n_positive >= 2 AND n_negative >= 2")
        .withColumn("is_tied", expr("0 BETWEEN ci_low AND ci_high"))
    )


def _paired_scores(runs_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Count patients per model pair, label and score pair. Each patient has at most one score per model type."""
    scores = sort_array(
        collect_list(struct(MODEL_TYPE_COL, "true_label", "predicted_probability"))
    )
    return (
        deduplicate_predictions(
            filter_to_latest_runs(predictions_df, exclude_baseline(runs_df)),
            run_keys=[MODEL_TYPE_COL],
        )
        .groupBy("patient_id")
        .agg(scores.alias("scores"))
        .select("scores", explode("scores").alias("a"))
        .select("a", explode("scores").alias("b"))
        .filter(
            f"a.{MODEL_TYPE_COL} < b.{MODEL_TYPE_COL} AND a.true_label = b.true_label"
        )
        .groupBy(
            *[col(f"{side}.{MODEL_TYPE_COL}").alias(f"model_{side}") for side in "ab"],
            *[
                col(f"{side}.predicted_probability").alias(f"score_{side}")
                for side in "ab"
            ],
            col("a.true_label").alias("true_label"),
        )
        .agg(count("*").alias("n"))
    )
