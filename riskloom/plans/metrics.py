"""Classification metrics for stored runs: per-fold and pooled metrics, the leaderboard and model selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    greatest,
    lit,
    percentile,
    row_number,
    when,
)

from riskloom.dictionary import BASELINE_MODEL
from riskloom.functions.classification import RATES, confusion_counts
from riskloom.functions.wording import title
from riskloom.operators.quantiles import tukey_box
from riskloom.operators.reshape import melt, union_all, with_overall
from riskloom.operators.scores import METRICS, count_scores, score_metrics
from riskloom.plans.runs import (
    MODEL_TYPE_COL,
    RUN_ID_COL,
    filter_to_latest_runs,
    exclude_baseline,
)

STABILITY_METRICS = ("roc_auc", "pr_auc", "f1")
COMPARISON_DECIMALS = 12


def metrics_by(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts and all metrics, with one row per group."""
    return score_metrics(count_scores(predictions, keys), keys)


def fold_and_pooled_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``metrics_by`` per fold and pooled across folds in one pass. Pooled rows have a null ``fold``."""
    return metrics_by(with_overall(predictions, "fold"), [*keys, "fold"])


def unpivot_metrics(
    metrics: DataFrame, keys: Sequence[str], metric_names: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot to one row per group and metric, dropping undefined values."""
    return melt(
        metrics, keys, metric_names, "metric_name", "metric_value", "double"
    ).dropna(subset=["metric_value"])


def pivot_metrics(metric_values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot to one column per metric, with nulls for undefined values. Inverse of ``unpivot_metrics``."""
    return (
        metric_values.groupBy(*keys)
        .pivot("metric_name", list(METRICS))
        .agg(F.max(col("metric_value").cast("double")))
    )


def latest_run_metrics(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the seven metrics for each model's latest run, per fold and pooled."""
    return unpivot_metrics(
        fold_and_pooled_metrics(
            filter_to_latest_runs(predictions, runs), [MODEL_TYPE_COL]
        ),
        [MODEL_TYPE_COL, "fold"],
    )


def pooled_run_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the seven metrics for every run, pooled across folds."""
    return unpivot_metrics(metrics_by(predictions, [RUN_ID_COL]), [RUN_ID_COL])


def confusion_matrices(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix for each model's latest run from the stored predicted classes."""
    return (
        filter_to_latest_runs(predictions, runs)
        .groupBy(MODEL_TYPE_COL)
        .agg(*confusion_counts())
    )


def model_leaderboard(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Rank the latest runs with ``rank_models`` and round their metrics to three decimals."""
    ranked = rank_models(
        metrics_by(filter_to_latest_runs(predictions, runs), [MODEL_TYPE_COL])
    )
    return ranked.withColumns({name: bround(name, 3) for name in METRICS})


def rank_models(pooled_metrics: DataFrame) -> DataFrame:
    """Rank models by pooled ROC AUC and by Brier score, and flag the best non-baseline model by ROC AUC as selected."""
    auc_order = [desc_nulls_last("roc_auc"), MODEL_TYPE_COL]
    is_baseline = col(MODEL_TYPE_COL) == BASELINE_MODEL
    return pooled_metrics.select(
        MODEL_TYPE_COL,
        title(col(MODEL_TYPE_COL)).alias("display_name"),
        *["roc_auc", "pr_auc", *RATES, "brier_score"],
        row_number().over(Window.orderBy(*auc_order)).alias("auc_rank"),
        row_number()
        .over(Window.orderBy("brier_score", MODEL_TYPE_COL))
        .alias("brier_rank"),
        (
            ~is_baseline
            & (row_number().over(Window.orderBy(is_baseline, *auc_order)) == 1)
        ).alias("is_selected"),
    )


def best_by_pooled_auc(pooled_metrics: DataFrame) -> DataFrame:
    """Return the dashboard's model: the non-baseline row with the highest ROC AUC. Empty if none has a defined AUC."""
    return (
        exclude_baseline(pooled_metrics)
        .dropna(subset=["roc_auc"])
        .orderBy(desc("roc_auc"), MODEL_TYPE_COL)
        .limit(1)
    )


def evaluation_summary(metrics: DataFrame) -> DataFrame:
    """Summarize ``fold_and_pooled_metrics`` as one row per run, flagging the highest mean fold ROC AUC as ``is_best``.

    This criterion differs from ``best_by_pooled_auc`` and may select a different model.
    """
    # Decimal sums do not depend on fold order, so models with equal performance tie exactly.
    fold_auc = when(col("fold").isNotNull(), col("roc_auc").cast("decimal(20,18)"))
    mean_auc = col("mean_fold_auc")
    auc_rank = row_number().over(
        Window.orderBy(mean_auc.desc_nulls_last(), MODEL_TYPE_COL)
    )
    return (
        metrics.withColumn(
            "mean_fold_auc",
            avg(fold_auc).over(Window.partitionBy(RUN_ID_COL)).cast("double"),
        )
        .filter(col("fold").isNull())
        .select(
            *[
                MODEL_TYPE_COL,
                RUN_ID_COL,
                "n",
                "tn",
                "fp",
                "fn",
                "tp",
                "roc_auc",
                "pr_auc_trapezoid",
                "brier_score",
                "prevalence",
            ],
            mean_auc,
            (mean_auc.isNotNull() & (auc_rank == 1)).alias("is_best"),
        )
    )


def best_model_choices(metrics: DataFrame) -> DataFrame:
    """Return the best model in ``fold_and_pooled_metrics`` under each selection rule, to show whether the two agree."""
    best_by_rule = {
        "pooled": best_by_pooled_auc(metrics.filter(col("fold").isNull())),
        "mean_of_folds": evaluation_summary(metrics)
        .filter("is_best")
        .withColumn("roc_auc", col("mean_fold_auc")),
    }
    return union_all(
        df.select(lit(rule).alias("rule"), MODEL_TYPE_COL, RUN_ID_COL, "roc_auc")
        for rule, df in best_by_rule.items()
    )


def fold_stability(
    metrics: DataFrame, metric_names: Sequence[str] = STABILITY_METRICS
) -> DataFrame:
    """Compute box plot statistics across folds per model and metric. Expects one input row per model and fold."""
    keys = [MODEL_TYPE_COL, "metric_name"]
    value = col("metric_value")
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    # Round before comparing: metrics on small folds are simple fractions, so values can equal a fence and medians can tie.
    is_outlier = (
        F.round(
            greatest(col("lower_fence") - value, value - col("upper_fence")),
            COMPARISON_DECIMALS,
        )
        > 0
    )
    median_window = Window.partitionBy("metric_name").orderBy(
        F.round("median_value", COMPARISON_DECIMALS), MODEL_TYPE_COL
    )
    inlier_value = when(~is_outlier, value)
    return (
        unpivot_metrics(metrics.dropna(subset=["fold"]), [MODEL_TYPE_COL], metric_names)
        .withColumn(
            "quartiles",
            percentile(value, [0.25, 0.5, 0.75]).over(Window.partitionBy(*keys)),
        )
        .withColumns({"median_value": median, **tukey_box(q1, q3)})
        .groupBy(*keys)
        .agg(
            count("*").cast("int").alias("n_folds"),
            avg(value).alias("mean_value"),
            *[F.max(name).alias(name) for name in ("q1", "median_value", "q3")],
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            count_if(is_outlier).cast("int").alias("n_outliers"),
        )
        .withColumn("median_order", row_number().over(median_window))
    )
