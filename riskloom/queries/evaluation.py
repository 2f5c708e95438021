"""Queries that evaluate stored runs on their out-of-fold predictions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import evaluate, validate
from riskloom.operators.isotonic import isotonic_fit
from riskloom.operators.scores import METRICS
from riskloom.plans import (
    calibration,
    comparison,
    curves,
    history,
    metrics,
    subgroups,
    thresholds,
)
from riskloom.plans.runs import (
    MODEL_TYPE_COL,
    RUN_ID_COL,
    filter_to_latest_runs,
    latest_score_counts,
)
from riskloom.session import materialize, new_scratch_path
from riskloom.sources.store import create_sandbox_store
from riskloom.sources.tables import read_table, read_tables

RUN_TABLES = ("model_runs", "model_predictions")


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the evaluation tables for the latest runs and select the best by mean fold ROC AUC."""
    return evaluate.evaluate_models(
        create_sandbox_store(spark, data_dir, *RUN_TABLES),
        new_scratch_path(spark, "evaluation"),
    )


def latest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven metrics for each model's latest run, per fold and pooled."""
    return metrics.latest_run_metrics(*read_tables(spark, data_dir, *RUN_TABLES))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by pooled ROC AUC."""
    return metrics.model_leaderboard(*read_tables(spark, data_dir, *RUN_TABLES))


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model's latest run."""
    return metrics.confusion_matrices(*read_tables(spark, data_dir, *RUN_TABLES))


def best_model_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best model by pooled ROC AUC with the best by mean fold ROC AUC."""
    run_metrics = metrics.fold_and_pooled_metrics(
        _latest_predictions(spark, data_dir), [MODEL_TYPE_COL, RUN_ID_COL]
    )
    return metrics.best_model_choices(materialize(run_metrics))


def fold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each model's metrics vary across folds."""
    return metrics.fold_stability(
        metrics.metrics_by(
            _latest_predictions(spark, data_dir), [MODEL_TYPE_COL, "fold"]
        )
    )


def fold_stability_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the variation across folds for all seven metrics."""
    return metrics.fold_stability(
        metrics.metrics_by(
            _latest_predictions(spark, data_dir), [MODEL_TYPE_COL, "fold"]
        ),
        METRICS,
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of models for a significant difference in ROC AUC on the same patients."""
    return comparison.paired_model_comparison(
        *read_tables(spark, data_dir, *RUN_TABLES)
    )


def validate_on_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model on the cohort and validate it on the delivery's unseen patients, overall and by site."""
    cohort, raw = read_tables(spark, data_dir, "patient_records", "raw_records")
    return validate.validate_on_delivery(
        cohort, raw, new_scratch_path(spark, "validation")
    )


def model_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC and precision-recall curves for the latest runs."""
    return curves.model_curves(_latest_score_counts(spark, data_dir))


def thinned_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ROC curve downsampled to 101 points for every stored run."""
    return curves.thinned_roc_curves(*read_tables(spark, data_dir, *RUN_TABLES))


def approx_run_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inexpensive ROC AUC bounds for every stored run and fold."""
    return curves.approx_run_auc(read_table(spark, data_dir, "model_predictions"))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted with observed disease rates in ten quantile bins per model."""
    return calibration.calibration_bins(_latest_score_counts(spark, data_dir))


def approx_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration curves for all stored runs, using approximate deciles as bin edges."""
    return calibration.approx_calibration_bins(
        *read_tables(spark, data_dir, *RUN_TABLES)
    )


def isotonic_calibration_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression per model, mapping scores to observed disease rates."""
    calibration_map = isotonic_fit(
        _latest_score_counts(spark, data_dir), [MODEL_TYPE_COL]
    )
    return calibration_map.withColumnRenamed("score", "predicted_probability")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five classification rates across 19 decision thresholds."""
    return thresholds.threshold_sweep(_latest_score_counts(spark, data_dir))


def best_model_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate the best model's confusion counts and rates at 19 thresholds."""
    return thresholds.best_model_threshold_grid(_latest_score_counts(spark, data_dir))


def operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each model's operating point near the requested thresholds and at a minimum recall."""
    return thresholds.operating_points(_latest_score_counts(spark, data_dir))


def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC and recall by sex, age band and chest pain type."""
    return subgroups.subgroup_performance(
        *read_tables(spark, data_dir, *RUN_TABLES, "patient_records")
    )


def site_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify sites where a model has poor discrimination or calibration."""
    return subgroups.site_performance(
        *read_tables(spark, data_dir, *RUN_TABLES, "patient_records")
    )


def misclassified_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List false negative and false positive patients with the models that misclassified them."""
    return history.misclassified_patients(*read_tables(spark, data_dir, *RUN_TABLES))


def run_to_run_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure changes in scores and predicted classes between consecutive runs of each model."""
    return history.run_to_run_shift(*read_tables(spark, data_dir, *RUN_TABLES))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient and score counts across the run history."""
    return history.approx_distinct_profile(*read_tables(spark, data_dir, *RUN_TABLES))


def _latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    runs, predictions = read_tables(spark, data_dir, *RUN_TABLES)
    return filter_to_latest_runs(predictions, runs)


def _latest_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_score_counts(*read_tables(spark, data_dir, *RUN_TABLES))
