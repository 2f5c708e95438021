"""Feature vectors, predictions and attributions as DataFrames."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.dictionary import (
    FEATURES,
    FOLD_COUNT,
    LABEL,
    LINEAR_MODEL,
    NUMERIC_FEATURES,
    SEED,
)
from riskloom.functions.classification import predict_class
from riskloom.learning.linear import LinearModel, load_linear_model
from riskloom.learning.lineup import held_out_predictions, per_feature
from riskloom.learning.logistic import LogisticRegression, fit_together
from riskloom.learning.preparation import (
    NO_FOLD,
    feature_stats,
    feature_vectors,
    fit_preparation,
    count_missing_features,
)
from riskloom.learning.training_set import (
    Learner,
    TrainingSet,
    cross_validation_set,
    whole_cohort_set,
)
from riskloom.learning.tree_model import load_forest
from riskloom.operators.small_tables import local_table
from riskloom.plans.runs import (
    deduplicate_predictions,
    filter_to_latest_runs,
    filter_by_model_types,
)
from riskloom.session import ensure_min_partitions

STANDARDIZED_COLUMNS = [f"z_{feature}" for feature in NUMERIC_FEATURES]
C_VALUES = ("1", "0.01", "0.0001")
SELECTION_THRESHOLD = 1e-6


def patients_with_stored_folds(
    cohort: DataFrame, runs: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the cohort patients scored by the latest linear run, with their fold assignments."""
    linear_predictions = deduplicate_predictions(
        filter_to_latest_runs(predictions, filter_by_model_types(runs, LINEAR_MODEL)),
        run_keys=[],
    )
    return cohort.select("patient_id", *FEATURES, LABEL).join(
        linear_predictions.select("patient_id", "fold"), "patient_id"
    )


def deduplicate_submissions(incoming: DataFrame) -> DataFrame:
    """Deduplicate submissions, assuming that redelivered records are exact copies."""
    return incoming.select("submission_id", "patient_id", *FEATURES).distinct()


def fold_feature_stats(patients: DataFrame) -> DataFrame:
    """Return each fold's imputation, scaling and one-hot encoding statistics, fitted on the other folds."""
    return feature_stats(patients).drop("level_counts")


def fold_feature_vectors(patients: DataFrame) -> DataFrame:
    """Build each patient's feature vector, with scaling and encoding fitted on the other folds."""
    preparation = fit_preparation(patients)
    encoded = feature_vectors(
        patients.filter(col("fold").isin(*preparation.terms)), preparation
    )
    return encoded.select(
        "patient_id", "fold", *STANDARDIZED_COLUMNS, "one_hot", "active_terms"
    )


def incoming_feature_vectors(cohort: DataFrame, incoming: DataFrame) -> DataFrame:
    """Build feature vectors for incoming submissions, with imputation, scaling and encoding fitted on the cohort."""
    encoded = feature_vectors(
        deduplicate_submissions(incoming), whole_cohort_set(cohort).preparation
    )
    return encoded.select(
        "submission_id",
        "patient_id",
        *STANDARDIZED_COLUMNS,
        "one_hot",
        count_missing_features().alias("n_imputed"),
        "n_unknown",
    )


def cross_validate(
    cohort: DataFrame, learner: Learner, fold_count: int = FOLD_COUNT, seed: int = SEED
) -> DataFrame:
    """Return each patient's out-of-fold predicted class and probability for the given learner."""
    return held_out_predictions(
        cross_validation_set(cohort, fold_count, seed), learner
    ).drop("position")


def held_out_attributions(
    training_set: TrainingSet, learner: Learner, output_col: str = "model_output"
) -> DataFrame:
    """Compute out-of-fold attributions, with one row per patient and feature."""
    return per_feature(
        training_set.model(learner).explain(training_set.held_out())
    ).select(
        "patient_id",
        "feature_name",
        "fold",
        "shap_value",
        "base_value",
        col("model_output").alias(output_col),
    )


def select_features_l1(
    cohort: DataFrame, c_values: Sequence[str] = C_VALUES
) -> DataFrame:
    """Return each feature's total absolute weight in an L1 logistic regression per C value. All fits share data passes."""
    training_set = whole_cohort_set(cohort)
    fits = fit_together(
        training_set,
        [LogisticRegression("l1", c=float(c_value)) for c_value in c_values],
    )
    rows = []
    for c_value, fit in zip(c_values, fits):
        magnitudes = dict.fromkeys(FEATURES, 0.0)
        for term, weight in zip(
            training_set.preparation.layout, fit.weights[1:].tolist()
        ):
            magnitudes[term.feature] += abs(weight)
        rows += [
            (
                Decimal(c_value),
                name,
                magnitude,
                magnitude > SELECTION_THRESHOLD,
                fit.objective,
            )
            for name, magnitude in magnitudes.items()
        ]
    schema = "c_value decimal(5,4), feature_name string, weight_size double, is_selected boolean, objective double"
    return local_table(cohort.sparkSession, rows, schema)


def score_with_linear_model(examinations: DataFrame, model: LinearModel) -> DataFrame:
    """Add the unrounded ``predicted_probability``, the ``predicted_class`` and ``n_imputed``. Works on streams too."""
    return (
        model.score(examinations)
        .withColumnRenamed("probability", "predicted_probability")
        .withColumns(
            {
                "predicted_class": predict_class(col("predicted_probability")),
                "n_imputed": count_missing_features(),
            }
        )
    )


def score_with_forest(
    incoming: DataFrame, tree_nodes: DataFrame, cohort: DataFrame
) -> DataFrame:
    """Score incoming submissions with a pretrained forest, imputing missing features from cohort statistics."""
    forest = load_forest(tree_nodes, whole_cohort_set(cohort).preparation)
    probability = col("probability")
    return forest.score(
        deduplicate_submissions(incoming).withColumn("fold", lit(NO_FOLD))
    ).select(
        "submission_id",
        "patient_id",
        probability.alias("predicted_probability"),
        predict_class(probability).alias("predicted_class"),
        "n_trees_positive",
    )


def linear_attributions(cohort: DataFrame, linear_terms: DataFrame) -> DataFrame:
    """Compute per-feature log-odds attributions for a pretrained linear model, using the cohort mean as background."""
    model = load_linear_model(linear_terms).with_background(cohort)
    return per_feature(model.explain(cohort)).select(
        "patient_id",
        "feature_name",
        "shap_value",
        "base_value",
        col("model_output").alias("log_odds"),
    )


def tree_attributions(cohort: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """Compute exact per-feature Shapley values for a pretrained forest's predicted probability."""
    patients = cohort.select("patient_id", *FEATURES, lit(NO_FOLD).alias("fold"))
    return per_feature(
        load_forest(tree_nodes).explain(ensure_min_partitions(patients, "patient_id"))
    ).select(
        "patient_id",
        "feature_name",
        "shap_value",
        "base_value",
        col("model_output").alias("predicted_probability"),
    )
