"""Fit the selected linear model on the whole cohort, save it, and score new examinations with the saved model."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from riskloom.errors import MissingInputError
from riskloom.functions.classification import round_probability
from riskloom.learning.linear import LinearModel, linear_terms_table, load_linear_model
from riskloom.learning.logistic import LogisticRegression, fit_together
from riskloom.learning.training_set import whole_cohort_set
from riskloom.plans.modelling import deduplicate_submissions, score_with_linear_model
from riskloom.sources.schemas import TABLES
from riskloom.sources.store import Store

log = logging.getLogger(__name__)

FIT_REPORT = "linear_model"


def fit_linear_model(
    store: Store, learner: LogisticRegression = LogisticRegression()
) -> DataFrame:
    """Fit and save preprocessing parameters and weights as ``linear_terms``; return the weights and final objective.

    Convergence status is logged and saved in the store's metadata under ``linear_model``.
    """
    training_set = whole_cohort_set(store.read("patient_records"))
    (fit,) = fit_together(training_set, [learner])
    report = {
        "converged": fit.converged,
        "iterations": fit.iterations,
        "objective": fit.objective,
    }
    with store.commit() as commit:
        model = LinearModel(training_set.preparation, {fit.fold: fit.weights.tolist()})
        terms = commit.replace("linear_terms", linear_terms_table(store.spark, model))
        commit.mark(FIT_REPORT, report)
    log.info("Saved the linear model: %s", report)
    return terms.select(
        "term_name",
        *[
            nullif(col(name), lit("")).alias(name)
            for name in ("feature_name", "level_name")
        ],
        *["center", "spread", "weight"],
        lit(fit.objective).alias("objective"),
    )


def score_incoming(store: Store, incoming: DataFrame) -> DataFrame:
    """Score deduplicated submissions with the saved model, then overwrite and return ``submission_scores``."""
    if store.marked(FIT_REPORT) is None:
        raise MissingInputError(
            "The store holds no linear model. Fit one before scoring."
        )
    scores = score_with_linear_model(
        deduplicate_submissions(incoming), load_linear_model(store.read("linear_terms"))
    )
    rounded = scores.withColumn(
        "predicted_probability", round_probability(col("predicted_probability"))
    )
    with store.commit() as commit:
        stored = commit.replace(
            "submission_scores", rounded.select(*TABLES["submission_scores"].columns)
        )
    return stored
