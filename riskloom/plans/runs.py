"""Helpers to select runs from the registry and to filter and deduplicate their predictions and attributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from riskloom.dictionary import BASELINE_MODEL
from riskloom.operators.reshape import last_per_key
from riskloom.operators.scores import count_scores
from riskloom.operators.small_tables import join_dimension

RUN_ID_COL = "model_run_id"
MODEL_TYPE_COL = "model_type"
RUN_PATIENT_KEYS = [RUN_ID_COL, "patient_id"]


def latest_runs_per_model(runs: DataFrame) -> DataFrame:
    """Return the highest run ID per model type, even if that run has no stored output."""
    return runs.groupBy(MODEL_TYPE_COL).agg(F.max(RUN_ID_COL).alias(RUN_ID_COL))


def most_recent_run(runs: DataFrame) -> DataFrame:
    """Return the most recently started run across all model types, breaking ties by highest run ID."""
    return (
        runs.orderBy(desc("run_timestamp"), desc(RUN_ID_COL))
        .limit(1)
        .select(RUN_ID_COL, MODEL_TYPE_COL, "run_timestamp")
    )


def exclude_baseline(runs: DataFrame) -> DataFrame:
    """Exclude the majority-class baseline, whose scores are uninformative for threshold and calibration analysis."""
    return runs.filter(col(MODEL_TYPE_COL) != BASELINE_MODEL)


def filter_by_model_types(runs: DataFrame, *model_types: str) -> DataFrame:
    """Filter runs to the given model types."""
    return runs.filter(col(MODEL_TYPE_COL).isin(*model_types))


def filter_to_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter rows to the given runs and add ``model_type``. The run IDs are pushed down to the scan."""
    return join_dimension(df, runs.select(RUN_ID_COL, MODEL_TYPE_COL), [RUN_ID_COL])


def filter_to_latest_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter rows to each model type's latest run, with no fallback to an older run if the latest is empty."""
    return filter_to_runs(df, latest_runs_per_model(runs))


def deduplicate_predictions(
    predictions: DataFrame, run_keys: Sequence[str] = (RUN_ID_COL,)
) -> DataFrame:
    """Deduplicate predictions by run and patient, keeping the highest ``prediction_id``.

    ``run_keys`` identify a run. Pass an empty sequence for a single run, so a join on ``patient_id`` reuses the shuffle.
    """
    return last_per_key(predictions, [*run_keys, "patient_id"], ["prediction_id"])


def deduplicate_attributions(attributions: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate attributions by run, patient, feature and any ``extra_keys``, keeping the highest ``shap_id``."""
    return last_per_key(
        attributions, [*RUN_PATIENT_KEYS, "feature_name", *extra_keys], ["shap_id"]
    )


def latest_score_counts(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return score counts for each model's latest run, excluding the baseline."""
    return count_scores(
        filter_to_latest_runs(predictions, exclude_baseline(runs)), [MODEL_TYPE_COL]
    )
