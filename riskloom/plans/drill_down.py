"""Patient drill-down by model and prediction outcome, with formatted feature values and SHAP attributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    row_number,
    sign,
    struct,
    when,
)

from riskloom.dictionary import FEATURES
from riskloom.functions.wording import outcome
from riskloom.operators.reshape import melt
from riskloom.operators.small_tables import join_dimension
from riskloom.plans.explanations import TOP_PER_DIRECTION, by_impact
from riskloom.plans.glossary import format_feature_value, with_glossary
from riskloom.plans.runs import (
    MODEL_TYPE_COL,
    RUN_ID_COL,
    RUN_PATIENT_KEYS,
    deduplicate_attributions,
    deduplicate_predictions,
    filter_to_latest_runs,
)
from riskloom.session import materialize

ANY_OUTCOME = "any"
OUTCOME_FILTERS = (ANY_OUTCOME, "true positive", "false negative", "false positive")
SELECTION_KEYS = [MODEL_TYPE_COL, "outcome_filter"]


def matching_patients(
    runs: DataFrame,
    predictions: DataFrame,
    attributions: DataFrame,
    cohort: DataFrame,
    outcome_filters: Sequence[str] = OUTCOME_FILTERS,
) -> DataFrame:
    """Return cohort patients with attributions and a matching prediction, per latest run and ``outcome_filter``."""
    attribution_keys = (
        filter_to_latest_runs(attributions, runs).select(*RUN_PATIENT_KEYS).distinct()
    )
    return (
        deduplicate_predictions(
            filter_to_latest_runs(predictions, runs),
            run_keys=[RUN_ID_COL, MODEL_TYPE_COL],
        )
        .join(attribution_keys, RUN_PATIENT_KEYS, "left_semi")
        .join(cohort, "patient_id", "left_semi")
        .select(
            MODEL_TYPE_COL,
            *RUN_PATIENT_KEYS,
            outcome().alias("outcome"),
            "predicted_probability",
        )
        .withColumn("outcome_filter", explode(lit(list(outcome_filters))))
        .filter(col("outcome_filter").isin(lit(ANY_OUTCOME), col("outcome")))
    )


def patient_pages(
    matches: DataFrame, attributions: DataFrame, cohort: DataFrame, glossary: DataFrame
) -> DataFrame:
    """Return one row per feature for the lowest patient ID in each model and filter of ``matching_patients``.

    The small set of selected IDs is pushed down to the cohort and attribution scans.
    """
    first_patient = min_by(
        struct("patient_id", "outcome", "predicted_probability"), "patient_id"
    )
    match_summary = matches.groupBy(*SELECTION_KEYS, RUN_ID_COL).agg(
        count("*").alias("n_matching"), first_patient.alias("first")
    )
    selected_patients = materialize(
        match_summary.select(*SELECTION_KEYS, RUN_ID_COL, "n_matching", "first.*")
    )
    records = join_dimension(
        cohort.select("patient_id", *FEATURES), selected_patients, ["patient_id"]
    )
    feature_values = melt(
        records,
        selected_patients.columns,
        FEATURES,
        "feature_name",
        "feature_value",
        "string",
    )
    selected_attributions = deduplicate_attributions(
        join_dimension(attributions, selected_patients, RUN_PATIENT_KEYS, "left_semi")
    )

    shap_value = col("shap_value")
    join_keys = [*RUN_PATIENT_KEYS, "feature_name"]
    impact_rank = row_number().over(
        Window.partitionBy(*SELECTION_KEYS).orderBy(*by_impact())
    )
    rank_within_sign = row_number().over(
        Window.partitionBy(*SELECTION_KEYS, sign(shap_value)).orderBy(*by_impact())
    )
    return with_glossary(
        feature_values.join(
            selected_attributions.select(*join_keys, "shap_value"), join_keys, "left"
        ),
        glossary,
    ).select(
        *[
            *SELECTION_KEYS,
            "feature_name",
            "n_matching",
            "patient_id",
            "outcome",
            "predicted_probability",
            "display_name",
        ],
        format_feature_value().alias("value_text"),
        "help_text",
        shap_value,
        when(shap_value.isNotNull(), impact_rank).alias("impact_order"),
        coalesce(
            (shap_value != 0) & (rank_within_sign <= TOP_PER_DIRECTION), lit(False)
        ).alias("is_top_driver"),
    )
