"""Glossary and per-patient explanation lookups against a study's store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from riskloom.errors import MissingInputError
from riskloom.plans.drill_down import ANY_OUTCOME, matching_patients, patient_pages
from riskloom.plans.glossary import glossary_table
from riskloom.plans.runs import filter_by_model_types
from riskloom.sources.store import Store

PATIENT_TABLES = ("model_predictions", "patient_attributions", "patient_records")


def publish_glossary(store: Store, glossary: DataFrame) -> DataFrame:
    """Overwrite the store's glossary, including units and value labels, and return each feature's stored entry."""
    with store.commit() as commit:
        commit.replace("feature_glossary", glossary)
    return glossary_table(store.read("feature_glossary"))


def list_explained_patients(
    store: Store, model_type: str, outcome_filter: str = ANY_OUTCOME
) -> DataFrame:
    """List the patients with attributions in a model's latest run, filtered by outcome and sorted by id."""
    runs, *tables = store.read_all("model_runs", *PATIENT_TABLES)
    matched_df = matching_patients(
        filter_by_model_types(runs, model_type), *tables, [outcome_filter]
    )
    return matched_df.select("patient_id", "outcome", "predicted_probability").orderBy(
        "patient_id"
    )


def look_up_patient(
    store: Store,
    model_type: str,
    outcome_filter: str = ANY_OUTCOME,
    patient_id: int | None = None,
) -> DataFrame:
    """Return the page for a patient from ``list_explained_patients`` (default: the first), highest impact first."""
    runs, glossary, *tables = store.read_all(
        "model_runs", "feature_glossary", *PATIENT_TABLES
    )
    if patient_id is not None:
        tables = [df.filter(col("patient_id") == patient_id) for df in tables]
    matched_df = matching_patients(
        filter_by_model_types(runs, model_type), *tables, [outcome_filter]
    )
    page = patient_pages(matched_df, *tables[1:], glossary)
    if page.isEmpty():
        label = "patient" if patient_id is None else f"patient {patient_id}"
        raise MissingInputError(
            f"The latest run of {model_type} explains no {label} with outcome '{outcome_filter}'."
        )
    return page.orderBy(asc_nulls_last("impact_order"), "feature_name")
