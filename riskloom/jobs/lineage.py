"""Track cohort versions and withdrawn sites in the store's metadata, so jobs do not build on stale results."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.errors import ConflictError
from riskloom.sources.store import Commit, Store

PROGRESS_KEY = "study"
COHORT_VERSION = "cohort_version"
WITHDRAWN_SITES = "withdrawn_sites"
COHORT_DEPENDENT_TABLES = (
    "model_predictions",
    "patient_attributions",
    "latest_predictions",
)


def record_cohort_change(
    commit: Commit, completed_stages: Collection[str] | None = None
) -> None:
    """Increment the cohort version, invalidating trained models and downstream study stages.

    ``completed_stages`` are the stages to mark as finished. By default, load and clean keep their status.
    """
    commit.mark(COHORT_VERSION, (commit.marked(COHORT_VERSION) or 0) + 1)
    if progress := commit.marked(PROGRESS_KEY):
        retained_stages = [
            stage for stage in progress["finished"] if stage in ("load", "clean")
        ]
        commit.mark(
            PROGRESS_KEY,
            {**progress, "finished": list(completed_stages or retained_stages)},
        )


def delete_cohort(commit: Commit, completed_stages: Collection[str]) -> None:
    """Delete the cohort and all dependent patient-level rows, because patient ids may be reused for other people.

    Model runs, metrics, feature importance and quality check history are retained as the audit trail.
    """
    for name in ("patient_records", "rejected_records", *COHORT_DEPENDENT_TABLES):
        if commit.has(name):
            commit.clear(name)
    record_cohort_change(commit, completed_stages)


def require_cohort_version(commit: Commit, expected_version: int | None) -> None:
    """Fail the commit if the cohort version has changed since its rows were computed."""
    commit.used_tables.add("patient_records")
    if commit.marked(COHORT_VERSION) != expected_version:
        raise ConflictError(
            "Another job has changed the cohort while this one was computing."
        )


def exclude_withdrawn_sites(df: DataFrame, store: Store | Commit) -> DataFrame:
    """Filter out rows from withdrawn sites, in case they are redelivered."""
    sites = store.marked(WITHDRAWN_SITES)
    return (
        df.filter(col("site_code").isNull() | ~col("site_code").isin(sites))
        if sites
        else df
    )
