"""Streaming upserts into serving tables that expose the latest row per patient.

State lives in the table. Batches are appended and merged on read, so write cost scales with batch size, not table size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.learning.linear import load_linear_model
from riskloom.plans.modelling import score_with_linear_model
from riskloom.plans.runs import filter_to_runs
from riskloom.sources.schemas import TABLES
from riskloom.sources.store import Commit, Store
from riskloom.streaming.sink import start_stream


def stream_score_patients(
    incoming: DataFrame, linear_terms: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``current_risk``: the score of each patient's latest examination, regardless of arrival order."""
    model = load_linear_model(linear_terms)

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.append_batch(
            "current_risk",
            score_with_linear_model(batch_df, model).select(
                *TABLES["current_risk"].columns
            ),
        )

    return start_stream(incoming, store, "score_patients", write_batch, every=every)


def stream_latest_predictions(
    predictions: DataFrame, runs: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Keep ``latest_predictions``: per model and patient, the prediction of the highest registered run."""

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.append_batch(
            "latest_predictions",
            filter_to_runs(batch_df, runs).select(
                *TABLES["latest_predictions"].columns
            ),
        )

    return start_stream(
        predictions, store, "latest_predictions", write_batch, every=every
    )
