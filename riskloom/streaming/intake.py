"""Streaming ingestion and cleaning of site deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.small_tables import join_dimension
from riskloom.plans.cleaning import (
    FillValues,
    cleaned_records,
    cohort_fill_values,
    parsed_once,
    rejected_records,
)
from riskloom.plans.ingest import (
    LINE_KEY,
    accepted_lines,
    distinct_lines,
    malformed_lines,
)
from riskloom.session import cached, run_all
from riskloom.sources.store import Commit, Store
from riskloom.streaming.sink import start_stream

FILL_VALUES_KEY = "stream/clean_records/fill_values"


def stream_load_lines(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Deduplicate incoming lines and append them to ``raw_lines`` or ``quarantined_lines``.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state. Instead, each batch
    is anti-joined against the stored lines from the same source files. Compaction sorts older lines by file name, so
    the scan can skip other files' lines using Parquet statistics.
    """

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        def append_new_lines(table: str, df: DataFrame) -> None:
            if commit.has(table):
                batch_files = batch_df.select("file_name").distinct()
                existing = join_dimension(
                    commit.read(table).select(*LINE_KEY),
                    batch_files,
                    ["file_name"],
                    "left_semi",
                )
                df = df.join(existing, LINE_KEY, "left_anti")
            commit.append_batch(table, df)

        with cached(batch_df):
            run_all(
                store.spark,
                lambda: append_new_lines(
                    "raw_lines", accepted_lines(distinct_lines(batch_df))
                ),
                lambda: append_new_lines(
                    "quarantined_lines", distinct_lines(malformed_lines(batch_df))
                ),
            )

    return start_stream(lines, store, "load_lines", write_batch, every=every)


def stream_clean_records(
    raw: DataFrame, cohort: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append cleaned records to ``cleaned_arrivals`` and rejected records, with a reason, to ``rejected_arrivals``.

    Imputation values are computed from the cohort on the first start and stored for reuse across restarts.
    """
    if store.marked(FILL_VALUES_KEY) is None:
        with store.commit() as commit:
            commit.mark(FILL_VALUES_KEY, cohort_fill_values(cohort))
    fill_values = FillValues(*store.marked(FILL_VALUES_KEY))

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        with parsed_once(batch_df) as parsed_df:
            run_all(
                store.spark,
                lambda: commit.append_batch(
                    "cleaned_arrivals", cleaned_records(parsed_df, fill_values)
                ),
                lambda: commit.append_batch(
                    "rejected_arrivals", rejected_records(parsed_df)
                ),
            )

    return start_stream(raw, store, "clean_records", write_batch, every=every)
