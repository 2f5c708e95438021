"""Load and clean a new delivery in an existing store."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskloom.jobs.clean import check_and_clean
from riskloom.jobs.load import load_raw_records
from riskloom.jobs.study import table_sizes
from riskloom.operators.reshape import union_all
from riskloom.plans.quality import EXPECTED_ROWS
from riskloom.sources.store import Store


def reload_delivery(
    store: Store,
    lines: DataFrame,
    run_time: datetime,
    expected_rows: int = EXPECTED_ROWS,
) -> DataFrame:
    """Replace the cohort and return each table's row count before loading, after loading and after cleaning.

    The load commit also deletes all rows for the old patients, so an interrupted job cannot mix them with new ones.
    Runs, metrics, feature importance and earlier checks are retained. Retry with the same run time to complete the job.
    """
    row_counts = {"rows_before": table_sizes(store)}
    load_raw_records(store, lines, run_time)
    row_counts["rows_after_load"] = table_sizes(store)
    check_and_clean(store, store.read("raw_records"), run_time, expected_rows)
    row_counts["rows_after_clean"] = table_sizes(store)
    counts_df = union_all(
        df.withColumn("moment", lit(phase)) for phase, df in row_counts.items()
    )
    return (
        counts_df.groupBy("table_name")
        .pivot("moment", list(row_counts))
        .sum("row_count")
    )
