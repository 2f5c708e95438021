"""Cascade deletes of patients and model runs to all dependent tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from riskloom.functions.numbers import total
from riskloom.jobs.lineage import WITHDRAWN_SITES, record_cohort_change
from riskloom.operators.reshape import union_all
from riskloom.operators.small_tables import join_dimension
from riskloom.plans.runs import RUN_ID_COL
from riskloom.session import run_all
from riskloom.sources.schemas import SERVING_TABLES, STUDY_TABLES, TABLES
from riskloom.sources.store import Commit, Store


def cascade_delete(
    store: Store, site_code: str | None = None, runs_before: datetime | None = None
) -> DataFrame:
    """Delete a site's patients and the runs older than ``runs_before``, then delete all orphaned rows.

    The site is also removed from the raw, quarantine and serving tables, and its future deliveries are not stored. All
    tables are updated in one commit. Returns before and after row counts per table and run, and cohort-wide totals.
    """
    with store.commit() as commit:
        cohort = commit.read("patient_records")
        runs = commit.read("model_runs")
        before = {"patient_records": cohort, "model_runs": runs}
        retained = {
            "patient_records": (
                cohort
                if site_code is None
                else cohort.filter(col("site_code") != site_code)
            ),
            "model_runs": (
                runs
                if runs_before is None
                else runs.filter(col("run_timestamp") >= lit(runs_before))
            ),
        }
        for name, table in STUDY_TABLES.items():
            if table.parents and commit.has(name):
                before[name] = commit.read(name)
                retained[name] = join_dimension(
                    before[name],
                    retained["model_runs"].select(RUN_ID_COL),
                    [RUN_ID_COL],
                    "left_semi",
                )
                if "patient_id" in table.parents:
                    retained[name] = retained[name].join(
                        retained["patient_records"], "patient_id", "left_semi"
                    )
        to_rewrite = {
            **retained,
            **_filter_related_tables(
                commit, site_code, runs.subtract(retained["model_runs"])
            ),
        }
        after = run_all(
            store.spark,
            *[partial(commit.rewrite, name, df) for name, df in to_rewrite.items()],
        )
        if site_code is not None and site_code not in (
            withdrawn_sites := commit.marked(WITHDRAWN_SITES) or []
        ):
            commit.mark(WITHDRAWN_SITES, [*withdrawn_sites, site_code])
            record_cohort_change(commit)
    return union_all(
        _count_deleted_rows(name, before[name], df) for name, df in zip(retained, after)
    )


def _filter_related_tables(
    commit: Commit, site_code: str | None, deleted_runs: DataFrame
) -> dict[str, DataFrame]:
    """Return the rows to retain in the cohort's upstream tables and in the serving tables."""
    retained, site_patient_ids = {}, []
    for name, table in TABLES.items():
        if site_code is not None and "site_code" in table.columns and commit.has(name):
            df = commit.read(name)
            is_withdrawn = col("site_code").eqNullSafe(site_code)
            retained[name] = df.filter(~is_withdrawn)
            if "patient_id" in table.columns:
                site_patient_ids.append(df.filter(is_withdrawn).select("patient_id"))
    for name, table in SERVING_TABLES.items():
        if commit.has(name) and RUN_ID_COL in table.columns:
            retained[name] = join_dimension(
                commit.read(name),
                deleted_runs.select(RUN_ID_COL),
                [RUN_ID_COL],
                "left_anti",
            )
        if commit.has(name) and "patient_id" in table.columns and site_patient_ids:
            retained[name] = retained.get(name, commit.read(name)).join(
                union_all(site_patient_ids), "patient_id", "left_anti"
            )
    return retained


def _count_deleted_rows(
    table_name: str, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    keys = [RUN_ID_COL] if RUN_ID_COL in before_df.columns else []
    combined_df = before_df.select(*keys, lit(0).alias("is_after")).union(
        after_df.select(*keys, lit(1))
    )
    n_before = count("*") - total("is_after")
    n_after = total("is_after")
    return (
        combined_df.groupBy(*keys)
        .agg(
            n_before.alias("rows_before"),
            (n_before - n_after).alias("rows_deleted"),
            n_after.alias("rows_after"),
        )
        .select(
            lit(table_name).alias("table_name"),
            (col(RUN_ID_COL) if keys else lit(None).cast("bigint")).alias(RUN_ID_COL),
            *["rows_before", "rows_deleted", "rows_after"],
        )
    )
