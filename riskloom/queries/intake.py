"""Queries for ingesting, validating and cleaning source data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import clean, load, report
from riskloom.plans import cleaning, ingest, quality, quality_history
from riskloom.plans.quality import EXPECTED_ROWS
from riskloom.queries import SANDBOX_TIMESTAMP
from riskloom.session import new_scratch_path
from riskloom.sources.store import create_sandbox_store
from riskloom.sources.tables import read_table, read_tables


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts for every source file."""
    return ingest.source_file_audit(read_table(spark, data_dir, "source_lines"))


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed lines quarantined during ingestion, with the reason."""
    return ingest.distinct_lines(
        ingest.malformed_lines(read_table(spark, data_dir, "source_lines"))
    )


def load_raw_records(
    spark: SparkSession, data_dir: str, loaded_at: datetime = SANDBOX_TIMESTAMP
) -> DataFrame:
    """Load the source lines verbatim into a raw table, numbered by position."""
    return load.load_raw_records(
        create_sandbox_store(spark, data_dir),
        read_table(spark, data_dir, "source_lines"),
        loaded_at,
    )


def quality_check_batch(
    spark: SparkSession, data_dir: str, expected_rows: int = EXPECTED_ROWS
) -> DataFrame:
    """Run the 35 data quality checks on the raw records."""
    return quality.quality_check_batch(
        read_table(spark, data_dir, "raw_records"), expected_rows
    )


def flagged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw value flagged by a data quality check."""
    return quality.flagged_values(read_table(spark, data_dir, "raw_records"))


def site_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sites by missing values, implausible values and outliers."""
    return quality.site_quality_scorecard(read_table(spark, data_dir, "raw_records"))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and outlier fences, overall and per site."""
    return quality.approx_outlier_fences(read_table(spark, data_dir, "raw_records"))


def unexpected_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List codes that are not defined in the data dictionary."""
    return quality.unexpected_codes(read_table(spark, data_dir, "raw_records"))


def duplicate_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List groups of duplicate raw records."""
    return quality.duplicate_record_groups(read_table(spark, data_dir, "raw_records"))


def clean_records(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast, decode and label the raw records."""
    raw = read_table(spark, data_dir, "raw_records")
    return clean.clean_delivery(
        create_sandbox_store(spark, data_dir), raw, strict
    ).drop("created_at")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw records rejected during cleaning, with the reason."""
    return cleaning.rejected_records(read_table(spark, data_dir, "raw_records"))


def check_and_clean(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SANDBOX_TIMESTAMP,
    expected_rows: int = EXPECTED_ROWS,
) -> DataFrame:
    """Append a batch to the quality check history, overwrite the cohort and report what was written."""
    store = create_sandbox_store(spark, data_dir, "quality_checks")
    return clean.check_and_clean(
        store, read_table(spark, data_dir, "raw_records"), run_time, expected_rows
    )


def merge_delivery_into_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw records and upsert them into the cohort."""
    store = create_sandbox_store(spark, data_dir, "patient_records")
    return clean.merge_delivery(store, read_table(spark, data_dir, "raw_records"))


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patients with imputed values by site."""
    return cleaning.imputation_audit(read_table(spark, data_dir, "patient_records"))


def imputation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the imputed values per site and field."""
    return cleaning.imputation_counts(read_table(spark, data_dir, "patient_records"))


def imputed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per imputed value."""
    return cleaning.imputed_patients(read_table(spark, data_dir, "patient_records"))


def quality_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stored batch of quality checks and the change in failures between batches."""
    return quality_history.quality_history_summary(
        read_table(spark, data_dir, "quality_checks")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the data quality report for the latest batch of checks."""
    checks, cohort = read_tables(spark, data_dir, "quality_checks", "patient_records")
    return report.publish_quality_report(
        checks, cohort, new_scratch_path(spark, "quality")
    )
