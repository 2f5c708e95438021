"""Queries that run a stream over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.dictionary import FIELDS
from riskloom.plans.ingest import LINE_COLUMNS
from riskloom.sources.store import create_sandbox_store
from riskloom.sources.tables import read_table, stream_table
from riskloom.streaming import intake, monitoring, serving


def stream_load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of source lines exactly once and quarantine malformed lines."""
    store = create_sandbox_store(spark, data_dir)
    intake.stream_load_lines(
        stream_table(spark, data_dir, "source_lines"), store
    ).awaitTermination()
    accepted, quarantined = store.read_all("raw_lines", "quarantined_lines")
    return (
        accepted.withColumns({"status": lit("accepted"), "n_fields": lit(len(FIELDS))})
        .unionByName(
            quarantined.withColumn("status", lit("quarantined")),
            allowMissingColumns=True,
        )
        .select(*LINE_COLUMNS, "status", "n_fields", *FIELDS, "rejected_text")
    )


def stream_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming raw records, imputing missing values from the cohort."""
    store = create_sandbox_store(spark, data_dir)
    cohort = read_table(spark, data_dir, "patient_records")
    intake.stream_clean_records(
        stream_table(spark, data_dir, "raw_records"), cohort, store
    ).awaitTermination()
    return store.read("cleaned_arrivals").drop("created_at")


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of missing, unparseable and out-of-range values."""
    store = create_sandbox_store(spark, data_dir)
    monitoring.stream_quality_counters(
        stream_table(spark, data_dir, "raw_records"), store
    ).awaitTermination()
    return store.read("quality_counters")


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each run's confusion matrix counts, rates and Brier score."""
    store = create_sandbox_store(spark, data_dir)
    runs = read_table(spark, data_dir, "model_runs")
    monitoring.stream_run_metrics(
        stream_table(spark, data_dir, "model_predictions"), runs, store
    ).awaitTermination()
    return store.read("live_run_metrics")


def stream_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each run's feature importance ranking."""
    store = create_sandbox_store(spark, data_dir)
    monitoring.stream_importance(
        stream_table(spark, data_dir, "patient_attributions"), store
    ).awaitTermination()
    return store.read("live_importance")


def stream_score_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming examinations with the supplied linear model and maintain each patient's current risk."""
    store = create_sandbox_store(spark, data_dir)
    terms = read_table(spark, data_dir, "linear_terms")
    serving.stream_score_patients(
        stream_table(spark, data_dir, "incoming_patients"), terms, store
    ).awaitTermination()
    return store.read("current_risk")


def stream_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest prediction per patient and model."""
    store = create_sandbox_store(spark, data_dir)
    runs = read_table(spark, data_dir, "model_runs")
    predictions = stream_table(spark, data_dir, "model_predictions")
    serving.stream_latest_predictions(predictions, runs, store).awaitTermination()
    return store.read("latest_predictions").drop("prediction_id")
