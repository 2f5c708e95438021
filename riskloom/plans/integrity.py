"""Integrity audits of the stored tables: schema constraints, foreign keys and run lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from riskloom.dictionary import CODE_LABELS, FEATURES, FIELDS, IMPUTATION_METHODS, LABEL
from riskloom.functions.numbers import flag
from riskloom.operators.constraints import (
    allowed_label,
    count_orphans,
    count_violations,
    max_length,
    not_null,
)
from riskloom.operators.reshape import union_all
from riskloom.plans.runs import RUN_ID_COL, RUN_PATIENT_KEYS, latest_runs_per_model

RAW_CODE_LENGTH = 8


def constraint_audit(
    raw: DataFrame, incoming: DataFrame, predictions: DataFrame, attributions: DataFrame
) -> DataFrame:
    """Return one row per not-null, length, allowed-label and uniqueness constraint, including those that pass."""
    raw_rules = [
        *map(not_null, FIELDS),
        *[max_length(field, RAW_CODE_LENGTH) for field in IMPUTATION_METHODS],
    ]
    label_rules = [
        allowed_label(feature, labels.values())
        for feature, labels in CODE_LABELS.items()
    ]
    audits = {
        "raw_records": count_violations(raw, raw_rules, [["patient_id"]]),
        "incoming_patients": count_violations(
            incoming, [*map(not_null, FEATURES), *label_rules], [["patient_id"]]
        ),
        "model_predictions": count_violations(predictions, [], [RUN_PATIENT_KEYS]),
        "patient_attributions": count_violations(
            attributions, [], [[*RUN_PATIENT_KEYS, "feature_name"]]
        ),
    }
    violation_counts = union_all(
        audit.select(lit(table).alias("table_name"), "*")
        for table, audit in audits.items()
    )
    return violation_counts.withColumn("passed", flag(col("violations") == 0))


def foreign_key_orphans(
    cohort: DataFrame, runs: DataFrame, predictions: DataFrame, attributions: DataFrame
) -> DataFrame:
    """Count orphaned child rows and distinct orphaned keys for each foreign key."""
    tables = {
        "patient_records": cohort,
        "model_runs": runs,
        "model_predictions": predictions,
        "patient_attributions": attributions,
    }
    foreign_keys = [
        ("model_predictions", "model_runs", [RUN_ID_COL]),
        ("model_predictions", "patient_records", ["patient_id"]),
        ("patient_attributions", "model_runs", [RUN_ID_COL]),
        ("patient_attributions", "patient_records", ["patient_id"]),
        ("patient_attributions", "model_predictions", RUN_PATIENT_KEYS),
    ]
    orphan_counts = union_all(
        count_orphans(tables[child], tables[parent], keys).select(
            lit(child).alias("child_table"), lit(parent).alias("parent_table"), "*"
        )
        for child, parent, keys in foreign_keys
    )
    return orphan_counts.withColumn("passed", flag(col("orphan_rows") == 0))


def run_lineage_audit(
    cohort: DataFrame, runs: DataFrame, predictions: DataFrame, attributions: DataFrame
) -> DataFrame:
    """Return output counts and a status (complete, incomplete, empty or unregistered) for every run ID in any table."""
    # Aggregating per fold first gives the distinct fold count without a second pass over the predictions.
    prediction_counts = (
        predictions.join(cohort.select("patient_id", LABEL), "patient_id", "left")
        .groupBy(RUN_ID_COL, "fold")
        .agg(
            count("*").alias("n"),
            count_if(col(LABEL).isNull()).alias("withdrawn"),
            count_if(col(LABEL) != col("true_label")).alias("relabelled"),
        )
        .groupBy(RUN_ID_COL)
        .agg(
            F.sum("n").alias("n_predictions"),
            count("*").alias("n_folds"),
            F.sum("withdrawn").alias("n_withdrawn"),
            F.sum("relabelled").alias("n_relabelled"),
        )
    )
    explained_counts = attributions.groupBy(RUN_ID_COL).agg(
        count_distinct("patient_id").alias("n_explained")
    )
    count_cols = [
        "n_predictions",
        "n_folds",
        "n_withdrawn",
        "n_relabelled",
        "n_explained",
    ]
    return (
        runs.join(
            latest_runs_per_model(runs).select(
                RUN_ID_COL, lit(True).alias("is_latest")
            ),
            RUN_ID_COL,
            "left",
        )
        .join(prediction_counts, RUN_ID_COL, "full")
        .join(explained_counts, RUN_ID_COL, "full")
        .fillna({"is_latest": False, **dict.fromkeys(count_cols, 0)})
        .select(
            RUN_ID_COL,
            "model_type",
            "git_sha",
            "is_latest",
            *count_cols,
            _run_status().alias("status")
        )
    )


def _run_status() -> Column:
    return (
        when(col("model_type").isNull(), "unregistered")
        .when(col("n_predictions") == 0, "empty")
        .when(col("n_folds") < col("cv_folds"), "incomplete")
        .otherwise("complete")
    )
