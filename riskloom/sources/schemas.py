"""Schemas and integrity constraints for all tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from riskloom.dictionary import (
    CODE_LABELS,
    FEATURES,
    FEATURES_IN_FILE_ORDER,
    FIELDS,
    IMPUTATION_METHODS,
    LABEL,
)


@dataclass(frozen=True)
class TableSchema:
    """A table's columns and constraints.

    Columns not in ``optional`` are non-nullable, each entry of ``keys`` is a unique key, and ``parents`` maps foreign
    key columns to the tables they reference. ``slice_key`` is an integer SQL expression used for partition overwrites.
    A column in ``excused_by`` may be null where its flag column is 1. A table with a ``newest`` ordering is stored as
    a changelog and deduplicated on read, keeping the last row per key in that order.
    """

    columns: Mapping[str, str]
    keys: Sequence[Sequence[str]] = ()
    optional: Sequence[str] = ()
    labels: Mapping[str, Sequence] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    slice_key: str | None = None
    excused_by: Mapping[str, str] = field(default_factory=dict)
    newest: Sequence[str] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


BINARY_VALUES = (0, 1)
RAW_FIELDS = dict.fromkeys(FIELDS, "string")
TYPED_FIELDS = {
    **dict.fromkeys(FIELDS, "int"),
    **dict.fromkeys(CODE_LABELS, "string"),
    "oldpeak": "decimal(3,1)",
}
COHORT_FLAGS = (LABEL, "ca_was_imputed", "thal_was_imputed")
LINE_SOURCE_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "site_code": "string",
}
PREDICTION_COLUMNS = {
    "fold": "int",
    "predicted_class": "int",
    "predicted_probability": "decimal(7,6)",
    "true_label": "int",
}
AUDIT_COLUMNS = {"created_at": "timestamp"}
RUN_FOREIGN_KEY = {"model_run_id": "model_runs"}
RUN_PATIENT_FOREIGN_KEYS = {**RUN_FOREIGN_KEY, "patient_id": "patient_records"}

STUDY_TABLES = {
    "raw_records": TableSchema(
        {"patient_id": "bigint", "site_code": "string", **RAW_FIELDS, **AUDIT_COLUMNS},
        keys=[["patient_id"]],
        optional=FIELDS,
    ),
    "patient_records": TableSchema(
        {
            "patient_id": "bigint",
            "site_code": "string",
            **TYPED_FIELDS,
            **dict.fromkeys(COHORT_FLAGS, "int"),
            **AUDIT_COLUMNS,
        },
        keys=[["patient_id"]],
        labels={
            **{name: tuple(labels.values()) for name, labels in CODE_LABELS.items()},
            **dict.fromkeys(COHORT_FLAGS, BINARY_VALUES),
        },
        excused_by={name: f"{name}_was_imputed" for name in IMPUTATION_METHODS},
    ),
    "quality_checks": TableSchema(
        {
            "check_id": "bigint",
            "run_timestamp": "timestamp",
            "column_name": "string",
            "check_type": "string",
            "check_value": "decimal(15,4)",
            "check_detail": "string",
            "passed": "int",
            **AUDIT_COLUMNS,
        },
        keys=[["check_id"]],
        optional=["check_value", "check_detail"],
        labels={"passed": BINARY_VALUES},
        slice_key="unix_micros(run_timestamp)",
    ),
    "model_runs": TableSchema(
        {
            "model_run_id": "bigint",
            "run_timestamp": "timestamp",
            "model_type": "string",
            "random_seed": "int",
            "git_sha": "string",
            "hyperparameters": "string",
            "cv_folds": "int",
            "notes": "string",
            **AUDIT_COLUMNS,
        },
        keys=[["model_run_id"]],
        optional=["git_sha", "hyperparameters", "cv_folds", "notes"],
    ),
    "model_metrics": TableSchema(
        {
            "model_run_id": "bigint",
            "fold": "int",
            "metric_name": "string",
            "metric_value": "decimal(10,6)",
            **AUDIT_COLUMNS,
        },
        keys=[["model_run_id", "fold", "metric_name"]],
        optional=["fold"],
        parents=RUN_FOREIGN_KEY,
    ),
    "model_predictions": TableSchema(
        {
            "prediction_id": "bigint",
            "model_run_id": "bigint",
            "patient_id": "bigint",
            **PREDICTION_COLUMNS,
            **AUDIT_COLUMNS,
        },
        keys=[["prediction_id"], ["model_run_id", "patient_id"]],
        labels={"predicted_class": BINARY_VALUES, "true_label": BINARY_VALUES},
        parents=RUN_PATIENT_FOREIGN_KEYS,
    ),
    "global_importance": TableSchema(
        {
            "model_run_id": "bigint",
            "feature_name": "string",
            "mean_abs_shap": "decimal(10,6)",
            "rank_position": "int",
            **AUDIT_COLUMNS,
        },
        keys=[["model_run_id", "feature_name"]],
        parents=RUN_FOREIGN_KEY,
        slice_key="model_run_id",
    ),
    "patient_attributions": TableSchema(
        {
            "shap_id": "bigint",
            "model_run_id": "bigint",
            "patient_id": "bigint",
            "feature_name": "string",
            "feature_value": "string",
            "shap_value": "decimal(10,6)",
            **AUDIT_COLUMNS,
        },
        keys=[["shap_id"]],
        optional=["feature_value"],
        parents=RUN_PATIENT_FOREIGN_KEYS,
        slice_key="model_run_id",
    ),
}

INPUT_TABLES = {
    "source_lines": TableSchema(
        {**LINE_SOURCE_COLUMNS, "line_text": "string", "sent_at": "timestamp"},
        optional=["line_text"],
    ),
    "incoming_patients": TableSchema(
        {
            "submission_id": "bigint",
            "patient_id": "bigint",
            "site_code": "string",
            **{feature: TYPED_FIELDS[feature] for feature in FEATURES_IN_FILE_ORDER},
            "examined_at": "timestamp",
        },
        optional=["site_code", *FEATURES],
    ),
    "recomputed_attributions": TableSchema(
        {
            "patient_id": "bigint",
            "model_run_id": "bigint",
            **dict.fromkeys(FEATURES, "double"),
        },
        optional=FEATURES,
    ),
    "linear_terms": TableSchema(
        {
            **dict.fromkeys(
                ["term_name", "term_kind", "feature_name", "level_name"], "string"
            ),
            **dict.fromkeys(["fill_value", "center", "spread", "weight"], "double"),
        },
        keys=[["term_name"]],
    ),
    "tree_nodes": TableSchema(
        {
            "node_id": "bigint",
            "tree_id": "bigint",
            "node_depth": "int",
            "node_kind": "string",
            "feature_name": "string",
            "threshold": "double",
            "level_name": "string",
            "left_id": "bigint",
            "right_id": "bigint",
            "cover": "bigint",
            "node_value": "double",
        },
        keys=[["node_id"]],
    ),
    "feature_glossary": TableSchema(
        {
            **dict.fromkeys(
                ["feature_name", "feature_label", "help_text", "unit_text"], "string"
            ),
            "value_labels": "array<struct<feature_value:string,value_label:string>>",
        },
        keys=[["feature_name"]],
        optional=["feature_label", "help_text", "unit_text", "value_labels"],
    ),
}

REJECTED_RECORDS_SCHEMA = TableSchema(
    {**STUDY_TABLES["raw_records"].columns, "reason": "string"}, optional=FIELDS
)

LANDING_TABLES = {
    "raw_lines": TableSchema(
        {**LINE_SOURCE_COLUMNS, "sent_at": "timestamp", **RAW_FIELDS},
        keys=[["file_name", "line_no"]],
        optional=FIELDS,
    ),
    "quarantined_lines": TableSchema(
        {
            **LINE_SOURCE_COLUMNS,
            "sent_at": "timestamp",
            "n_fields": "int",
            "reason": "string",
            "rejected_text": "string",
        },
        keys=[["file_name", "line_no"]],
    ),
    "rejected_records": REJECTED_RECORDS_SCHEMA,
    "cleaned_arrivals": STUDY_TABLES["patient_records"],
    "rejected_arrivals": REJECTED_RECORDS_SCHEMA,
}

SERVING_TABLES = {
    "submission_scores": TableSchema(
        {
            "submission_id": "bigint",
            "patient_id": "bigint",
            "n_imputed": "int",
            "predicted_probability": "decimal(7,6)",
            "predicted_class": "int",
        },
        keys=[["submission_id"]],
    ),
    "current_risk": TableSchema(
        {
            "patient_id": "bigint",
            "submission_id": "bigint",
            "examined_at": "timestamp",
            "predicted_probability": "double",
            "predicted_class": "int",
            "n_imputed": "int",
        },
        keys=[["patient_id"]],
        newest=["examined_at", "submission_id"],
    ),
    "latest_predictions": TableSchema(
        {
            "model_type": "string",
            "patient_id": "bigint",
            "model_run_id": "bigint",
            **PREDICTION_COLUMNS,
            "prediction_id": "bigint",
        },
        keys=[["model_type", "patient_id"]],
        newest=["model_run_id", "prediction_id"],
    ),
    "quality_counters": TableSchema(
        {
            "load_date": "date",
            "column_name": "string",
            **dict.fromkeys(
                ["n_rows", "n_missing", "n_unreadable", "n_out_of_range"], "bigint"
            ),
        },
        keys=[["load_date", "column_name"]],
        optional=["n_out_of_range"],
    ),
    "live_run_metrics": TableSchema(
        {
            "model_run_id": "bigint",
            "model_type": "string",
            **dict.fromkeys(["n", "tn", "fp", "fn", "tp"], "bigint"),
            **dict.fromkeys(
                ["accuracy", "precision", "recall", "f1", "brier_score"], "double"
            ),
            "last_created_at": "timestamp",
        },
        keys=[["model_run_id"]],
        optional=["model_type"],
    ),
    "live_importance": TableSchema(
        {
            "model_run_id": "bigint",
            "feature_name": "string",
            "n": "bigint",
            "n_increases": "bigint",
            "mean_abs_shap": "double",
            "rank_position": "int",
        },
        keys=[["model_run_id", "feature_name"]],
    ),
}

TABLES = {**STUDY_TABLES, **INPUT_TABLES, **LANDING_TABLES, **SERVING_TABLES}
