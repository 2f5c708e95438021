"""Builders for small test tables. All patients, sites and runs in the tests are synthetic."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom.dictionary import CODE_LABELS, FIELDS
from riskloom.operators.small_tables import local_table
from riskloom.sources.schemas import TABLES

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=timezone.utc)
SAMPLE_LINE = "55.0,1.0,3.0,111.0,222.0,0.0,0.0,133.0,1.0,1.5,1.0,1.0,6.0,1"
DEFAULT_PATIENT = dict(
    zip(
        FIELDS,
        (
            50,
            "male",
            "asymptomatic",
            123,
            234,
            0,
            "normal",
            156,
            1,
            "0.7",
            "flat",
            1,
            "normal",
            1,
        ),
        strict=True,
    )
)
COMMON_DEFAULTS = {
    "site_code": "site_002",
    "created_at": BASE_TIMESTAMP,
    "sent_at": BASE_TIMESTAMP,
    "examined_at": BASE_TIMESTAMP,
    "run_timestamp": BASE_TIMESTAMP,
}
TABLE_DEFAULTS = {
    "source_lines": {"file_name": "a.data", "line_text": SAMPLE_LINE},
    "raw_records": dict(zip(FIELDS, SAMPLE_LINE.split(","))),
    "patient_records": {
        **DEFAULT_PATIENT,
        "target_binary": 1,
        "ca_was_imputed": 0,
        "thal_was_imputed": 0,
    },
    "incoming_patients": DEFAULT_PATIENT,
    "quality_checks": {
        "column_name": "age",
        "check_type": "missing_count",
        "check_value": 0,
        "passed": 1,
    },
    "model_runs": {
        "model_type": "logistic_regression",
        "random_seed": 42,
        "cv_folds": 3,
    },
    "model_predictions": {
        "model_run_id": 1,
        "fold": 1,
        "predicted_class": 0,
        "true_label": 0,
    },
    "patient_attributions": {
        "model_run_id": 1,
        "feature_name": "age",
        "shap_value": "0.5",
    },
}
AUTO_INCREMENT_COLUMNS = (
    "line_no",
    "patient_id",
    "submission_id",
    "check_id",
    "model_run_id",
    "prediction_id",
    "shap_id",
)


def timestamp_at_day(day_offset: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(days=day_offset)


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    """Build a table from partial rows. Omitted IDs auto-increment from 1, and other columns get plausible defaults."""
    columns = TABLES[name].columns
    records = []
    for row_id, row in enumerate(rows, start=1):
        record = {
            **dict.fromkeys(AUTO_INCREMENT_COLUMNS, row_id),
            **COMMON_DEFAULTS,
            **TABLE_DEFAULTS.get(name, {}),
            **row,
        }
        records.append(
            [
                _coerce_value(record.get(column), data_type)
                for column, data_type in columns.items()
            ]
        )
    return local_table(spark, records, TABLES[name].ddl)


def save(spark: SparkSession, data_dir: Path, name: str, rows) -> None:
    """Append the rows to a table in ``data_dir`` as a new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table(spark, name, rows).toArrow(),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted for order-independent comparison."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def random_patients(count: int, seed: int = 1, interaction: float = 0.0) -> list[dict]:
    """Generate patients whose risk increases with age, vessel count and male sex.

    ``interaction`` sets the effect of exang on the log-odds when fbs is 1.
    """
    rng = np.random.default_rng(seed)
    patients = []
    for _ in range(count):
        patient = {
            feature: str(rng.choice(list(labels.values())))
            for feature, labels in CODE_LABELS.items()
        }
        ranges = {
            "age": (30, 80),
            "trestbps": (90, 180),
            "chol": (120, 400),
            "thalach": (80, 200),
            "ca": (0, 4),
        }
        ranges |= {"fbs": (0, 2), "exang": (0, 2)}
        patient |= {name: int(rng.integers(*bounds)) for name, bounds in ranges.items()}
        log_odds = (
            (patient["age"] - 55) / 12
            + 0.7 * patient["ca"]
            + (patient["sex"] == "male")
            - 1.8
        )
        log_odds += interaction * patient["fbs"] * (2 * patient["exang"] - 1)
        label = int(rng.random() < 1 / (1 + np.exp(-log_odds)))
        patients.append(
            {
                **patient,
                "oldpeak": int(rng.integers(40)) / 10,
                "num": label,
                "target_binary": label,
            }
        )
    return patients


def as_line(patient: dict) -> str:
    """Serialize a patient as a CSV line in the sites' source format."""
    codes = {
        feature: {label: code for code, label in labels.items()}
        for feature, labels in CODE_LABELS.items()
    }
    return ",".join(
        str(codes[field][patient[field]] if field in codes else patient[field])
        for field in FIELDS
    )


def _coerce_value(value, data_type: str):
    return (
        Decimal(str(value))
        if data_type.startswith("decimal") and value is not None
        else value
    )
