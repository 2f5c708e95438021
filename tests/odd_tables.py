"""A small edge-case dataset with ties, boundary values, duplicates and missing values. The corrupted text is synthetic."""

import random
from pathlib import Path

from pyspark.sql import SparkSession

from riskloom.dictionary import FEATURES, FIELDS
from tests.builders import SAMPLE_LINE, timestamp_at_day, random_patients, save

EDGE_CASE_STRINGS = [
    *[
        None,
        "",
        "?",
        " ?",
        "NaN",
        "1e2",
        "６３",
        ".",
        "-",
        "+1",
        "1.",
        ".7",
        "-0.5",
        "-9.0",
        " 3.0 ",
        "\t3",
        "3\n",
    ],
    *[
        "12345",
        "9999.999999",
        "1.0000001",
        "0.25",
        "0.35",
        "99.95",
        "-99.94",
        "3",
        "6.0",
        "7.9",
        "0.0",
        "1,5",
        "1d",
    ],
]
SCORES = [
    "0",
    "0.05",
    "0.125",
    "0.15",
    "0.149999",
    "0.325",
    "0.5",
    "0.625",
    "0.635",
    "0.95",
    "1",
]
RUN_TYPES = {
    1: "logistic_regression",
    2: "random_forest",
    3: "logistic_regression",
    4: "retired",
    5: "dummy",
    6: "logistic_regression",
    7: "random_forest",
    8: "only_POSITIVES",
    9: "retired",
    10: "a_twin",
    11: "one_row",
}
UNREGISTERED_RUN = 12


def write_edge_case_tables(spark: SparkSession, data_dir: Path) -> None:
    rng = random.Random(5)
    tables = {
        "source_lines": _lines(),
        "raw_records": _raw_records(rng),
        "patient_records": _cohort(),
        "incoming_patients": _incoming(rng),
        "quality_checks": _checks(rng),
        "model_runs": _runs(),
        "model_predictions": _predictions(rng),
        "patient_attributions": _attributions(rng),
        "recomputed_attributions": _recomputed(),
        "linear_terms": _linear_terms(),
        "tree_nodes": _tree_nodes(rng),
        "feature_glossary": _glossary(),
    }
    for name, rows in tables.items():
        save(spark, data_dir, name, rows)


def _lines() -> list[dict]:
    texts = [
        SAMPLE_LINE,
        None,
        "",
        "   ",
        "\t",
        "," * 13,
        SAMPLE_LINE + ",",
        ",".join(FIELDS),
    ]
    texts += ['"a,b",' + "?," * 11 + "é😀", "1 2 3", SAMPLE_LINE]
    lines = [
        {"file_name": name, "line_no": 3 * i + 1, "line_text": text}
        for name in ("b.data", "B.data", "ä.data", "😀.data", "ｚ.data")
        for i, text in enumerate(texts)
    ]
    return [
        *lines[::-1],
        *lines[:9],
        {"file_name": "empty", "line_no": 1, "line_text": None},
    ]


def _raw_records(rng: random.Random) -> list[dict]:
    single_field_cases = [
        {field: text, "created_at": timestamp_at_day(rng.uniform(-1, 2))}
        for field in FIELDS
        for text in EDGE_CASE_STRINGS
    ]
    iqr_boundary_cases = [
        {"site_code": "fenced", "oldpeak": text}
        for text in ("-0.2", "0.1", "0.2", "0.3", "0.6")
    ]
    duplicates = [
        {"site_code": f"site_{i % 2}", "chol": None, "ca": "?"} for i in range(4)
    ]
    return [
        *single_field_cases,
        *iqr_boundary_cases,
        *duplicates,
        {"site_code": "unread", **dict.fromkeys(FIELDS)},
    ]


def _cohort() -> list[dict]:
    patients = random_patients(60)
    for patient, age in zip(patients, (0, 1, 39, 40, 69, 70, 110, 120, 121, -3)):
        patient["age"] = age
    for i, patient in enumerate(patients):
        patient |= {
            "trestbps": 120,
            "site_code": f"site_00{i % 3}",
            "ca_was_imputed": int(i % 9 == 0),
        }
        patient["restecg"] = "st_t_abnormality" if i == 20 else "normal"
    patients[0]["oldpeak"], patients[1]["chol"] = "-1.5", 2_000_000_000
    return patients


def _incoming(rng: random.Random) -> list[dict]:
    rows = [
        {
            **patient,
            "submission_id": i,
            "patient_id": i % 11,
            "examined_at": timestamp_at_day(i % 2),
        }
        | dict.fromkeys(rng.sample(FEATURES, i % 14))
        | ({"sex": rng.choice(["MALE", "", "male "])} if i % 4 == 0 else {})
        for i, patient in enumerate(random_patients(30, seed=2))
    ]
    return rows + rows[:5]


def _checks(rng: random.Random) -> list[dict]:
    check_types = [
        "row_count",
        "duplicate_rows",
        "missing_count",
        "unexpected_value",
        "out_of_range",
        "outlier_iqr",
        "other",
    ]
    return [
        {
            "run_timestamp": timestamp_at_day(batch),
            "check_type": check_type,
            "column_name": column,
            "check_value": rng.choice([None, 0, "0.5", "2.9", "-1.5"]),
            "check_detail": rng.choice([None, "a|b", "100%"]),
            "passed": rng.randint(0, 1),
        }
        for batch in (3, 1, 2)
        for check_type in check_types[batch % 3 :]
        for column in ("__table__", "ca", "ca", "thal")
    ]


def _runs() -> list[dict]:
    """Build model runs where runs 3 and 7 tie for the latest timestamp and run 2 starts exactly on 1 July."""
    start_times = {
        run_id: timestamp_at_day(142 + 20 * run_id) for run_id in RUN_TYPES
    } | {3: timestamp_at_day(400), 7: timestamp_at_day(400)}
    return [
        {
            "model_type": model_type,
            "run_timestamp": start_times[run_id],
            "cv_folds": run_id % 5 or None,
        }
        for run_id, model_type in RUN_TYPES.items()
    ]


def _predictions(rng: random.Random) -> list[dict]:
    patient_ids_by_run = {
        1: range(1, 30),
        2: range(70, 75),
        4: range(1, 9),
        5: range(1, 41),
        6: range(5, 69),
        7: range(1, 65),
    }
    patient_ids_by_run |= {8: range(1, 13), 11: [4], UNREGISTERED_RUN: range(1, 6)}
    rows = [
        {
            "model_run_id": run_id,
            "patient_id": patient_id,
            "fold": 4 if patient_id == 6 else patient_id % 3 + 1,
            "predicted_probability": (
                "0" if run_id == 5 else rng.choice(SCORES[4 * (patient_id % 2) :])
            ),
            "predicted_class": 0 if run_id == 5 else rng.randint(0, 1),
            "true_label": 1 if run_id == 8 else patient_id % 2,
        }
        for run_id, patient_ids in patient_ids_by_run.items()
        for patient_id in [*patient_ids, *patient_ids[1:3]]
    ]
    return rows + [
        {**row, "model_run_id": 10} for row in rows if row["model_run_id"] == 7
    ]


def _attributions(rng: random.Random) -> list[dict]:
    return [
        {
            "model_run_id": run_id,
            "patient_id": patient_id,
            "feature_name": feature,
            "feature_value": rng.choice([None, "", "male", "1", 'say "a, b"\n', " é "]),
            "shap_value": rng.choice(
                ["0", "0.25", "-0.25", "0.000001", "-1.5", "9999.999999"]
            ),
        }
        for run_id in (1, 6, 7, UNREGISTERED_RUN + 1)
        for patient_id in (*range(1, 14), 63, 99)
        for feature in rng.choices([*FEATURES, "Age"], k=patient_id * 2 % 29)
    ]


def _recomputed() -> list[dict]:
    values = [None, float("nan"), float("inf"), 1e30, 9999.9999996, -9999.999999]
    values += [2**-7, 3 * 2**-7, 2.5e-6, -3.5e-6, -1e-9]
    rows = [
        {"model_run_id": 6, "patient_id": patient_id, **dict(zip(FEATURES, values))}
        for patient_id in (1, 1, 99)
    ]
    return [
        *rows,
        {"model_run_id": 1, "patient_id": 2},
        {"model_run_id": 3, "patient_id": 1, "oldpeak": 0.5},
    ]


def _linear_terms() -> list[dict]:
    columns = (
        "term_name",
        "term_kind",
        "feature_name",
        "level_name",
        "fill_value",
        "center",
        "spread",
        "weight",
    )
    terms = [
        ("base", "intercept", "", "", 1.0, 0.5, 2.0, -0.4),
        ("age", "numeric", "age", "", 50.0, 55.0, 9.0, 0.6),
        ("num__chol", "numeric", "age", "", 40.0, 0.0, 100.0, -0.2),
        ("dip", "numeric", "oldpeak", "", 1.0, 1.0, 1.0, 0.0),
        ("man", "category", "sex", "male", 0.7, 0.3, 0.5, 0.8),
        ("blank", "category", "sex", "", 0.0, 0.0, 1.0, 0.1),
        ("never", "category", "thal", "unheard_of", 1.0, 0.0, 1.0, 2.0),
    ]
    return [dict(zip(columns, term)) for term in terms]


def _tree_nodes(rng: random.Random) -> list[dict]:
    """Build a single-leaf tree and deeper trees whose paths repeat features, sometimes with contradictory thresholds."""
    splits = [("numeric", "age", "", threshold) for threshold in (39.0, 55.0, 70.0)] + [
        ("numeric", "oldpeak", "", 2.3)
    ]
    splits += [("category", "sex", "male", 0.0)]
    splits += [
        ("category", "cp", level, 0.0) for level in ("asymptomatic", "typical_angina")
    ]
    nodes = []

    def build_subtree(tree_id: int, depth: int) -> dict:
        node = {
            "node_id": 100 - 7 * len(nodes),
            "tree_id": tree_id,
            "node_depth": depth,
        }
        nodes.append(node)
        is_leaf = depth == tree_id or (depth > 1 and rng.random() < 0.3)
        split = ("leaf", "", "", 0.0) if is_leaf else rng.choice(splits)
        node |= dict(
            zip(("node_kind", "feature_name", "level_name", "threshold"), split)
        )
        left, right = (
            (node, node)
            if is_leaf
            else (build_subtree(tree_id, depth + 1), build_subtree(tree_id, depth + 1))
        )
        node |= {"left_id": left["node_id"], "right_id": right["node_id"]}
        node["node_value"] = rng.choice([0.0, 0.25, 0.5, 1.0])
        node["cover"] = rng.randint(1, 9) if is_leaf else left["cover"] + right["cover"]
        return node

    for tree_id in (0, 1, 3, 6):
        build_subtree(tree_id, 0)
    return nodes


def _glossary() -> list[dict]:
    labels = [("male", "Man ♂"), ("female", None), (None, "nobody"), ("", "left blank")]
    return [
        {
            "feature_name": "age",
            "feature_label": 'Age, "whole"',
            "help_text": "a\nb",
            "unit_text": "yrs",
        },
        {
            "feature_name": "sex",
            "value_labels": [
                None,
                *[
                    {"feature_value": value, "value_label": label}
                    for value, label in labels
                ],
            ],
        },
        {
            "feature_name": "ca",
            "feature_label": "",
            "unit_text": "",
            "value_labels": [],
        },
        {"feature_name": "waist", "feature_label": "Waist"},
    ]
