"""Check results against hand-computed values or reference formulas independent of the library."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from riskloom.dictionary import LABEL
from riskloom.errors import MissingInputError
from riskloom.jobs.lookup import look_up_patient, list_explained_patients
from riskloom.jobs.validate import validate_on_delivery
from riskloom.plans.comparison import paired_model_comparison
from riskloom.plans.history import run_to_run_shift
from riskloom.plans.metrics import latest_run_metrics
from tests.brute_force import sigmoid
from tests.builders import collect_sorted_rows, table

# Six patients in descending score order. The middle two are tied.
SCORES = (0.9, 0.8, 0.5, 0.5, 0.15, 0.1)
LABELS = (1, 0, 1, 0, 1, 0)


def make_prediction_rows(
    scores, labels, run: int = 1, first_patient: int = 1
) -> list[dict]:
    return [
        {"model_run_id": run, "patient_id": patient_id, "predicted_probability": score}
        | {"predicted_class": int(score >= 0.5), "true_label": int(label)}
        for patient_id, (score, label) in enumerate(zip(scores, labels), first_patient)
    ]


def make_single_run_tables(spark, scores=SCORES, labels=LABELS):
    return table(spark, "model_runs", [{}]), table(
        spark, "model_predictions", make_prediction_rows(scores, labels)
    )


def test_pooled_metrics_match_hand_computed_values(spark):
    pooled_df = latest_run_metrics(*make_single_run_tables(spark)).where("fold IS NULL")
    assert dict(
        collect_sorted_rows(pooled_df, "metric_name", "metric_value")
    ) == pytest.approx(
        {
            "accuracy": 3 / 6,
            "precision": 2 / 4,
            "recall": 2 / 3,
            "f1": 4 / 7,
            "roc_auc": (3 + 1.5 + 1) / 9,
            "pr_auc": (1 / 1 + 2 / 4 + 3 / 5) / 3,
            "brier_score": (0.01 + 0.64 + 0.25 + 0.25 + 0.7225 + 0.01) / 6,
        }
    )


def test_run_to_run_shift_skips_runs_without_predictions(spark):
    rows = make_prediction_rows((0.2, 0.4, 0.9), (0, 0, 0)) + make_prediction_rows(
        (0.6, 0.8, 0.1, 0.1), (0, 0, 0, 0), run=3, first_patient=2
    )
    (shift,) = collect_sorted_rows(
        run_to_run_shift(
            table(spark, "model_runs", [{}] * 3),
            table(spark, "model_predictions", rows),
        )
    )
    assert shift == (
        3,
        "logistic_regression",
        1,
        2,
        2,
        1,
        1,
        0,
        pytest.approx(0.15),
        Decimal("0.2"),
    )


def test_paired_comparison_matches_brute_force_delong(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=60)
    strong_scores, weak_scores = (
        np.round(sigmoid(rng.normal(size=60) + effect_size * labels), 1)
        for effect_size in (3, 0)
    )
    rows = (
        make_prediction_rows(weak_scores, labels)
        + make_prediction_rows(strong_scores, labels)
        + make_prediction_rows(weak_scores, labels, 2)
        + make_prediction_rows(strong_scores, labels, 3)
    )
    rows += make_prediction_rows([0.5], [0], 1, 99) + make_prediction_rows(
        [0.5], [1], 2, 99
    )
    rows += make_prediction_rows(weak_scores[:2], labels, 4) + make_prediction_rows(
        weak_scores, labels, 5
    )
    runs_df = table(
        spark,
        "model_runs",
        [{"model_type": name} for name in ("a", "b", "c", "few", "dummy")],
    )
    comparisons = {
        row[:2]: row
        for row in paired_model_comparison(
            runs_df, table(spark, "model_predictions", rows)
        ).collect()
    }

    concordance = [
        (np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
        for scores in (strong_scores, weak_scores)
    ]
    diffs = concordance[0] - concordance[1]
    std_error = np.sqrt(
        sum(
            placements.var(ddof=1) / len(placements)
            for placements in (diffs.mean(0), diffs.mean(1))
        )
    )
    confidence_interval = (
        diffs.mean() - 1.96 * std_error,
        diffs.mean() + 1.96 * std_error,
    )
    assert set(comparisons) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert comparisons["a", "b"][2:] == pytest.approx(
        (
            *diffs.shape,
            concordance[0].mean(),
            concordance[1].mean(),
            std_error,
            *confidence_interval,
            False,
        )
    )
    assert comparisons["a", "c"][6:] == (0, 0, 0, True)


@pytest.fixture
def small_study(spark, store):
    """Return a store with the six example cases repeated in two folds, plus one orphan prediction with no patient record."""
    prediction_rows = make_prediction_rows(SCORES, LABELS) + [
        row | {"fold": 2}
        for row in make_prediction_rows((*SCORES, 0.0), (*LABELS, 0), first_patient=7)
    ]
    attribution_rows = [
        {"patient_id": patient_id, "shap_value": -patient_id}
        for patient_id in (3, 4, 5, 9)
    ]
    with store.commit() as commit:
        commit.allow_orphans("patient_records")
        commit.replace(
            "patient_records",
            table(spark, "patient_records", [{LABEL: label} for label in LABELS * 2]),
        )
        commit.replace("model_runs", table(spark, "model_runs", [{}]))
        commit.replace(
            "model_predictions", table(spark, "model_predictions", prediction_rows)
        )
        commit.replace(
            "patient_attributions",
            table(spark, "patient_attributions", attribution_rows),
        )
    return store


def test_patient_lookup_filters_by_model_and_outcome(small_study):
    lookup_args = (small_study, "logistic_regression", "true positive")
    assert [
        row.patient_id for row in list_explained_patients(*lookup_args).collect()
    ] == [3, 9]
    for requested_id, expected_id in ((None, 3), (9, 9)):
        top_row, *other_rows = look_up_patient(*lookup_args, requested_id).collect()
        assert (
            top_row.patient_id,
            top_row.feature_name,
            top_row.shap_value,
            top_row.is_top_driver,
        ) == (expected_id, "age", -expected_id, True)
        assert [row.impact_order for row in other_rows] == [None] * 12
    with pytest.raises(
        MissingInputError, match="no patient 4 with outcome 'true positive'"
    ):
        look_up_patient(*lookup_args, 4)
