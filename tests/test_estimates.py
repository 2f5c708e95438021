"""Check that the approximate queries stay within their stated error bounds."""

import numpy as np
import pytest
from riskloom.queries import evaluation, intake
from riskloom.queries.catalog import equivalent_sql
from riskloom.sources.tables import read_table
from tests.brute_force import auc
from tests.builders import table
from tests.comparison import run_sql


@pytest.fixture(params=["odd", "generated"])
def data_dir(request, odd_dir, data_root) -> str:
    """Return the edge-case or generated data directory. Sketches only become approximate on the larger generated tables."""
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


@pytest.fixture
def predictions(spark, data_dir):
    runs_df = read_table(spark, data_dir, "model_runs").select(
        "model_run_id", "model_type"
    )
    predictions_pdf = (
        read_table(spark, data_dir, "model_predictions")
        .join(runs_df, "model_run_id", "left")
        .toArrow()
        .to_pandas()
    )
    return predictions_pdf.assign(
        score=predictions_pdf.predicted_probability.astype(float)
    )


def exclude_baseline_predictions(predictions):
    return predictions[
        predictions.model_type.notna() & (predictions.model_type != "dummy")
    ]


def assert_within_rank_error(estimate, values, quantile):
    ranks = np.array(
        [
            np.floor((quantile - 0.001) * len(values)),
            np.ceil((quantile + 0.001) * len(values)) + 1,
        ]
    )
    low, high = np.sort(values)[ranks.clip(1, len(values)).astype(int) - 1]
    assert low <= estimate <= high


def test_iqr_fences_use_approx_quartiles_and_outlier_counts_are_exact(spark, data_dir):
    sql = f"SELECT *, number::DOUBLE AS x FROM ({equivalent_sql('raw_values')}) WHERE x IS NOT NULL AND low IS NOT NULL"
    values_pdf = run_sql(sql, data_dir).to_pandas()
    groups = {
        key: group_pdf.x.to_numpy()
        for key, group_pdf in values_pdf.groupby(["site_code", "column_name"])
    }
    groups |= {
        (None, column): group_pdf.x.to_numpy()
        for column, group_pdf in values_pdf.groupby("column_name")
    }
    for row in intake.approx_outlier_fences(spark, data_dir).collect():
        values = groups.pop((row.site_code, row.column_name))
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert_within_rank_error(row.q1, values, 0.25)
        assert_within_rank_error(row.q3, values, 0.75)
        assert (row.lower_fence, row.upper_fence) == pytest.approx(
            (row.q1 - iqr_margin, row.q3 + iqr_margin)
        )
        assert (row.n, row.n_outliers) == (
            len(values),
            ((values < row.lower_fence) | (values > row.upper_fence)).sum(),
        )
    assert not groups


def test_calibration_counts_match_approx_bin_edges(spark, data_dir, predictions):
    actual_pdf = (
        evaluation.approx_calibration_bins(spark, data_dir)
        .toPandas()
        .sort_values("bin_no")
    )
    assert set(actual_pdf.model_run_id) == set(
        exclude_baseline_predictions(predictions).model_run_id
    )
    for run_id, bins_pdf in actual_pdf.groupby("model_run_id"):
        run_pdf = predictions[predictions.model_run_id == run_id]
        edges = bins_pdf.upper_edge.astype(float).to_numpy()
        for decile in range(1, 10):
            assert_within_rank_error(
                edges[decile - 1], run_pdf.score.to_numpy(), decile / 10
            )
        by_bin = run_pdf.groupby(edges.searchsorted(run_pdf.score))
        assert edges[9] == 1 and set(bins_pdf.n_total) == {len(run_pdf)}
        assert (
            bins_pdf.n.tolist()
            == by_bin.size().reindex(range(10), fill_value=0).tolist()
        )
        means_pdf = by_bin[["score", "true_label"]].mean().reindex(range(10))
        assert bins_pdf[["prob_pred", "prob_true"]].to_numpy() == pytest.approx(
            means_pdf.to_numpy(), nan_ok=True
        )


def test_auc_bounds_contain_exact_auc(spark, data_dir, predictions):
    groups = dict(list(predictions.groupby(["model_run_id", "fold"])))
    groups |= {
        (run_id, None): group_pdf
        for run_id, group_pdf in predictions.groupby("model_run_id")
    }
    for row in evaluation.approx_run_auc(spark, data_dir).collect():
        group_pdf = groups.pop((row.model_run_id, row.fold))
        assert 0 <= row.auc_low <= row.auc_high <= min(1, row.auc_low + 0.004)
        assert row.auc_low <= auc(group_pdf.true_label, group_pdf.score) <= row.auc_high
        assert row.roc_auc == pytest.approx((row.auc_low + row.auc_high) / 2)
        assert (row.n_positive, row.n_negative) == (
            group_pdf.true_label.sum(),
            (1 - group_pdf.true_label).sum(),
        )
    assert all(group_pdf.true_label.nunique() == 1 for group_pdf in groups.values())


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, data_dir, predictions
):
    registered_pdf = predictions.dropna(subset="model_type")
    groups = {
        (None, None): registered_pdf,
        **dict(list(registered_pdf.groupby(["model_type", "model_run_id"]))),
    }
    groups |= {
        (model_type, None): group_pdf
        for model_type, group_pdf in registered_pdf.groupby("model_type")
    }
    for row in evaluation.approx_distinct_profile(spark, data_dir).collect():
        group_pdf = groups.pop((row.model_type, row.model_run_id))
        assert row.n_predictions == len(group_pdf)
        assert row[-2:] == pytest.approx(
            (group_pdf.patient_id.nunique(), group_pdf.score.nunique()), rel=0.05
        )
    assert not groups


def test_downsampled_roc_points_lie_on_exact_curve(spark, data_dir, predictions):
    actual_pdf = (
        evaluation.thinned_roc_curves(spark, data_dir)
        .toPandas()
        .sort_values("point_no")
    )
    curves = dict(list(actual_pdf.groupby("model_run_id")))
    for run_id, run_pdf in exclude_baseline_predictions(predictions).groupby(
        "model_run_id"
    ):
        if run_pdf.true_label.nunique() == 2:
            counts_pdf = (
                run_pdf.assign(negative=1 - run_pdf.true_label)
                .groupby("score")[["negative", "true_label"]]
                .sum()
            )
            exact_fpr, exact_tpr = np.vstack(
                [[0, 0], counts_pdf[::-1].cumsum() / counts_pdf.sum()]
            ).T
            curve_pdf = curves.pop(run_id)
            tpr = curve_pdf.true_positive_rate.to_numpy()
            fpr = curve_pdf.false_positive_rate.to_numpy()
            assert fpr.tolist() == [step / 100 for step in range(101)]
            assert tpr[0] == 0 and tpr[-1] == 1 and (np.diff(tpr) >= 0).all()
            assert (tpr >= np.interp(fpr - 1e-9, exact_fpr, exact_tpr) - 1e-9).all()
            assert (tpr <= np.interp(fpr + 1e-9, exact_fpr, exact_tpr) + 1e-9).all()
    assert not curves
