import numpy as np
import pytest
from pyspark.sql.functions import col

from riskloom.dictionary import LABEL
from riskloom.learning.training_set import TrainingSet, cross_validation_set
from riskloom.plans.modelling import tree_attributions
from riskloom.sources.tables import read_tables
from tests.brute_force import brute_force_shapley
from tests.builders import random_patients, table


def learner_name(learner) -> str:
    return type(learner).__name__


@pytest.fixture(scope="module")
def data(spark) -> TrainingSet:
    return cross_validation_set(
        table(spark, "patient_records", random_patients(1500, interaction=2.0)),
        fold_count=3,
    )


def training_rows(dataset: TrainingSet, fold: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix (features x patients) and labels in shuffled order, excluding the given fold."""
    train_pdf = (
        dataset.preparation.with_inputs(dataset.patients)
        .where(col("fold") != fold)
        .orderBy("position")
        .toPandas()
    )
    return np.stack(train_pdf.inputs).T.copy(), train_pdf[LABEL].to_numpy()


@pytest.mark.parametrize("n_patients", [3, 60])
def test_shapley_values_match_brute_force(spark, odd_dir, n_patients):
    cohort_df, nodes_df = read_tables(spark, odd_dir, "patient_records", "tree_nodes")
    cohort_df = cohort_df.where(col("patient_id") <= n_patients)
    attributions_pdf = (
        tree_attributions(cohort_df, nodes_df)
        .toPandas()
        .set_index(["patient_id", "feature_name"])
    )
    forest = [node.asDict() for node in nodes_df.collect()]
    for patient in cohort_df.collect():
        shap_values, base_value, probability = brute_force_shapley(
            forest, patient.asDict()
        )
        patient_pdf = attributions_pdf.loc[patient.patient_id]
        assert patient_pdf.shap_value.to_dict() == pytest.approx(shap_values, abs=1e-12)
        assert patient_pdf.base_value.unique() == pytest.approx([base_value])
        assert patient_pdf.predicted_probability.unique() == pytest.approx(
            [probability]
        )
