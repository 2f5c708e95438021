"""Externally validate the selected model on patients from a new delivery who are not in the cohort."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest

from riskloom.dictionary import IMPUTATION_METHODS, LABEL
from riskloom.functions.classification import predict_class, round_probability
from riskloom.learning.logistic import LogisticRegression
from riskloom.learning.training_set import whole_cohort_set
from riskloom.operators.reshape import with_overall
from riskloom.plans.cleaning import (
    cleaned_records,
    cohort_fill_values,
    parsed_once,
    rejected_records,
)
from riskloom.plans.metrics import metrics_by
from riskloom.session import materialize, run_all
from riskloom.sources.releases import publish_tables


def validate_on_delivery(
    cohort: DataFrame, raw_df: DataFrame, output_dir: str
) -> DataFrame:
    """Publish scores, rejected records and validation metrics for unseen patients, and return the metrics.

    Imputation values, preprocessing and the model are fitted on the cohort only. The result has one row per site, plus
    an overall row with a null ``site_code``.
    """
    spark = cohort.sparkSession
    model, fill_values = run_all(
        spark,
        lambda: whole_cohort_set(cohort).model(LogisticRegression()),
        lambda: cohort_fill_values(cohort),
    )
    with parsed_once(raw_df.join(cohort, "patient_id", "left_anti")) as unseen:
        scored_df = model.score(cleaned_records(unseen, fill_values)).select(
            "patient_id",
            "site_code",
            "probability",
            col(LABEL).alias("true_label"),
            (
                greatest(*[f"{field}_was_imputed" for field in IMPUTATION_METHODS]) == 1
            ).alias("was_imputed"),
        )
        scores = (
            materialize(scored_df)
            .withColumn("predicted_probability", round_probability(col("probability")))
            .withColumn("predicted_class", predict_class(col("predicted_probability")))
            .drop("probability")
        )
        tables = {
            "scores": scores,
            "rejected_records": rejected_records(unseen),
            "validation": _metrics_by_site(scores),
        }
        return publish_tables(spark, output_dir, tables)["validation"]


def _metrics_by_site(scores: DataFrame) -> DataFrame:
    site_scores = with_overall(scores, "site_code")
    imputed_df = site_scores.groupBy(col("site_code").alias("site")).agg(
        count_if("was_imputed").alias("n_imputed")
    )
    return (
        metrics_by(site_scores, ["site_code"])
        .join(imputed_df, col("site_code").eqNullSafe(col("site")))
        .withColumn("n_positive", col("tp") + col("fn"))
        .select(
            "site_code",
            "n",
            "n_positive",
            "n_imputed",
            "tp",
            "fp",
            "mean_probability",
            "brier_score",
            "roc_auc",
        )
    )
