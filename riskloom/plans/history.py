"""Prediction comparisons across consecutive training runs and between models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    size,
    sort_array,
    struct,
    when,
)

from riskloom.functions.numbers import MILLION, total
from riskloom.functions.wording import outcome
from riskloom.plans.runs import (
    MODEL_TYPE_COL,
    RUN_ID_COL,
    deduplicate_predictions,
    filter_to_latest_runs,
    filter_to_runs,
    exclude_baseline,
)

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
HLL_LG_CONFIG_K = 14


def run_to_run_shift(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Measure score and class changes between each run and the previous run of its model type that has predictions.

    Uses ``lag`` over a window per model type and patient, so partition size is bounded by the number of registered runs.
    This scans the predictions once and avoids a self-join.
    """
    probability = col("predicted_probability")
    predicted_class = col("predicted_class")
    previous_prediction = lag(struct(RUN_ID_COL, probability, predicted_class)).over(
        Window.partitionBy(MODEL_TYPE_COL, "patient_id").orderBy(RUN_ID_COL)
    )
    abs_change = F.abs(probability - col("last.predicted_probability"))
    change_stats = (
        deduplicate_predictions(
            filter_to_runs(predictions, runs), [MODEL_TYPE_COL, RUN_ID_COL]
        )
        .withColumn("last", previous_prediction)
        .groupBy(
            MODEL_TYPE_COL, RUN_ID_COL, col(f"last.{RUN_ID_COL}").alias("last_run_id")
        )
        .agg(
            count("*").alias("n"),
            count_if(predicted_class > col("last.predicted_class")).alias("flagged"),
            count_if(predicted_class < col("last.predicted_class")).alias("cleared"),
            F.sum(abs_change).alias("summed_change"),
            F.max(abs_change).alias("largest_change"),
        )
    )

    run_window = Window.partitionBy(MODEL_TYPE_COL).orderBy(RUN_ID_COL)
    in_both_runs = col("last_run_id") == col("previous_run_id")
    return (
        change_stats.withColumn(
            "previous_run_id",
            F.max(RUN_ID_COL).over(
                run_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .groupBy(RUN_ID_COL, MODEL_TYPE_COL, "previous_run_id")
        .agg(
            F.sum("n").alias("n_run"),
            total("n", in_both_runs).alias("n_common"),
            total("flagged", in_both_runs).alias("n_newly_flagged"),
            total("cleared", in_both_runs).alias("n_cleared"),
            F.max(
                when(in_both_runs, col("summed_change").cast("double") / col("n"))
            ).alias("mean_abs_change"),
            F.max(when(in_both_runs, col("largest_change")))
            .cast("decimal(7,6)")
            .alias("max_abs_change"),
        )
        .withColumn("n_added", col("n_run") - col("n_common"))
        .withColumn("n_dropped", lag("n_run").over(run_window) - col("n_common"))
        .dropna(subset=["previous_run_id"])
        .select(
            *[
                RUN_ID_COL,
                MODEL_TYPE_COL,
                "previous_run_id",
                "n_common",
                "n_added",
                "n_dropped",
            ],
            *["n_newly_flagged", "n_cleared", "mean_abs_change", "max_abs_change"],
        )
    )


def misclassified_patients(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return patients misclassified by a latest run, with the incorrect models and the one with the largest error."""
    probability = col("predicted_probability")
    error_struct = struct(
        (-F.abs(probability - col("true_label"))).alias("closeness"),
        MODEL_TYPE_COL,
        probability,
    )
    error_types = ["false negative", "false positive"]
    sorted_errors = [
        sort_array(collect_list(when(outcome() == error_type, error_struct))).alias(
            error_type
        )
        for error_type in error_types
    ]
    largest_error = col("mistakes")[0]
    n_wrong = size("mistakes")
    return (
        filter_to_latest_runs(predictions, exclude_baseline(runs))
        .groupBy("patient_id")
        .agg(count("*").cast("int").alias("n_models"), *sorted_errors)
        .unpivot(["patient_id", "n_models"], error_types, "outcome", "mistakes")
        .filter(n_wrong > 0)
        .select(
            "patient_id",
            "outcome",
            "n_models",
            n_wrong.alias("n_wrong"),
            sort_array(f"mistakes.{MODEL_TYPE_COL}").alias("wrong_models"),
            largest_error[MODEL_TYPE_COL].alias("worst_model"),
            largest_error["predicted_probability"].alias("worst_probability"),
            (n_wrong == col("n_models")).alias("all_wrong"),
        )
    )


def approx_distinct_profile(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Estimate distinct patient and score counts per run, per model type and overall.

    Low score cardinality indicates a coarse model. HyperLogLog sketches are built once per run and merged in the rollup.
    """
    scaled_score = (col("predicted_probability") * MILLION).cast("int")
    run_sketches = predictions.groupBy(RUN_ID_COL).agg(
        count("*").alias("n"),
        hll_sketch_agg("patient_id", HLL_LG_CONFIG_K).alias("patients"),
        hll_sketch_agg(scaled_score, HLL_LG_CONFIG_K).alias("scores"),
    )
    return (
        run_sketches.join(runs.select(RUN_ID_COL, MODEL_TYPE_COL), RUN_ID_COL)
        .rollup(MODEL_TYPE_COL, RUN_ID_COL)
        .agg(
            F.sum("n").alias("n_predictions"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("distinct_patients"),
            hll_sketch_estimate(hll_union_agg("scores")).alias("distinct_scores"),
        )
    )
