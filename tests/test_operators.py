from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit
from riskloom.operators.numbering import number_rows
from riskloom.operators.quantiles import quantile, rank_values, value_counts
from riskloom.operators.reshape import last_per_key
from riskloom.operators.sampling import assign_folds, sample_per_class
from riskloom.operators.scores import count_scores, score_metrics
from riskloom.operators.small_tables import collect_at_most, join_dimension, local_table
from tests.builders import collect_sorted_rows


@pytest.fixture(autouse=True)
def several_partitions(spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def make_labelled_df(spark, num_rows):
    return spark.range(num_rows).withColumn("label", (col("id") % 7 < 3).cast("int"))


def test_rows_are_numbered_in_order_across_partitions(spark):
    numbered_df = number_rows(spark.range(1000).repartition(5), [desc("id")], "number")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df) == [(i, 1000 - i) for i in range(1000)]


def test_number_rows_handles_empty_dataframe(spark):
    assert number_rows(spark.range(0), ["id"], "number").collect() == []


@pytest.mark.parametrize("count", [5, 1003])
def test_folds_are_balanced_per_class_and_overall(spark, count):
    assignments = collect_sorted_rows(
        assign_folds(make_labelled_df(spark, count), "id", "label", 10, 42),
        "label",
        "fold",
    )
    for classes in ([0], [1], [0, 1]):
        fold_sizes = Counter(fold for label, fold in assignments if label in classes)
        assert np.ptp([fold_sizes[fold] for fold in range(1, 11)]) <= 1


def test_folds_depend_on_seed_but_not_on_row_order_or_partitioning(spark):
    def collect_folds(df, seed):
        return collect_sorted_rows(
            assign_folds(df, "id", "label", 10, seed), "id", "fold"
        )

    df = make_labelled_df(spark, 300)
    assert (
        collect_folds(df, 42)
        == collect_folds(df.orderBy(desc("id")).repartition(3), 42)
        != collect_folds(df, 43)
    )


def test_stratified_samples_have_exact_sizes_and_no_bias(spark):
    df = make_labelled_df(spark, 70_000).unionByName(
        spark.range(-5, 0).withColumn("label", lit(2))
    )
    sample_pdf = sample_per_class(df, "id", "label", 1000, 42).toPandas()
    assert sample_pdf.groupby(["label", "class_size"]).size().to_dict() == {
        (0, 40_000): 1000,
        (1, 30_000): 1000,
        (2, 5): 5,
    }
    assert abs(
        sample_pdf[sample_pdf.label == 1].id.mean() - 35_000
    ) < 5 * 70_000 / np.sqrt(12 * 1000)
    repartitioned_sample_df = sample_per_class(
        df.repartition(3), "id", "label", 1000, 42
    )
    assert set(sample_pdf.id) == {row.id for row in repartitioned_sample_df.collect()}


def test_quantiles_match_numpy_across_buckets(spark):
    rng = np.random.default_rng(3)
    groups = {
        "wide": rng.normal(0, 3, 501).round(6),
        "tied": rng.integers(-1, 2, 40),
        "single": [2.5],
    }
    pairs = [(key, float(value)) for key in groups for value in groups[key]]
    df = local_table(spark, pairs, "key string, value double")
    percentiles = [0, 10, 25, 50, 99, 100]
    ranked_df = rank_values(value_counts(df, ["key"]), ["key"], decimals=6)
    for key, *actual in (
        ranked_df.groupBy("key").agg(*map(quantile, percentiles)).collect()
    ):
        assert list(map(float, actual)) == pytest.approx(
            np.percentile(groups[key], percentiles), abs=1e-12
        )


def test_roc_auc_counts_all_pairs_with_ties_as_half(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 200)
    scores = (rng.integers(0, 8, 200) + 2 * labels) / 10
    df = local_table(spark, zip(scores.tolist(), labels.tolist()), "p double, y int")
    metrics = score_metrics(
        count_scores(df, [], score="p", label="y", decision="y"), []
    ).first()
    assert metrics.roc_auc == pytest.approx(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def test_metrics_do_not_overflow_on_trillions_of_rows(spark):
    large_count = 10**13
    rows = [
        (Decimal("0.9"), 3 * large_count, large_count, 3 * large_count, large_count),
        (Decimal("0.1"), large_count, 3 * large_count, 0, 0),
    ]
    counts_df = local_table(
        spark,
        rows,
        "score decimal(7,6), positives bigint, negatives bigint, tp bigint, fp bigint",
    )
    metrics = score_metrics(counts_df, []).first()
    assert (metrics.roc_auc, metrics.f1, metrics.brier_score) == pytest.approx(
        (0.75, 0.75, 0.21)
    )


@pytest.mark.parametrize("order", [["version"], ["version", "text"]])
def test_last_per_key_returns_entire_latest_row_including_nulls(spark, order):
    df = local_table(
        spark,
        [(1, 1, "old"), (1, 2, None), (2, 1, "only")],
        "key int, version int, text string",
    )
    assert collect_sorted_rows(last_per_key(df, ["key"], order)) == [
        (1, 2, None),
        (2, 1, "only"),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_dimension_is_broadcast_only_within_row_limit(spark, spark_settings, how):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df = spark.range(20)
    dimension_df = spark.range(15, 25).withColumn("name", lit("x"))
    for max_rows, is_broadcast in ((10, True), (9, False)):
        joined_df = join_dimension(fact_df, dimension_df, ["id"], how, max_rows)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            fact_df.join(dimension_df, "id", how)
        )
        assert (
            "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == is_broadcast


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 ids"):
        collect_at_most(spark.range(4), 3, "ids")
