from pyspark.sql.functions import count, count_distinct, spark_partition_id

from riskloom.learning import training_set
from riskloom.learning.training_set import TrainingSet


def test_held_out_partition_count_is_multiple_of_parallelism_with_few_folds_each(
    spark, monkeypatch
):
    monkeypatch.setattr(training_set, "MAX_ROWS_PER_TASK", 1000)
    patients_df = spark.range(5000, numPartitions=20).selectExpr(
        "id AS patient_id", "int(id % 10 + 1) AS fold"
    )
    by_partition = (
        TrainingSet(patients_df, fold_count=10).held_out().groupBy(spark_partition_id())
    )
    _, row_counts, fold_counts = zip(
        *by_partition.agg(count("*"), count_distinct("fold")).collect()
    )
    assert len(row_counts) == 8 and sum(row_counts) == 5000 and max(fold_counts) <= 3
