"""Seeded fold assignment and sampling based on ID hashes, independent of input order and partitioning."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from riskloom.operators.numbering import number_rows
from riskloom.operators.small_tables import join_dimension


def assign_folds(
    df: DataFrame, key_col: str, label_col: str, fold_count: int, seed: int
) -> DataFrame:
    """Add a stratified, 1-based ``fold`` and the shuffled ``position`` it is derived from.

    Rows are shuffled within each class and assigned round-robin, one class after another. Fold sizes therefore
    differ by at most one, both within each class and overall.
    """
    if fold_count < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    shuffled_df = number_rows(
        df, [label_col, xxhash64(lit(seed), key_col), key_col], "position"
    )
    return shuffled_df.withColumn(
        "fold", ((col("position") - 1) % fold_count + 1).cast("int")
    )


def sample_per_class(
    df: DataFrame, key_col: str, label_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per class, or all rows of a smaller class, and add ``class_size``.

    Selects the rows with the smallest hashes, prefiltering by a hash threshold to keep the sort small. The margin of
    twelve standard deviations keeps the probability of too few candidates below 1e-30.
    """
    class_sizes_df = df.groupBy(label_col).agg(count("*").alias("class_size"))
    sample_hash = shiftrightunsigned(xxhash64(lit("sample"), lit(seed), key_col), 1)
    expected_candidates = sample_size + 12 * math.sqrt(sample_size) + 144
    return (
        join_dimension(df, class_sizes_df, [label_col])
        .filter(sample_hash / 2.0**63 <= expected_candidates / col("class_size"))
        .withColumn(
            "_draw",
            row_number().over(
                Window.partitionBy(label_col).orderBy(sample_hash, key_col)
            ),
        )
        .filter(col("_draw") <= sample_size)
        .drop("_draw")
    )
