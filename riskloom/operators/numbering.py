"""Assign consecutive row numbers without moving a whole table or a skewed group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from riskloom.functions.literals import constant
from riskloom.operators.small_tables import join_dimension
from riskloom.session import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. ``order_by`` must not have ties.

    Rows are range-partitioned, sorted and checkpointed so that the sampled partition boundaries cannot change. Each
    partition is then offset by the number of preceding rows; only one summary row per partition is collected.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 0)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    row_number = col("_serial") + constant(offsets, "array<bigint>")[col("_range")]
    return partitioned_df.withColumn(output_col, row_number).drop("_range", "_serial")


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    hot_keys_df: DataFrame | None,
) -> DataFrame:
    """Add a row number within each group, starting at 1. ``order_by`` must not have ties and keys must not be null.

    Regular groups use a window function. Skewed groups found by ``hot_groups`` are range-partitioned instead.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    )
    if hot_keys_df is None:
        return df.withColumn(output_col, row_number)

    hot_keys_df = hot_keys_df.select(*keys)
    regular_df = join_dimension(df, hot_keys_df, keys, "left_anti").withColumn(
        output_col, row_number
    )
    skewed_df = number_rows(
        join_dimension(df, hot_keys_df, keys, "left_semi"),
        [*keys, *order_by],
        output_col,
    )
    group_starts_df = skewed_df.groupBy(*keys).agg(F.min(output_col).alias("_start"))
    renumbered_df = join_dimension(skewed_df, group_starts_df, keys).withColumn(
        output_col, col(output_col) - col("_start") + 1
    )
    return regular_df.unionByName(renumbered_df.drop("_start")).select(
        *df.columns, output_col
    )
