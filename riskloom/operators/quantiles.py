"""Exact order statistics from value counts.

Rows are first aggregated to a count ``n`` per group and ``value``. The counts are then ranked in two stages, within
value-range buckets and across bucket totals, so no task sorts all values of a group. Quantiles are interpolated in
decimal arithmetic, so values exactly on a quantile or Tukey fence compare correctly.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit

from riskloom.session import materialize

VALUES_PER_BUCKET = 100_000
IQR_MULTIPLIER = Decimal("1.5")


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per group and ``value``, materializing the result so that the input is scanned only once."""
    return materialize(df.groupBy(*keys, "value").agg(count("*").alias("n")))


def rank_values(counts_df: DataFrame, keys: Sequence[str], decimals: int) -> DataFrame:
    """Add ``n_before`` (the number of preceding rows in the group), ``n_group`` and ``group_mean``.

    ``decimals`` is the number of decimal places in the values (at most six) and determines the bucket width. Keys
    and values must not be null. The same value may appear in multiple rows.
    """
    bucketed_df = counts_df.withColumn(
        "_bucket", floor(col("value") * (10**decimals / VALUES_PER_BUCKET))
    )
    group_window = Window.partitionBy(*keys)
    bucket_stats_df = (
        bucketed_df.groupBy(*keys, "_bucket")
        .agg(
            F.sum("n").alias("size"),
            F.sum(col("value").cast("double") * col("n")).alias("mass"),
        )
        .select(
            *keys,
            "_bucket",
            (F.sum("size").over(group_window.orderBy("_bucket")) - col("size")).alias(
                "_offset"
            ),
            F.sum("size").over(group_window).alias("n_group"),
            (F.sum("mass").over(group_window) / F.sum("size").over(group_window)).alias(
                "group_mean"
            ),
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.withColumn("_within", F.sum("n").over(cumulative_window) - col("n"))
        .join(bucket_stats_df, [*keys, "_bucket"])
        .withColumn("n_before", col("_offset") + col("_within"))
        .drop("_bucket", "_offset", "_within")
    )


def quantile(percent: int) -> Column:
    """Aggregate ``rank_values`` output into a linearly interpolated quantile, as an exact decimal.

    Treating each row as a unit interval, the quantile is the mean value over the unit interval starting at
    ``(n - 1) * q``. Each value is weighted by its overlap with that interval, measured in hundredths.
    """
    start = f"(n_group - 1) * {percent:d}"
    overlap = f"greatest(0, least((n_before + n) * 100, {start} + 100) - greatest(n_before * 100, {start}))"
    weighted_value = f"CAST(value AS DECIMAL(16, 6)) * CAST({overlap} AS DECIMAL(3, 0))"
    return expr(f"CAST(sum({weighted_value}) AS DECIMAL(19, 6)) * 0.01BD")


def squared_deviations() -> Column:
    """Aggregate ``rank_values`` output into the sum of squared deviations from the mean (exactly 0 if constant)."""
    return expr(
        "if(min(value) < max(value), sum(n * pow(double(value) - group_mean, 2)), 0)"
    )


def quartiles(counts_df: DataFrame, keys: Sequence[str], decimals: int) -> DataFrame:
    """Return ``q1``, ``median_value``, ``q3`` and the outlier bounds ``lower_fence`` and ``upper_fence`` per group."""
    stats = {
        "median_value": quantile(50).cast("double"),
        **tukey_box(quantile(25), quantile(75)),
    }
    return (
        rank_values(counts_df, keys, decimals)
        .groupBy(*keys)
        .agg(*[value.alias(name) for name, value in stats.items()])
    )


def tukey_box(q1: Column, q3: Column) -> dict[str, Column]:
    """Return the quartiles and Tukey fences as doubles. Fences are computed in the quartiles' type before casting."""
    scaled_iqr = (q3 - q1) * lit(IQR_MULTIPLIER)
    stats = {
        "q1": q1,
        "q3": q3,
        "lower_fence": q1 - scaled_iqr,
        "upper_fence": q3 + scaled_iqr,
    }
    return {name: value.cast("double") for name, value in stats.items()}


def outside_fences(value: Column) -> Column:
    """Return whether a value is strictly outside the row's Tukey fences."""
    return ~value.between(col("lower_fence"), col("upper_fence"))
