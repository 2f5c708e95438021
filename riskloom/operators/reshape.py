"""Reshaping operators: unpivoting, deduplication by key and row expansion for multiple groupings."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, inline, lit, max_by, struct


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    unpivot_cols: Iterable[str],
    variable_col: str,
    value_col: str,
    value_type: str,
) -> DataFrame:
    """Unpivot the given columns into name and value rows, casting the values to ``value_type``."""
    cast_cols = [
        expr(f"CAST(`{column}` AS {value_type}) AS `{column}`")
        for column in unpivot_cols
    ]
    return df.unpivot(list(id_cols), cast_cols, variable_col, value_col)


def with_groupings(
    df: DataFrame, groupings: Mapping[str, Column], grouping_col: str, value_col: str
) -> DataFrame:
    """Repeat each row for every grouping with a non-null value, so that one aggregation covers all groupings."""
    structs = [
        struct(lit(grouping).alias(grouping_col), value.alias(value_col))
        for grouping, value in groupings.items()
    ]
    return df.select("*", inline(array(*structs))).filter(col(value_col).isNotNull())


def with_overall(df: DataFrame, column: str) -> DataFrame:
    """Add a copy of each row with ``column`` set to null, representing the overall total as in a rollup."""
    return df.withColumn(column, explode(array(col(column), lit(None))))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by``. Tied rows must be exact duplicates.

    Uses an aggregation rather than a window, so skewed keys are partially aggregated before the shuffle.
    """
    grouped = df.groupBy(*keys)
    value_cols = [column for column in df.columns if column not in keys]
    if len(order_by) == 1:
        # Avoiding structs lets Spark use hash aggregation instead of sort aggregation if all columns are fixed-width.
        return grouped.agg(
            *[max_by(column, order_by[0]).alias(column) for column in value_cols]
        ).select(*df.columns)
    deduplicated_df = grouped.agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("last")
    )
    return deduplicated_df.select(*keys, "last.*").select(*df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
