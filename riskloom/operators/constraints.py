"""Checks for database-style constraints that file-based tables do not enforce."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from riskloom.functions.numbers import total
from riskloom.operators.reshape import union_all


class RowRule(NamedTuple):
    """A row-level constraint; ``broken`` is true for rows that violate it."""

    name: str
    column: str
    broken: Column


def not_null(column: str, unless_flag: str | None = None) -> RowRule:
    """Require a non-null value unless the ``unless_flag`` column is 1. Empty strings are allowed."""
    is_null = col(column).isNull()
    return RowRule(
        "not_null",
        column,
        is_null & ~col(unless_flag).eqNullSafe(1) if unless_flag else is_null,
    )


def max_length(column: str, length: int) -> RowRule:
    """Require values to have at most ``length`` characters."""
    return RowRule("max_length", column, F.length(column) > length)


def allowed_label(column: str, labels: Iterable) -> RowRule:
    """Require values to be null or exactly match one of ``labels``."""
    return RowRule("allowed_label", column, ~col(column).isin(*labels))


def count_violations(
    df: DataFrame, rules: Sequence[RowRule], unique_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Return ``rule_name``, ``column_names``, ``rows_checked`` and ``violations`` for each rule and unique key.

    All row rules are evaluated in one scan. For a unique key, each duplicate after the first row is a violation.
    """

    def build_result_columns(
        rule_name: str, column_names: str, rows_checked: Column, violations: Column
    ) -> list[Column]:
        return [
            lit(rule_name).alias("rule_name"),
            lit(column_names).alias("column_names"),
            rows_checked.alias("rows_checked"),
            violations.alias("violations"),
        ]

    result_dfs = [
        df.groupBy(*key)
        .count()
        .agg(
            *build_result_columns(
                "unique", ",".join(key), total("count"), total(col("count") - 1)
            )
        )
        for key in unique_keys
    ]
    if rules:
        rule_results = [
            struct(
                *build_result_columns(
                    rule.name, rule.column, count("*"), count_if(rule.broken)
                )
            )
            for rule in rules
        ]
        result_dfs.append(
            df.agg(array(*rule_results).alias("findings")).select(inline("findings"))
        )
    return union_all(result_dfs)


def count_orphans(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row counting ``child_rows``, ``orphan_rows`` with no matching parent, and distinct ``orphan_keys``.

    Both sides are reduced to one row per key first, so key skew does not affect the join.
    """
    parent_keys_df = parent_df.select(*keys).distinct().withColumn("known", lit(True))
    is_orphan = col("known").isNull()
    return (
        child_df.groupBy(*keys)
        .count()
        .join(parent_keys_df, list(keys), "left")
        .agg(
            total("count").alias("child_rows"),
            total("count", is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
