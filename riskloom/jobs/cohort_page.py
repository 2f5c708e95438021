"""Publish the cohort page's tables for any number of sub-cohorts."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from riskloom.dictionary import DISCRETE_FEATURES
from riskloom.functions.wording import age_band
from riskloom.operators.reshape import union_all
from riskloom.plans import distributions
from riskloom.plans.cohort import category_crosstabs, filter_cohort
from riskloom.session import run_all
from riskloom.sources.releases import publish_tables


class CohortFilter(NamedTuple):
    """Filters on sex, chest pain type and inclusive age range, combined with AND. None disables a filter."""

    sexes: Sequence[str] | None = None
    pain_types: Sequence[str] | None = None
    ages: tuple[int, int] | None = None


def publish_cohort_pages(
    cohort: DataFrame, filters: Mapping[str, CohortFilter], output_dir: str
) -> DataFrame:
    """Publish the page's six tables, each with a ``filter_name`` column, and return the published scatter points.

    A filter that matches no patients still produces a headline row.
    """
    pages = run_all(
        cohort.sparkSession,
        *[partial(_build_page_tables, cohort, *item) for item in filters.items()]
    )
    tables = {table: union_all(page[table] for page in pages) for table in pages[0]}
    return publish_tables(cohort.sparkSession, output_dir, tables)["scatter_points"]


def _build_page_tables(
    cohort: DataFrame, name: str, chosen: CohortFilter
) -> dict[str, DataFrame]:
    patients = filter_cohort(cohort, *chosen)
    counts = distributions.measurement_counts(patients)
    age_banded_df = patients.withColumn("age_band", age_band(col("age")))
    tables = {
        "headline": distributions.headline(counts).withColumn(
            "n_total", cohort.select(count("*")).scalar()
        ),
        "category_crosstabs": category_crosstabs(
            age_banded_df, ["age_band", *DISCRETE_FEATURES]
        ).dropna(),
        "histograms": distributions.histograms(counts),
        "box_stats": distributions.box_stats(counts),
        "correlation_matrix": distributions.correlation_matrix(patients),
        "scatter_points": distributions.scatter_points(patients, counts),
    }
    return {
        table: df.select(lit(name).alias("filter_name"), "*")
        for table, df in tables.items()
    }
