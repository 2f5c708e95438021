"""Queries for exploratory analysis of the cohort."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import lookup, profile
from riskloom.jobs.cohort_page import CohortFilter, publish_cohort_pages
from riskloom.plans import cohort, distributions, glossary
from riskloom.session import new_scratch_path
from riskloom.sources.store import create_sandbox_store
from riskloom.sources.tables import read_table, read_tables

PAGE_FILTERS = {
    "all": CohortFilter(),
    "women_55_75": CohortFilter(sexes=["female"], ages=(55, 75)),
    "angina_40_60": CohortFilter(
        pain_types=["typical_angina", "atypical_angina"], ages=(40, 60)
    ),
}


def profile_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source tables for the cohort charts and summarize each numeric feature by class."""
    return profile.profile_cohort(
        read_table(spark, data_dir, "patient_records"),
        new_scratch_path(spark, "profile"),
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of each class."""
    return cohort.class_distribution(read_table(spark, data_dir, "patient_records"))


def prevalence_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prevalence overall and by sex, age band, chest pain type and site."""
    return cohort.prevalence_by_group(read_table(spark, data_dir, "patient_records"))


def category_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by class for every level of the categorical and binary features."""
    return cohort.category_crosstabs(read_table(spark, data_dir, "patient_records"))


def cohort_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort page's KPIs for multiple filter combinations."""
    return cohort.cohort_filter_kpis(read_table(spark, data_dir, "patient_records"))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of each class for plotting."""
    return cohort.scatter_sample(read_table(spark, data_dir, "patient_records"))


def numeric_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for each numeric feature by class."""
    return distributions.box_stats(_measurement_counts(spark, data_dir))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by class in equal-width bins of each numeric feature."""
    return distributions.histograms(_measurement_counts(spark, data_dir))


def numeric_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed densities of each numeric feature by class, and of age by sex and class."""
    counts = _measurement_counts(spark, data_dir)
    return distributions.densities_by_class(counts).unionByName(
        distributions.age_densities_by_sex(counts)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric features and the label."""
    return distributions.correlation_matrix(
        read_table(spark, data_dir, "patient_records")
    )


def plain_language_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every patient's features with human-readable names and values."""
    return glossary.plain_language_records(
        *read_tables(spark, data_dir, "patient_records", "feature_glossary")
    )


def _measurement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.measurement_counts(
        read_table(spark, data_dir, "patient_records")
    )


def filtered_cohort_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full cohort page for three sub-cohorts and return scatter data for each measurement against age."""
    patients = read_table(spark, data_dir, "patient_records")
    return publish_cohort_pages(
        patients, PAGE_FILTERS, new_scratch_path(spark, "pages")
    )


def glossary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the glossary to a sandbox store and list each feature's code, label and description."""
    return lookup.publish_glossary(
        create_sandbox_store(spark, data_dir),
        read_table(spark, data_dir, "feature_glossary"),
    )
