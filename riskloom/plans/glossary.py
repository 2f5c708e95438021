"""Glossary lookups for human-readable feature names and values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    map_from_entries,
    try_element_at,
)

from riskloom.dictionary import FEATURES, FEATURES_IN_FILE_ORDER
from riskloom.operators.reshape import melt
from riskloom.operators.small_tables import join_dimension, local_table


def with_glossary(df: DataFrame, glossary: DataFrame) -> DataFrame:
    """Left join the glossary on ``feature_name``. ``display_name`` falls back to the feature name if there is no label."""
    non_null_entries = F.filter(
        "value_labels", lambda entry: entry["feature_value"].isNotNull()
    )
    glossary_lookup = glossary.withColumn(
        "value_labels", map_from_entries(non_null_entries)
    )
    return join_dimension(df, glossary_lookup, ["feature_name"], "left").withColumn(
        "display_name", coalesce("feature_label", "feature_name")
    )


def format_feature_value() -> Column:
    """Format ``feature_value`` as its label, falling back to the value with its unit, then the raw value.

    Requires the columns added by ``with_glossary``.
    """
    value_with_unit = concat("feature_value", lit(" "), "unit_text")
    return coalesce(
        try_element_at("value_labels", "feature_value"),
        value_with_unit,
        "feature_value",
        lit(""),
    )


def glossary_table(glossary: DataFrame) -> DataFrame:
    """List features in file order with their display name and help text, including those missing from the glossary."""
    feature_positions = [
        (name, position)
        for position, name in enumerate(FEATURES_IN_FILE_ORDER, start=1)
    ]
    features = local_table(
        glossary.sparkSession, feature_positions, "feature_name string, feature_no int"
    )
    return with_glossary(features, glossary).select(
        "feature_name", "feature_no", "display_name", "help_text"
    )


def plain_language_records(cohort: DataFrame, glossary: DataFrame) -> DataFrame:
    """Return one row per patient and feature, with values formatted for non-clinical readers."""
    feature_values = melt(
        cohort, ["patient_id"], FEATURES, "feature_name", "feature_value", "string"
    )
    return with_glossary(feature_values, glossary).select(
        "patient_id",
        "feature_name",
        "display_name",
        "feature_value",
        format_feature_value().alias("value_text"),
    )
