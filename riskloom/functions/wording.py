"""Expressions that format codes and numbers for display."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    col,
    concat,
    date_from_unix_date,
    floor,
    initcap,
    lit,
    translate,
    unix_seconds,
    when,
)

from riskloom.dictionary import AGE_BANDS, FEATURES
from riskloom.functions.literals import first_match, switch


def class_label(label: Column) -> Column:
    """Map 1 to ``disease`` and 0 to ``no disease``."""
    return when(label == 1, "disease").when(label == 0, "no disease")


def age_band(age: Column) -> Column:
    """Return the age band label, or null if the age is out of range."""
    return first_match(
        [(age.between(*bounds), band) for band, bounds in AGE_BANDS.items()]
    )


def outcome(
    label_col: str = "true_label", prediction_col: str = "predicted_class"
) -> Column:
    """``true positive``, ``true negative``, ``false positive`` or ``false negative``."""
    prefix = when(col(label_col) == col(prediction_col), "true ").otherwise("false ")
    return concat(
        prefix, when(col(prediction_col) == 1, "positive").otherwise("negative")
    )


def direction(contribution: Column) -> Column:
    """Label a contribution by its sign: ``increases risk``, ``decreases risk`` or ``neutral``."""
    return (
        when(contribution > 0, "increases risk")
        .when(contribution < 0, "decreases risk")
        .otherwise("neutral")
    )


def title(identifier: Column) -> Column:
    """Convert snake case to title case, e.g. ``random_forest`` to ``Random Forest``."""
    return initcap(translate(identifier, "_", " "))


def whole_percent(share: Column) -> Column:
    """Format a fraction as an integer percentage, rounding half-even, e.g. ``0.625`` as ``62%``."""
    return concat(bround(share * 100).cast("int").cast("string"), lit("%"))


def feature_text(feature_name: Column | str = "feature_name") -> Column:
    """Return the row's value for the named feature as a string, or null for an unknown feature."""
    return switch(
        feature_name, {feature: col(feature).cast("string") for feature in FEATURES}
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))
