"""Expressions for class predictions, confusion matrix counts and classification metrics."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count_if, expr, lit, rint, when

from riskloom.dictionary import DECISION_THRESHOLD
from riskloom.functions.numbers import MILLION, flag, ratio_or_zero

# Each metric's numerator and denominator, as SQL expressions over the confusion matrix counts.
RATE_FRACTIONS = {
    "accuracy": ("tp + tn", "tp + tn + fp + fn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
RATES = tuple(RATE_FRACTIONS)


def predict_class(probability: Column) -> Column:
    """Return 1 if the probability is at or above the decision threshold, otherwise 0."""
    return flag(probability >= DECISION_THRESHOLD)


def stored_amount(amount: Column) -> Column:
    """Round a metric or contribution half-even to ``decimal(10,6)``; return null on NaN or overflow."""
    scaled = amount * MILLION
    # Exact rounding converts the double to a string, which is slow, so only use it for values near a tie.
    tie_adjusted = when(F.abs(scaled - rint(scaled)) < 0.499, scaled).otherwise(
        bround(amount, 6) * MILLION
    )
    millionths = rint(tie_adjusted).try_cast("bigint").try_cast("decimal(10,0)")
    return (millionths * lit(Decimal("0.000001"))).cast("decimal(10,6)")


def round_probability(probability: Column) -> Column:
    """Round a probability to the six decimal places used for storage."""
    return stored_amount(probability).cast("decimal(7,6)")


def confusion_counts(
    label_col: str = "true_label", prediction_col: str = "predicted_class"
) -> list[Column]:
    """Return aggregate expressions for the confusion matrix counts ``tn``, ``fp``, ``fn`` and ``tp``."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    return [
        count_if((col(label_col) == actual) & (col(prediction_col) == predicted)).alias(
            cell
        )
        for cell, (actual, predicted) in cells.items()
    ]


def confusion_rates() -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 from ``tn``, ``fp``, ``fn`` and ``tp``; 0 where undefined."""
    return {
        metric: ratio_or_zero(expr(numer), expr(denom))
        for metric, (numer, denom) in RATE_FRACTIONS.items()
    }
