"""Numeric parsing of raw strings, and arithmetic that is safe on empty or constant groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    exp,
    lit,
    sqrt,
    try_divide,
    when,
)

# An optional sign and ASCII digits, at most four before the decimal point and six after, optionally space-padded.
PLAIN_DECIMAL = r"\A *[+-]?(?:[0-9]{1,4}(?:\.[0-9]{0,6})?|\.[0-9]{1,6}) *\z"
MILLION = 1_000_000


def to_number(text: Column) -> Column:
    """Parse a plain decimal string as a double; return null for anything else, such as ``?``, ``NaN`` or ``1e2``.

    Valid values have at most ten digits, so doubles compare, truncate and round exactly as decimals would.
    """
    return when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def truncate(number: Column) -> Column:
    """Truncate toward zero to an integer."""
    return number.cast("int")


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def total(column: Column | str, condition: Column | None = None) -> Column:
    """Sum a column over the rows matching the optional condition; return 0 instead of null if there are none."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(
        F.sum(column if condition is None else when(condition, column)), lit(0)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def exact_mean(decimal_sum: Column, count: Column) -> Column:
    """Compute the mean of six-decimal values as a ratio of integers, so equal means yield identical doubles."""
    return (decimal_sum * MILLION).cast("double") / (count * float(MILLION))


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation aggregate of two non-null columns; null if either is constant."""
    return try_divide(covar_pop(x, y), sqrt(covar_pop(x, x) * covar_pop(y, y)))


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1.0 / (1.0 + exp(-log_odds))
