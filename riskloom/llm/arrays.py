"""Array column expressions that run in time linear in the document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    least,
    lit,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

POSITION_BITS = 32


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row. An expression inside a lambda is otherwise evaluated for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def positions(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is null or not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def items_from(items: Column, start: Column, count: int) -> list[Column]:
    """Return ``count`` items of a bound array from index ``start``. In a lambda, ``slice`` copies the whole array."""
    return [items[start + offset if offset else start] for offset in range(count)]


def items_between(items: Column, start: Column, end: Column) -> Column:
    """Return the items of a bound array in ``[start, end)``, clamping ``end`` to the array length."""
    return transform(
        positions(least(end, size(items)) - start), lambda offset: items[start + offset]
    )


def winnow(items: Column, ngram_size: int, window_size: int) -> Column:
    """Return the zero-based positions of the n-grams that winnowing selects as fingerprints of a bound array.

    Every n-gram of ``ngram_size`` items is hashed, and the minimum hash in each window of ``window_size`` items is
    selected, taking the leftmost on ties. Selection depends only on the window's contents, so two arrays that share
    a window select the same n-gram from it (Schleimer, Wilkerson and Aiken, 2003).
    """
    if window_size == ngram_size:
        return positions(size(items) - ngram_size + 1)

    def build_sort_key(position: Column) -> Column:
        return (
            shiftleft(
                F.hash(*items_from(items, position, ngram_size)).cast("bigint"),
                POSITION_BITS,
            )
            + position
        )

    def select_window_minima(keys: Column) -> Column:
        starts = positions(size(items) - window_size + 1)
        return array_distinct(
            transform(
                starts,
                lambda start: least(
                    *items_from(keys, start, window_size - ngram_size + 1)
                ),
            )
        )

    selected = bind(
        transform(positions(size(items) - ngram_size + 1), build_sort_key),
        select_window_minima,
    )
    return transform(
        selected, lambda key: key.bitwiseAND((1 << POSITION_BITS) - 1).cast("int")
    )


def runs_of(numbers: Column) -> Column:
    """Return the maximal runs of consecutive numbers in a bound array, sorted, as ``start`` and exclusive ``end``."""
    successors = transform(numbers, lambda number: number + 1)
    starts = sort_array(array_except(numbers, successors))
    ends = sort_array(array_except(successors, numbers))
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
