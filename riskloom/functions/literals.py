"""Python constants as Spark literals."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    map_from_entries,
    try_element_at,
    when,
)


def constant(value: list | tuple | dict, data_type: str) -> Column:
    """Build a nested literal of the given type. Spark parses it once, during constant folding."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def lookup(key: Column | str, mapping: Mapping[Any, Any], value_type: str) -> Column:
    """Look up a string or integer key in a small mapping; return null if it is missing."""
    key_type = (
        "string" if any(isinstance(map_key, str) for map_key in mapping) else "bigint"
    )
    entries = [{"key": map_key, "value": value} for map_key, value in mapping.items()]
    map_col = map_from_entries(
        constant(entries, f"array<struct<key:{key_type},value:{value_type}>>")
    )
    return try_element_at(map_col, key)


def switch(selector: Column | str, cases: Mapping[Any, Column]) -> Column:
    """Return the expression in ``cases`` whose key equals the selector, or null if none matches."""
    selector = col(selector) if isinstance(selector, str) else selector
    return first_match([(selector == value, result) for value, result in cases.items()])


def first_match(cases: list[tuple[Column, Any]]) -> Column:
    """Build a CASE WHEN expression from (condition, result) pairs."""
    case_expr = when(*cases[0])
    for condition, result in cases[1:]:
        case_expr = case_expr.when(condition, result)
    return case_expr
