from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
from pyspark.sql.functions import bround, col

from riskloom.functions.classification import stored_amount
from riskloom.functions.literals import lookup
from riskloom.functions.numbers import to_number
from riskloom.functions.wording import age_band, utc_date, whole_percent
from riskloom.operators.small_tables import local_table
from tests.builders import timestamp_at_day


def apply_column_function(spark, column_fn, values, data_type):
    df = local_table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_to_number_parses_plain_decimals(spark):
    cases = {"63": 63, " -9.0 ": -9, ".7": 0.7, "+1.": 1, "9999.999999": 9999.999999}
    assert apply_column_function(spark, to_number, cases, "string") == list(
        cases.values()
    )


def test_to_number_returns_null_for_invalid_input(spark):
    # These corrupted values are synthetic test data.
    texts = [
        None,
        "",
        "?",
        ".",
        "-",
        "NaN",
        "1e2",
        "1d",
        "10000",
        "0.1234567",
        "６３",
        "1\n",
        "\t1",
        "1 2",
        "1.2.3",
    ]
    assert set(apply_column_function(spark, to_number, texts, "string")) == {None}


def test_stored_amount_rounds_half_to_even(spark):
    amounts = [(i + 0.5) / 1e6 for i in range(-500, 500)]
    amounts += np.random.default_rng(1).normal(0, 50, 500).tolist()
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.000001"), ROUND_HALF_EVEN)
        for amount in amounts
    ]
    assert apply_column_function(spark, stored_amount, amounts, "double") == expected


def test_stored_amount_returns_null_for_unrepresentable_values(spark):
    amounts = [None, float("nan"), float("-inf"), 1e300, 9999.9999996]
    assert set(apply_column_function(spark, stored_amount, amounts, "double")) == {None}


def test_ratios_round_half_to_even(spark):
    rounded_rows = (
        spark.range(1, 20_000, 2).select("id", bround(col("id") / 20_000, 4)).collect()
    )
    assert all(
        value == float(round(Decimal(numerator) / 20_000, 4))
        for numerator, value in rounded_rows
    )


def test_age_band_bounds_are_inclusive(spark):
    bands = {
        0: None,
        1: "<40",
        39: "<40",
        40: "40-49",
        69: "60-69",
        70: "70+",
        120: "70+",
        121: None,
    }
    assert apply_column_function(spark, age_band, bands, "int") == list(bands.values())


def test_percentages_round_half_to_even(spark):
    ratios = [Decimal("0.625"), Decimal("0.635"), Decimal("0.995")]
    assert apply_column_function(spark, whole_percent, ratios, "decimal(7,6)") == [
        "62%",
        "64%",
        "100%",
    ]


def test_timestamps_convert_to_utc_dates(spark):
    assert apply_column_function(
        spark, utc_date, [timestamp_at_day(-0.01), timestamp_at_day(0.99)], "timestamp"
    ) == [date(2023, 12, 31), date(2024, 1, 1)]


def test_lookup_returns_null_for_unknown_keys(spark):
    actual = apply_column_function(
        spark,
        lambda key: lookup(key, {"it's": [1, 2]}, "array<int>"),
        ["it's", "other", None],
        "string",
    )
    assert actual == [[1, 2], None, None]
