"""Tests for column expressions using hand-picked values."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType

from churnlight.errors import ConfigError
from churnlight.functions.expressions import (
    column,
    array_literal,
    double_sql,
    decimal_literal,
)
from churnlight.functions.missing import finite
from churnlight.functions.parsing import parse_as
from churnlight.functions.target import Target, class_weight, probability
from churnlight.functions.text import wrap_words


@pytest.fixture
def apply(table):
    def evaluate(expression, data_type: str, values) -> list:
        df = table(f"x {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(expression(F.col("x"))).collect()]

    return evaluate


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            DoubleType(),
            {" 12.5 ": 12.5, "+3.0": 3.0, "7.": 7.0, ".5": 0.5, "1.2e+03": 1200.0},
            [
                None,
                "",
                " ",
                ".",
                "NaN",
                "inf",
                "1,5",
                "12f",
                "12d",
                "12.50-",
                "1e999",
                "5\n",
                "٣",
            ],
        ),
        (IntegerType(), {" -7 ": -7, "+007": 7}, ["1.0", "1e2", "2147483648", "\t1"]),
        (
            DateType(),
            {"2016-02-29": date(2016, 2, 29)},
            ["2017-02-29", "2017", "2017-1-5", "0000-01-01", "2017-01-31 10:00"],
        ),
    ],
)
def test_parse_as_converts_only_well_formed_strings(
    apply, data_type, readable, unreadable
):
    parsed = apply(
        lambda text: parse_as(text, data_type), "string", [*readable, *unreadable]
    )
    assert parsed == [*readable.values(), *[None] * len(unreadable)]


def test_finite_nulls_nan_and_infinity_but_keeps_fill_value(apply):
    values = [math.nan, math.inf, -math.inf, None, -99999.0]
    assert apply(finite, "double", values) == [None, None, None, None, -99999.0]
    assert apply(finite, "int", [-(2**31)]) == [-(2**31)]


def test_label_is_one_only_for_exact_positive_class(apply):
    outcomes = ["Yes", "No", "yes", "Yes ", "", None]
    assert apply(lambda _: Target("x").label(), "string", outcomes) == [
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    assert apply(lambda _: Target("x", 1, 0).label(), "int", [1, 0, None]) == [1, 0, 0]


def test_class_weight_applies_to_positive_labels(apply):
    assert apply(lambda label: class_weight(label, 0.15), "int", [1, 0, 1]) == [
        0.15,
        1.0,
        0.15,
    ]
    with pytest.raises(ConfigError):
        class_weight(F.lit(1), 0)


def test_probability_saturates_at_extreme_margins(apply):
    assert apply(probability, "double", [-1e6, 0.0, 1e6]) == [0.0, 0.5, 1.0]


def test_wrap_words_excludes_joining_space_from_width(apply):
    expected = {
        "aaa bbb ccc": "aaa bbb\nccc",
        "aaaa bbb": "aaaa\nbbb",
        " a b\tc\n": "a b c",
        "unbreakable word": "unbreakable\nword",
        "😀😀😀 😀😀😀": "😀😀😀 😀😀😀",
        "  alone  ": "  alone  ",
        "": "",
        None: None,
    }
    assert apply(lambda text: wrap_words(text, 6), "string", expected) == list(
        expected.values()
    )


def test_generated_literals_preserve_exact_values(spark):
    numbers = [0.1 + 0.2, -1e-300, 5e-324, 1.7976931348623157e308, math.inf]
    strings = ["it's", "${x}", "back\\slash", '"', "😀", "\x00"]
    df = spark.range(1).select(
        F.array(*[F.expr(double_sql(number)) for number in numbers]),
        array_literal(numbers, "double"),
        array_literal(strings, "string"),
        700 * decimal_literal(0.01) == 7,
    )
    assert tuple(df.first()) == (numbers, numbers, strings, True)


def test_column_names_support_dots_and_backticks(spark):
    assert spark.range(1).toDF("a.b`c").select(column("a.b`c")).first()[0] == 0
