"""Tests for number rounding and formatting against exact arithmetic in Python."""

import math
import random

from pyspark.sql.functions import col

from tallyloom.functions import numbers
from tests.compare import values_match, collect_rows, table
from tests.plain import text


def test_rounding_modes_differ_on_ties(spark):
    value = col("value")
    rounded_df = table(spark, "value double", zip([0.125, 1.005, 2.665, 2.675])).select(
        numbers.round_scaled(value),
        numbers.round_half_up(value),
        numbers.fixed_text(value, 2),
        numbers.format_grouped(value, 2),
    )
    assert list(zip(*collect_rows(rounded_df))) == [
        (0.12, 1.0, 2.66, 2.68),
        (0.13, 1.0, 2.67, 2.67),
        ("0.12", "1.00", "2.67", "2.67"),
        ("0.13", "1.01", "2.67", "2.68"),
    ]


def test_rounding_and_formatting_are_exact_at_any_magnitude(spark):
    rng = random.Random(5)
    ties = [step / 2000 for step in range(4000)] + [
        10**power + step / 8 for power in range(16) for step in range(8)
    ]
    near_ties = [
        math.nextafter(tie, towards) for tie in ties[::5] for towards in (-1, math.inf)
    ]
    random_values = [rng.random() * 10 ** rng.uniform(-6, 16) for _ in range(5000)]
    extreme_values = [
        2.0**53,
        2.0**63,
        2.0**64,
        1e22,
        1e23,
        2e23,
        1.25e100,
        1.7976931348623157e308,
        math.inf,
        math.nan,
    ]
    values = [
        None,
        *(
            sign * value
            for value in [*ties, *near_ties, *random_values, *extreme_values]
            for sign in (1, -1)
        ),
    ]
    value = col("value")
    cases = [
        (numbers.round_scaled(value), text.round_scaled),
        (numbers.round_half_up(value), text.round_nearest),
        (numbers.figure_text(value), text.figure_text),
        (
            numbers.fixed_text(value, 0),
            lambda number: text.format_fixed_point(number, 0),
        ),
        (
            numbers.fixed_text(value, 1),
            lambda number: text.format_fixed_point(number, 1),
        ),
        (
            numbers.format_grouped(value, 3),
            lambda number: text.format_thousands(number, 3),
        ),
        (
            numbers.in_spanish(numbers.format_grouped(value)),
            lambda number: text.format_thousands(number, 1, "es"),
        ),
    ]
    df = table(spark, "value double", zip(values)).repartition(4)
    for number, *results in collect_rows(
        df.select(value, *(expr.alias(str(i)) for i, (expr, _) in enumerate(cases)))
    ):
        for result, (_, reference_fn) in zip(results, cases):
            assert values_match(result, reference_fn(number), tolerance=0), (
                number,
                result,
                reference_fn(number),
            )
