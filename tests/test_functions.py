"""Edge-case tests for money, text and date column expressions."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.functions import or_zero
from tallyhouse.functions.dates import (
    truncate_to_hour,
    timestamp_ntz_literal,
    whole_years_between,
)
from tallyhouse.functions.money import divide
from tallyhouse.functions.text import fill_template, format_byte_size, assign_tier

DIVISION_OPERANDS = st.lists(
    st.tuples(st.integers(-(10**27), 10**27), st.integers(1, 10**12)),
    min_size=1,
    max_size=40,
)


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(pairs=DIVISION_OPERANDS)
@example(pairs=[(4_999_999, 10_000_000), (1, 2), (-1, 2), (-4_999_999, 10_000_000)])
def test_divide_rounds_half_up_without_double_rounding(spark, pairs):
    context = Context(prec=80, rounding=ROUND_HALF_UP)
    pairs = [(context.scaleb(cents, -2), divisor) for cents, divisor in pairs]
    actual = evaluate(
        spark, *[divide(lit(amount), lit(divisor)) for amount, divisor in pairs]
    )
    assert actual == [
        context.quantize(context.divide(amount, divisor), Decimal("0.01"))
        for amount, divisor in pairs
    ]


def test_divide_returns_null_for_zero_divisor_or_null_dividend(spark):
    assert evaluate(spark, divide(lit(5), lit(0)), divide(lit(None), lit(2))) == [
        None,
        None,
    ]


def test_or_zero_preserves_data_type(spark):
    filled_df = spark.range(1).select(
        or_zero(lit(None).cast("decimal(10,2)")).alias("amount")
    )
    assert (
        filled_df.dtypes == [("amount", "decimal(10,2)")]
        and filled_df.first().amount == 0
    )


@pytest.mark.parametrize(
    "start, end, years",
    [
        (date(2020, 6, 30), date(2025, 6, 30), 5),
        (date(2020, 7, 1), date(2025, 6, 30), 4),
        (date(2024, 2, 29), date(2025, 2, 28), 0),
        (date(2024, 2, 29), date(2025, 3, 1), 1),
        (date(2026, 6, 29), date(2025, 6, 30), 0),
        (date(2026, 6, 30), date(2025, 6, 30), -1),
    ],
)
def test_whole_years_between_increments_on_anniversary(spark, start, end, years):
    assert evaluate(spark, whole_years_between(lit(start), lit(end))) == [years]


def test_truncate_to_hour_ignores_session_timezone_dst_gap(spark):
    assert evaluate(
        spark, truncate_to_hour(timestamp_ntz_literal(datetime(2025, 3, 9, 2, 30)))
    ) == [datetime(2025, 3, 9, 2)]


def test_assign_tier_uses_exclusive_lower_bounds(spark):
    values = [lit(value).cast("int") for value in (11, 10, 6, 5, None)]
    assert evaluate(
        spark, *[assign_tier(value, {"a": 10, "b": 5}, "c") for value in values]
    ) == list("abbcc")


def test_fill_template_renders_null_as_empty_string(spark):
    rendered = fill_template("%s|%s|%s", lit("100%s"), lit(None), lit(Decimal("-0.50")))
    assert evaluate(spark, rendered) == ["100%s||-0.50"]


def test_format_byte_size(spark):
    sizes = {
        0: "0 bytes",
        10_239: "10239 bytes",
        10_752: "11 kB",
        2**34: "16 GB",
        2**60: "1048576 TB",
    }
    assert evaluate(spark, *[format_byte_size(lit(size)) for size in sizes]) == list(
        sizes.values()
    )
