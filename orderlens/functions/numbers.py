"""Sum, ratio and rounding expressions that guard against floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    greatest,
    lit,
    shiftright,
    sqrt,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)
from pyspark.sql.types import DecimalType

from orderlens.schemas import MONEY_TOTAL

WIDE_INTEGER = DecimalType(38, 0)

_DIGIT_BITS = 22


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Aggregate monetary amounts into an exact sum, or 0 for empty input."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def wide_sum(value: Column) -> Column:
    """Aggregate up to 2**41 longs into an exact ``WIDE_INTEGER`` sum, or null for empty input.

    Each value is split into three base-2**22 digits whose sums fit in a long, avoiding per-row decimal arithmetic.
    """
    base = 1 << _DIGIT_BITS
    high, middle, low = (
        shiftright(value, position * _DIGIT_BITS) for position in (2, 1, 0)
    )
    digits = (high, middle.bitwiseAND(base - 1), low.bitwiseAND(base - 1))
    high_sum, middle_sum, low_sum = (
        F.sum(digit).cast(WIDE_INTEGER) for digit in digits
    )
    return (high_sum * base + middle_sum) * base + low_sum


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 for a zero denominator or a null operand."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide two non-negative integers using exact arithmetic, rounding half to even."""
    quotient = call_function("div", numerator, denominator)
    excess = (numerator % denominator) * 2 - denominator
    return quotient + ((excess > 0) | ((excess == 0) & (quotient % 2 == 1))).cast(
        "long"
    )


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an integer percentage of ``total``, rounded half to even."""
    return divide_half_even(part * 100, total).cast("int")


def stddev_in_cents(
    count: Column, total: Column, sum_squares: Column, approx_sum_squares: Column
) -> Column:
    """Return the sample standard deviation of amounts in cents, rounded half up to a cent, or 0 for a single amount.

    ``total`` and ``sum_squares`` are the exact sums of the amounts and of their squares. Half-cent
    ties are common (three equal orders and a fourth that differs), so the floating-point square root
    only finds the two nearest cents and integer arithmetic chooses between them. The floating-point
    ``approx_sum_squares`` is the fallback when 38-digit precision overflows.
    """
    wide_count = count.cast(WIDE_INTEGER)
    denominator = wide_count * (wide_count - 1)
    numerator = try_subtract(
        try_multiply(wide_count, sum_squares), try_multiply(total, total)
    )
    approx_numerator = greatest(count * approx_sum_squares - F.pow(total, 2), lit(0.0))
    stddev = sqrt(
        try_divide(
            coalesce(numerator.cast("double"), approx_numerator),
            denominator.cast("double"),
        )
    )
    floor_cents = floor(stddev.cast("decimal(38,6)")).cast(WIDE_INTEGER)
    twice_midpoint = floor_cents * 2 + 1
    should_round_up = try_multiply(numerator, lit(4)) >= try_multiply(
        try_multiply(twice_midpoint, twice_midpoint), denominator
    )
    return zero_if_null(
        floor_cents + coalesce(should_round_up, stddev - floor_cents >= 0.5).cast("int")
    )
