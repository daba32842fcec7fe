"""Exact integer arithmetic for money, distances and counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    pmod,
    raise_error,
    rint,
    try_add,
    when,
    zeroifnull,
)

NUMBER_PATTERN = r"\A *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"
NEGATIVE_PATTERN = r"\A *+-[0.]*+[1-9]"
NON_FINITE_PATTERN = r"(?i)\A *+[+-]?(nan|inf|infinity) *+\z"

OVERFLOW_MESSAGE = "a total exceeds 64 bits"


def fixed_point(number: Column, scale: int) -> Column:
    """Return `number` * 10^scale as a bigint, using decimal rounding with ties away from zero.

    Returns null if the number is not finite or the result overflows 64 bits.
    """
    rounded = number.try_cast(f"decimal({19 + scale}, {scale})")
    return (rounded * 10**scale).try_cast("bigint")


def fixed_point_double(number: Column, scale: int) -> Column:
    """Compute `fixed_point` for a double or validated numeric string, with a floating-point fast path.

    A double is treated as its shortest decimal representation, so 1.005 gives 101 at scale 2 even
    though the nearest double is slightly smaller. Only near-ties and very large values need decimal
    arithmetic. All others are rounded in floating point, which is several times faster.
    """
    scaled = number.try_cast("double") * 10.0**scale
    rounded = rint(scaled)
    use_fast_path = (F.abs(scaled) < 1e12) & (F.abs(scaled - rounded) < 0.49)
    return when(use_fast_path, rounded.cast("bigint")).otherwise(
        fixed_point(number, scale)
    )


def fixed_point_text(text: Column, scale: int) -> Column:
    """Compute `fixed_point` for a numeric string, returning null for non-numeric input."""
    return when(text.rlike(NUMBER_PATTERN), fixed_point_double(text, scale))


def is_finite(number: Column) -> Column:
    """Return whether a float is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def floor_div(number: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to double."""
    divisor_col = lit(divisor)
    return call_function("div", number - pmod(number, divisor_col), divisor_col)


def exact_sum(number: Column | str) -> Column:
    """Sum a group, treating nulls as 0. A 64-bit overflow fails the job regardless of ANSI mode.

    Partial sums use a wider decimal type, so the result does not depend on row order.
    """
    total = zeroifnull(F.sum(zeroifnull(number).cast("decimal(28, 0)")))
    return coalesce(total.try_cast("bigint"), raise_error(OVERFLOW_MESSAGE))


def exact_add(left: Column | str, right: Column | str) -> Column:
    """Add two columns, treating nulls as 0. Overflow fails the job regardless of ANSI mode."""
    total = try_add(zeroifnull(left), zeroifnull(right))
    return coalesce(total, raise_error(OVERFLOW_MESSAGE))
