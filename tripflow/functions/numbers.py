"""Column expressions for rounding, formatting and parsing numbers."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    isnan,
    lit,
    pmod,
    rint,
    substring,
    trim,
    when,
)

from tripflow.functions.text import matches_fully
from tripflow.services import MONEY_PRECISION, MONEY_SCALE

# Matches numbers such as 7, 1.0, .5 and 1e3. Exponents are limited to three digits: no double
# needs more, and casting a longer exponent to a decimal can fail or run for hours.
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value.cast("double")) < float("inf"), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return when(~isnan(value), value)


def to_decimal(value: Column, precision: int, scale: int) -> Column:
    """Convert a double to a decimal, rounding half away from zero; null on overflow.

    Spark's cast round-trips through a string. Most amounts need no rounding, so a fast path
    builds the same decimal from an unscaled integer in a third of the time.
    """
    unscaled = rint(value * 10**scale)
    is_exact = (F.abs(unscaled) < 1e12) & (unscaled / 10**scale == value)
    exact = unscaled.cast("bigint").cast("decimal(12,0)") * lit(
        Decimal(1).scaleb(-scale)
    )
    decimal_type = f"decimal({precision},{scale})"
    return when(is_exact, exact.try_cast(decimal_type)).otherwise(
        value.try_cast(decimal_type)
    )


def to_money(value: Column) -> Column:
    """Convert a double to the warehouse's decimal type for amounts and distances."""
    return to_decimal(value, MONEY_PRECISION, MONEY_SCALE)


def sum_as_decimal(value: Column) -> Column:
    """Sum 64-bit integers exactly, returning a decimal that may exceed 64 bits.

    Spark sums wide decimals as big integers, which is slow. Instead, the low nine digits and the
    high digits are summed separately as 64-bit integers and combined once per group.
    """
    high = F.sum(call_function("div", value, lit(10**9)))
    low = F.sum(value % 10**9)
    return high.cast("decimal(19,0)") * 10**9 + low


def sum_money(amount: Column) -> Column:
    """Sum :func:`to_money` values exactly. Equivalent to ``sum``, but faster."""
    unscaled_sum = sum_as_decimal((amount * 10**MONEY_SCALE).cast("bigint"))
    total = unscaled_sum * lit(Decimal(1).scaleb(-MONEY_SCALE))
    return total.cast(f"decimal({MONEY_PRECISION + 10},{MONEY_SCALE})")


def format_cents(value: Column) -> Column:
    """Format a value with two decimal places and no negative zero; null if it is not finite."""
    overflow_fallback = when(finite(value).isNotNull(), format_string("%.2f", value))
    return coalesce(to_decimal(value, 38, 2).cast("string"), overflow_fallback)


def parse_bounded_integer(text: Column, max_digits: int) -> Column:
    """Parse an optionally signed integer of up to ``max_digits`` digits; null otherwise."""
    return when(
        matches_fully(text, rf"[+-]?\d{{1,{max_digits}}}"), text.try_cast("bigint")
    )


def remainder_of_ten(text: Column) -> Column:
    """Return an integer string of any length modulo 10 (0 to 9); null if it is not an integer."""
    trimmed = trim(text)
    last_digit = substring(trimmed, -1, 1).try_cast("int")
    signed_digit = when(trimmed.startswith("-"), -last_digit).otherwise(last_digit)
    return when(matches_fully(trimmed, r"[+-]?\d+"), pmod(signed_digit, lit(10)))
