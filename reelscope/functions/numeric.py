"""Means, ratios and rounding that are deterministic regardless of partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    least,
    lit,
    nullif,
    rint,
    signum,
    sqrt,
    try_divide,
    when,
)

# Multiplying by 2^27 + 1 splits a double into high and low parts whose products are exact (Dekker, 1971).
_VELTKAMP_SPLITTER = float(2**27 + 1)


def safe_divide(total: Column, count: Column) -> Column:
    """Return `total / count` as a decimal with enough scale to compare or round once; null if `count` is 0."""
    return try_divide(total, count.cast("decimal(20,0)"))


def divide_and_round(total: Column, count: Column, scale: int) -> Column:
    """Return `total / count`, rounded half away from zero to `scale` decimal places."""
    return F.round(safe_divide(total, count), scale)


def percentage(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the ratio as a percentage, rounded half away from zero; null if `denominator` is 0."""
    return divide_and_round(numerator * 100, denominator, scale)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or 0 if it is undefined."""
    return coalesce(try_divide(numerator.cast("double"), denominator), lit(0.0))


def exact_mean(column: str, scale: int) -> Column:
    """Aggregate a decimal column to its mean, rounding once. The built-in `avg` would cause double rounding."""
    return divide_and_round(F.sum(column), F.count(column), scale)


def counter_total(column: str) -> Column:
    """Sum a 64-bit counter column as a decimal wide enough to avoid overflow."""
    return F.sum(col(column).cast("decimal(19,0)")).cast("decimal(26,0)")


def integer_mean(column: str) -> Column:
    """Aggregate a 64-bit counter column to its mean, rounded to the nearest integer."""
    return divide_and_round(counter_total(column), F.count(column), 0)


def unrounded_mean(column: str) -> Column:
    """Aggregate a decimal column to its mean as a double, dividing the exact sum by the count."""
    return try_divide(F.sum(column).cast("double"), F.count(column))


def to_unscaled(value: Column, scale: int) -> Column:
    """Convert a decimal to its unscaled integer value: 1.25 becomes 125 at scale 2."""
    return (value * 10**scale).cast("bigint")


def from_unscaled(unscaled: Column, scale: int, precision: int) -> Column:
    """Convert an unscaled value to a decimal (the inverse of `to_unscaled`); null if it overflows `precision`."""
    scaled = unscaled.try_cast("bigint").try_cast(f"decimal({precision},0)") * lit(
        Decimal(1).scaleb(-scale)
    )
    return scaled.cast(f"decimal({precision},{scale})")


def exact_stddev(column: str, scale: int) -> Column:
    """Aggregate a decimal column to its sample standard deviation, rounded to the column's scale.

    Squares are summed as integers and centred on the integer part of the mean before any floating-point
    operation, so exact ties always round up. Returns null for fewer than two values.
    """
    unscaled = to_unscaled(col(column), scale).cast("decimal(12,0)")
    count = nullif(F.count(column), lit(0))
    total = F.sum(unscaled)
    sum_squares = F.sum(unscaled * unscaled)
    remainder = total % count
    centred_sum_squares = sum_squares - call_function("div", total, count) * (
        total + remainder
    )
    variance = try_divide(
        centred_sum_squares.cast("double") - F.pow(remainder, 2) / count, count - 1
    )
    return from_unscaled(floor(sqrt(variance) + 0.5), scale, precision=12)


def round_binary(value: Column, scale: int, precision: int) -> Column:
    """Round a double half to even using its exact binary value; null if it overflows `precision` digits.

    Spark's `round` and `bround` use the shortest decimal representation instead, so they treat 107/40 as 2.675
    although the double is slightly smaller. Only a scaled value with a fractional part of exactly 0.5 is
    ambiguous, and the sign of the multiplication's rounding error breaks that tie.
    """
    multiplier = float(10**scale)
    scaled = value * multiplier
    split_product = value * _VELTKAMP_SPLITTER
    high = split_product - (split_product - value)
    error = (high * multiplier - scaled) + (value - high) * multiplier
    tie_correction = when(
        F.abs(scaled - rint(scaled)) == 0.5, signum(error) / 4
    ).otherwise(0.0)
    return from_unscaled(rint(scaled + tie_correction), scale, precision)


def ntile_from_position(position: Column, row_count: Column, num_tiles: int) -> Column:
    """Return the `ntile` for a 1-based `position` among `row_count` rows. Earlier tiles get the extra rows."""
    base_size = call_function("div", row_count, lit(num_tiles))
    remainder = row_count % num_tiles
    tile_ends = (
        base_size * tile + least(remainder, lit(tile)) for tile in range(1, num_tiles)
    )
    return sum(((position > end).cast("int") for end in tile_ends), start=lit(1))
