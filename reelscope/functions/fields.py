"""Parse the string fields of a platform response into typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_extract,
    rpad,
    sequence,
    substring,
    transform,
    when,
)

from reelscope.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR

_DIGITS_PATTERN = r"\A[0-9]+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"

_AMOUNT_PATTERN = r"(\d++)(?:\.(\d++))?"
_DURATION_PATTERN = rf"\AP(?:{_AMOUNT_PATTERN}W|(?:{_AMOUNT_PATTERN}D)?(?:T(?:{_AMOUNT_PATTERN}H)?(?:{_AMOUNT_PATTERN}M)?(?:{_AMOUNT_PATTERN}S)?)?)\z"
# Seconds per unit, keyed by the capture group of its integer part. The next group captures its fractional part.
_GROUP_SECONDS = {
    1: 7 * SECONDS_PER_DAY,
    3: SECONDS_PER_DAY,
    5: SECONDS_PER_HOUR,
    7: 60,
    9: 1,
}
_DIGITS_PER_STEP = 12


def parse_counter(text: Column, data_type: str) -> Column:
    """Parse a counter as the integer type `data_type`: 0 for null input, null on non-digit input or overflow."""
    return when(text.isNull(), lit(0).cast(data_type)).when(
        text.rlike(_DIGITS_PATTERN), text.try_cast(data_type)
    )


def parse_instant(text: Column) -> Column:
    """A real time written like 2024-05-01T09:30:00Z, with or without a fraction; otherwise null."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def _sum_fractions_as_seconds(fractions: Column) -> Column:
    """Sum the units' fractional parts into whole seconds, carrying from the least significant digits."""
    components = [
        (fractions[index], unit_seconds)
        for index, unit_seconds in enumerate(_GROUP_SECONDS.values())
    ]

    def propagate_carry(carry: Column, step: Column) -> Column:
        for digits, unit_seconds in components:
            chunk = substring(digits, step * _DIGITS_PER_STEP + 1, _DIGITS_PER_STEP)
            carry += rpad(chunk, _DIGITS_PER_STEP, "0").cast("bigint") * unit_seconds
        return call_function("div", carry, lit(10**_DIGITS_PER_STEP))

    last_step = (
        greatest(*(length(digits) for digits, _ in components)) / _DIGITS_PER_STEP
    ).cast("int")
    return aggregate(
        sequence(last_step, lit(0)), lit(0).cast("bigint"), propagate_carry
    )


def parse_duration(text: Column) -> Column:
    """Parse an ISO 8601 duration of the form PnW or PnDTnHnMnS into whole seconds.

    Any other input returns 0, including years, months, signs, lowercase and totals that overflow a 32-bit integer.
    """
    fractions = array(
        *(
            regexp_extract(text, _DURATION_PATTERN, group + 1)
            for group in _GROUP_SECONDS
        )
    )
    # Bind the fractions to a lambda argument so they are extracted once rather than at every step.
    total = when(
        text.contains("."), transform(array(fractions), _sum_fractions_as_seconds)[0]
    ).otherwise(0)
    for group, unit_seconds in _GROUP_SECONDS.items():
        total += (
            concat(lit("0"), regexp_extract(text, _DURATION_PATTERN, group))
            .try_cast("int")
            .cast("bigint")
            * unit_seconds
        )
    return coalesce(total.try_cast("int"), lit(0))
