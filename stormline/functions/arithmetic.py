"""Temperature arithmetic with the exact rounding each result is defined by."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Celsius to Fahrenheit factor, evaluated as (9.0 / 5.0) in double before the
# multiplication; c * 9 / 5 rounds differently for some whole degrees.
FAHRENHEIT_FACTOR = 9.0 / 5.0


def celsius_to_fahrenheit(celsius: Column) -> Column:
    return F.lit(FAHRENHEIT_FACTOR) * celsius.cast("double") + F.lit(32.0)


def floor_to_long(value: Column) -> Column:
    """The largest whole number not above the value, as a 64-bit integer."""
    return F.floor(value).cast("long")


def truncate_toward_zero(value: Column) -> Column:
    """Drop the fraction toward zero (9.5 gives 9, -1.5 gives -1), as a 64-bit integer."""
    return F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value)).cast("long")


def float32_average(total: Column, n: Column) -> Column:
    """total / n with both taken as 32-bit floats and the quotient rounded to float.

    Dividing the two floats in double and rounding once to float gives the
    correctly rounded float quotient, so this equals a 32-bit division.
    """
    quotient = total.cast("float").cast("double") / n.cast("float").cast("double")
    return quotient.cast("float").cast("double")
