"""Validation and conversion of numeric text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain integer: optional sign, digits only.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# A plain decimal: optional leading minus, digits with at most one point.
PLAIN_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def is_plain_integer(text: Column) -> Column:
    return text.rlike(PLAIN_INTEGER)


def is_plain_decimal(text: Column) -> Column:
    return text.rlike(PLAIN_DECIMAL)


def integer_or_null(text: Column, type_name: str = "bigint") -> Column:
    """The integer a plain-integer cell denotes, NULL otherwise or on overflow."""
    return F.when(is_plain_integer(text), text.try_cast(type_name))


def decimal_or_null(text: Column) -> Column:
    """The double a plain-decimal cell denotes, NULL otherwise."""
    return F.when(is_plain_decimal(text), text.try_cast("double"))


def finite_or_null(value: Column) -> Column:
    """NaN and infinities become NULL, so they cannot pass filters or poison sums."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
