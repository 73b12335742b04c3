"""Arithmetic and number formatting for index values."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_number,
    format_string,
    lit,
    nanvl,
    raise_error,
    sqrt,
    try_divide,
    when,
)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Publishers use NaN for missing values, but Spark propagates it through max and avg."""
    return nanvl(value, lit(None))


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null input."""
    return F.abs(value) < math.inf


def is_valid_price(value: Column) -> Column:
    """Return whether ``value`` is a valid price level: positive and finite."""
    return (value > 0) & (value < math.inf)


def pct_change(value: Column, base: Column, strict: bool = False) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if either is null.

    A zero base returns null so that one bad value cannot fail a job. If ``strict``, it raises an error instead.
    """
    change = (try_divide(value, base) - 1) * 100
    if not strict:
        return change
    is_division_by_zero = (base == 0) & value.isNotNull()
    return when(
        is_division_by_zero, raise_error("Percent change against a zero base")
    ).otherwise(change)


def to_decimal(value: Column, places: int) -> Column:
    """Round to ``places`` decimals with ties away from zero; return null if the value cannot be cast to decimal.

    Casting to a scale of 10 first removes floating-point error, so that a computed 1.00499999999999 is
    rounded as 1.005.
    """
    return F.round(value.try_cast("decimal(38,10)"), places)


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round a double for reporting using ``to_decimal``. Values that overflow the decimal type are left unchanged."""
    return coalesce(to_decimal(value, places).cast("double"), value)


def format_percent(value: Column) -> Column:
    """Format a percentage with one decimal place, e.g. ``12.3%``, preserving nulls."""
    return when(value.isNotNull(), format_string("%.1f%%", round_half_up(value, 1)))


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return format_number(count, 0)


def exceeds(value: Column, threshold: float) -> Column:
    """Return whether ``value`` is strictly greater than ``threshold``. Null input returns false."""
    return coalesce(value > threshold, lit(False))


def euclidean_norm(components: Iterable[Column]) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return sqrt(reduce(add, (component * component for component in components)))
