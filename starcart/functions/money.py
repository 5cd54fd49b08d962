"""Exact money arithmetic. Decimals make sums independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from starcart.model import MONEY, MONEY_TOTAL

# A decimal number with optional sign, decimal point, exponent and surrounding spaces.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def parse_money(text: Column) -> Column:
    """Parse a price, rounding half away from zero to cents. Return null on overflow or for '12,45', '$9.95', etc."""
    # Detect near-zero values as doubles, because casting '1e-999999999' to decimal would expand all of its digits.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    return when(
        text.rlike(_DECIMAL_PATTERN),
        when(is_near_zero, "0").otherwise(text).try_cast(MONEY),
    )


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))


def money_sum(value: Column | str) -> Column:
    """Aggregate the non-null values into an exact sum, or null if there are none."""
    return F.sum(value).cast(MONEY_TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide `numerator` by `denominator` as doubles. Return null on division by zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
