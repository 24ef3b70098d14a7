"""Numeric helpers for missing values, non-finite values and rounding.

Spark orders NaN above every number, so a plain comparison would treat it as large rather than missing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    greatest,
    isnan,
    lit,
    signum,
    when,
)
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(df: DataFrame, col_name: str) -> Column:
    """Return the column with NaN replaced by null. Non-floating-point columns are unchanged."""
    if isinstance(df.schema[col_name].dataType, (DoubleType, FloatType)):
        return when(~isnan(col_name), col(col_name))
    return col(col_name)


def finite_or_null(number: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = number.cast("double")
    return when(F.abs(value) < math.inf, value)


def per_unit(amount: Column, count: Column) -> Column:
    """Return ``amount / count``, treating a count of 0 as 1."""
    return amount / greatest(count, lit(1))


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + exp(-margin))


def round_half_up(value: Column, decimals: int) -> Column:
    """Round a finite double to ``decimals`` places, with ties rounded away from zero.

    Unlike Spark's built-in ``round``, this uses primitive arithmetic instead of allocating a decimal per value.
    """
    scale = 10.0**decimals
    rounded = (value * scale + signum(value) * 0.5).cast("long") / scale
    return when(F.abs(value) < 2.0**52 / scale, rounded).otherwise(value)


def array_sum(numbers: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)
