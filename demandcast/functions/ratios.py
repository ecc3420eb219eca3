"""Ratios and guards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, 0 when the divisor is 0 or a side is missing."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def fail_when(condition: Column, message: Column | str, value: Column) -> Column:
    """``value``, but the query fails with ``message`` on any row where ``condition`` holds."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(value)
