"""Exact integer helpers for bucketing times (no floating-point division)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """``floor(value / divisor)`` for a 64-bit ``value`` and a positive ``divisor``, exactly."""
    # ``div`` cuts towards zero; below zero a remainder means one step further down.
    quotient = F.call_function("div", value, F.lit(divisor))
    return (quotient - F.when(value % F.lit(divisor) < 0, 1).otherwise(0)).cast("bigint")
