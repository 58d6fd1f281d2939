"""Numeric expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
