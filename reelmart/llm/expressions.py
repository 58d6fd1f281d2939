"""Helpers for building column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark lambdas would recompute it per use."""
    return F.transform(F.array(value), body)[0]


def map_adjacent_pairs(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each pair of adjacent array elements."""

    def map_pairs(array: Column) -> Column:
        num_pairs = F.greatest(F.size(array) - 1, F.lit(0))
        return F.zip_with(
            F.slice(array, 1, num_pairs), F.slice(array, 2, num_pairs), func
        )

    return let(values, map_pairs)


def array_sum(values: Column, data_type: str = "long") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)
