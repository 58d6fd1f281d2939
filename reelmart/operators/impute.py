"""Null imputation and standardization of inconsistent values. Imputation keeps existing values."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.conditions import first_matching_label
from reelmart.operators.joins import lookup_join, materialize_if_large
from reelmart.operators.statistics import column_medians, column_modes
from reelmart.runtime.session import run_concurrently

# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


@dataclass(frozen=True)
class FillRules:
    """Per-column imputation rules: fill nulls with the mode, the exact median or a constant."""

    mode: Sequence[str] = ()
    median: Sequence[str] = ()
    constant: Mapping[str, Any] = field(default_factory=dict)

    def only(self, columns: Collection[str]) -> "FillRules":
        """Restrict the mode and median rules to ``columns`` to skip computing unused statistics."""
        return replace(
            self,
            mode=[column for column in self.mode if column in columns],
            median=[column for column in self.median if column in columns],
        )

    def fill_values(self, df: DataFrame) -> dict[str, Any]:
        """Compute the fill value for each column."""
        stats = run_concurrently(
            df.sparkSession,
            {
                "mode": lambda: compute_modes(df, self.mode),
                "median": lambda: compute_medians(df, self.median),
            },
        )
        return {**stats["mode"], **stats["median"], **self.constant}

    def apply(self, df: DataFrame, among: DataFrame | None = None) -> DataFrame:
        """Fill nulls using statistics from ``df``, or from its superset ``among`` if given."""
        return fill_nulls(df, self.fill_values(df if among is None else among))


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return each column's mode, or None if it is all null. Ties go to the smallest value."""
    if not columns:
        return {}
    modes = column_modes(df, columns).first()
    return {column: modes[column]["value"] for column in columns}


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return each column's exact median, or None if it is all null."""
    if not columns:
        return {}
    medians = dict(column_medians(df, columns).collect())
    return {column: medians.get(column) for column in columns}


def compute_approximate_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, Any]:
    """Return each column's approximate median, computed in one pass with a fixed-size sketch."""
    median_exprs = (
        F.percentile_approx(c, 0.5, MEDIAN_ACCURACY).alias(c) for c in columns
    )
    return df.agg(*median_exprs).first().asDict()


def fill_nulls(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace nulls in the given columns. Unlike ``fillna``, this supports dates and arrays.

    Each value is cast to the column's type, so a median of 119.5 becomes 119 in an integer column
    and a decimal is rounded half up. A value of None leaves the column unchanged.
    """
    schema = df.schema
    return df.withColumns(
        {
            column: F.coalesce(column, F.lit(value).cast(schema[column].dataType))
            for column, value in fill_values.items()
        }
    )


def fill_by_group(
    df: DataFrame,
    column: str,
    by: str,
    group_values: DataFrame,
    overall: Any,
    group_label: str,
) -> DataFrame:
    """Fill a column's nulls with a per-group value, falling back to an overall value.

    ``group_values`` has two columns: the group key and its fill value. The added ``fill_source``
    column records which was used: ``recorded``, the ``group_label``, ``overall`` or ``none``.
    """
    candidates = {
        "recorded": F.col(column),
        group_label: F.col("_group_value"),
        "overall": F.lit(overall),
    }
    fill_source = first_matching_label(
        {k: v.isNotNull() for k, v in candidates.items()}, "none"
    )
    return (
        lookup_join(
            df, materialize_if_large(group_values.toDF(by, "_group_value")), by, "left"
        )
        .withColumns(
            {"fill_source": fill_source, column: F.coalesce(*candidates.values())}
        )
        .select(*df.columns, "fill_source")
    )


def replace_placeholder_with_mode(
    df: DataFrame, columns: Sequence[str], placeholder: str
) -> DataFrame:
    """Replace nulls and a placeholder with the mode of the column's remaining values.

    A column with no other values is filled with the placeholder.
    """
    nullified_df = df.withColumns(
        {c: F.nullif(F.col(c), F.lit(placeholder)) for c in columns}
    )
    modes = compute_modes(nullified_df, columns)
    return fill_nulls(
        nullified_df,
        {c: placeholder if modes[c] is None else modes[c] for c in columns},
    )


def standardize_to_first_seen(
    df: DataFrame, slot_columns: Mapping[str, str], order: str, exempt: str
) -> DataFrame:
    """Set every occurrence of a name to the value from its first occurrence.

    Args:
        slot_columns: Maps each slot's name column to its value column, which must not contain
            nulls. All occurrences in one slot are ordered before those in the next.
        order: The column that orders the rows within a slot.
        exempt: A placeholder name shared by many people, whose values are left unchanged.
    """
    occurrences = F.array(
        *(
            F.struct(
                F.lit(slot).alias("slot"),
                F.col(name_col).alias("name"),
                F.col(value_col).alias("value"),
            )
            for slot, (name_col, value_col) in enumerate(slot_columns.items())
        )
    )
    # Only the few names with conflicting values need to be joined back.
    corrections_df = materialize_if_large(
        df.select(order, F.inline(occurrences))
        .filter(F.col("name") != exempt)
        .groupBy("name")
        .agg(
            F.min_by("value", F.struct("slot", order)).alias("_first_value"),
            (F.min("value") != F.max("value")).alias("inconsistent"),
        )
        .filter("inconsistent")
    )
    standardized_df = df
    for name_col, value_col in slot_columns.items():
        slot_corrections_df = corrections_df.select(
            F.col("name").alias(name_col), "_first_value"
        )
        standardized_df = (
            lookup_join(
                standardized_df, slot_corrections_df, name_col, "left", skew_of=df
            )
            .withColumn(value_col, F.coalesce("_first_value", value_col))
            .select(*df.columns)
        )
    return standardized_df
