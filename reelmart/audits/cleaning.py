"""Audits that preview the values imputed or overridden during cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.attributes import UNKNOWN
from reelmart.operators.impute import FillRules
from reelmart.operators.joins import union_all
from reelmart.operators.statistics import column_medians, column_modes
from reelmart.plans.cast import (
    GENDER_COLUMN_BY_NAME_COLUMN,
    fill_cast,
    standardize_cast_genders,
)


def compute_imputation_stats(staged: DataFrame, rules: FillRules) -> DataFrame:
    """Return the fill value and null count for each column imputed with its mode or median."""
    methods = {
        **dict.fromkeys(rules.mode, "mode"),
        **dict.fromkeys(rules.median, "median"),
    }
    null_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(method).alias("method"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
        )
        for column, method in methods.items()
    ]
    fill_value_dfs = []
    if rules.mode:
        modes = F.inline(F.array(*map(_mode_stats_struct, rules.mode)))
        fill_value_dfs.append(column_modes(staged, rules.mode).select(modes))
    if rules.median:
        median = F.col("median").cast("double").alias("median_value")
        fill_value_dfs.append(
            column_medians(staged, rules.median).select("column_name", median)
        )
    null_counts = staged.agg(F.array(*null_stats).alias("gaps")).select(
        F.inline("gaps")
    )
    return null_counts.join(union_all(fill_value_dfs), "column_name", "left")


def audit_cast_gender_changes(staged_cast: DataFrame) -> DataFrame:
    """Return the recorded, imputed and final gender of each imputed or overridden cast slot."""

    def snapshot_genders(df: DataFrame, stage: str) -> DataFrame:
        return df.withColumns(
            {
                f"{stage}_{gender_col}": F.col(gender_col)
                for gender_col in GENDER_COLUMN_BY_NAME_COLUMN.values()
            }
        )

    cleaned = standardize_cast_genders(
        snapshot_genders(fill_cast(snapshot_genders(staged_cast, "recorded")), "filled")
    )
    slot_structs = [
        F.struct(
            F.lit(slot).alias("slot"),
            F.col(name_col).alias("name"),
            F.col(f"recorded_{gender_col}").alias("recorded_gender"),
            F.col(f"filled_{gender_col}").alias("filled_gender"),
            F.col(gender_col).alias("final_gender"),
        )
        for slot, (name_col, gender_col) in enumerate(
            GENDER_COLUMN_BY_NAME_COLUMN.items(), start=1
        )
    ]
    recorded_gender = F.coalesce("recorded_gender", F.lit(UNKNOWN))
    is_changed = (recorded_gender == UNKNOWN) | (
        recorded_gender != F.col("final_gender")
    )
    return cleaned.select("cast_id", F.inline(F.array(*slot_structs))).filter(
        is_changed
    )


def _mode_stats_struct(column: str) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.col(column)["value"].cast("string").alias("mode_text"),
        F.col(column)["frequency"].alias("mode_count"),
    )
