"""Dimension attributes (labels and buckets) derived from raw values."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.dates import calendar_years_since

# Placeholders for a missing value and for a non-paying member's plan name.
UNKNOWN = "Unknown"
NO_PLAN = ""


def strip_quotes(text: Column) -> Column:
    """Remove all leading and trailing double quotes, preserving spaces and inner quotes."""
    return F.btrim(text, F.lit('"'))


def paid_plan_name(is_subscribed: Column, plan_name: Column) -> Column:
    """Return the plan name for subscribers, or ``NO_PLAN`` if the flag is false or null."""
    return F.when(is_subscribed, plan_name).otherwise(NO_PLAN)


def runtime_category(minutes: Column) -> Column:
    """Bucket a runtime as Short (under 60 minutes), Feature (under 120), Long or Unknown (null)."""
    return (
        F.when(minutes < 60, "Short")
        .when(minutes < 120, "Feature")
        .when(minutes >= 120, "Long")
        .otherwise(UNKNOWN)
    )


def age_group(date_of_birth: Column, as_of: date) -> Column:
    """Bucket the age reached during the year of ``as_of``. A null birth date maps to 50+."""
    age = calendar_years_since(date_of_birth, as_of)
    return (
        F.when(age < 18, "Under 18")
        .when(age < 25, "18-24")
        .when(age < 35, "25-34")
        .when(age < 50, "35-49")
        .otherwise("50+")
    )


def is_women_led(first_gender: Column, second_gender: Column) -> Column:
    """Return whether both top-billed actors are women. The result is never null."""
    return first_gender.eqNullSafe("Female") & second_gender.eqNullSafe("Female")
