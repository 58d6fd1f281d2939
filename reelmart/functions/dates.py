"""Calendar attributes, ages and date parsing."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names are padded to the length of the longest, September.
MONTH_NAME_WIDTH = 9

# The two supported date formats. Surrounding spaces are allowed; year 0000 is rejected.
MDY_DATE_PATTERN = r"\A *([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) *\z"
ISO_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def padded_month_name(day: Column) -> Column:
    """Return the English month name, right-padded with spaces."""
    return F.rpad(F.date_format(day, "MMMM"), MONTH_NAME_WIDTH, " ")


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return date dimension columns. ``week`` is ISO 8601, but ``year`` is the calendar year."""
    return {
        "day": F.dayofmonth(day),
        "month": padded_month_name(day),
        "year": F.year(day),
        "week": F.weekofyear(day),
        "quarter": F.quarter(day),
    }


def year_month(day: Column) -> Column:
    """Format a date as yyyy-mm. Much cheaper per row than ``date_format``."""
    year = F.year(day)
    year_str = F.when(year.between(0, 999), F.lpad(year, 4, "0")).otherwise(
        year.cast("string")
    )
    return F.concat(year_str, F.lit("-"), F.lpad(F.month(day), 2, "0"))


def hour_start(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert through the session time zone and shift times in a DST gap.
    """
    return moment.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing the date."""
    return F.date_sub(day, F.weekday(day))


def iso_week_year(day: Column) -> Column:
    """Return the ISO 8601 week-based year, which is the year of that week's Thursday."""
    return F.year(F.date_add(week_start(day), 3))


def calendar_years_since(day: Column, as_of: date) -> Column:
    """Return the difference in calendar years, ignoring month and day."""
    return F.lit(as_of.year) - F.year(day)


def completed_years_since(day: Column, as_of: date) -> Column:
    """Return the whole years from ``day`` to ``as_of``, truncated toward zero for future dates.

    Dates are compared as yyyymmdd integers, so a 29 February anniversary is not reached on
    the 28th and the result is independent of time zone.
    """
    return ((_to_yyyymmdd(F.lit(as_of)) - _to_yyyymmdd(day)) / 10_000).cast("int")


def parse_day(text: Column) -> Column:
    """Parse a month/day/year or yyyy-mm-dd date. Invalid input returns null instead of raising."""
    iso_text = F.when(text.rlike(ISO_DATE_PATTERN), text).when(
        text.rlike(MDY_DATE_PATTERN),
        F.regexp_replace(text, MDY_DATE_PATTERN, "$3-$1-$2"),
    )
    return iso_text.try_cast("date")


def is_invalid_date(text: Column) -> Column:
    """Return whether the text is non-null but cannot be parsed as a valid date."""
    return text.isNotNull() & parse_day(text).isNull()


def detect_date_format(text: Column) -> Column:
    """Classify a date string as ``mdy``, ``iso``, ``missing`` or ``invalid``."""
    return (
        F.when(text.isNull(), "missing")
        .when(is_invalid_date(text), "invalid")
        .when(text.contains("/"), "mdy")
        .otherwise("iso")
    )


def _to_yyyymmdd(day: Column) -> Column:
    return F.year(day).cast("bigint") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
