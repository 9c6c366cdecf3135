"""Number, clock, money and date expressions shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number as it appears in a scraped cell: optional sign, digits.
INT_CELL = "^[+-]?[0-9]+$"
# A playing-time clock: minutes, colon, two-digit seconds.
CLOCK = "^[0-9]+:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int) -> Column:
    """Round half to even on the scaled double (x * 10^k, then rint), the way
    array libraries round. Negative places round to tens, hundreds, ..."""
    c = _col(c).cast("double")
    if places >= 0:
        scale = float(10**places)
        return F.rint(c * F.lit(scale)) / F.lit(scale)
    scale = float(10 ** (-places))
    return F.rint(c / F.lit(scale)) * F.lit(scale)


def int_cell(c: Column | str) -> Column:
    """Integer value of a scraped cell, null unless it is a whole number."""
    c = F.trim(_col(c))
    return F.when(c.rlike(INT_CELL), c.try_cast("int"))


def clock_minutes(c: Column | str) -> Column:
    """'mm:ss' to minutes, half-even to one place; null when not a clock."""
    c = _col(c)
    mins = F.substring_index(c, ":", 1).try_cast("double")
    secs = F.substring_index(c, ":", -1).try_cast("double")
    return F.when(c.rlike(CLOCK), round_half_even(mins + secs / F.lit(60.0), 1))


def parse_money(c: Column | str) -> Column:
    """'$7,500' to 7500 as an integer; null when it does not parse."""
    c = F.trim(F.translate(_col(c), "$,", ""))
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is zero or null (never NaN or infinity)."""
    return F.when(den != 0, num / den)


def season_start(as_of: dt.date) -> dt.date:
    """First day of the season holding as_of; seasons run Aug 1 to Jul 31."""
    year = as_of.year if as_of.month >= 8 else as_of.year - 1
    return dt.date(year, 8, 1)


def season_year(c: Column | str) -> Column:
    """The year in which the season of a date starts (see season_start)."""
    return F.year(F.add_months(_col(c), -7))


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def season_history(df, as_of: dt.date, date_col: str = "game_date"):
    """Rows of as_of's season dated before as_of. The bounds are literals, so
    they reach the Parquet scan and the date partitions as pushed filters."""
    return df.where(
        (F.col(date_col) >= F.lit(season_start(as_of)))
        & (F.col(date_col) < F.lit(as_of))
    )


def date_from_file_label(label: Column, season: Column) -> Column:
    """Date of a year-less 'MonDD' label in a season written '2021-22'.
    Aug-Dec fall in the season's first year, Jan-Jul in its second; the year
    is added before parsing so that 'Feb29' parses in leap years."""
    first_year = F.substring(season, 1, 4).try_cast("int")
    month = F.try_to_timestamp(F.concat(F.lit("2000"), F.substring(label, 1, 3)), F.lit("yyyyMMM"))
    month_no = F.month(month)
    year = F.when(month_no >= 8, first_year).otherwise(first_year + 1)
    text = F.concat(year.cast("string"), F.lit("-"), label)
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MMMdd")))
