"""Japanese era, slash and dash date formats. Parsers are strict and return null on a mismatch."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from refillbook.functions.columns import ColumnOrName, as_column, matches_fully


class Era(NamedTuple):
    """A Japanese era. Era year yy corresponds to Gregorian year ``base_year + yy``."""

    digit: str
    base_year: int
    first_day: date


# Taisho, Showa, Heisei and Reiwa, with the era codes used in claim files.
ERAS = (
    Era("2", 1911, date(1912, 7, 30)),
    Era("3", 1925, date(1926, 12, 25)),
    Era("4", 1988, date(1989, 1, 8)),
    Era("5", 2018, date(2019, 5, 1)),
)


def era_date(text: ColumnOrName) -> Column:
    """Parse a seven-digit gyymmdd era date. Years past an era's end still use its base year."""
    base_years = F.create_map(
        *[F.lit(part) for era in ERAS for part in (era.digit, era.base_year)]
    )
    year = base_years[F.substring(text, 1, 1)] + F.substring(text, 2, 2).try_cast("int")
    date_str = F.concat_ws("-", year, F.substring(text, 4, 2), F.substring(text, 6, 2))
    return F.when(matches_fully(text, "[2-5][0-9]{6}"), date_str.try_cast("date"))


def era_text(day: ColumnOrName) -> Column:
    """Format a date as gyymmdd in its era, or return null if no era gives a two-digit year."""
    day = as_column(day)
    month_and_day = F.month(day) * 100 + F.dayofmonth(day)

    def format_in_era(era: Era) -> Column:
        year = F.year(day) - era.base_year
        date_str = F.format_string(f"{era.digit}%02d%04d", year, month_and_day)
        return F.when((day >= era.first_day.isoformat()) & (year < 100), date_str)

    return F.coalesce(*[format_in_era(era) for era in reversed(ERAS)])


def parse_delimited_date(text: ColumnOrName, separator: str) -> Column:
    """Parse a year-month-day date delimited by ``/`` or ``-``, for the years 1900 to 2199."""
    if separator not in ("/", "-"):
        raise ValueError(f"dates are separated by '/' or '-', not by {separator!r}")
    pattern = separator.join(["(?:19|20|21)[0-9]{2}", "[0-9]{1,2}", "[0-9]{1,2}"])
    date_str = F.replace(text, F.lit(separator), F.lit("-"))
    return F.when(matches_fully(text, pattern), date_str.try_cast("date"))


def slash_date(text: ColumnOrName) -> Column:
    """Parse a date such as 2019/9/3 or 2019/09/03."""
    return parse_delimited_date(text, "/")


def dash_date(text: ColumnOrName) -> Column:
    """Parse a date such as 2019-9-3 or 2019-09-03."""
    return parse_delimited_date(text, "-")


def format_iso_date(day: ColumnOrName) -> Column:
    """Format a date as yyyy-MM-dd, regardless of the session time zone."""
    return as_column(day).cast("string")


def slash_text(day: ColumnOrName) -> Column:
    """Format a date as yyyy/MM/dd, the store's date format."""
    return F.replace(format_iso_date(day), F.lit("-"), F.lit("/"))


def month_partition(day: ColumnOrName) -> Column:
    """Return a date's partition value: yyyy-MM, or ``undated`` if the date is null."""
    return F.coalesce(F.substring(format_iso_date(day), 1, 7), F.lit("undated"))
