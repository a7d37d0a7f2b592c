"""Day counts, drug codes and amounts. Amounts are decimals, so keys and sums are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from refillbook.functions.columns import ColumnOrName, as_column, matches_fully

AMOUNT_PATTERN = r"-?[0-9]{1,9}(?:\.[0-9]{1,5})?"


def read_days(text: ColumnOrName) -> Column:
    """Parse a day count of one to three ASCII digits as an int; null if invalid."""
    return F.when(matches_fully(text, "[0-9]{1,3}"), as_column(text).try_cast("int"))


def read_code(text: ColumnOrName) -> Column:
    """Return the code string if it is one to nine ASCII digits with no leading zero, else null."""
    return F.when(matches_fully(text, "[1-9][0-9]{0,8}"), as_column(text))


def read_amount(text: ColumnOrName) -> Column:
    """An optional minus, up to nine digits and up to five decimals as decimal(18,5), else null."""
    is_valid = matches_fully(text, AMOUNT_PATTERN)
    return F.when(is_valid, as_column(text).try_cast("decimal(18,5)"))


def round_to_two_decimals(amount: ColumnOrName) -> Column:
    """Cast an amount to decimal(18,2), rounding half away from zero."""
    return as_column(amount).cast("decimal(18,2)")


def two_decimal_text(amount: ColumnOrName) -> Column:
    """Format an amount with two decimal places, as used in store keys: 28.00, 0.13, -1.50."""
    return round_to_two_decimals(amount).cast("string")


def point_decimal_text(amount: ColumnOrName) -> Column:
    """Format an exact amount, trimming trailing zeros but keeping at least one place: 28.0, 67.5."""
    return F.regexp_replace(as_column(amount).cast("string"), r"(\.[0-9]+?)0+\z", "$1")


def shortest_decimal_text(amount: ColumnOrName) -> Column:
    """Format an exact amount without trailing zeros or a trailing decimal point: 100, 1.5, 0."""
    return F.regexp_replace(
        as_column(amount).cast("string"), r"(?:\.|(\.[0-9]*[1-9]))0+\z", "$1"
    )
