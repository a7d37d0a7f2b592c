"""Business day calendar. Pharmacies are closed on Sundays and on dates in the holiday table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refillbook.functions.columns import ColumnOrName
from refillbook.operators.ordering import cumulative_frame

# A patient may return up to this many days after the scheduled date.
GRACE_DAYS = 14


def _is_sunday(date_col: ColumnOrName) -> Column:
    return F.dayofweek(date_col) == 1


def _roll_past_sunday(date_col: ColumnOrName) -> Column:
    return F.date_add(date_col, _is_sunday(date_col).cast("int"))


def _holiday_reopen_dates(holidays: DataFrame) -> DataFrame:
    """Map each non-Sunday holiday (``_day``) to the next business day (``_reopens``)."""
    closed_days = (
        holidays.filter(~_is_sunday("hdate"))
        .select(F.col("hdate").alias("_day"))
        .distinct()
    )
    next_day = _roll_past_sunday(F.date_add("_day", 1))
    desc_window = Window.orderBy(F.desc("_day"))
    is_closure_end = ~F.lag("_day").over(desc_window).eqNullSafe(next_day)
    return closed_days.withColumn(
        "_reopens", F.when(is_closure_end, next_day)
    ).withColumn("_reopens", F.min("_reopens").over(cumulative_frame(desc_window)))


def with_next_business_day(
    df: DataFrame, date_col: ColumnOrName, holidays: DataFrame, output_col: str
) -> DataFrame:
    """Add the first business day on or after ``date_col``, skipping closures of any length.

    The lookup has one row per distinct holiday, so the calendar bounds its size. Broadcasting it
    preserves the partitioning of ``df``.
    """
    return (
        df.withColumn("_day", _roll_past_sunday(date_col))
        .join(F.broadcast(_holiday_reopen_dates(holidays)), "_day", "left")
        .withColumn(output_col, F.coalesce("_reopens", "_day"))
        .drop("_day", "_reopens")
    )
