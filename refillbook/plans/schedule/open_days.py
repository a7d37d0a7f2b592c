"""The pharmacies' business-day calendar, with one row per date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.operators.calendar import with_next_business_day
from refillbook.sources.tables import table


def build_business_calendar(holidays: DataFrame) -> DataFrame:
    """Map each date in the years spanned by ``holidays`` to the first business day on or after it."""
    years = holidays.agg(
        F.sequence(F.year(F.min("hdate")), F.year(F.max("hdate"))).alias("years")
    )
    year_start, year_end = (
        F.make_date("year", F.lit(m), F.lit(d)) for m, d in ((1, 1), (12, 31))
    )
    days = years.select(F.explode("years").alias("year")).select(
        F.explode(F.sequence(year_start, year_end)).alias("calendar_date")
    )
    wait_days = F.datediff("open_day", "calendar_date")
    return with_next_business_day(days, "calendar_date", holidays, "open_day").select(
        "calendar_date",
        (wait_days == 0).alias("is_open"),
        "open_day",
        wait_days.alias("wait_days"),
    )


def open_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar that maps each date to the first business day on or after it."""
    return build_business_calendar(table(spark, data_dir, "holidays"))
