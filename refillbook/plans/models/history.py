"""Point-in-time patient history features, using only data available on each visit date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillbook.operators.calendar import GRACE_DAYS
from refillbook.plans.patients.visits import visit_window

# Visit models train on outcomes known before this date and predict from this date onward.
TRAINING_END = date(2019, 8, 1)

RECENT_VISITS = 12

# Shorter supplies are for acute illnesses, after which patients rarely return.
LONG_TERM_DAYS = 14


def clip(value: Column, lower: int, upper: int) -> Column:
    """Clip a value to the given bounds, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def with_visit_history(
    visits: DataFrame, lookback_visits: int = RECENT_VISITS
) -> DataFrame:
    """Add rolling refill delay features. Delay statistics are null for a patient's first visit.

    ``delay`` is the number of days from the end of the previous supply to this visit. Over the last
    ``lookback_visits``, ``returns`` counts non-null delays, ``usual_delay`` is their median, and
    ``late_share`` and ``missed_share`` are the fractions above zero and above the grace period.
    """
    patient_window = visit_window()
    rolling_window = patient_window.rowsBetween(1 - lookback_visits, 0)
    previous_supply_end = F.lag(F.date_add("cz_date", "supply_days")).over(
        patient_window
    )
    delay = F.col("delay")
    return_count = F.count("delay").over(rolling_window)
    sorted_delays = F.sort_array(F.collect_list("delay").over(rolling_window))
    return visits.withColumn(
        "delay", F.datediff("cz_date", previous_supply_end)
    ).withColumns(
        {
            "returns": return_count,
            "usual_delay": F.get(
                sorted_delays, F.floor((return_count - 1) / 2).cast("int")
            ),
            "late_share": F.avg((delay > 0).cast("int")).over(rolling_window),
            "missed_share": F.avg((delay > GRACE_DAYS).cast("int")).over(
                rolling_window
            ),
        }
    )
