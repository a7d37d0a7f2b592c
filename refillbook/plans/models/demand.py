"""Forecast weekly demand per drug over the next four weeks for inventory planning.

Most demand comes from refills, whose due dates can be derived from the claims. A linear model
combines refills due with the drug's recent average demand. It is trained on rolling forecast
origins, one every fourth Monday back to the start of the claims, for which actuals are known.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.operators.claims import dispensings
from refillbook.plans.models.history import LONG_TERM_DAYS
from refillbook.plans.models.linear import weighted_sum
from refillbook.sources import inputs
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path, stage, stage_with_metrics
from refillbook.sources.tables import table

CUT_OFF = date(2019, 11, 4)
HORIZON_WEEKS = 4
RECENT_WEEKS = 12

# Model features, with baseline weights that predict the recent average demand.
_BASELINE_WEIGHTS = {
    "refill_level": 1.0,
    "other_level": 1.0,
    "due_in_week": 0.0,
    "due_next_week": 0.0,
}


def _sum_quantity_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("quantity")).otherwise(0)).cast(
        "decimal(28,5)"
    )


def _is_refill_due_in_week(week_start: Column) -> Column:
    """Check whether an active supply is due for refill in the week, assuming on-time refills."""
    is_active = F.col("age").between(1, F.col("refill_days"))
    return is_active & (
        F.pmod(F.datediff("cz_date", week_start), F.col("refill_days")) < 7
    )


def build_weekly_demand_features(claim_lines: DataFrame, cut_off: date) -> DataFrame:
    """Build point-in-time features and actuals per origin, recently used drug and forecast week.

    Forecast origins are the cut-off and every fourth Monday before it. Each daily quantity is
    exploded only to the origins it affects, so cost scales linearly with the length of the history.
    """
    refill_days = F.when(
        F.col("is_daily") & (F.col("days") >= LONG_TERM_DAYS), F.col("days")
    )
    daily_demand, _, metrics = stage_with_metrics(
        dispensings(claim_lines)
        .groupBy("drug_code", "cz_date", refill_days.alias("refill_days"))
        .agg(F.sum("quantity").alias("quantity")),
        first_day=F.min("cz_date"),
    )
    step_days = 7 * HORIZON_WEEKS
    days_to_cut_off = F.datediff(F.lit(cut_off), "cz_date")
    lookback_days = F.greatest("refill_days", F.lit(7 * RECENT_WEEKS))
    steps_back = F.sequence(
        F.floor((days_to_cut_off - lookback_days) / step_days),
        F.ceil(days_to_cut_off / step_days),
    )
    history_weeks = F.datediff("origin", F.lit(metrics["first_day"] or cut_off)) / 7
    recent_weeks = F.greatest(F.least(history_weeks, F.lit(RECENT_WEEKS)), F.lit(1))

    age_days = F.col("age")
    is_refill = F.isnotnull("refill_days")
    week_start = F.col("week_start")
    is_recent = age_days.between(1, 7 * RECENT_WEEKS)
    forecast_weeks = F.array(
        *[F.date_add("origin", 7 * week) for week in range(HORIZON_WEEKS)]
    )
    return (
        daily_demand.withColumn("steps_back", F.explode(steps_back))
        .withColumn(
            "origin",
            F.date_sub(F.lit(cut_off), (F.col("steps_back") * step_days).cast("int")),
        )
        .withColumn("age", F.datediff("origin", "cz_date"))
        .filter(
            (F.col("steps_back") >= 0) & age_days.between(1 - step_days, lookback_days)
        )
        .withColumn("week_start", F.explode(forecast_weeks))
        .groupBy("origin", "drug_code", "week_start")
        .agg(
            F.max(is_recent).alias("is_in_use"),
            _sum_quantity_if(F.trunc("cz_date", "week") == week_start).alias(
                "actual_amount"
            ),
            _sum_quantity_if(age_days.between(1, 7)).alias("last_week"),
            (_sum_quantity_if(is_recent & is_refill) / recent_weeks).alias(
                "refill_level"
            ),
            (_sum_quantity_if(is_recent & ~is_refill) / recent_weeks).alias(
                "other_level"
            ),
            _sum_quantity_if(_is_refill_due_in_week(week_start)).alias("due_in_week"),
            _sum_quantity_if(_is_refill_due_in_week(F.date_add(week_start, 7))).alias(
                "due_next_week"
            ),
        )
        .filter("is_in_use")
    )


def fit_weights(train_df: DataFrame) -> dict[str, float]:
    """Fit least-squares weights, choosing those closest to the baseline if underdetermined."""
    features = {name: F.col(name).cast("double") for name in _BASELINE_WEIGHTS}
    columns = [
        *features.values(),
        F.col("actual_amount") - weighted_sum(features, _BASELINE_WEIGHTS),
    ]
    dot_products = [
        F.zeroifnull(F.sum(left * right)) for left in columns[:-1] for right in columns
    ]
    normal_equations = np.reshape(
        train_df.agg(*dot_products).first(), (len(features), -1)
    )
    deltas = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-10
    )[0].tolist()
    return {
        name: _BASELINE_WEIGHTS[name] + delta for name, delta in zip(features, deltas)
    }


def _root_mean_squared_error(prediction_col: str) -> Column:
    return F.sqrt(
        F.avg(F.pow(F.col(prediction_col).cast("double") - F.col("actual_amount"), 2))
    )


def run_demand_forecast(
    spark: SparkSession, claims: Source, output: str, cut_off: date = CUT_OFF
) -> JobResult:
    """Forecast four weeks of demand from ``cut_off`` (a Monday), using only earlier dispensings.

    Writes ``forecast`` and reports the RMSE of both the model and a naive baseline that repeats
    each drug's last observed week.
    """
    if cut_off.weekday() != 0:
        raise ValueError("the cut-off must be a Monday")
    weekly_features = stage(
        build_weekly_demand_features(inputs.claim_lines(spark, claims), cut_off)
    )
    is_training = F.col("origin") < F.lit(cut_off)
    weights = fit_weights(weekly_features.filter(is_training))

    features = {name: F.col(name) for name in weights}
    prediction = F.greatest(weighted_sum(features, weights), F.lit(0.0)).alias(
        "predicted_amount"
    )
    forecast = weekly_features.filter(~is_training).select(
        "drug_code", "week_start", "actual_amount", prediction, "last_week"
    )
    run = Run(spark, output)
    run.note(weights=weights)
    write_result = run.write(
        "forecast",
        forecast,
        model_error=_root_mean_squared_error("predicted_amount"),
        baseline_error=_root_mean_squared_error("last_week"),
    )
    return run.finish(write_result.rows.drop("last_week"))


def drug_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual quantities per drug for the four weeks starting 2019-11-04."""
    claim_lines = table(spark, data_dir, "claim_lines")
    return run_demand_forecast(spark, claim_lines, new_scratch_path(spark)).rows
