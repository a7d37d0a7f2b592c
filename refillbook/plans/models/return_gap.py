"""Return gap model: the number of days until a returning patient's next visit."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.plans.models.history import (
    LONG_TERM_DAYS,
    RECENT_VISITS,
    TRAINING_END,
    clip,
    with_visit_history,
)
from refillbook.plans.patients.visits import VISIT_KEY, visits
from refillbook.sources import inputs
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path, stage
from refillbook.sources.tables import table

MIN_EXAMPLES = 15

# Grouping keys for visits, from finest to coarsest. All columns have low cardinality.
_FALLBACK_GROUPINGS = (
    ("supply_kind", "habit", "is_regular"),
    ("supply_kind", "habit"),
    ("supply_kind",),
)


def _with_group_features(history: DataFrame) -> DataFrame:
    supply_days = F.col("supply_days")
    usual_delay = F.col("usual_delay")
    delay_bucket = F.when(usual_delay > LONG_TERM_DAYS, "absent").otherwise(
        clip(usual_delay, -4, 5).cast("string")
    )
    return history.withColumns(
        {
            "supply_kind": (supply_days > 1).cast("int")
            + (supply_days >= LONG_TERM_DAYS).cast("int"),
            "habit": F.coalesce(delay_bucket, F.lit("new")),
            "is_regular": F.col("returns") >= 3,
        }
    )


def predict_gaps(
    lines: DataFrame,
    training_end: date = TRAINING_END,
    recent_visits: int = RECENT_VISITS,
    min_examples: int = MIN_EXAMPLES,
) -> DataFrame:
    """Return visits from ``training_end`` on, with ``predicted_gap`` and, if known, ``actual_gap``.

    The prediction is the days supplied plus the median delay after training visits in the same
    group; the median minimises absolute error. Groups with fewer than ``min_examples`` rows fall
    back to a coarser grouping, and finally to the days supplied alone.
    """
    history = stage(
        _with_group_features(with_visit_history(visits(lines), recent_visits))
    ).withColumn("actual_gap", F.datediff("return_date", "cz_date"))
    train_df = history.filter(F.col("return_date") < F.lit(training_end))
    next_delay = F.col("actual_gap") - F.col("supply_days")
    median_delay = F.when(F.count("*") >= min_examples, F.median(next_delay))

    scored = history.filter(F.col("cz_date") >= F.lit(training_end))
    delay_cols = [f"delay_{level}" for level in range(len(_FALLBACK_GROUPINGS))]
    for delay_col, group_cols in zip(delay_cols, _FALLBACK_GROUPINGS, strict=True):
        medians = train_df.groupBy(*group_cols).agg(median_delay.alias(delay_col))
        scored = scored.join(F.broadcast(medians), list(group_cols), "left")
    predicted = F.greatest(
        F.col("supply_days") + F.coalesce(*delay_cols, F.lit(0.0)), F.lit(0.0)
    )
    return scored.select(
        *VISIT_KEY, "supply_days", "actual_gap", predicted.alias("predicted_gap")
    )


def run_return_gap_model(
    spark: SparkSession,
    claims: Source,
    output: str,
    training_end: date = TRAINING_END,
    recent_visits: int = RECENT_VISITS,
    min_examples: int = MIN_EXAMPLES,
) -> JobResult:
    """Predict the return gap for each visit from ``training_end`` on, and write ``gaps``.

    Reports the mean absolute error of the model and of a baseline that predicts the days supplied.
    A patient's typical delay is based on their last ``recent_visits`` visits. A group needs at
    least ``min_examples`` training rows to use its own median.
    """
    lines = inputs.claim_lines(spark, claims)
    gaps = predict_gaps(lines, training_end, recent_visits, min_examples)
    run = Run(spark, output)
    write_result = run.write(
        "gaps",
        gaps,
        model_error=F.avg(F.abs(F.col("actual_gap") - F.col("predicted_gap"))),
        baseline_error=F.avg(F.abs(F.col("actual_gap") - F.col("supply_days"))),
    )
    return run.finish(write_result.rows)


def return_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual gaps for visits from 2019-08-01 on that have a return visit."""
    lines = table(spark, data_dir, "claim_lines")
    gaps = run_return_gap_model(spark, lines, new_scratch_path(spark)).rows
    return gaps.filter(F.col("actual_gap").isNotNull())
