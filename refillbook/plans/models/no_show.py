"""No-show model: the probability, per visit, that the patient won't return by the expiry date."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.operators.calendar import GRACE_DAYS
from refillbook.plans.models.history import (
    LONG_TERM_DAYS,
    RECENT_VISITS,
    TRAINING_END,
    clip,
    with_visit_history,
)
from refillbook.plans.models.linear import fit_probability_model
from refillbook.plans.patients.visits import (
    VISIT_KEY,
    stage_with_as_of_date,
    visits,
    with_outcomes,
)
from refillbook.sources import inputs
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path
from refillbook.sources.tables import tables


def _features() -> dict[str, Column]:
    supply_days = F.col("supply_days")
    is_first = F.col("returns") == 0
    is_acute = supply_days.between(2, LONG_TERM_DAYS - 1)
    return {
        "log_supply": F.log1p(supply_days),
        "is_single_day": supply_days <= 1,
        "is_acute": is_acute,
        "is_first": is_first,
        "is_first_and_acute": is_first & is_acute,
        "log_returns": F.log1p("returns"),
        "last_delay": clip(F.col("delay"), -GRACE_DAYS // 2, GRACE_DAYS),
        "usual_delay": clip(F.col("usual_delay"), -GRACE_DAYS // 2, GRACE_DAYS),
        "late_share": F.col("late_share"),
        "missed_share": F.col("missed_share"),
    }


def run_no_show_model(
    spark: SparkSession,
    claims: Source,
    holidays: Source,
    output: str,
    training_end: date = TRAINING_END,
    recent_visits: int = RECENT_VISITS,
) -> JobResult:
    """Train on visits that expired before ``training_end``, and score visits from that date on.

    Writes ``risks`` for visits that have reached their expiry date, and reports their ROC AUC.
    Writes ``pending_risks`` for open visits, whose patients may need a follow-up call. Behavior
    changes over time, so history features use each patient's last ``recent_visits`` visits.
    """
    visits_df = visits(inputs.claim_lines(spark, claims))
    history, as_of_date = stage_with_as_of_date(
        with_visit_history(visits_df, recent_visits)
    )
    labelled = with_outcomes(
        history, as_of_date, inputs.holidays(spark, holidays)
    ).withColumn("is_missed", F.col("outcome") == "missed")
    train_df = labelled.filter(F.col("exp_date") < F.lit(training_end))
    risk, weights = fit_probability_model(train_df, _features(), F.col("is_missed"))
    scored = labelled.filter(F.col("cz_date") >= F.lit(training_end)).withColumn(
        "risk", risk
    )

    run = Run(spark, output)
    pending = scored.filter(F.col("outcome") == "open")
    run.write(
        "pending_risks", pending.select(*VISIT_KEY, "due_date", "exp_date", "risk")
    )
    eval_df = scored.filter(F.col("exp_date") <= F.lit(as_of_date))
    risks = run.write(
        "risks",
        eval_df.select(*VISIT_KEY, "is_missed", "risk"),
        missed=F.count_if("is_missed"),
    )
    has_both_labels = 0 < risks.metrics["missed"] < risks.row_count
    auc = _area_under_roc(risks.rows) if has_both_labels else None
    run.note(weights=weights, area_under_roc=auc)
    return run.finish(risks.rows)


def _area_under_roc(risks: DataFrame) -> float:
    labelled = risks.withColumn("label", F.col("is_missed").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)


def no_show_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted risk and actual outcome of each expired visit from 2019-08-01 on."""
    sources = tables(spark, data_dir, "claim_lines", "holidays")
    return run_no_show_model(spark, *sources, new_scratch_path(spark)).rows
