"""Build schedule rows: the patient's return date and expiry date for each dispensing."""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillbook.functions.dates import slash_text
from refillbook.operators.calendar import GRACE_DAYS, with_next_business_day
from refillbook.operators.claims import segment
from refillbook.operators.partitions import repartition_by_row_count, get_rows_per_task
from refillbook.sources.claim_files import PAYERS

SCHEDULE_KEY = ("file_id", "cz_line", "iy_line")
SCHEDULE_DATES = ("cz_date", "next_date", "exp_date")
SCHEDULE_VALUES = (
    "person_name",
    "hospital",
    "medicine",
    *SCHEDULE_DATES,
    "total_amount",
)
SCHEDULE_COLUMNS = (*SCHEDULE_KEY, *SCHEDULE_VALUES)
SCHEDULE_INPUTS = ("claim_lines", "drug_master", "holidays")


class RepeatedDrugCodeError(ValueError):
    """The drug master contains duplicate codes, which would duplicate schedule rows."""


def require_unique_codes(master: DataFrame) -> None:
    """Raise ``RepeatedDrugCodeError`` listing any duplicate codes in the drug master."""
    duplicates = master.groupBy("drug_code").count().filter(F.col("count") > 1)
    codes = sorted(str(row.drug_code) for row in duplicates.collect())
    if codes:
        raise RepeatedDrugCodeError(
            f"the drug master lists {len(codes)} code(s) more than once: {', '.join(codes)}"
        )


def with_medicine(df: DataFrame, master: DataFrame) -> DataFrame:
    """Look up ``medicine`` by ``drug_code``. Spark broadcasts the master if it is small enough."""
    return df.join(
        master.select("drug_code", F.col("drug_name").alias("medicine")),
        "drug_code",
        "left",
    )


def schedule_outcomes(
    lines: DataFrame, master: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return the schedule rows and the lines that produce none. Only the latter have a ``reason``.

    An event's own return date is its dispensing date plus its days' supply, rolled forward to a
    business day. Non-daily drugs, such as ointments, are picked up with the daily ones, so their
    event inherits the return date of the receipt's first daily event on the same dispensing date,
    if that event is on an earlier line. Expiry is always based on the event's own return date.
    """
    claims = segment(lines)
    dated = with_next_business_day(
        claims.outcomes(), F.date_add("cz_date", "days"), holidays, "own_date"
    )
    daily_line = F.when(F.col("is_event") & F.col("is_daily"), F.col("line_no"))
    with_first_daily = claims.with_receipt_values(
        dated,
        ["cz_date"],
        lead_line=F.min(daily_line),
        lead_date=F.min_by("own_date", daily_line),
    )
    inherits_date = ~F.col("is_daily") & (F.col("lead_line") < F.col("line_no"))
    return with_medicine(with_first_daily, master).withColumns(
        {
            "next_date": F.when(inherits_date, F.col("lead_date")).otherwise(
                F.col("own_date")
            ),
            "exp_date": F.date_add("own_date", GRACE_DAYS),
            "total_amount": F.col("quantity"),
        }
    )


def schedule_rows(
    lines: DataFrame, master: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return one row per dispensing, with the schedule columns and receipt-level fields."""
    return schedule_outcomes(lines, master, holidays).filter(
        F.col("iy_line").isNotNull()
    )


def repartition_by_block(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition approximately ``row_count`` schedule rows by ``block``.

    A block holds at most 1/16 of a task's rows. Adjacent rows repeat the same names, so they
    compress better when shuffled in blocks than when distributed individually.
    """
    block_width = max(isqrt(get_rows_per_task(df.sparkSession) // 16), 1)
    block = F.expr(
        f"xxhash64(file_id, cz_line div {block_width}, iy_line div {block_width})"
    )
    return repartition_by_row_count(df.withColumn("block", block), row_count, "block")


def source_order() -> list[Column | str]:
    """Return the claim sort keys: the first payer before the others, then file, event, drug line."""
    return [F.col("payer") != PAYERS[0], *SCHEDULE_KEY]


def sheet_order() -> list[Column | str]:
    """Return the sort keys for staff processing new rows: return date, name, then source order."""
    return ["next_date", F.asc_nulls_last("person_name"), *source_order()]


def slash_formatted_dates() -> dict[str, Column]:
    """Return expressions that format the three schedule dates for the store and the sheet."""
    return {name: slash_text(name) for name in SCHEDULE_DATES}
