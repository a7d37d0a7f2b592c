"""Report how document filters overlap and what each one removes under every filter ordering.

Whether a document fails a filter doesn't depend on the ordering. The texts are therefore scanned
once, documents are counted by their set of failed filters, and the metrics for every ordering are
derived from those counts.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillbook.functions.columns import ColumnOrName, as_column
from refillbook.llm.tables import null_to_empty
from refillbook.llm.tasks import make_text_udf
from refillbook.llm.transducer import COUNT_COLUMNS, WINDOW_BYTES, Transducer
from refillbook.operators.joins import skew_join, with_match_flag
from refillbook.sources.scratch import stage

SYMBOLS = "#$%&*|"


def default_filters() -> dict[str, Column]:
    """Return failure conditions: too short, repetitive, excess capitals, symbols, or duplicate."""
    return {
        "A": F.col("words") < 100,
        "B": 100 * F.col("distinct_words") < 80 * F.col("words"),
        "C": 100 * F.col("capitals") > 10 * F.col("code_points"),
        "D": F.col("symbols") > 0,
        "E": F.col("is_copy"),
    }


def profile_documents(
    docs: DataFrame, group_col: ColumnOrName = "lang", symbols: str = SYMBOLS
) -> DataFrame:
    """Return ``doc_id``, ``part``, the transducer's ``COUNT_COLUMNS`` and ``is_copy`` for each row.

    Words are case-sensitive and delimited by ASCII whitespace. A row is a duplicate (``is_copy``)
    if its text has the same SHA-256 as a row with a smaller ID in any ``part``. A null text or part
    is treated as empty. Texts of any length are scanned in full, one window at a time.

    Identical rows each get a profile and are not flagged as duplicates of each other. Rows with a
    null ID are excluded from duplicate detection. Extra columns are ignored, and empty input
    returns no rows.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts_udf = make_text_udf(
        docs.sparkSession, Transducer(symbols), schema, WINDOW_BYTES
    )
    profiles = stage(
        docs.select(
            "doc_id",
            null_to_empty(as_column(group_col).cast("string")).alias("part"),
            F.unhex(F.sha2(null_to_empty("text"), 256)).alias("digest"),
            counts_udf("text").alias("of"),
        ).select("doc_id", "part", "digest", "of.*")
    )
    # Include doc_id in the join key so a heavily duplicated text doesn't become a hot key.
    first_occurrences = profiles.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    flagged = with_match_flag(
        profiles, first_occurrences, ["doc_id", "digest"], "is_first"
    )
    is_duplicate = F.col("doc_id").isNotNull() & ~F.col("is_first")
    return flagged.select(
        "doc_id", "part", *COUNT_COLUMNS, is_duplicate.alias("is_copy")
    )


def count_failure_sets(
    profiles: DataFrame, labels: DataFrame, filters: Mapping[str, Column]
) -> DataFrame:
    """Count ``documents``, ``good`` and ``toxic`` by ``part`` and bitmask of ``failed`` filters.

    A document is good or toxic if any of its labels has ``quality`` or ``toxic`` equal to 1,
    respectively. A filter condition that evaluates to null counts as a pass.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    failure_bits = [
        F.when(condition, 1 << i).otherwise(0)
        for i, condition in enumerate(filters.values())
    ]
    failure_masks = profiles.select(
        "doc_id", "part", sum(failure_bits, F.lit(0)).alias("failed")
    )
    return (
        skew_join(failure_masks, doc_labels, ["doc_id"], "left")
        .groupBy("part", "failed")
        .agg(
            F.count("*").alias("documents"),
            F.count_if("good").alias("good"),
            F.count_if("toxic").alias("toxic"),
        )
    )


def _steps(filter_names: Sequence[str]) -> Column:
    """Return every step of every ordering, with bitmasks of its ``own`` and ``earlier`` filters."""
    steps = [
        {
            "filter_order": "".join(filter_names[i] for i in order),
            "step": step_index + 1,
            "own": 1 << order[step_index],
            "earlier": sum(1 << i for i in order[:step_index]),
        }
        for order in permutations(range(len(filter_names)))
        for step_index in range(len(filter_names))
    ]
    schema = "array<struct<filter_order: string, step: int, own: int, earlier: int>>"
    return F.from_json(F.lit(json.dumps(steps)), schema)


def audit_filters(
    profiles: DataFrame, labels: DataFrame, filters: Mapping[str, Column]
) -> DataFrame:
    """Return document counts for each ``part``, ``filter_order`` and ``step``.

    ``filters`` maps each filter name to its failure condition on a profile. Each row counts the
    documents ``kept`` after the step, those ``removed`` by it, those that fail its filter but were
    already removed (``redundant``), those that fail only its filter (``unique_fails``), and removed
    documents labelled good or toxic (``good_lost``, ``toxic_lost``). ``shapley`` is the number of
    documents the filter removes, summed over all orderings. Zero counts are included; empty
    ``profiles`` returns no rows.
    """
    failure_mask = F.col("failed")
    filter_bit = F.col("own")
    doc_count = F.col("documents")
    fails_current = failure_mask.bitwiseAND(filter_bit) > 0
    fails_earlier = failure_mask.bitwiseAND(F.col("earlier")) > 0
    # Among the filters a document fails, each comes first in the same number of orderings.
    num_orderings_first = F.expr(
        f"{factorial(len(filters))} div greatest(bit_count(failed), 1)"
    )
    metrics = {
        "kept": (~fails_current & ~fails_earlier, doc_count),
        "removed": (fails_current & ~fails_earlier, doc_count),
        "redundant": (fails_current & fails_earlier, doc_count),
        "unique_fails": (failure_mask == filter_bit, doc_count),
        "good_lost": (fails_current & ~fails_earlier, F.col("good")),
        "toxic_lost": (fails_current & ~fails_earlier, F.col("toxic")),
        "shapley": (fails_current, doc_count * num_orderings_first),
    }
    return (
        count_failure_sets(profiles, labels, filters)
        .select("*", F.inline(_steps(list(filters))))
        .groupBy("part", "filter_order", "step")
        .agg(
            *[
                F.sum(F.when(*when_args).otherwise(0)).alias(name)
                for name, when_args in metrics.items()
            ]
        )
    )
