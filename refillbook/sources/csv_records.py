"""A splittable reader for CSV files of any size whose quoted fields may contain line breaks.

A task can't tell whether its file split starts inside quotes. It therefore parses its lines
speculatively for both initial quote states, recording the end state and the number of records
started for each. A prefix scan over these summaries resolves every split's actual start state.
Only the lines of multiline records then need to be grouped and concatenated.

Lines end with LF or CRLF, and the charset must encode quote, comma and line feed as in ASCII.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from refillbook.functions import shift_jis
from refillbook.functions.fields import field_name
from refillbook.operators.ordering import preceding_frame, cumulative_frame
from refillbook.sources.scratch import stage
from refillbook.sources.tables import text_schema
from refillbook.sources.text_files import (
    CSV_OPTIONS,
    SPLIT_KEY,
    with_split_offsets,
    scan_byte_lines,
    with_split,
)

# Column suffixes for the assumed initial state: 0 is outside quotes, 1 is inside quotes.
_INITIAL_QUOTE_STATES = (0, 1)
# A quote opens a quoted field only at the start of the field; elsewhere (5" tape) it is literal.
_OPEN_QUOTE_PATTERN = '"[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)

_RECORD_COLUMNS = ("file_id", "file_path", "line_no", "position")


def _with_start_quote_state(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Add whether each step ``begins`` inside quotes, for both initial states of the first step.

    A step is a line or a split. Its ``ends`` columns give its end state for each of its own start
    states, so it either preserves the quote state, flips it, or resets it to a fixed value.
    """
    preceding = preceding_frame(window)
    flip_count = F.zeroifnull(F.sum(F.expr("int(ends0 > ends1)")).over(preceding))
    last_reset = F.last(F.expr("if(ends0 = ends1, ends0 + flips, NULL)"), True).over(
        preceding
    )
    start_states = {
        f"begins{state}": F.expr(f"(coalesce(settled, {state}) + flips) % 2")
        for state in _INITIAL_QUOTE_STATES
    }
    scanned = steps.withColumn("flips", flip_count).withColumn("settled", last_reset)
    return scanned.withColumns(start_states).drop("flips", "settled")


def _scan_quote_states(scan: DataFrame) -> DataFrame:
    """Add each line's quote states and running record count, for both split start states."""
    raw = F.col("raw")
    split_window = Window.partitionBy(*SPLIT_KEY).orderBy("_serial")
    line_cols, cumulative_cols = {}, {}
    for state in _INITIAL_QUOTE_STATES:
        ends_in_quotes = (
            F.concat(F.lit('"' * state), raw).rlike(_ENDS_IN_QUOTES_PATTERN).cast("int")
        )
        line_cols[f"ends{state}"] = F.when(raw.contains('"'), ends_in_quotes).otherwise(
            state
        )
        starts_record = (F.col(f"begins{state}") == 0) & ~raw.isin("", "\r")
        cumulative_cols[f"records{state}"] = F.sum(starts_record.cast("int")).over(
            cumulative_frame(split_window)
        )
        cumulative_cols[f"ends{state}"] = F.expr(f"if(begins{state} = 0, ends0, ends1)")
    lines = _with_start_quote_state(
        with_split(scan).withColumns(line_cols), split_window
    )
    return lines.withColumns(cumulative_cols)


def _resolve_by_quote_state(name: str) -> Column:
    return F.expr(f"if(split_begins = 0, {name}0, {name}1)")


def _resolve_splits(lines: DataFrame) -> DataFrame:
    """Resolve each split's actual initial quote state and its record offsets."""
    summaries = lines.groupBy(*SPLIT_KEY).agg(
        *[
            F.max_by(f"ends{state}", "_serial").alias(f"ends{state}")
            for state in _INITIAL_QUOTE_STATES
        ],
        *[
            F.max(f"records{state}").alias(f"records{state}")
            for state in _INITIAL_QUOTE_STATES
        ],
    )
    split_states = _with_start_quote_state(
        summaries, Window.partitionBy("_uri").orderBy("_split")
    )
    resolved = split_states.withColumnRenamed("begins0", "split_begins")
    return with_split_offsets(
        resolved.select(
            *SPLIT_KEY,
            "split_begins",
            _resolve_by_quote_state("records").alias("_rows"),
        )
    )


def csv_records(scan: DataFrame) -> DataFrame:
    """Assemble scanned byte lines into ``raw`` CSV records, skipping each file's header.

    ``file_id`` numbers the files in path order, ``line_no`` the records within a file, and
    ``position`` the records across all files. Empty lines are skipped unless inside a quoted field.
    """
    lines = stage(_scan_quote_states(scan))
    remaining_records = F.col("_rows") - _resolve_by_quote_state("records")
    numbered = lines.join(stage(_resolve_splits(lines)), list(SPLIT_KEY)).withColumns(
        {
            "line_no": F.col("_lines_so_far") - remaining_records - 1,
            "position": F.col("_rows_so_far") - remaining_records - F.col("file_id"),
            "is_part": _resolve_by_quote_state("begins")
            + _resolve_by_quote_state("ends")
            > 0,
        }
    )
    single_line_df = numbered.filter(~F.col("is_part") & ~F.col("raw").isin("", "\r"))
    fragments = F.sort_array(F.collect_list(F.struct("_split", "_serial", "raw")))[
        "raw"
    ]
    multiline_df = (
        numbered.filter("is_part")
        .groupBy(*_RECORD_COLUMNS)
        .agg(F.array_join(fragments, "\n"))
    )
    records = (
        single_line_df.select(*_RECORD_COLUMNS, "raw")
        .union(multiline_df)
        .filter("line_no > 0")
    )
    return records.withColumn("raw", F.regexp_replace("raw", r"\r\z", ""))


def parse_csv_fields(
    records: DataFrame, count: int, decode: Callable[[str], Column]
) -> DataFrame:
    """Parse and stage the first ``count`` fields as c00, c01, ...; null if empty or missing."""
    schema = text_schema(tuple(map(field_name, range(count))))
    with shift_jis.shift_jis_enabled(records.sparkSession):
        fields = F.from_csv(decode("raw"), schema, CSV_OPTIONS).alias("fields")
        return stage(
            records.select(*_RECORD_COLUMNS, fields).select(
                *_RECORD_COLUMNS, "fields.*"
            )
        )


def read_shift_jis_csv(
    spark: SparkSession,
    location: str,
    fields: Sequence[str],
    name_glob: str = "*",
    file_filter: str = "true",
) -> DataFrame:
    """Read Shift-JIS CSV files as numbered rows of strings, ignoring the header's column names.

    Files that don't match ``file_filter``, a SQL predicate on ``_metadata``, are not opened.
    Undecodable bytes are dropped.
    """
    records = csv_records(
        scan_byte_lines(spark, location, name_glob).filter(file_filter)
    )
    return parse_csv_fields(records, len(fields), shift_jis.decode_dropping).toDF(
        *_RECORD_COLUMNS, *fields
    )
