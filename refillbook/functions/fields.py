"""Parse ragged CSV lines into positional columns named c00, c01, ...

Double-quoted fields are unquoted and may contain commas and doubled quotes. Empty or missing
fields are null. Quotes are rare, so only lines containing one use the slower regex parsing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillbook.functions.columns import with_pushdown_barrier

_NEXT_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'


def field_name(position: int) -> str:
    """Return the column name for a zero-based field position."""
    return f"c{position:02d}"


def split_raw_fields(last_position: int | None = None) -> Column:
    """Split ``line_text``, preserving quotes. Fields after ``last_position`` may stay unsplit."""
    limit = -1 if last_position is None else last_position + 2
    return F.expr(f"""
        CASE WHEN contains(line_text, '"')
             THEN regexp_extract_all(',' || line_text, r'{_NEXT_FIELD_PATTERN}')
             ELSE split(line_text, ',', {limit}) END""")


def with_fields(lines_df: DataFrame, *positions: int) -> DataFrame:
    """Add the fields of ``line_text`` at the given positions, splitting each line once."""

    def build_unquote_expr(position: int) -> str:
        raw = f"get(_fields, {position})"
        return f"""
            CASE WHEN {raw} IN ('', '""') THEN NULL
                 WHEN NOT startswith({raw}, '"') THEN {raw}
                 ELSE replace(substr({raw}, 2, length({raw}) - 2), '""', '"')
            END AS {field_name(position)}"""

    split_df = lines_df.withColumn(
        "_fields", with_pushdown_barrier(split_raw_fields(max(positions)))
    )
    return split_df.selectExpr(
        "* EXCEPT (_fields)", *map(build_unquote_expr, positions)
    )


def has_record_type(*record_types: str) -> Column:
    """Check whether field c00 of ``line_text`` is in ``record_types``; null for a null line.

    The predicate doesn't split the line and is pushed down to the scan when used as a filter.
    """
    prefixes = [prefix for code in record_types for prefix in (code, f'"{code}"')]
    predicates = [f"startswith(line_text, '{prefix},')" for prefix in prefixes]
    return F.expr(" OR ".join([*predicates, f"line_text IN {tuple(prefixes)}"]))
