"""Small helpers for building column expressions."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check that the entire string matches. Unlike ``$``, this won't skip a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def sql_text(text: str) -> str:
    """Quote a string as a Spark SQL literal, also preventing ``${name}`` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def is_in_strings(col_name: str, values: Collection[str]) -> Column:
    """Build a string IN predicate in one call, avoiding the per-value overhead of ``isin``."""
    literals = ", ".join(map(sql_text, sorted(values)))
    return F.expr(f"{col_name} IN ({literals})") if values else F.lit(False)


def with_pushdown_barrier(col: Column) -> Column:
    """Wrap a ``withColumn`` expression so that downstream filters don't re-evaluate it.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference, which repeats any parsing. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(col))
