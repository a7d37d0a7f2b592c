"""Flatten nested structs into top-level columns."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def _iter_leaf_fields(
    column: Column, dtype: DataType, path: tuple[str, ...]
) -> Iterator[tuple[tuple, Column]]:
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _iter_leaf_fields(
                column[field.name], field.dataType, (*path, field.name)
            )
    else:
        yield path, (
            F.to_json(column) if isinstance(dtype, ArrayType | MapType) else column
        )


def flatten_struct(df: DataFrame, column: str, separator: str = ".") -> DataFrame:
    """Replace a struct column with its leaf fields, each named by its path within the struct.

    Arrays and maps have no fixed set of fields, so they are serialized to JSON strings.
    """
    leaves = _iter_leaf_fields(df[column], df.schema[column].dataType, ())
    other_cols = [name for name in df.columns if name != column]
    return df.select(
        *other_cols, *[leaf.alias(separator.join(path)) for path, leaf in leaves]
    )
