"""Run Arrow and NumPy code in Spark tasks, processing text in slices to bound memory use."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refillbook.functions.columns import ColumnOrName
from refillbook.llm.ragged import Ragged
from refillbook.llm.tables import null_to_empty
from refillbook.operators.partitions import spread
from refillbook.sources.shipping import ship_library

SLICE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_text_tasks(spark: SparkSession) -> None:
    """Ship the library to executors, and cap the Arrow batch size unless it is already configured.

    Both the JVM and the Python worker hold batches off-heap. Batch size does not affect results.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(4 * SLICE_BYTES))


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply a function per group across all shuffle partitions. Callers must bound group size."""
    ship_library(rows.sparkSession)

    def apply_to_group(group: pa.Table) -> pa.Table:
        return function(group)

    return spread(rows, key).groupBy(key).applyInArrow(apply_to_group, schema)


def stream_groups(
    rows: DataFrame, key: str, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Like :func:`map_groups`, but stream each group in batches, so groups can be any size."""
    prepare_text_tasks(rows.sparkSession)

    def apply_to_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return function(batches)

    return spread(rows, key).groupBy(key).applyInArrow(apply_to_group, schema)


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with the empty string and invalid UTF-8 with U+FFFD, as text tasks require."""
    return F.make_valid_utf8(null_to_empty(text))


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield balanced array slices of about ``size`` bytes each, without splitting any text.

    Unused Arrow memory is released to the OS after each slice.
    """
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    total = ends.max(initial=1)
    split_points = (
        np.flatnonzero(np.diff((ends - 1) * round(total / size) // total)) + 1
    )
    for start, stop in pairwise([0, *split_points.tolist(), len(texts)]):
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()


def split_into_sections(
    texts: pa.Array, size: int, whole_words: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into sections of at most ``size`` bytes; return them and the count per text.

    A section ends before whitespace if its second half has any, otherwise at a code point boundary.
    With ``whole_words``, it extends to whitespace instead, even past ``size``. No text is copied.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    split_points = []
    counts = np.ones(len(texts), np.int64)
    for row in np.flatnonzero(np.diff(bounds) > size):
        pos = bounds[row]
        while bounds[row + 1] - pos > size:
            window = np.frombuffer(data, np.uint8, size // 2, pos + size // 2)
            spaces = np.flatnonzero(np.isin(window, list(b" \t\n\v\f\r")))
            pos += (
                size // 2
                + (spaces if len(spaces) else np.flatnonzero(window >> 6 != 0b10))[-1]
            )
            if len(spaces) or not whole_words:
                split_points.append(pos)
                counts[row] += 1
    # Some Arrow functions assume that the first offset is zero.
    offsets = pa.py_buffer(
        np.sort(np.append(bounds, np.array(split_points, np.int64))) - bounds[0]
    )
    buffers = [None, offsets, data.slice(bounds[0], bounds[-1] - bounds[0])]
    return pa.Array.from_buffers(texts.type, counts.sum(), buffers), counts


def map_sections(
    function: Callable[[pa.Array], Ragged], texts: pa.Array, size: int = SLICE_BYTES
) -> Ragged:
    """Apply a word-level function section by section, and concatenate the results per text."""
    sections, counts = split_into_sections(texts, size, whole_words=True)
    results = [function(sections[part]) for part in iter_text_slices(sections, size)]
    sizes = Ragged(np.concatenate([result.sizes for result in results]), counts)
    return Ragged(
        np.concatenate([result.values for result in results]), sizes.sums(sizes.values)
    )


def sum_over_sections(
    function: Callable[[pa.Array], np.ndarray],
    texts: pa.Array,
    whole_words: bool = True,
) -> np.ndarray:
    """Apply a function that returns one column of counts per section, and sum them per text."""
    sections, counts = split_into_sections(texts, SLICE_BYTES, whole_words)
    results = np.hstack(
        [function(sections[part]) for part in iter_text_slices(sections)]
    )
    return Ragged(results[0], counts).sums(results)


def make_text_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[ColumnOrName], Column]:
    """Wrap an array-to-array function as an Arrow UDF that processes sanitized text in slices."""
    prepare_text_tasks(spark)

    @F.arrow_udf(result_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[part]) for part in iter_text_slices(texts, slice_bytes)]
        )

    return lambda text: apply_in_slices(sanitize_text(text))
