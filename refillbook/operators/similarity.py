"""Fuzzy string matching by edit distance, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillbook.operators.joins import skew_join


def one_edit_blocking_keys(text_col: str, *block_cols: Column) -> Column:
    """Hash a string and each of its single-character deletions, together with ``block_cols``.

    Two strings in the same block share a key if they are one edit or one transposition apart.
    """

    def deletion_key(index: Column) -> Column:
        variant = F.concat(
            F.left(F.col(text_col), index), F.substr(F.col(text_col), index + 2)
        )
        return F.xxhash64(*block_cols, variant)

    return F.transform(F.sequence(F.lit(0), F.length(text_col)), deletion_key)


def _piece(text_col: str, num_segments: int, offset: Column) -> Column:
    """Extract segment ``_piece`` of an even split of ``_length`` characters, at an offset."""
    start, end = (
        F.floor((F.col("_piece") + i) * F.col("_length") / num_segments) for i in (0, 1)
    )
    return F.substr(F.col(text_col), start + offset + 1, end - start)


def edit_distance_join(
    left_df: DataFrame,
    left_col: str,
    right_df: DataFrame,
    right_col: str,
    max_distance: int,
) -> DataFrame:
    """Return all distinct row pairs whose strings are at most ``max_distance`` edits apart.

    The result has the columns of both sides and ``edit_distance``. Each right string is split into
    ``max_distance + 1`` segments, so at least one is unedited. Only strings that contain a segment
    near its original position are compared (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    num_segments = max_distance + 1
    offsets = range(-max_distance, max_distance + 1)
    alignments = [
        [length_diff, segment_index, offset]
        for length_diff in offsets
        for segment_index in range(num_segments)
        for offset in offsets
        if abs(offset) <= segment_index
        and abs(length_diff - offset) <= max_distance - segment_index
    ]
    alignment = F.col("_placement")
    probe_df = (
        left_df.withColumn("_placement", F.explode(F.lit(alignments)))
        .withColumns(
            {"_length": F.length(left_col) - alignment[0], "_piece": alignment[1]}
        )
        .withColumn("_text", _piece(left_col, num_segments, alignment[2]))
    )
    index_df = (
        right_df.withColumn("_piece", F.explode(F.lit(list(range(num_segments)))))
        .withColumn("_length", F.length(right_col))
        .withColumn("_text", _piece(right_col, num_segments, F.lit(0)))
    )
    distance = F.levenshtein(left_col, right_col, max_distance).alias("edit_distance")
    return (
        skew_join(probe_df, index_df, ["_length", "_piece", "_text"])
        .select(*left_df.columns, *right_df.columns, distance)
        .filter(F.col("edit_distance") >= 0)
        .distinct()
    )
