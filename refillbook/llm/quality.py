"""Score document quality with a factorisation machine trained on labelled documents."""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.columns import ColumnOrName
from refillbook.llm.factorization import (
    SparseRows,
    fit_machine,
    compute_margins,
    probability,
)
from refillbook.llm.ragged import Ragged
from refillbook.llm.tables import broadcast_if_small, null_to_empty
from refillbook.llm.tasks import prepare_text_tasks, sanitize_text, iter_text_slices
from refillbook.llm.text_features import FEATURE_COUNT, extract_text_features
from refillbook.sources.scratch import stage_with_metrics

_SHARD_EXAMPLES = 2048


class QualityModel(NamedTuple):
    """Fitted model parameters and the metadata columns used as features alongside the text."""

    parameters: np.ndarray
    metadata: Sequence[ColumnOrName]


def size_class(text: ColumnOrName) -> Column:
    """Return the bit length of a text's byte size, a metadata feature every document has."""
    return F.length(F.bin(F.octet_length(null_to_empty(text))))


def _apply_feature_udf(
    spark: SparkSession,
    metadata: Sequence[ColumnOrName],
    function: Callable[[SparseRows], pa.Array],
    result_type: str,
) -> Column:
    prepare_text_tasks(spark)

    @F.arrow_udf(result_type)
    def apply_to_features(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(
                    extract_text_features(
                        texts[chunk], Ragged.from_arrow(hashes[chunk])
                    )
                )
                for chunk in iter_text_slices(texts)
            ]
        )

    hashes = [F.xxhash64(F.lit(index), column) for index, column in enumerate(metadata)]
    return apply_to_features(
        sanitize_text("text"), F.array(*hashes).cast("array<long>")
    )


def _to_struct_array(rows: SparseRows) -> pa.Array:
    return pa.StructArray.from_arrays(
        [field.to_arrow() for field in rows], rows._fields
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[ColumnOrName] = (),
    rank: int = 8,
    max_examples: int = 32_768,
) -> QualityModel:
    """Fit a model predicting ``labels.quality`` (0 or 1) from ``text`` and ``metadata``.

    Labels are joined on ``doc_id``. At most ``max_examples`` labelled documents are sampled
    deterministically by id hash. Each ``metadata`` entry is a column or expression of ``docs``
    treated as categorical, with null as a category. ``rank`` is the number of factors per feature.

    Null and unmatched labels are ignored, duplicate labels are averaged, and duplicate documents
    count once. A model fitted on no examples scores every document 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isNotNull()).select(
        "doc_id", "quality"
    )
    labelled, row_count, _ = stage_with_metrics(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
    )
    # Pre-filter to the lowest keys, so only about twice the sample size reaches the final sort.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = labelled.filter(sample_key * row_count <= 2 * max_examples)
    sampled = stage_with_metrics(
        candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    )
    row_hash = F.xxhash64("doc_id", "text", *metadata)
    features = _apply_feature_udf(
        docs.sparkSession,
        metadata,
        _to_struct_array,
        "features array<int>, values array<float>",
    )
    examples, row_count, _ = stage_with_metrics(
        docs.join(broadcast_if_small(sampled), "doc_id", "left_semi")
        .select("doc_id", row_hash.alias("draw"), features.alias("of"))
        .dropDuplicates(["doc_id", "draw"])
        .join(broadcast_if_small(sampled), "doc_id")
        .select("draw", "label", "of.*")
    )
    shard = F.pmod("draw", F.lit(max(ceil(row_count / _SHARD_EXAMPLES), 1)))
    parameters = fit_machine(examples.withColumn("shard", shard), FEATURE_COUNT, rank)
    return QualityModel(parameters, metadata)


def _score(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_params = spark.sparkContext.broadcast(model.parameters)

    def score(rows: SparseRows) -> pa.Array:
        return pa.array(probability(compute_margins(broadcast_params.value, rows)[0]))

    return _apply_feature_udf(spark, model.metadata, score, "double")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, without a shuffle.

    Texts are never truncated, and a null text is scored as an empty string. Duplicate rows are
    preserved, and an existing ``score`` column is overwritten.
    """
    return docs.withColumn("score", _score(docs.sparkSession, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.filter(_score(docs.sparkSession, model) >= min_score)
