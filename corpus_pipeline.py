"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the document schema.
Every stage treats null text as empty, processes text without truncation, passes extra columns
through unchanged regardless of their names, and returns an empty result for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.llm.exact_dedup import drop_exact_duplicates
from refillbook.llm.mixing import apply_mix, plan_mix
from refillbook.llm.near_dedup import drop_near_duplicates
from refillbook.llm.quality import filter_by_quality
from refillbook.llm.queries import (
    MIN_QUALITY_SCORE,
    SOURCE_WEIGHTS,
    place_documents,
    fit_text_quality_model,
    build_training_sequences,
)
from refillbook.llm.tables import read_corpus_table, is_broadcastable, write_by_id
from refillbook.llm.tokens import TOKEN_TYPE
from refillbook.operators.partitions import spread
from refillbook.session import build_session, session_options
from refillbook.sources.files import join_path
from refillbook.sources.runs import JobResult, Run, format_report
from refillbook.sources.scratch import new_scratch_path, stage
from refillbook.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Without labels, no rows are dropped. The score threshold is inclusive. Duplicate rows get the
    same score and are not deduplicated.
    """
    model = fit_text_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, model, MIN_QUALITY_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Prefer the longest text, then the smallest ID.

    Identical rows are reduced to one. All rows with a null ID are kept.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ID in each cluster.

    Documents are linked when their five-word shingle similarity is at least 0.8. For duplicate
    IDs, the longest text is kept. All rows with a null ID or no words are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights.

    A null source forms its own group. Duplicate rows are each sampled the same number of times.
    """
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into training sequences, including duplicate documents."""
    return place_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def _run_document_stages(
    spark: SparkSession, corpus: str, folder: str
) -> tuple[DataFrame, dict[str, int]]:
    """Run all stages but the last, writing each output under ``folder`` and counting its rows.

    If the per-document decisions may be too large to broadcast, the first stage's output is
    bucketed by ID. Later decisions join to those buckets, avoiding another full shuffle of the text.
    """
    docs = read_corpus_table(spark, corpus, "documents")
    row_counts = {"documents": docs.count()}
    with session_options(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        for index, (name, stage_fn) in enumerate(STAGES[:-1]):
            stage_df, path = stage_fn(spark, docs, corpus), join_path(folder, name)
            if is_broadcastable(row_counts["documents"]):
                write_result = write_table(stage_df, path)
            else:
                write_result = write_by_id(
                    stage_df if index else spread(stage_df, "doc_id"), path
                )
            docs, row_counts[name], _ = write_result
    return docs, row_counts


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``sf_dir``, writing each stage's output to shared scratch storage."""
    docs, _ = _run_document_stages(spark, sf_dir, new_scratch_path(spark))
    _, last_stage = STAGES[-1]
    return stage(last_stage(spark, docs, sf_dir))


def write_training_set(
    spark: SparkSession, corpus: str, output: str, tokenizer_dir: str | None = None
) -> JobResult:
    """Write each stage's output documents, then the ``sequences`` table of token IDs.

    The report contains per-table row counts and the token count. It is published last, so an
    interrupted run leaves the previous training set active.
    """
    job = Run(spark, output)
    docs, row_counts = _run_document_stages(spark, corpus, job.folder)
    job.note(**row_counts)
    token_count = F.zeroifnull(F.sum(F.expr(f"length(ids) div {TOKEN_TYPE.itemsize}")))
    sequences = job.write(
        "sequences", build_training_sequences(docs, tokenizer_dir), tokens=token_count
    )
    return job.finish(sequences.rows)


def main(argv: list[str] | None = None) -> None:
    """Write a training set from the command line, and print its report."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--corpus", required=True, help="holds documents.parquet, labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="gets a new folder for each run"
    )
    parser.add_argument("--tokenizer-dir", help="defaults to TOKENIZER_DIR")
    options = vars(parser.parse_args(argv))
    print(format_report(write_training_set(build_session(), **options).report))


if __name__ == "__main__":
    main()
