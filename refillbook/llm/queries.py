"""Queries that run the corpus operators with production settings on a directory of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.llm.chat import fit_turn_model, parse_transcripts, render_turns
from refillbook.llm.exact_dedup import find_exact_duplicates
from refillbook.llm.filter_audit import (
    audit_filters,
    profile_documents,
    default_filters,
)
from refillbook.llm.jaccard_join import jaccard_join
from refillbook.llm.language import fit_language_model, identify_languages
from refillbook.llm.main_text import extract_main_text
from refillbook.llm.minmax import SimilarityConfig
from refillbook.llm.mixing import plan_mix
from refillbook.llm.near_dedup import find_near_duplicates
from refillbook.llm.packing import pack_pieces, build_packed_sequences
from refillbook.llm.quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
    size_class,
)
from refillbook.llm.search import top_inner_products
from refillbook.llm.tables import read_corpus_table
from refillbook.llm.tokens import tokenize_into_pieces
from refillbook.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from refillbook.llm.whitening import (
    Centroid,
    fit_whitening,
    identity_error,
    prepare_valid_vectors,
    whiten,
)
from refillbook.sources.scratch import stage

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
MIN_QUALITY_SCORE = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096
# Scale and zero point used to quantise embeddings to integers before whitening.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000
WHITENED_COMPONENTS = 16


def _fold(num_folds: int, key: str = "doc_id") -> Column:
    return F.crc32(F.col(key).cast("string")) % num_folds


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block decision for each page's URL, with the matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold(3) == 1
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(
        docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences of token ids; see :func:`place_documents`."""
    return build_packed_sequences(
        _tokenize_documents(docs, tokenizer_dir), SEQUENCE_TOKENS
    )


def place_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's training sequence and offset, and a CRC-32 of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    pieces = _tokenize_documents(docs, tokenizer_dir)
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(with_checksums, SEQUENCE_TOKENS).pieces


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the piece placements."""
    return place_documents(read_corpus_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using three-word shingles."""
    similarity = SimilarityConfig(width=3, threshold=0.85)
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), similarity
    )


def fit_text_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model using only document text and size as features."""
    return fit_quality_model(docs, labels, metadata=[size_class("text")])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    model = fit_text_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner-product matches among all embeddings for every fiftieth id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def format_transcripts(transcripts: DataFrame) -> DataFrame:
    """Parse and render each transcript's turns, holding out a fifth of transcripts from training.

    Each input row is one raw turn with its ground-truth ``role``, which is used only for training.
    """
    held_out = _fold(5, "conv_id") == 0
    model = fit_turn_model(transcripts.filter(~held_out))
    turns = parse_transcripts(transcripts.drop("role"), model)
    return render_turns(turns).withColumn("held_out", held_out)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five filters removes per language, for every filter order."""
    profiles = profile_documents(read_corpus_table(spark, data_dir, "documents"))
    return audit_filters(
        profiles, read_corpus_table(spark, data_dir, "labels"), default_filters()
    )


def _quantise_entry(entry: Column) -> Column:
    """Quantise a vector entry to an integer, clamping values that would overflow a long."""
    steps = F.floor(GRID_STEPS * entry.cast("double"))
    return F.least(steps, F.lit(2**63 - 1 - GRID_ORIGIN)) + GRID_ORIGIN


def _scaled_squared_distance(point_col: str, centroid: Centroid) -> Column:
    """Return the exact squared distance to the mean times n squared, or null on long overflow."""
    mean_parts = [divmod(int(total), centroid.count) for total in centroid.sums]
    literals = ", ".join(
        f"({quotient}L, {remainder}L)" for quotient, remainder in mean_parts
    )
    means = F.expr(f"array({literals})").cast("array<struct<whole: long, rest: long>>")

    def scale_deviation(entry: Column, mean: Column) -> Column:
        scaled_diff = F.try_multiply(
            F.try_subtract(entry, mean["whole"]), F.lit(centroid.count)
        )
        return F.try_subtract(scaled_diff, mean["rest"])

    return F.aggregate(
        F.zip_with(point_col, means, scale_deviation),
        F.lit(0).cast("long"),
        lambda acc, deviation: F.try_add(acc, F.try_multiply(deviation, deviation)),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's top 16 whitened components, fitted on distinct quantised vectors."""
    vectors = prepare_valid_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    points = vectors.select(
        "vec_id", F.transform("embedding", _quantise_entry).alias("point")
    )
    distinct_points = stage(points.select("point").distinct())
    model = fit_whitening(distinct_points, "point", WHITENED_COMPONENTS)
    error = identity_error(whiten(distinct_points, "point", model))
    return (
        whiten(points, "point", model)
        .select(
            "vec_id",
            _scaled_squared_distance("point", model.centre).alias("deviation"),
            "whitened",
        )
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(model.centre.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit(model.explained).cast("array<double>"), "at").alias(
                "explained"
            ),
            F.lit(error).alias("identity_error"),
        )
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and match count by exact Jaccard join on five-word shingles."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))
