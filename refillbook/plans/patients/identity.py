"""Patient identity resolution across name variants and receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.names import normal_name
from refillbook.operators.claims import parse_receipt_headers, segment
from refillbook.operators.graphs import connected_components
from refillbook.operators.joins import skew_join, with_group_aggregates
from refillbook.sources.scratch import stage
from refillbook.sources.tables import table, tables


def find_name_variants(lines: DataFrame, store_items: DataFrame) -> DataFrame:
    """Find spellings that share a normalized name, with the most frequent as ``preferred_name``."""
    mentions = (
        parse_receipt_headers(lines)
        .select("person_name")
        .union(store_items.select("person_name"))
    )
    spellings = stage(
        mentions.dropna()
        .groupBy("person_name")
        .agg(F.count("*").alias("uses"))
        .withColumn("normal_name", normal_name("person_name"))
    )
    most_frequent = F.min(F.struct((-F.col("uses")).alias("rank"), "person_name"))[
        "person_name"
    ]
    grouped = with_group_aggregates(
        spellings, ["normal_name"], spellings=F.count("*"), preferred_name=most_frequent
    )
    return grouped.filter(F.col("spellings") > 1).select(
        "person_name", "normal_name", "uses", "spellings", "preferred_name"
    )


def receipts_with_member_no(lines: DataFrame, *fields: str) -> DataFrame:
    """Return one row per receipt with ``fields`` and the ``member_no`` from its first HO line."""
    claims = segment(lines, ["HO"])
    insurance_line_no = F.when(F.col("record_type") == "HO", F.col("line_no"))
    return claims.per_receipt(
        claims.records.filter(F.col("re_line").isNotNull()),
        fields,
        F.min_by("c03", insurance_line_no).alias("member_no"),
    )


def with_cluster(receipts: DataFrame) -> DataFrame:
    """Add ``cluster``, the ID of each receipt's connected component.

    Receipts are linked by member number, or by name and birth date. The graph uses these
    identifiers as nodes and receipts as edges, so a frequent identifier is still one node and
    duplicate receipts collapse to one edge. ``is_insured`` is true if any receipt in the cluster
    has a member number.
    """
    person_node = F.concat(
        F.lit("p"), F.length("birth"), F.lit(":"), "birth", "person_name"
    )
    member_node = F.concat(F.lit("m"), "member_no")
    receipt_node = F.concat_ws(":", F.lit("r"), "file_id", "re_line")
    keyed_receipts = stage(receipts).withColumn(
        "node", F.coalesce(person_node, member_node, receipt_node)
    )
    components = connected_components(
        keyed_receipts.select("node", member_node).toDF("source", "target")
    )
    return skew_join(keyed_receipts, components, ["node"], "left").select(
        *receipts.columns,
        F.coalesce("component", "node").alias("cluster"),
        F.coalesce("component", "member_no").isNotNull().alias("is_insured"),
    )


def build_identity_clusters(lines: DataFrame) -> DataFrame:
    """Return each receipt with its cluster's first receipt, size and distinct name count."""
    clustered = stage(
        with_cluster(receipts_with_member_no(lines, "person_name", "birth")).select(
            "file_id", F.col("re_line").alias("line_no"), "person_name", "cluster"
        )
    )
    return with_group_aggregates(
        clustered,
        ["cluster"],
        first=F.min(F.struct("file_id", "line_no")),
        cluster_size=F.count("*"),
        name_count=F.count_distinct("person_name"),
    ).select(
        "file_id",
        "line_no",
        F.col("first.file_id").alias("cluster_file_id"),
        F.col("first.line_no").alias("cluster_line_no"),
        "cluster_size",
        "name_count",
    )


def person_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name variants in claims and the store that exact matching would miss."""
    return find_name_variants(*tables(spark, data_dir, "claim_lines", "schedule_store"))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster receipts by patient across changes in name, spelling and insurance number."""
    return build_identity_clusters(table(spark, data_dir, "claim_lines"))
