"""Patient record linkage across claims, long-term lists and the schedule store.

Claims with a member number define the known patients. Lists, the store and the remaining claims
are linked through blocking keys, such as a hospital plus an exact name or a name within one edit.
A key yields a candidate only if it is unique to one patient, so keys shared by patients with the
same name yield none. This gives at most one candidate per key and avoids pairwise comparisons
within a block.

A logistic regression model scores each candidate on key agreement, key disagreement and name
distance. Training data comes from the claims: a sample of receipts is set aside, masked to each
source's fields, given occasional name typos and matched against the rest. Member numbers provide
the ground-truth labels.

Blocking keys cannot distinguish a typo from a different person with a similar name at the same
hospital. Staff resolve these pairs in manual reviews, which override the model.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.names import normalize_nfkc
from refillbook.operators.joins import skew_join
from refillbook.operators.similarity import one_edit_blocking_keys
from refillbook.plans.models.linear import fit_probability_model
from refillbook.plans.models.reviews import person_key, resolve_review_labels
from refillbook.plans.patients.identity import receipts_with_member_no, with_cluster
from refillbook.session import run_concurrently
from refillbook.sources import inputs
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path, stage
from refillbook.sources.tables import tables

PERSON_COLUMNS = ("person_name", "birth", "sex", "pharmacy_id", "hospital")

# Person fields available in each source.
SOURCE_FIELDS = {
    "claims": PERSON_COLUMNS,
    "list": ("person_name", "pharmacy_id", "hospital"),
    "store": ("person_name", "hospital"),
}

BLOCKING_KEYS = {
    "name": ("normal_name",),
    "name_and_birth": ("normal_name", "birth"),
    "name_at_pharmacy": ("normal_name", "pharmacy_id"),
    "name_at_hospital": ("normal_name", "hospital"),
    "given_name_and_birth": ("given_name", "birth", "sex"),
    "given_name_at_both": ("given_name", "pharmacy_id", "hospital"),
    "birth_at_pharmacy": ("birth", "sex", "pharmacy_id"),
}
# Keys that match names within one edit, each mapped to the column that scopes the search.
FUZZY_BLOCKING_KEYS = {
    "near_name_at_hospital": "hospital",
    "near_name_at_pharmacy": "pharmacy_id",
}

_NAME_FORMS = ("normal_name", "given_name")
_RECORD_COLUMNS = ("source", *PERSON_COLUMNS, "patient", "mentions", *_NAME_FORMS)
_KNOWN_PATIENT_COLUMNS = (
    "patient",
    *_NAME_FORMS,
    "birth",
    "sex",
    "pharmacy_id",
    "hospital",
)
_BLOCKING_KEY_TYPES = (*BLOCKING_KEYS, *FUZZY_BLOCKING_KEYS)


def _in_hash_sample(num_buckets: int, *columns: str) -> Column:
    """Return a predicate that deterministically samples about one in ``num_buckets`` keys."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)) == 0


def _with_name_forms(persons: DataFrame) -> DataFrame:
    """Add ``normal_name`` and ``given_name``; the latter is stable across family name changes."""
    return persons.withColumn("_name", F.trim(normalize_nfkc("person_name"))).select(
        *persons.columns,
        F.replace("_name", F.lit(" "), F.lit("")).alias("normal_name"),
        F.substring_index("_name", " ", -1).alias("given_name"),
    )


def build_person_records(
    lines: DataFrame, lists: DataFrame, store_items: DataFrame
) -> DataFrame:
    """Return distinct named persons from all sources, with ``patient`` if known by member number.

    A person in the claims appears twice if only some of their receipts are ``set_aside``. Some
    patients are set aside entirely, so training includes cases where only a different patient with
    the same name is known.
    """
    is_set_aside = _in_hash_sample(4, "file_id", "re_line") | _in_hash_sample(
        6, "cluster"
    )
    mentions = with_cluster(receipts_with_member_no(lines, *PERSON_COLUMNS)).select(
        F.lit("claims").alias("source"),
        *PERSON_COLUMNS,
        F.when(F.col("is_insured"), F.md5("cluster")).alias("patient"),
        (F.col("is_insured") & is_set_aside).alias("set_aside"),
    )
    for source, source_df in (("list", lists), ("store", store_items)):
        available_fields = [
            name for name in SOURCE_FIELDS[source] if name in source_df.columns
        ]
        source_mentions = source_df.select(
            F.lit(source).alias("source"), *available_fields
        )
        mentions = mentions.unionByName(source_mentions, allowMissingColumns=True)
    grouped = mentions.dropna(subset="person_name").groupBy(*mentions.columns)
    return _with_name_forms(grouped.agg(F.count("*").alias("mentions")))


def _blocking_keys_by_type() -> list[Column]:
    """Return an array of hashes per blocking key type, or null if a required field is null."""
    exact_keys = [
        F.when(F.concat(*fields).isNotNull(), F.array(F.xxhash64(*fields)))
        for fields in BLOCKING_KEYS.values()
    ]
    fuzzy_keys = [
        F.when(
            F.isnotnull(scope_col),
            one_edit_blocking_keys("normal_name", F.col(scope_col)),
        )
        for scope_col in FUZZY_BLOCKING_KEYS.values()
    ]
    return [*exact_keys, *fuzzy_keys]


def _with_blocking_keys(persons: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per non-null blocking key, with its hash (``clue``) and type (``kind``)."""
    blocking_keys = F.posexplode(F.array(*_blocking_keys_by_type())).alias(
        "kind", "clues"
    )
    keys_by_type = persons.select(*columns, blocking_keys)
    return keys_by_type.select(*columns, "kind", F.explode("clues").alias("clue"))


def _numbered(df: DataFrame, id_col: str) -> DataFrame:
    """Add monotonically increasing row IDs, and stage the result to keep them stable."""
    return stage(df.withColumn(id_col, F.monotonically_increasing_id()))


def _match_blocking_keys(persons: DataFrame, reference_records: DataFrame) -> DataFrame:
    """Join persons to reference records on blocking keys, and aggregate by ``person_no``.

    ``pointers`` lists the matches on keys unique to one patient, and ``shared_kinds`` is a bitmask
    of the key types with ambiguous matches.

    Each person has about twenty keys, so only numeric columns are shuffled with them, and strings
    are joined back once per matched reference record. ``holder_no`` must increase in name order
    within each patient.
    """
    is_unambiguous = F.min("patient_hash") == F.max("patient_hash")
    hashed = reference_records.withColumn("patient_hash", F.xxhash64("patient"))
    key_index = (
        _with_blocking_keys(hashed, "patient_hash", "holder_no")
        .groupBy("clue", "kind")
        .agg(F.when(is_unambiguous, F.min("holder_no")).alias("holder_no"))
    )
    # Give ambiguous keys a negative ID that never matches. Null join keys would skew one partition.
    reference_id = F.coalesce("holder_no", -1 - F.col("person_no")).alias("holder_no")
    key_matches = (
        skew_join(
            _with_blocking_keys(persons, "person_no"), key_index, ["clue", "kind"]
        )
        .groupBy("person_no", reference_id)
        .agg(F.expr("bit_or(shiftleft(1, kind)) AS kinds"))
    )
    names = reference_records.selectExpr(
        "holder_no", "patient AS owner", "normal_name AS owner_name"
    )
    candidate = F.when(F.isnotnull("owner"), F.struct("kinds", "owner", "owner_name"))
    return (
        skew_join(key_matches, names, ["holder_no"], "left")
        .groupBy("person_no")
        .agg(
            F.collect_list(candidate).alias("pointers"),
            F.bit_or(F.when(F.isnull("owner"), F.col("kinds"))).alias("shared_kinds"),
        )
    )


def generate_candidates(persons: DataFrame, known_patients: DataFrame) -> DataFrame:
    """Return one row per person and ``candidate`` patient, with a null candidate if there is none.

    ``kinds``, ``shared_kinds`` and ``kinds_for`` are bitmasks of the blocking key types that are
    present, ambiguous and matched to the candidate, respectively. Each key resolves to the first of
    the candidate's names that produces it, and ``name_distance`` is the minimum normalized edit
    distance to those names.
    """
    query_records, reference_records = run_concurrently(
        persons.sparkSession,
        lambda: _numbered(persons.select(*_RECORD_COLUMNS).distinct(), "person_no"),
        lambda: _numbered(
            known_patients.select(*_KNOWN_PATIENT_COLUMNS).orderBy(
                *_KNOWN_PATIENT_COLUMNS
            ),
            "holder_no",
        ),
    )

    def compute_name_distance(match: Column) -> Column:
        max_length = F.greatest(
            F.length("normal_name"), F.length(match["owner_name"]), F.lit(1)
        )
        return F.levenshtein("normal_name", match["owner_name"]) / max_length

    present_mask = sum(
        keys.isNotNull().cast("int") * 2**i
        for i, keys in enumerate(_blocking_keys_by_type())
    )
    key_matches = F.filter("pointers", lambda x: x["owner"] == F.col("candidate"))
    matched_mask = F.aggregate(
        key_matches, F.lit(0), lambda acc, x: acc.bitwiseOR(x["kinds"])
    )
    return (
        query_records.join(
            _match_blocking_keys(query_records, reference_records), "person_no", "left"
        )
        .withColumn("candidate", F.explode_outer(F.array_distinct("pointers.owner")))
        .select(
            *_RECORD_COLUMNS,
            "candidate",
            present_mask.alias("kinds"),
            F.zeroifnull("shared_kinds").alias("shared_kinds"),
            matched_mask.alias("kinds_for"),
            F.array_min(F.transform(key_matches, compute_name_distance)).alias(
                "name_distance"
            ),
        )
    )


def _features() -> dict[str, Column]:
    features = {"name_distance": F.col("name_distance")}
    for bit, key_type in enumerate(_BLOCKING_KEY_TYPES):
        is_match = F.expr(f"bit_get(kinds_for, {bit}) = 1")
        is_informative = F.expr(f"bit_get(kinds & ~shared_kinds, {bit}) = 1")
        features |= {
            f"{key_type}_for": is_match,
            f"{key_type}_against": is_informative & ~is_match,
        }
    return features


def _inject_typos(persons: DataFrame) -> DataFrame:
    """Replace one character in about one in eight names to simulate data entry errors."""
    position = (
        F.pmod(
            F.hash("source", *PERSON_COLUMNS),
            F.greatest(F.length("normal_name"), F.lit(1)),
        )
        + 1
    )
    mistyped = F.overlay("normal_name", F.lit("\N{GETA MARK}"), position)
    name = F.when(_in_hash_sample(8, "source", *PERSON_COLUMNS), mistyped).otherwise(
        F.col("normal_name")
    )
    given_name = F.right(name, F.length("given_name"))
    return persons.withColumns({"normal_name": name, "given_name": given_name})


def _training_candidates(known_patients: DataFrame) -> DataFrame:
    """Generate candidates for the ``set_aside`` records, masked to each source's fields."""
    source_col = F.col("source")
    masked_columns = {
        field: F.when(
            source_col.isin(
                [name for name, fields in SOURCE_FIELDS.items() if field in fields]
            ),
            F.col(field),
        )
        for field in PERSON_COLUMNS
    }
    samples = known_patients.filter("set_aside").withColumn(
        "source", F.explode(F.lit(list(SOURCE_FIELDS)))
    )
    noisy_samples = _inject_typos(samples.withColumns(masked_columns))
    return generate_candidates(
        noisy_samples, known_patients.filter(~F.col("set_aside"))
    )


def _apply_review_overrides(
    scored: DataFrame, persons: DataFrame, labels: DataFrame
) -> DataFrame:
    """Null out reviewed candidates, then add staff-confirmed matches with probability 1."""
    labelled = skew_join(
        scored.withColumn("person", person_key()),
        labels,
        ["person", "candidate"],
        "left",
    )
    unreviewed = labelled.withColumn(
        "candidate", F.when(F.isnull("is_same"), F.col("candidate"))
    )
    keyed_persons = persons.select(*_RECORD_COLUMNS, person_key().alias("person"))
    confirmed = skew_join(
        keyed_persons, labels.filter("is_same"), ["person"]
    ).withColumns({"probability": F.lit(1.0), "matched_by": F.lit("staff")})
    return unreviewed.select(confirmed.columns).union(confirmed)


def _best_matches(scored: DataFrame, min_probability: float) -> DataFrame:
    """Return each person's top candidate as ``match``, or null if none meets ``min_probability``."""
    meets_threshold = F.col("candidate").isNotNull() & (
        F.col("probability") >= min_probability
    )
    best_match = F.max(
        F.when(meets_threshold, F.struct("probability", "matched_by", "candidate"))
    )
    return scored.groupBy(*_RECORD_COLUMNS).agg(best_match.alias("match"))


def _holdout_metrics(
    matches: DataFrame, known_patients: DataFrame
) -> dict[str, float | None]:
    """Compute holdout precision and recall. Recall only covers patients in the reference set."""
    matchable = known_patients.filter(~F.col("set_aside")).select(
        "patient", F.lit(True).alias("findable")
    )
    true_positives = F.count_if(F.col("match.candidate") == F.col("patient"))
    metrics = skew_join(matches, matchable.distinct(), ["patient"], "left").agg(
        F.count("*").alias("held_out_persons"),
        F.try_divide(true_positives, F.count("match")).alias("precision"),
        F.try_divide(true_positives, F.count("findable")).alias("recall"),
    )
    return metrics.first().asDict()


def run_patient_matching(
    spark: SparkSession,
    claims: Source,
    lists: Source,
    store: Source,
    output: str,
    min_probability: float = 0.5,
    reviews: Source | None = None,
) -> JobResult:
    """Assign a ``patient_id`` to every person in claims, lists and the store, and write ``persons``.

    ``matched_by`` is member_no, model, staff or nothing. Unmatched persons share an ID if they have
    the same normalized name and birth date, or normalized name and hospital when the birth date is
    null. Claims without a member number are resolved first, so lists and the store can also match
    those patients. Reports precision and recall on the set-aside receipts of holdout patients.

    ``reviews`` that compare a list or store record with a claims record override the model.
    Confirmed matches have ``matched_by`` set to staff. If a candidate is rejected, the person falls
    back to the next best candidate or stays unmatched.
    """
    records = stage(
        build_person_records(
            inputs.read_source_table(spark, claims, "claim_lines"),
            inputs.read_longterm_lists(spark, lists),
            inputs.read_store_items(spark, store),
        )
    )
    known_patients = records.filter(F.col("patient").isNotNull())
    unresolved = records.filter(F.col("patient").isNull())
    is_claim = F.col("source") == "claims"
    labelled_candidates, uninsured_candidates = run_concurrently(
        spark,
        lambda: stage(_training_candidates(known_patients)),
        lambda: stage(generate_candidates(unresolved.filter(is_claim), known_patients)),
    )
    is_holdout = _in_hash_sample(5, "patient")
    train_df = labelled_candidates.filter(~is_holdout & F.col("candidate").isNotNull())
    is_true_match = F.col("candidate") == F.col("patient")
    probability, weights = fit_probability_model(train_df, _features(), is_true_match)

    def score(candidates: DataFrame) -> DataFrame:
        return candidates.withColumns(
            {"probability": probability, "matched_by": F.lit("model")}
        )

    def select_best_matches(candidates: DataFrame) -> DataFrame:
        return _best_matches(candidates, min_probability)

    def assign_patient_ids(candidates: DataFrame) -> DataFrame:
        hospital = F.when(F.isnull("birth"), F.col("hospital")).alias("hospital")
        fallback_id = F.md5(F.to_json(F.struct("normal_name", "birth", hospital)))
        return select_best_matches(candidates).withColumn(
            "patient", F.coalesce("match.candidate", fallback_id)
        )

    uninsured = stage(assign_patient_ids(score(uninsured_candidates)))
    patients = known_patients.unionByName(uninsured, allowMissingColumns=True)
    non_claim_records = unresolved.filter(~is_claim)
    non_claim_candidates = score(generate_candidates(non_claim_records, patients))
    if reviews is not None:
        labels = resolve_review_labels(
            inputs.read_source_table(spark, reviews, "person_reviews"), patients
        )
        non_claim_candidates = _apply_review_overrides(
            non_claim_candidates, non_claim_records, stage(labels)
        )
    matched = uninsured.union(assign_patient_ids(non_claim_candidates)).select(
        "source",
        *PERSON_COLUMNS,
        F.col("patient").alias("patient_id"),
        "mentions",
        F.coalesce("match.matched_by", F.lit("nothing")).alias("matched_by"),
        "match.probability",
    )
    insured = known_patients.groupBy(
        "source", *PERSON_COLUMNS, F.col("patient").alias("patient_id")
    ).agg(
        F.sum("mentions").alias("mentions"),
        F.lit("member_no").alias("matched_by"),
        F.lit(1.0).alias("probability"),
    )
    run = Run(spark, output)
    persons, metrics = run_concurrently(
        spark,
        lambda: run.write("persons", insured.unionByName(matched)),
        lambda: _holdout_metrics(
            select_best_matches(score(labelled_candidates.filter(is_holdout))),
            known_patients,
        ),
    )
    run.note(**metrics, weights=weights)
    return run.finish(persons.rows)


def patient_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct person record in claims, lists and the store with its patient ID."""
    sources = tables(spark, data_dir, "claim_lines", "longterm_list", "schedule_store")
    return run_patient_matching(spark, *sources, new_scratch_path(spark)).rows
