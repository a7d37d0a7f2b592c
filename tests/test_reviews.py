"""Tests that patient matching respects staff review decisions."""

from datetime import date

from refillbook.plans.models.matching import run_patient_matching
from refillbook.plans.models.reviews import person_key, resolve_review_labels
from refillbook.sources.tables import REVIEW_SIDE, text_schema
from tests.helpers import to_multiset, make_df, make_list_row, receipt

# All persons in these tests are fictional.
EARLY, LATE = date(2020, 1, 1), date(2020, 2, 1)


def claimed(name):
    return "claims", name, "H1", "3500101"


def listed(name, hospital="H1"):
    return "list", name, hospital, None


def test_review_labels_use_latest_conclusive_review_of_unambiguous_patient(spark):
    patient_rows = [
        (*claimed("A"), "1"),
        (*claimed("twin"), "2"),
        (*claimed("twin"), "3"),
    ]
    patients = make_df(spark, patient_rows, text_schema((*REVIEW_SIDE, "patient")))
    reviews = [
        (1, LATE, "different", *claimed("A"), *listed("revised")),
        (2, EARLY, "same", *listed("revised"), *claimed("A")),
        (3, None, "same", *listed("revised"), *claimed("A")),
        (4, EARLY, "same", *listed("upheld", None), *claimed("A")),
        (5, LATE, "unsure", *listed("upheld", None), *claimed("A")),
        (6, LATE, None, *listed("upheld", None), *claimed("A")),
        (7, LATE, "same", *listed("open"), *claimed("twin")),
        (8, LATE, "same", *listed("open"), *claimed("nobody")),
    ]
    person_rows = [listed("revised"), listed("upheld", None), listed("open")]
    persons = make_df(spark, person_rows, text_schema(REVIEW_SIDE)).withColumn(
        "person", person_key()
    )
    labels = resolve_review_labels(make_df(spark, reviews, "person_reviews"), patients)
    actual_df = labels.join(persons, "person", "left").select(
        "person_name", "candidate", "is_same"
    )
    assert to_multiset(actual_df) == to_multiset(
        [("revised", "1", False), ("upheld", "1", True)]
    )


def test_staff_reviews_override_model_matches_and_non_matches(spark, output):
    records = [
        receipt("Ann Abel"),
        "HO,,,1",
        receipt("Bo Berg", birth="3400101"),
        "HO,,,2",
    ]
    lines = [
        (1, line_no, 1, "tokyo", None, text) for line_no, text in enumerate(records)
    ]
    names = "Ann Abel", "Cy Cole", "Bo Berg"
    list_rows = [
        make_list_row(1, row_no, person_name=name, pharmacy_id=1)
        for row_no, name in enumerate(names)
    ]
    reviews = [
        (1, EARLY, "different", *listed("Ann Abel"), *claimed("Ann Abel")),
        (2, EARLY, "same", *listed("Cy Cole"), *claimed("Ann Abel")),
    ]
    result = run_patient_matching(
        spark,
        make_df(spark, lines, "claim_lines"),
        make_df(spark, list_rows, "longterm_list"),
        make_df(spark, [], "schedule_store"),
        output,
        min_probability=0,
        reviews=make_df(spark, reviews, "person_reviews"),
    )
    persons = result.rows.collect()
    claim_names_by_id = {
        row.patient_id: row.person_name for row in persons if row.source == "claims"
    }
    assert sorted(
        (row.person_name, row.matched_by, claim_names_by_id.get(row.patient_id))
        for row in persons
        if row.source == "list"
    ) == [
        ("Ann Abel", "nothing", None),
        ("Bo Berg", "model", "Bo Berg"),
        ("Cy Cole", "staff", "Ann Abel"),
    ]
