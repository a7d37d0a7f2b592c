"""Tests that models beat their baselines on held-out rows without leaking future data."""

import re
from collections import defaultdict
from datetime import date
from unicodedata import normalize

import numpy as np
import pytest
from pyspark.sql import functions as F

from refillbook.functions.dates import era_date
from refillbook.functions.fields import with_fields
from refillbook.plans.models import demand, matching, no_show, return_gap, segments
from refillbook.sources.tables import table, tables
from refillbook.sql_definitions import build_definition_sql
from tests.helpers import (
    to_multiset,
    fetch_definition_rows,
    make_df,
    make_list_row,
    receipt,
    fetch_sql_rows,
)


def filter_lines_as_of(lines, cutoff_date):
    """Drop dispensing (CZ) records dated after the cutoff from the claim lines."""
    is_after_cutoff = (F.col("c00") == "CZ") & (era_date("c03") > F.lit(cutoff_date))
    return (
        with_fields(lines, 0, 3)
        .filter(~is_after_cutoff.eqNullSafe(True))
        .select(*lines.columns)
    )


def by_key(df, num_key_columns):
    return {row[:num_key_columns]: row[-1] for row in df.collect()}


def test_no_show_model_meets_auc_threshold_without_leakage(spark, medium_dir, output):
    lines, holidays = tables(spark, medium_dir, "claim_lines", "holidays")
    result = no_show.run_no_show_model(spark, lines, holidays, output)

    known_outcomes_sql = f"""
        SELECT person_name, hospital_code, cz_date, outcome = 'missed'
        FROM ({build_definition_sql("visit_outcomes")})
        QUALIFY cz_date >= '2019-08-01' AND exp_date <= max(cz_date) OVER ()"""
    assert to_multiset(result.rows.drop("risk")) == to_multiset(
        fetch_sql_rows(medium_dir, known_outcomes_sql)
    )
    risks = result.rows.toPandas()
    missed_risks = risks.risk[risks.is_missed].values
    attended_risks = risks.risk[~risks.is_missed].values
    margins = np.subtract.outer(missed_risks, attended_risks)
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= 0.72 and risks.risk.between(0, 1).all()
    assert result.report["area_under_roc"] == pytest.approx(auc, abs=0.005)

    as_of_lines = filter_lines_as_of(lines, date(2019, 10, 15))
    as_of_result = no_show.run_no_show_model(spark, as_of_lines, holidays, output)
    as_of_risks = by_key(as_of_result.rows, 3)
    full_risks = by_key(result.rows, 3)
    assert as_of_risks and as_of_risks == pytest.approx(
        {key: full_risks[key] for key in as_of_risks}, abs=1e-6
    )


def test_return_gap_model_beats_supply_days_baseline_without_leakage(
    spark, medium_dir, output
):
    lines = table(spark, medium_dir, "claim_lines")
    result = return_gap.run_return_gap_model(spark, lines, output)

    labelled_df = result.rows.dropna()
    visits = fetch_definition_rows(
        medium_dir, "visits", "* EXCLUDE return_date, return_date - cz_date"
    )
    assert to_multiset(labelled_df.drop("predicted_gap")) == to_multiset(
        row for row in visits if row[2] >= date(2019, 8, 1) and row[4] is not None
    )
    gaps = labelled_df.toPandas()
    predictions = gaps.predicted_gap, gaps.supply_days
    maes = [(gaps.actual_gap - prediction).abs().mean() for prediction in predictions]
    assert maes[0] <= 0.98 * maes[1]
    assert [
        result.report["model_error"],
        result.report["baseline_error"],
    ] == pytest.approx(maes)

    as_of_gaps = by_key(
        return_gap.predict_gaps(filter_lines_as_of(lines, date(2019, 9, 1))), 3
    )
    assert as_of_gaps and as_of_gaps.items() <= by_key(result.rows, 3).items()


def test_demand_forecast_beats_last_week_baseline_without_leakage(
    spark, medium_dir, output
):
    lines = table(spark, medium_dir, "claim_lines")
    result = demand.run_demand_forecast(spark, lines, output)

    weekly_demand_sql = f"""
        SELECT drug_code, DATE '2019-11-04' + ahead AS monday,
               coalesce(sum(quantity) FILTER (cz_date - monday BETWEEN 0 AND 6), 0),
               coalesce(sum(quantity) FILTER (DATE '2019-11-04' - cz_date BETWEEN 1 AND 7), 0)
        FROM (SELECT *, unnest([0, 7, 14, 21]) AS ahead FROM ({build_definition_sql("dispensed")}))
        GROUP BY drug_code, ahead
        HAVING bool_or(DATE '2019-11-04' - cz_date BETWEEN 1 AND 84)"""
    expected = fetch_sql_rows(medium_dir, weekly_demand_sql)
    assert to_multiset(result.rows.drop("predicted_amount")) == to_multiset(
        row[:3] for row in expected
    )
    forecast = by_key(result.rows, 2)
    amounts = [(*row[2:], forecast[row[:2]]) for row in expected]
    actual, last_week, predicted = np.array(amounts, float).T
    rmses = [
        np.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (predicted, last_week)
    ]
    assert rmses[0] <= 0.9 * rmses[1] and predicted.min() >= 0
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)
    assert [
        result.report["model_error"],
        result.report["baseline_error"],
    ] == pytest.approx(rmses)

    as_of_result = demand.run_demand_forecast(
        spark, filter_lines_as_of(lines, date(2019, 11, 3)), output
    )
    assert by_key(as_of_result.rows, 2) == pytest.approx(forecast)


def test_segments_are_compact_and_assigned_by_nearest_centroid(
    spark, medium_dir, output
):
    result = segments.run_patient_segments(
        spark, table(spark, medium_dir, "claim_lines"), output
    )

    features_sql = f"""
        SELECT person_name, count(DISTINCT cz_date), count(DISTINCT drug_code), max(days)
        FROM ({build_definition_sql("dispensed")}) WHERE person_name NOTNULL GROUP BY ALL"""
    assert to_multiset(result.rows.drop("segment")) == to_multiset(
        fetch_sql_rows(medium_dir, features_sql)
    )
    persons = result.rows.toPandas()
    features = np.log1p(persons[list(segments.FEATURE_COLUMNS)].to_numpy(float))
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[persons.segment == segment_id].mean(0) for segment_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == persons.segment).mean() >= 0.95
    assert (
        squared_distances[persons.index, persons.segment].sum()
        <= 0.38 * (features**2).sum()
    )
    sizes = [profile["persons"] for profile in result.report["segments"]]
    assert sizes == list(np.bincount(persons.segment))


@pytest.fixture(scope="module")
def matched_persons(spark, medium_dir, tmp_path_factory):
    """Return patient matching results for the sample data plus a few synthetic persons."""
    table_names = "claim_lines", "longterm_list", "schedule_store"
    lines, lists, items = tables(spark, medium_dir, *table_names)
    records = [receipt("架空　同名", "甲病院", birth="3500101"), "HO,,,1"]
    records += [receipt("架空　同名", "乙病院", birth="4100101"), "HO,,,2"]
    records += [receipt("試験　太郎丸", "甲病院", birth="3400101"), "HO,,,3"]
    records += [receipt("無番　花子", "甲病院", birth="3300101")]
    claim_rows = [
        (-1, line_no, 1, "tokyo", None, text) for line_no, text in enumerate(records)
    ]
    list_entries = [
        ("架空 同名 ", hospital) for hospital in ("甲病院", "乙病院", "丙病院")
    ]
    list_entries += [("試験　太朗丸", "甲病院"), ("無番　花子", "甲病院")]
    list_rows = [
        make_list_row(-1, row_no, person_name=name, hospital=hospital, pharmacy_id=1)
        for row_no, (name, hospital) in enumerate(list_entries)
    ]
    return matching.run_patient_matching(
        spark,
        lines.union(make_df(spark, claim_rows, "claim_lines")),
        lists.union(make_df(spark, list_rows, "longterm_list")),
        items,
        str(tmp_path_factory.mktemp("matching")),
    ).rows.collect()


def test_matching_links_name_variants_and_separates_same_name_patients(matched_persons):
    same_name_rows = [row for row in matched_persons if "同名" in row.person_name]
    patient_ids = {(row.source, row.hospital): row.patient_id for row in same_name_rows}
    assert patient_ids["list", "甲病院"] == patient_ids["claims", "甲病院"]
    assert patient_ids["list", "乙病院"] == patient_ids["claims", "乙病院"]
    assert len(set(patient_ids.values())) == 3


@pytest.mark.parametrize("family_name", ["試験", "無番"], ids=["mistyped", "uninsured"])
def test_matching_links_list_row_to_claims(matched_persons, family_name):
    person_rows = [
        row for row in matched_persons if row.person_name.startswith(family_name)
    ]
    assert sorted(row.source for row in person_rows) == ["claims", "list"]
    assert person_rows[0].patient_id == person_rows[1].patient_id


JUDGED_PAIRS_SQL = """
    SELECT (source_a, person_name_a, hospital_a, birth_a),
           (source_b, person_name_b, hospital_b, birth_b), verdict = 'same'
    FROM {} WHERE verdict IN ('same', 'different')"""


def test_matching_beats_name_equality_baseline_on_staff_labels(
    matched_persons, medium_dir
):
    patient_ids = defaultdict(set)
    for row in matched_persons:
        patient_ids[row.source, row.person_name, row.hospital, row.birth].add(
            row.patient_id
        )
    pairs_sql = JUDGED_PAIRS_SQL.format("person_reviews")
    pairs = [
        pair
        for pair in fetch_sql_rows(medium_dir, pairs_sql)
        if {*pair[:2]} <= patient_ids.keys()
    ]

    def compute_precision_recall(get_match_keys):
        confusion = to_multiset(
            (is_same, bool(get_match_keys(a) & get_match_keys(b)))
            for a, b, is_same in pairs
        )
        tp = confusion[True, True]
        return tp / (tp + confusion[False, True]), tp / (tp + confusion[True, False])

    model_metrics = compute_precision_recall(patient_ids.get)
    baseline_metrics = compute_precision_recall(
        lambda person: {normalize("NFKC", person[1]).replace(" ", "")}
    )
    assert len(pairs) > 100 and min(model_metrics) >= 0.95
    assert (
        model_metrics[0] > baseline_metrics[0]
        and model_metrics[1] > baseline_metrics[1]
    )


def test_matching_links_mistyped_names_to_staff_confirmed_patients(
    spark, medium_dir, output
):
    table_names = "claim_lines", "longterm_list", "schedule_store"
    claims, lists, items = tables(spark, medium_dir, *table_names)
    typed_persons = spark.read.parquet(f"{medium_dir}/typed_persons.parquet")
    lists, items = (
        df.unionByName(
            typed_persons.filter(typed_persons.source == source),
            allowMissingColumns=True,
        )
        for source, df in (("list", lists), ("store", items))
    )
    patient_ids = defaultdict(set)
    for row in matching.run_patient_matching(
        spark, claims, lists, items, output
    ).rows.collect():
        patient_ids[row.source, row.person_name, row.hospital, row.birth].add(
            row.patient_id
        )
    pairs = fetch_sql_rows(medium_dir, JUDGED_PAIRS_SQL.format("typed_reviews"))
    confusion = to_multiset(
        (is_same, bool(patient_ids[a] & patient_ids[b])) for a, b, is_same in pairs
    )
    tp = confusion[True, True]
    fn = confusion[True, False]
    fp = confusion[False, True]
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.8


def test_candidates_stay_bounded_for_skewed_name_and_hospital(spark):
    skewed_df = spark.range(3000).selectExpr(
        "'claims' AS source",
        "if(id < 1000, 'abc', 'ab' || id) AS person_name",
        "string(id) AS birth",
        "'1' AS sex",
        "1L AS pharmacy_id",
        "'H1' AS hospital",
        "string(id) AS patient",
        "1L AS mentions",
        "person_name AS normal_name",
        "person_name AS given_name",
    )
    candidates = matching.generate_candidates(skewed_df, skewed_df).select(
        "patient", "candidate"
    )
    assert to_multiset(candidates) == to_multiset((str(n), str(n)) for n in range(3000))


def make_persons_df(spark, *rows):
    """Build a persons DataFrame from (name, birth date, patient) rows, defaulting other columns."""
    return make_df(
        spark, rows, "person_name string, birth string, patient string"
    ).selectExpr(
        "*",
        "'claims' AS source",
        "'1' AS sex",
        "1L AS pharmacy_id",
        "string(NULL) AS hospital",
        "1L AS mentions",
        "person_name AS normal_name",
        "person_name AS given_name",
    )


def test_blocking_key_shuffle_excludes_person_string_columns(spark, capsys):
    persons = make_persons_df(spark, ("abc", "1", "P1"), ("abd", "2", "P2"))
    matching.generate_candidates(persons, persons).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*clue#.*", capsys.readouterr().out)
    assert exchanges and not re.search(
        r"(name|hospital|patient|owner)#", "".join(exchanges)
    )


def test_blocking_key_resolves_to_first_matching_name_of_patient(spark):
    known_persons = make_persons_df(
        spark,
        ("wxyz", "1", "P1"),
        ("abcd", "1", "P1"),
        ("mm", "2", "P2"),
        ("mm", "3", "P3"),
    )
    query_rows = [
        ("wxyq", "1"),
        ("wxcq", "1"),
        ("wxcq", "1"),
        ("mm", None),
        ("mm", "3"),
        ("k", "9"),
    ]
    candidates = matching.generate_candidates(
        make_persons_df(spark, *query_rows), known_persons
    )
    actual_df = candidates.selectExpr(
        "person_name", "candidate", "name_distance", "shared_kinds > 0"
    )
    assert to_multiset(actual_df) == {
        ("wxyq", "P1", 0.25, False): 1,
        ("wxcq", "P1", 0.75, False): 1,
        ("mm", None, None, True): 1,
        ("mm", "P3", 0.0, True): 1,
        ("k", None, None, False): 1,
    }


def test_fit_weights_handles_single_row_and_empty_training_data(spark):
    schema = ", ".join(
        f"{name} double" for name in [*demand._BASELINE_WEIGHTS, "actual_amount"]
    )
    weights = demand.fit_weights(make_df(spark, [(0, 2, 0, 0, 6)], schema))
    assert list(weights.values()) == pytest.approx([1, 3, 0, 0])
    assert list(demand.fit_weights(make_df(spark, [], schema)).values()) == [1, 1, 0, 0]
