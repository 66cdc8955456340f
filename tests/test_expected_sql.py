"""Every batch query against its expected SQL in DuckDB, on sf0.01 and on the odd tables."""

import pytest

from tests.conftest import assert_rows_match, duck
from vigil.plans import cleaning, profiles, scoring
from vigil.plans.expected_sql import EXPECTED_SQL

QUERIES = {
    "load_incident_export": cleaning.load_incident_export,
    "drop_unlabeled_incidents": cleaning.drop_unlabeled_incidents,
    "fill_unknown_text": cleaning.fill_unknown_text,
    "sanitize_measures": cleaning.sanitize_measures_job,
    "total_casualties": cleaning.total_casualties_job,
    "clean_training_incidents": cleaning.clean_training_incidents,
    "incidents_by_year": profiles.incidents_by_year,
    "incidents_by_month": profiles.incidents_by_month,
    "attack_type_share": profiles.attack_type_share,
    "country_attack_crosstab": profiles.country_attack_crosstab,
    "casualties_by_region": profiles.casualties_by_region,
    "top_countries": profiles.top_countries,
    "top_weapons": profiles.top_weapons,
    "top_attack_types_by_casualties": profiles.top_attack_types_by_casualties,
    "top_attack_types_raw": profiles.top_attack_types_raw,
    "casualty_box_by_attack": profiles.casualty_box_by_attack,
    "killed_box_by_attack": profiles.killed_box_by_attack,
    "wounded_box_by_attack": profiles.wounded_box_by_attack,
    "casualty_outlier_rows": profiles.casualty_outlier_rows,
    "casualty_density_by_weapon": profiles.casualty_density_by_weapon,
    "region_attack_counts": profiles.region_attack_counts,
    "region_attack_pivot": profiles.region_attack_pivot,
    "measure_correlations": profiles.measure_correlations,
    "predict_feed_probabilities": scoring.predict_feed_probabilities,
    "export_correct_feed_predictions": scoring.export_correct_feed_predictions,
    "class_probability_histogram": scoring.class_probability_histogram,
    "validate_score_requests": scoring.validate_score_requests,
    "request_rejection_counts": scoring.request_rejection_counts,
    "unseen_value_counts": scoring.unseen_value_counts,
    "score_request_table": scoring.score_request_table,
}

ORDERED = {"incidents_by_year", "incidents_by_month", "attack_type_share", "casualties_by_region", "top_countries",
           "top_weapons", "top_attack_types_by_casualties", "top_attack_types_raw", "class_probability_histogram"}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, request, name, dataset):
    tables_dir = request.getfixturevalue(dataset)
    got = QUERIES[name](spark, tables_dir)
    expected = duck(tables_dir).execute(EXPECTED_SQL[name])
    exp_cols = [d[0] for d in expected.description]
    assert got.columns == exp_cols
    assert_rows_match([tuple(r) for r in got.collect()], expected.fetchall(), ordered=name in ORDERED)
