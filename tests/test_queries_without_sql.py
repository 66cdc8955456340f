"""Queries whose results SQL cannot fix exactly, checked against exact computations on the same tables."""

import math

import numpy as np
import pytest

from tests.conftest import assert_rows_match, duck
from vigil.plans import  profiles, scoring
from vigil.plans.expected_sql import (
    CASUALTY_DENSITY_BY_WEAPON,
    CLEAN_REPORTS,
    FIT_CATEGORY_VOCABULARY,
    INCIDENTS_BY_YEAR,
    MEASURE_CORRELATIONS,
    SCORED_FEED,
    TOP_ATTACK_TYPES_RAW,
)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_group_values_near_the_exact_rank(spark, tables):
    got = {r["attacktype1_txt"]: r for r in profiles.approx_casualty_quartiles(spark, tables).collect()}
    rows = duck(tables).execute(f"SELECT attacktype1_txt, nkill + nwound FROM ({CLEAN_REPORTS})").fetchall()
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        v = np.sort(np.asarray(values))
        n = len(v)
        assert got[k]["n"] == n
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            x = got[k][name]
            lo, hi = np.searchsorted(v, x, "left"), np.searchsorted(v, x, "right")
            assert hi > lo, f"{x} is not a value of {k}"
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_binned_density_is_within_two_percent(spark, tables):
    exact = duck(tables).execute(CASUALTY_DENSITY_BY_WEAPON).fetchall()
    peak = {}
    for w, _, _, d, _ in exact:
        peak[w] = max(peak.get(w, 0.0), d)
    want = {(w, p): (g, d, h) for w, p, g, d, h in exact}
    got = profiles.approx_casualty_density_by_weapon(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        g, d, h = want[(r["weaptype1_txt"], r["point"])]
        assert math.isclose(r["g"], g, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["bandwidth"], h, rel_tol=1e-9)
        assert abs(r["density"] - d) <= 0.02 * peak[r["weaptype1_txt"]]


def test_approx_vocabulary_sizes_within_five_percent(spark, tables):
    exact = dict(duck(tables).execute(
        f"SELECT feature, count(*) FROM ({FIT_CATEGORY_VOCABULARY}) GROUP BY feature").fetchall())
    got = {r["feature"]: r["distinct"] for r in profiles.approx_vocabulary_sizes(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[f] - exact[f]) <= 0.05 * exact[f] for f in exact)


def test_preview_takes_the_smallest_ids(spark, tables):
    got = scoring.preview_feed_predictions(spark, tables).collect()
    scored = duck(tables).execute(
        f"WITH {SCORED_FEED.strip()} SELECT incident_id, prediction, predicted_label, probability, attacktype1_txt "
        "FROM scored ORDER BY incident_id").fetchall()
    assert len(got) == min(20, len(scored))
    cut = scored[len(got) - 1][0]
    assert sorted(r["incident_id"] for r in got) == [r[0] for r in scored[: len(got)]]
    allowed = {tuple(r) for r in scored if r[0] <= cut}
    for r in got:
        match = [a for a in allowed if a[0] == r["incident_id"] and a[1] == r["prediction"]]
        assert match and math.isclose(match[0][3], r["probability"], rel_tol=1e-9)


def test_training_report_holds_each_chart(spark, tables):
    report = profiles.training_profile_report(spark, tables)
    charts = {r["chart"] for r in report.select("chart").distinct().collect()}
    assert len(charts) == 10
    years = report.filter("chart = 'incidents_by_year'").select("key", "value").collect()
    expected = duck(tables).execute(INCIDENTS_BY_YEAR).fetchall()
    assert_rows_match([(int(k), v) for k, v in years], [(k, float(n)) for k, n in expected])


def test_feed_report_holds_each_chart(spark, tables):
    report = profiles.feed_profile_report(spark, tables)
    top = report.filter("chart = 'top_attack_types_raw'").select("key", "value").collect()
    assert_rows_match(top, [(k, float(n)) for k, n in duck(tables).execute(TOP_ATTACK_TYPES_RAW).fetchall()])
    corr = report.filter("chart = 'measure_correlations'").select("key", "series", "value").collect()
    assert_rows_match(corr, [(x, y, r) for x, y, r, _ in duck(tables).execute(MEASURE_CORRELATIONS).fetchall()])
    hist = report.filter("chart = 'class_probability_histogram' AND series = 'n'").collect()
    assert len(hist) == 30 and sum(r["value"] for r in hist) == duck(tables).execute(
        f"WITH {SCORED_FEED.strip()} SELECT count(*) FROM scored").fetchone()[0]
