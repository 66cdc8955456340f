"""The calibration curve against pooling by hand, and what it does to the feed."""

from math import log

import numpy as np

from tests.conftest import assert_rows_match
from vigil import spec
from vigil.operators.calibration import calibrate, fit_calibration, load_calibration
from vigil.plans.inputs import scored_feed
from vigil.plans.scoring import calibrate_feed_probabilities
from vigil.session import new_run_dir


def pooled(points):
    """Neighbouring groups are merged until their mean hits never fall."""
    groups = []
    for p in sorted({p for p, _ in points}):
        hits = [h for q, h in points if q == p]
        groups.append([sum(hits), len(hits), [p]])
        while len(groups) > 1 and groups[-2][0] / groups[-2][1] >= groups[-1][0] / groups[-1][1]:
            hits, n, own = groups.pop()
            groups[-1] = [groups[-1][0] + hits, groups[-1][1] + n, groups[-1][2] + own]
    return [p for _, _, own in groups for p in own], [hits / n for hits, n, own in groups for _ in own]


def test_curve_matches_pooling(spark):
    draw = np.random.default_rng(2)
    points = [(float(p), float(draw.random() < p ** 2)) for p in np.round(draw.random(800), 2)]
    curve = fit_calibration(spark.createDataFrame(points, "probability double, hit double").repartition(7))
    asked = [0.0, 1.0, 0.5, 0.505, 0.3333, None]
    found = calibrate(spark.createDataFrame([(p,) for p in asked], "probability double"), curve).collect()
    x, y = pooled(points)
    assert_rows_match(found, [(p, None if p is None else float(np.interp(p, x, y))) for p in asked])


def test_no_rows_no_curve(spark):
    rows = spark.createDataFrame([(0.5,)], "probability double")
    assert fit_calibration(rows.limit(0).selectExpr("probability", "probability AS hit")) is None
    assert calibrate(rows, None).first()["calibrated"] is None


def test_calibrated_feed_is_more_honest_and_the_curve_is_kept(spark, sf001):
    path = new_run_dir(spark, "curve")
    found = calibrate_feed_probabilities(spark, sf001, curve_path=path)
    assert found.columns == ["incident_id", "predicted_label", "probability", "calibrated"]
    again = calibrate(found.drop("calibrated"), load_calibration(spark, path))
    assert_rows_match(found.collect(), again.collect())
    right = scored_feed(spark, sf001).selectExpr("incident_id", f"predicted_label = {spec.LABEL} AS hit").distinct()
    rows = found.join(right, "incident_id").collect()
    loss = lambda name: -sum(log(min(max(r[name] if r["hit"] else 1 - r[name], 1e-6), 1)) for r in rows) / len(rows)
    assert loss("calibrated") < loss("probability")
