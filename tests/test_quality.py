"""The arrival checks against SQL and pandas."""

import pandas as pd
import pytest

from tests.conftest import assert_rows_match, duck
from vigil.plans import quality


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_lateness(spark, tables):
    got = quality.feed_arrival_lateness(spark, tables).collect()
    assert_rows_match(got, duck(tables).execute(quality.FEED_ARRIVAL_LATENESS_SQL).fetchall())


def test_repeated_incidents(spark, tables):
    frame = pd.read_parquet(f"{tables}/incident_reports.parquet").astype(object)
    frame = frame.where(frame.notna(), None)
    expected = []
    for key, group in frame.groupby("incident_id", dropna=False):
        if len(group) > 1:
            versions = set(group.itertuples(index=False, name=None))
            rest = set(group.drop(columns="nkill").itertuples(index=False, name=None))
            values = sorted(set(group["nkill"]), key=lambda v: (v is None, (v or "").encode()))
            kind = "copies" if len(versions) == 1 else "nkill_corrected" if len(rest) == 1 else "other"
            expected.append((None if pd.isna(key) else key, len(group), len(versions), tuple(values), kind))
    assert_rows_match(quality.incident_duplicate_report(spark, tables).collect(), expected)


def test_failures_by_channel(spark, tables):
    from vigil.operators.requests import validate_requests
    from vigil.plans.inputs import requests

    checked = validate_requests(requests(spark, tables)).select("channel", "errors").collect()
    sizes, counts = {}, {}
    for channel, errors in checked:
        sizes[channel] = sizes.get(channel, 0) + 1
        place = set(errors) <= {"provstate:missing", "city:missing"}
        for error in errors:
            n, m = counts.get((channel, error), (0, 0))
            counts[channel, error] = n + 1, m + place
    expected = [(c, *e.split(":", 1), n, m, sizes[c]) for (c, e), (n, m) in counts.items()]
    assert_rows_match(quality.request_failures_by_channel(spark, tables).collect(), expected)


def test_served_accuracy(spark, tables):
    from vigil.plans.scoring import score_request_table

    labels = {r["request_id"]: r["predicted_label"] for r in score_request_table(spark, tables).collect()}
    month = {r: m for r, m in duck(tables).execute(
        "SELECT request_id, date_trunc('month', received_at::TIMESTAMP)::DATE FROM score_requests").fetchall()}
    outcomes = pd.read_parquet(f"{tables}/request_outcomes.parquet").sort_values("confirmed_at")
    actual = dict(zip(outcomes["request_id"], outcomes["attacktype1_txt"]))
    counts = {}
    for request, label in labels.items():
        row = counts.setdefault(month[request], [0, 0, 0])
        found = actual.get(request)
        row[0] += 1
        row[1] += found is not None
        row[2] += found == label
    expected = [(m, n, r, c, c / r if r else None) for m, (n, r, c) in counts.items()]
    assert_rows_match(quality.served_prediction_accuracy(spark, tables).collect(), expected)


def test_months_are_utc_in_every_session(spark, sf001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    expected = quality.served_prediction_accuracy(spark, sf001).collect()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert_rows_match(quality.served_prediction_accuracy(spark, sf001).collect(), expected)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_weak_segments_match_counting_each(spark, tables):
    from vigil import spec
    from vigil.plans.inputs import scored_feed

    rows = scored_feed(spark, tables).select(*spec.CATEGORICALS, "predicted_label", spec.LABEL).collect()
    counts = {}
    for row in rows:
        for i, c in enumerate(spec.CATEGORICALS):
            for d in ("", *spec.CATEGORICALS[i + 1:]):
                key = c, row[c], d, row[d] if d else ""
                n, hits = counts.get(key, (0, 0))
                counts[key] = n + 1, hits + (row["predicted_label"] == row[spec.LABEL])
    share = sum(r["predicted_label"] == r[spec.LABEL] for r in rows) / len(rows)
    expected = [(*key, n, hits, hits / n) for key, (n, hits) in counts.items() if n >= len(rows) / 100 and hits / n < share / 2]
    found = quality.weak_prediction_segments(spark, tables)
    assert found.columns == ["feature_1", "value_1", "feature_2", "value_2", "incidents", "correct", "accuracy"]
    assert expected
    assert_rows_match(found.collect(), expected)


def test_no_rows_have_no_weak_segments(spark):
    from vigil.operators.summaries import weak_segments

    assert weak_segments(spark.createDataFrame([], "a string, b string, hit long"), ["a", "b"]).count() == 0
