"""The next training table, drift against SQL, and training followed by scoring."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_match, duck
from vigil import spec
from vigil.operators.drift import drift
from vigil.plans import retraining
from vigil.plans.inputs import clean_feed, clean_reports, feed, reports
from vigil.session import new_run_dir
from vigil.sources.bundle import load_bundle
from vigil.sources.published import newest_version, publish, read_published


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_every_labeled_incident_once_with_its_last_row(spark, tables):
    found = {r["incident_id"]: tuple(r) for r in retraining.fold_feed_into_training(spark, tables).collect()}
    columns = retraining.TRAINING_COLUMNS
    export, arrived = {}, {}
    for row in clean_reports(spark, tables).collect():
        export.setdefault(row["incident_id"], set()).add(tuple(row[c] for c in columns))
    for row in clean_feed(spark, tables).collect():
        arrived.setdefault(row["incident_id"], {}).setdefault(row["received_at"], set()).add(tuple(row[c] for c in columns))
    assert found.keys() == export.keys() | arrived.keys()
    for incident, row in found.items():
        assert row in (arrived[incident][max(arrived[incident])] if incident in arrived else export[incident])


def test_row_order_and_copies_change_nothing(spark, odd):
    reports, arrived = clean_reports(spark, odd), clean_feed(spark, odd)
    once = retraining.latest_rows(reports, arrived)
    again = retraining.latest_rows(reports.orderBy(F.desc("summary")).unionAll(reports), arrived.unionAll(arrived).repartition(5))
    assert once.exceptAll(again).count() == again.exceptAll(once).count() == 0


def test_rows_of_an_incident_are_never_mixed(spark, odd):
    template = clean_reports(spark, odd).select(*retraining.TRAINING_COLUMNS).first().asDict()
    def row(received_at=None, **values):
        return tuple({**template, **values, "received_at": received_at}.values())
    schema = clean_feed(spark, odd).select(*retraining.TRAINING_COLUMNS, "received_at").schema
    frame = lambda *rows: spark.createDataFrame(list(rows), schema)
    export = frame(row(incident_id=1, city="old"), row(incident_id=None, city="x"), row(incident_id=None, city="x"),
                   row(incident_id=None, city="y"))
    late = frame(row(datetime(2024, 1, 2), incident_id=1, city="last", iday=None), row(datetime(2024, 1, 1), incident_id=1, iday=7))
    found = sorted(((r["incident_id"], r["city"], r["iday"]) for r in retraining.latest_rows(export, late).collect()), key=str)
    assert found == [(1, "last", None), (None, "x", template["iday"]), (None, "y", template["iday"])]


def test_readers_see_the_last_complete_table(spark):
    path = new_run_dir(spark, "published")
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(3), path)
    before = newest_version(spark, path)
    with pytest.raises(Exception):
        publish(spark.range(5).select(F.raise_error(F.lit("stops half-way")).alias("id")), path)
    assert newest_version(spark, path) == before and read_published(spark, path).count() == 3
    publish(read_published(spark, path).filter("id > 0"), path)
    assert read_published(spark, path).count() == 2


def test_drift_matches_sql(spark, tables):
    found = retraining.feed_drift_report(spark, tables)
    assert found.columns == ["feature", "shift", "new_share"]
    assert_rows_match(found.collect(), duck(tables).execute(retraining.FEED_DRIFT_SQL).fetchall())


def test_drift_is_the_same_both_ways_and_covers_new_values(spark):
    old = spark.createDataFrame([("a", 1), ("a", None), ("b", 1), ("b", 1)], "x string, y int")
    new = spark.createDataFrame([("a", 1), ("A", None)], "x string, y int")
    there = {r["feature"]: (r["shift"], r["new_share"]) for r in drift(old, new, ["x", "y"]).collect()}
    back = {r["feature"]: r["shift"] for r in drift(new, old, ["x", "y"]).collect()}
    assert there == {"x": (0.5, 0.5), "y": (0.25, 0.0)}
    assert back == {"x": 0.5, "y": 0.25}
    assert [tuple(r) for r in drift(old, new.limit(0), ["x"]).collect()] == [("x", None, None)]


def test_training_then_scoring_the_feed(spark, odd):
    bundle, output = new_run_dir(spark, "model"), new_run_dir(spark, "scores")
    scored = retraining.train_then_score_feed(spark, odd, bundle, output)
    labeled = feed(spark, odd).dropna(subset=[spec.LABEL, *spec.DATE_PARTS])
    assert_rows_match(scored.select("incident_id", "actual_label").collect(), labeled.select("incident_id", spec.LABEL).collect())
    assert {r[0] for r in scored.select("predicted_label").distinct().collect()} <= set(load_bundle(spark, bundle).labels)
    version = newest_version(spark, output)
    assert spark.read.parquet(f"{version}/accuracy").first()["accuracy"] > 0.2
    exported = spark.read.option("header", True).csv(f"{version}/correct_predictions")
    assert exported.count() == scored.filter("predicted_label = actual_label").count() > 0
