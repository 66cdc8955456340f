"""Stream jobs over files that arrive in two rounds, with a restart in between, equal their batch forms."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_match
from vigil import spec
from vigil.operators.clean import clean_incidents, raw_measures
from vigil.operators.distributions import correlation_matrix
from vigil.operators.requests import score_requests
from vigil.operators.summaries import count_by, top_k, unpivot_counts
from vigil.plans.profiles import region_attack_wide
from vigil.session import new_run_dir
from vigil.sources.bundle import bundle_from_tables
from vigil.sources.tables import read_table
from vigil.streaming import jobs
from vigil.streaming.sources import feed_stream, request_stream


def _two_rounds(spark, rows, start, parts=4):
    """Land ``rows`` as ``parts`` files, half before the first run and half before the restart."""
    run = new_run_dir(spark, "stream-test")
    landing = f"{run}/landing"
    tagged = rows.withColumn("_part", F.abs(F.hash(*rows.columns)) % parts)
    for round_parts in (range(parts // 2), range(parts // 2, parts)):
        for p in round_parts:
            tagged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(landing)
        start(landing, run).awaitTermination()
    return run


@pytest.fixture(scope="module")
def feed(spark, odd):
    return read_table(spark, odd, "incident_feed")


def test_ingest_keeps_every_labeled_row_once(spark, feed):
    run = _two_rounds(spark, feed, lambda landing, run: jobs.start_feed_ingest(
        feed_stream(spark, landing, 1), f"{run}/out", f"{run}/ck"))
    got = spark.read.parquet(f"{run}/out").select(*jobs.CLEAN_FEED_COLUMNS).collect()
    expected = clean_incidents(feed).select(*jobs.CLEAN_FEED_COLUMNS).collect()
    assert_rows_match(got, expected)


def test_running_summaries_equal_batch(spark, feed):
    def start_all(landing, run):
        queries = list(jobs.start_feed_summaries(lambda: feed_stream(spark, landing, 1), run).values())
        for q in queries[:-1]:
            q.awaitTermination()
        return queries[-1]

    run = _two_rounds(spark, feed, start_all)
    assert_rows_match(jobs.read_current(spark, f"{run}/top_attack_types").select(spec.LABEL, "n").collect(),
                      top_k(feed, spec.LABEL, 10).collect())
    assert_rows_match(jobs.read_current(spark, f"{run}/region_attack_counts").collect(),
                      count_by(feed, ["region_txt", spec.LABEL]).collect())
    assert_rows_match(jobs.read_current(spark, f"{run}/correlations").select("x", "y", "r", "pairs").collect(),
                      correlation_matrix(raw_measures(feed), list(spec.MEASURES)).collect())
    wide, values = region_attack_wide(feed)
    assert_rows_match(jobs.read_wide_pivot(spark, f"{run}/region_attack_pivot").collect(),
                      unpivot_counts(wide, "region_txt", values, name=spec.LABEL).collect())


def test_request_scoring_survives_restart_and_drops_copies(spark, odd):
    requests = read_table(spark, odd, "score_requests")
    # A double submission whose copy arrives in a later file than the original.
    copy = requests.filter(F.col("request_id") == requests.agg(F.min("request_id")).collect()[0][0])
    bundle = bundle_from_tables(spark, odd)
    run = new_run_dir(spark, "stream-requests")
    landing = f"{run}/landing"
    requests.coalesce(1).write.mode("append").parquet(landing)
    for _ in range(2):
        jobs.start_request_scoring(request_stream(spark, landing, 1), bundle, f"{run}/out",
                                   f"{run}/ck").awaitTermination()
        copy.coalesce(1).write.mode("append").parquet(landing)
    scored, rejected = score_requests(requests, bundle)
    assert_rows_match(jobs.read_predictions(spark, f"{run}/out").drop("received_at").collect(),
                      scored.select("request_id", "prediction", "predicted_label", "probability").collect())
    assert_rows_match(jobs.read_quarantine(spark, f"{run}/out").select("request_id", "errors").collect(),
                      rejected.select("request_id", "errors").collect())


def test_serving_scores_requests_and_refreshes_summaries(spark, odd, feed):
    requests = read_table(spark, odd, "score_requests")
    bundle = bundle_from_tables(spark, odd)
    run = new_run_dir(spark, "serving-test")
    for part in (F.pmod(F.hash("request_id"), F.lit(2)) == 0, F.pmod(F.hash("request_id"), F.lit(2)) != 0):
        requests.filter(part).write.mode("append").parquet(f"{run}/in/requests")
        feed.write.mode("append").parquet(f"{run}/in/feed")
        for query in jobs.start_serving(request_stream(spark, f"{run}/in/requests"),
                                        lambda: feed_stream(spark, f"{run}/in/feed"), bundle, run).values():
            query.awaitTermination()
    twice = feed.unionByName(feed)  # the whole feed arrived in both rounds
    scored, _ = score_requests(requests, bundle)
    assert_rows_match(jobs.read_predictions(spark, f"{run}/requests").drop("received_at").collect(),
                      scored.select("request_id", "prediction", "predicted_label", "probability").collect())
    assert_rows_match(jobs.read_current(spark, f"{run}/top_attack_types").collect(), top_k(twice, spec.LABEL).collect())
    assert_rows_match(jobs.read_current(spark, f"{run}/region_attack_counts").collect(),
                      count_by(twice, ["region_txt", spec.LABEL]).collect())
    assert_rows_match(jobs.read_current(spark, f"{run}/correlations").select("x", "y", "r", "pairs").collect(),
                      correlation_matrix(raw_measures(twice), list(spec.MEASURES)).collect())


def test_wide_table_takes_labels_that_clash_as_column_names(spark, feed):
    labels = ["Raid", "raid", "RAID", "a.b", "x`y", "region_txt", ""]  # made up for the test
    rows = feed.limit(50).filter(F.col("region_txt").isNotNull()).withColumn(spec.LABEL, F.explode(F.lit(labels)))
    run = new_run_dir(spark, "clash-test")
    rows.write.parquet(f"{run}/in")
    jobs.start_region_attack_pivot(feed_stream(spark, f"{run}/in"), f"{run}/out", f"{run}/ck").awaitTermination()
    stored = spark.read.parquet(f"{run}/in")
    assert_rows_match(jobs.read_wide_pivot(spark, f"{run}/out").collect(),
                      count_by(stored, ["region_txt", spec.LABEL]).collect())


def test_unfinished_summary_is_not_read(spark, feed):
    run = new_run_dir(spark, "unfinished-test")
    feed.write.parquet(f"{run}/in")
    jobs.start_top_attack_types(feed_stream(spark, f"{run}/in"), f"{run}/out", f"{run}/ck").awaitTermination()
    expected = jobs.read_current(spark, f"{run}/out").collect()
    left = f"{run}/out/batch=999999999999/attempt=azzz"
    (feed.select(spec.LABEL, F.lit(0).cast("long").alias("n")).limit(1).write
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(left))
    assert jobs.read_current(spark, f"{run}/out").collect() == expected


def test_export_stream_equals_batch_export(spark, odd, feed):
    from vigil.plans.scoring import EXPORT_SCHEMA, score_and_export
    from vigil.sources.csv import csv_scan

    bundle = bundle_from_tables(spark, odd)
    run = _two_rounds(spark, feed, lambda landing, run: jobs.start_correct_prediction_export(
        feed_stream(spark, landing, 1), bundle, f"{run}/export", f"{run}/ck"))
    batch = new_run_dir(spark, "batch-export")
    score_and_export(feed, bundle, batch)
    assert_rows_match(csv_scan(spark, f"{run}/export", EXPORT_SCHEMA).collect(),
                      csv_scan(spark, batch, EXPORT_SCHEMA).collect())


def test_quarantine_stream_keeps_each_invalid_request_once(spark, odd):
    requests = read_table(spark, odd, "score_requests")
    run = _two_rounds(spark, requests, lambda landing, run: jobs.start_request_quarantine(
        request_stream(spark, landing, 1), f"{run}/bad", f"{run}/ck"))
    _, rejected = score_requests(requests, bundle_from_tables(spark, odd))
    got = spark.read.parquet(f"{run}/bad").select("request_id", "received_at", "errors").collect()
    assert_rows_match(got, rejected.select("request_id", "received_at", "errors").collect())
    assert len({r["request_id"] for r in got}) == len(got)


def test_running_sketches_agree_with_exact_statistics(spark, sf001):
    rows = read_table(spark, sf001, "incident_feed")
    def start_both(landing, run):
        jobs.start_running_boxes(feed_stream(spark, landing, 1), f"{run}/boxes", f"{run}/ck-boxes").awaitTermination()
        return jobs.start_frequent_values(feed_stream(spark, landing, 1), f"{run}/values", f"{run}/ck-values")

    run = _two_rounds(spark, rows, start_both)
    killed = {}
    for label, value in raw_measures(rows).dropna(subset=[spec.LABEL, "nkill"]).select(spec.LABEL, "nkill").collect():
        killed.setdefault(label, []).append(value)
    boxes = jobs.read_current(spark, f"{run}/boxes").collect()
    assert {r[spec.LABEL]: r["n"] for r in boxes} == {label: len(values) for label, values in killed.items()}
    for box in boxes:
        values = killed[box[spec.LABEL]]
        for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            below, upto = (sum(test(v) for v in values) / len(values) for test in (box[name].__gt__, box[name].__ge__))
            assert below - 0.01 - 1 / len(values) <= share <= upto + 0.01 + 1 / len(values)
        assert abs(box["n_outliers"] - sum(not box["whisker_lo"] <= v <= box["whisker_hi"] for v in values)) <= 0.01 * len(values) + 1
    tops = jobs.read_current(spark, f"{run}/values").collect()
    for c in spec.CATEGORICALS:
        exact = {r[0]: r[1] for r in count_by(rows, [c]).collect()}
        found = {r["value"]: r["n"] for r in tops if r["feature"] == c}
        assert sorted(found.values()) == sorted(exact.values())[-10:] and all(exact[v] == n for v, n in found.items())


def test_frequent_values_stay_right_when_most_are_forgotten(spark):
    from vigil.operators.summaries import frequent_values

    # Every other row has a value of its own; the rest repeat with shares that halve.
    rows = spark.range(200_000).selectExpr("if(id % 2 = 0, concat('rare', id), concat('v', floor(-log2((id + 1) / 200001.0)))) AS x")
    exact = [r["x"] for r in rows.groupBy("x").count().orderBy("count", ascending=False).limit(6).collect()]
    found = frequent_values(rows.repartition(8), ["x"], 6, tracked=1000).orderBy("n", ascending=False).collect()
    assert [r["value"] for r in found] == exact
