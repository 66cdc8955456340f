"""Keeping the classifier up to date: the next training table, drift, and training with a first scoring run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import spec
from vigil.operators.classifier import accuracy, correct_predictions, encode_and_predict
from vigil.operators.clean import clean_incidents, split_by_dates
from vigil.operators.drift import drift
from vigil.operators.joins import stored
from vigil.operators.split import keyed_split
from vigil.plans.expected_sql import CLEAN_FEED, CLEAN_REPORTS, SLOTS
from vigil.plans.inputs import clean_feed, clean_reports, feed, model, reports
from vigil.plans.modeling import model_path, train_classifier
from vigil.sources.bundle import load_bundle
from vigil.sources.csv import csv_sink
from vigil.sources.published import new_version, publish, published_path, read_published

TRAINING_COLUMNS = ("incident_id",) + spec.SLOTS + (spec.LABEL,)

FEED_DRIFT_SQL = f"WITH reports AS ({CLEAN_REPORTS}), feed AS ({CLEAN_FEED})\n" + "\nUNION ALL\n".join(f"""
SELECT '{c}' AS feature, sum(abs(coalesce(r.share, 0) - coalesce(f.share, 0))) / 2 AS shift,
       coalesce(sum(f.share) FILTER (r.share IS NULL), 0) AS new_share
FROM (SELECT {c} AS v, count(*) / (SELECT count(*) FROM reports) AS share FROM reports GROUP BY 1) r
FULL JOIN (SELECT {c} AS v, count(*) / (SELECT count(*) FROM feed) AS share FROM feed GROUP BY 1) f
ON r.v IS NOT DISTINCT FROM f.v""" for c in [*SLOTS, "attacktype1_txt"])


def latest_rows(reports: DataFrame, feed: DataFrame) -> DataFrame:
    """One whole row per incident of both clean tables: its last feed row, or else one of its export rows.

    Where rows of one incident came at the same time, or only the export has it, a
    hash of their contents decides, so the result does not depend on the order of
    rows.  Rows without an incident id cannot be told to be repeats; each distinct one stays.
    """
    rows = reports.select(*TRAINING_COLUMNS, F.lit(None).cast("timestamp").alias("received_at")).unionByName(
        feed.select(*TRAINING_COLUMNS, "received_at"))
    whole = F.struct(*TRAINING_COLUMNS)
    content = F.xxhash64(*TRAINING_COLUMNS)
    order = F.struct(F.col("received_at").isNotNull(), "received_at", content)
    nameless = F.when(F.col("incident_id").isNull(), content)
    kept = rows.groupBy("incident_id", nameless.alias("content")).agg(F.max_by(whole, order).alias("row"))
    return kept.select("row.*")


def fold_feed_into_training(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish the next training table: every labeled incident of the export and the feed once, clean.

    Readers of ``path`` see the earlier table until the new one is complete.
    """
    path = path or published_path(spark, "training_incidents")
    publish(latest_rows(clean_reports(spark, tables_dir), clean_feed(spark, tables_dir)), path)
    return read_published(spark, path)


def feed_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature, and the attack type, of the feed has moved away from the training export."""
    return drift(clean_reports(spark, tables_dir), clean_feed(spark, tables_dir), spec.SLOTS + (spec.LABEL,))


def train_then_score_feed(spark: SparkSession, tables_dir: str, bundle_path: str | None = None,
                          output: str | None = None) -> DataFrame:
    """Train on an export without incident keys, save the model, load it again and score the feed with it.

    ``output`` gets a version for each run with the held-out accuracy
    (``accuracy``) and the correctly predicted rows (``correct_predictions``, CSV).
    """
    bundle_path = bundle_path or model_path(spark, "attack_classifier_without_keys")
    result = train_classifier(reports(spark, tables_dir).drop("incident_id"), bundle_path=bundle_path, split="random")
    rows, _ = split_by_dates(clean_feed(spark, tables_dir))
    scored = stored(encode_and_predict(rows, load_bundle(spark, bundle_path)).select(
        "incident_id", "predicted_label", "probability", F.col(spec.LABEL).alias("actual_label")))
    with new_version(spark, output or published_path(spark, "first_scores")) as version:
        spark.createDataFrame([(result.train_rows, result.test_rows, result.accuracy)],
                              "train_rows long, test_rows long, accuracy double").write.parquet(f"{version}/accuracy")
        csv_sink(correct_predictions(scored), f"{version}/correct_predictions")
    return scored


def retrain_and_promote(spark: SparkSession, tables_dir: str, bundle_path: str | None = None,
                        serving_path: str | None = None) -> DataFrame:
    """Train on the export and the feed, and publish the new model only if it predicts held-out feed rows better.

    The current model is the one at ``bundle_path``, or the one stored as tables.
    The candidate is saved apart.  If promoted, it becomes the newest version at
    ``serving_path``; the version before it stays there for a return.
    """
    current = model(spark, tables_dir, bundle_path)
    arrived, _ = split_by_dates(keyed_split(feed(spark, tables_dir).dropna(subset=[spec.LABEL])))
    export, _ = split_by_dates(reports(spark, tables_dir).dropna(subset=[spec.LABEL]))
    columns = spec.SLOTS + (spec.LABEL,)
    train = stored(export.select(*columns).unionAll(arrived.filter("is_train").select(*columns)))
    test = stored(clean_incidents(arrived.filter("NOT is_train").select(*columns)))
    candidate = train_classifier(train, bundle_path=model_path(spark, "attack_classifier_candidate"), split="random",
                                 train_share=1.0, evaluate=False).bundle
    before, after = (accuracy(encode_and_predict(test, bundle)).first() for bundle in (current, candidate))
    promoted = before["accuracy"] is not None and after["correct_rows"] > before["correct_rows"]
    if promoted:
        candidate.save(serving_path or bundle_path or model_path(spark, "attack_classifier_serving"))
    return spark.createDataFrame(
        [(train.count(), before["test_rows"], before["accuracy"], after["accuracy"], promoted)],
        "train_rows long, test_rows long, current_accuracy double, candidate_accuracy double, promoted boolean")
