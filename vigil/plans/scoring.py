"""Scoring jobs: the labeled feed, form requests and the exported hits.

Each job scores with the model stored as tables, or with the one that training
saved at ``bundle_path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil import spec
from vigil.operators.calibration import calibrate, fit_calibration, save_calibration
from vigil.operators.classifier import class_probability, correct_predictions, encode_and_predict
from vigil.operators.clean import clean_incidents, split_by_dates
from vigil.operators.distributions import equal_width_histogram
from vigil.operators.joins import stored
from vigil.operators.requests import parse_requests, rejection_counts, score_requests, unseen_counts, validate_requests
from vigil.operators.split import keyed_split
from vigil.plans.inputs import clean_feed, clean_reports, feed, model, requests, scored_feed
from vigil.session import new_run_dir
from vigil.sources.bundle import ModelBundle
from vigil.sources.csv import csv_scan, csv_sink
from vigil.sources.published import published_path

# Columns of an export of correct predictions.
EXPORT_SCHEMA = T.StructType([
    T.StructField("incident_id", T.LongType(), True),
    T.StructField("predicted_label", T.StringType(), True),
    T.StructField("probability", T.DoubleType(), True),
    T.StructField("actual_label", T.StringType(), True),
])


def predict_feed_probabilities(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Every clean feed row scored with the stored bundle: class, label and all probabilities."""
    return scored_feed(spark, tables_dir, bundle_path).select("incident_id", "prediction", "predicted_label", "probabilities")


def calibrate_feed_probabilities(spark: SparkSession, tables_dir: str, bundle_path: str | None = None,
                                 curve_path: str | None = None) -> DataFrame:
    """Feed predictions with honest probabilities, by a curve fitted on the held-out rows of the training export.

    The curve is saved at ``curve_path`` for later scoring.
    """
    rows, _ = split_by_dates(clean_reports(spark, tables_dir))
    held_out = encode_and_predict(keyed_split(rows).filter(~F.col("is_train")), model(spark, tables_dir, bundle_path))
    # Both scored tables are stored: the optimizer would copy the scoring into every later expression.
    hit = (F.col("predicted_label") == F.col(spec.LABEL)).cast("double").alias("hit")
    curve = fit_calibration(stored(held_out.select("probability", hit)))
    if curve:
        save_calibration(spark, curve, curve_path or published_path(spark, "calibration"))
    scored = scored_feed(spark, tables_dir, bundle_path).select("incident_id", "predicted_label", "probability")
    return calibrate(stored(scored), curve)


def class_probability_histogram(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """30 equal-width bins of the second class's probability over the scored feed.

    The bins need the range first, so the probabilities are stored (one
    double per row) and both passes read them instead of scoring twice.
    """
    probs = stored(class_probability(scored_feed(spark, tables_dir, bundle_path), 1).select("p"))
    return equal_width_histogram(probs, "p", 30)


def preview_feed_predictions(spark: SparkSession, tables_dir: str, n: int = 20,
                             bundle_path: str | None = None) -> DataFrame:
    """The first ``n`` scored feed rows by incident id; only these are scored."""
    rows, _ = split_by_dates(clean_feed(spark, tables_dir))
    first = rows.orderBy("incident_id").limit(n)
    return (encode_and_predict(first, model(spark, tables_dir, bundle_path))
            .select("incident_id", "prediction", "predicted_label", "probability",
                    F.col(spec.LABEL).alias("actual_label"))
            .orderBy("incident_id").limit(n))


def score_and_export(raw: DataFrame, bundle: ModelBundle, path: str) -> None:
    """Score a labeled table and write the correctly predicted rows as a headed CSV folder.

    Fails if ``path`` exists.  The write runs in parallel, one part per task.
    """
    rows, _ = split_by_dates(clean_incidents(raw))
    scored = encode_and_predict(rows, bundle).withColumn("actual_label", F.col(spec.LABEL))
    hits = correct_predictions(scored).select("incident_id", "predicted_label", "probability", "actual_label")
    csv_sink(hits, path)


def export_correct_feed_predictions(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Export the feed rows the stored bundle gets right, and return the export as read back."""
    path = new_run_dir(spark, "correct_predictions")
    score_and_export(feed(spark, tables_dir), model(spark, tables_dir, bundle_path), path)
    return csv_scan(spark, path, EXPORT_SCHEMA)


def validate_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request once, tagged valid or with the reasons it fails."""
    return validate_requests(requests(spark, tables_dir)).select("request_id", "valid", "errors")


def request_rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many requests fail, per field and reason."""
    return rejection_counts(validate_requests(requests(spark, tables_dir)))


def unseen_value_counts(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Per categorical field, valid requests whose value the stored vocabulary has not seen."""
    checked = validate_requests(requests(spark, tables_dir))
    valid = parse_requests(checked.filter(F.col("valid")))
    return unseen_counts(valid, model(spark, tables_dir, bundle_path))


def score_request_table(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Predicted attack type per valid request; invalid ones go to a quarantine table first."""
    bundle = model(spark, tables_dir, bundle_path)
    scored, rejected = score_requests(requests(spark, tables_dir), bundle)
    quarantine = new_run_dir(spark, "request_quarantine")
    rejected.select("request_id", "received_at", "channel", "errors").write.mode("errorifexists").parquet(quarantine)
    return scored.select("request_id", "prediction", "predicted_label", "probability")
