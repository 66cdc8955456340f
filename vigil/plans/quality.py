"""Jobs that check what arrives and what was served: failing requests, late files, repeated incidents, accuracy.

The expected result of the lateness job is stated as DuckDB SQL beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import spec
from vigil.functions.times import utc_day
from vigil.operators.requests import score_requests, validate_requests
from vigil.operators.summaries import weak_segments
from vigil.plans.inputs import feed, reports, requests, scored_feed
from vigil.sources.bundle import bundle_from_tables
from vigil.sources.tables import table_path

FEED_ARRIVAL_LATENESS_SQL = """
SELECT batch_file, hour AS file_hour, count(*) AS n_rows,
       CASE WHEN hour IS NOT NULL THEN count(*) FILTER (received_at > hour + INTERVAL 1 HOUR) END AS late_rows,
       max(epoch_us(received_at) - epoch_us(hour)) / 1e6 AS max_delay_seconds
FROM (SELECT *, CASE WHEN regexp_full_match(batch_file, 'drop_[0-9]{5}\\.csv')
                THEN TIMESTAMP '2024-01-01' + to_hours(TRY_CAST(substr(batch_file, 6, 5) AS BIGINT)) END AS hour
      FROM (SELECT batch_file, received_at::TIMESTAMP AS received_at FROM incident_feed))
GROUP BY batch_file, hour
"""


def feed_arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each hourly drop file that came more than an hour after the file's hour, and the longest delay."""
    name = F.col("batch_file")
    hours = F.when(name.rlike(r"\Adrop_[0-9]{5}\.csv\z"), F.substring(name, 6, 5).cast("long"))
    start = F.timestamp_micros(F.lit(1_704_067_200_000_000) + hours * F.lit(3_600_000_000))  # from 2024-01-01 UTC
    delay = F.unix_micros("received_at") - F.unix_micros("file_hour")
    late = F.when(F.col("file_hour").isNotNull(), F.coalesce((delay > 3_600_000_000).cast("long"), F.lit(0)))
    return (feed(spark, tables_dir).select("batch_file", "received_at", start.alias("file_hour"))
            .groupBy("batch_file", "file_hour")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(late).alias("late_rows"),
                 (F.max(delay) / F.lit(1e6)).alias("max_delay_seconds")))


def incident_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents that the export holds more than once, as copies or with a corrected nkill.

    Only rows of repeated incidents are compared in full, and copies collapse first.
    """
    rows = reports(spark, tables_dir)
    others = [c for c in rows.columns if c not in ("incident_id", "nkill")]
    repeated = rows.groupBy(F.col("incident_id").alias("repeated_id")).count().filter("count > 1")
    versions = (rows.join(repeated, rows["incident_id"].eqNullSafe(repeated["repeated_id"]), "left_semi")
                .groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n")))
    no_value = F.when(F.max(F.col("nkill").isNull()), F.array(F.lit(None).cast("string"))).otherwise(
        F.array().cast("array<string>"))
    return versions.groupBy("incident_id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.concat(F.sort_array(F.collect_set("nkill")), no_value).alias("nkill_values"),
        F.when(F.count(F.lit(1)) == 1, "copies")
        .when(F.count_distinct(F.struct(*others)) == 1, "nkill_corrected").otherwise("other").alias("kind"))


def request_failures_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing requests per channel, field and reason, and those that lack only province or city."""
    checked = validate_requests(requests(spark, tables_dir)).select("request_id", "channel", "errors")
    place = F.forall("errors", lambda e: e.isin("provstate:missing", "city:missing"))
    failures = checked.select("channel", place.alias("place"), F.explode("errors").alias("e"))
    parts = F.split("e", ":", 2)
    counts = (failures.groupBy("channel", parts[0].alias("field"), parts[1].alias("reason"))
              .agg(F.count(F.lit(1)).alias("requests"), F.sum(F.col("place").cast("long")).alias("place_only")))
    sizes = checked.groupBy(F.col("channel").alias("c")).agg(F.count(F.lit(1)).alias("channel_requests"))
    return counts.join(sizes, F.col("channel").eqNullSafe(F.col("c"))).drop("c")


def served_prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the stored bundle on form requests, by month, against the attack types established last."""
    scored, _ = score_requests(requests(spark, tables_dir), bundle_from_tables(spark, tables_dir))
    outcomes = spark.read.parquet(table_path(tables_dir, "request_outcomes"))
    actual = outcomes.groupBy("request_id").agg(F.max_by("attacktype1_txt", "confirmed_at").alias("actual"))
    correct = F.count_if(F.col("predicted_label") == F.col("actual"))
    return (scored.select("request_id", "predicted_label", F.trunc(utc_day("received_at"), "month").alias("month"))
            .join(actual, "request_id", "left").groupBy("month")
            .agg(F.count(F.lit(1)).alias("scored"), F.count("actual").alias("resolved"), correct.alias("correct"),
                 F.try_divide(correct, F.count("actual")).alias("accuracy")))


def weak_prediction_segments(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Kinds of feed incidents, by one or two features, that the model predicts far worse than the rest."""
    hit = (F.col("predicted_label") == F.col(spec.LABEL)).cast("long").alias("hit")
    return weak_segments(scored_feed(spark, tables_dir, bundle_path).select(*spec.CATEGORICALS, hit), spec.CATEGORICALS)
