"""The cleaned and scored inputs that most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.classifier import encode_and_predict
from vigil.operators.clean import clean_incidents, split_by_dates
from vigil.sources.bundle import ModelBundle, bundle_from_tables, load_bundle
from vigil.sources.tables import read_table


def reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_reports")


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_feed")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_requests")


def outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_outcomes")


def clean_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labeled export with missing text as 'Unknown' and measures as clean doubles."""
    return clean_incidents(reports(spark, tables_dir))


def clean_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_incidents(feed(spark, tables_dir))


def model(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> ModelBundle:
    """The model that training saved at ``bundle_path``, or else the one stored as tables."""
    return load_bundle(spark, bundle_path) if bundle_path else bundle_from_tables(spark, tables_dir)


def scored_feed(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Clean feed rows with complete dates, scored with :func:`model`."""
    bundle = model(spark, tables_dir, bundle_path)
    rows, _ = split_by_dates(clean_feed(spark, tables_dir))
    return encode_and_predict(rows, bundle)


def with_total(df: DataFrame) -> DataFrame:
    return df.withColumn("total_casualties", F.col("nkill") + F.col("nwound"))


