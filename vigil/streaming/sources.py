"""Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vigil import spec


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path`` (a folder or a glob), read with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, path, spec.INCIDENT_FEED, max_files_per_trigger)


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, path, spec.SCORE_REQUESTS, max_files_per_trigger)


def outcome_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, path, spec.REQUEST_OUTCOMES, max_files_per_trigger)
