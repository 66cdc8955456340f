"""Jobs that read and clean the incident export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import spec
from vigil.operators.clean import clean_incidents, drop_unlabeled, fill_unknown, sanitize_measures, total_casualties
from vigil.plans.inputs import reports
from vigil.session import new_run_dir
from vigil.sources.tables import load_incident_export as _load_export
from vigil.sources.tables import read_parquet, table_path


def load_incident_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training export read with its declared schema, every row and value as stored."""
    return _load_export(spark, table_path(tables_dir, "incident_reports"))


def drop_unlabeled_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with an attack type label (empty and 'Unknown' labels count as labels)."""
    return drop_unlabeled(reports(spark, tables_dir)).select("incident_id", spec.LABEL)


def fill_unknown_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled rows with missing categorical text replaced by 'Unknown'."""
    labeled = drop_unlabeled(reports(spark, tables_dir))
    return fill_unknown(labeled, cols=spec.CATEGORICALS).select("incident_id", *spec.CATEGORICALS)


def sanitize_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled rows with the six measures as non-negative doubles."""
    labeled = drop_unlabeled(reports(spark, tables_dir))
    return sanitize_measures(labeled).select("incident_id", *spec.MEASURES)


def total_casualties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean labeled rows with killed plus wounded."""
    clean = clean_incidents(reports(spark, tables_dir))
    return total_casualties(clean).select("incident_id", spec.LABEL, "total_casualties")


def write_clean_incidents(raw: DataFrame, path: str) -> None:
    """Clean the export and write it as Parquet; fails if ``path`` exists."""
    clean_incidents(raw).write.mode("errorifexists").parquet(path)


def clean_training_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean labeled table that training and profiling read, and return it as written."""
    path = new_run_dir(spark, "clean_incidents")
    write_clean_incidents(reports(spark, tables_dir), path)
    schema = clean_incidents(reports(spark, tables_dir)).schema
    return read_parquet(spark, path, schema).select(*[F.col(f.name) for f in schema.fields])
