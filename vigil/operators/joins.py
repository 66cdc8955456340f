"""Derived tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vigil.session import new_run_dir


def stored(df: DataFrame) -> DataFrame:
    """Compute a derived table once and read it back from the shared folder.

    Unlike a cached table it cannot be mistaken for a later one over the same
    path, so a job that runs again sees files that arrived in between.  It
    also survives the loss of an executor.
    """
    path = new_run_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
