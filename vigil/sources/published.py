"""Tables and models that jobs replace as a whole, while others read them.

Each replacement is a new folder beside the earlier ones.  Readers take the newest
complete one, so they never see half of it, and a failed job changes nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vigil.session import shared_dir


def published_path(spark: SparkSession, name: str) -> str:
    """Where a job publishes its result unless told otherwise."""
    return f"{shared_dir(spark)}/vigil-published/{name}"


def _files(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path
    return folder, folder(path).getFileSystem(spark._jsc.hadoopConfiguration())


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """A new folder under ``path`` to write to; it becomes the newest version when the block ends without an error."""
    version = f"{path}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    yield version
    folder, files = _files(spark, path)
    files.create(folder(f"{version}/_SUCCESS"), True).close()


def newest_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete version under ``path``."""
    folder, files = _files(spark, path)
    found = [x.getPath().getName() for x in files.listStatus(folder(path))] if files.exists(folder(path)) else []
    for name in sorted((name for name in found if name.startswith("version=")), reverse=True):
        if files.exists(folder(f"{path}/{name}/_SUCCESS")):
            return f"{path}/{name}"
    raise FileNotFoundError(f"nothing complete is published under {path}")


def publish(df: DataFrame, path: str) -> None:
    """Replace the table published at ``path``; ``df`` may read its present version."""
    with new_version(df.sparkSession, path) as version:
        df.write.parquet(f"{version}/table")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{newest_version(spark, path)}/table")
