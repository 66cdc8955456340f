"""Read the stored Parquet tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vigil import spec


class SchemaMismatch(ValueError):
    """A stored file does not carry the columns or types a table declares."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, expected: T.StructType, where: str) -> None:
    """Fail unless every declared column is present with the declared type.

    Extra stored columns are allowed and ignored; nullability is not compared.
    """
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in expected.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def missing_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """(path, missing) for every file that lacks some of ``columns``; tasks read the footers.

    Spark reads a column that a file lacks as NULL, without an error.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                store, name = FileSystem.from_uri(file)
                stored = set(pq.read_schema(name, filesystem=store).names)
                missing = [c for c in columns if c not in stored]
                if missing:
                    yield pa.RecordBatch.from_pydict({"path": [file], "missing": [", ".join(missing)]})

    files = spark.read.format("binaryFile").load(path).select("path")
    return files.mapInArrow(look, "path string, missing string")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with an explicit schema after checking the stored one.

    Columns and types are checked on one file, and columns on all others, so
    no inference pass runs and column pruning still reaches the reader.  A
    later file that stores another type fails when it is scanned.
    """
    df = spark.read.schema(schema).parquet(path)
    files = df.inputFiles()
    if files:
        check_schema(spark.read.parquet(files[0]).schema, schema, path)
    if len(files) > 1:
        for row in missing_columns(spark, path, schema.names).limit(1).collect():
            raise SchemaMismatch(f"{row['path']}: missing column {row['missing']}")
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the declared tables from a folder of ``<name>.parquet`` files."""
    return read_parquet(spark, table_path(tables_dir, name), spec.SCHEMAS[name])


def load_incident_export(spark: SparkSession, path: str) -> DataFrame:
    """The training export as stored: 18 declared columns, every row and value kept."""
    df = read_parquet(spark, path, spec.INCIDENT_REPORTS)
    keep = [f.name for f in spec.INCIDENT_FEED.fields if f.name not in ("received_at", "batch_file")]
    return df.select(*keep)
