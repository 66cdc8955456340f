"""Headed CSV files: the exchange format of the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Stand-in for an unquoted empty field while reading; never written by the sink.
NULL_TOKEN = "\u0000<null>\u0000"
# Text is written as it is, outer spaces included.
WRITE_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = True) -> DataFrame:
    """Read a headed CSV folder or file.

    Quoted fields may hold line breaks, so each file is read by one task.  With
    ``line_breaks`` off they may not, and large files are split among tasks.

    With a schema the header must name the same columns (``enforceSchema``
    off) and malformed rows fail the read; without one the types are
    inferred, which costs an extra pass over the data.
    """
    # The writer leaves NULL as an unquoted empty field and writes empty text
    # as "".  Reading unquoted empties as a private token that then counts as
    # NULL keeps the two apart.
    reader = spark.read.option("header", True).option("multiLine", line_breaks).option("nullValue", NULL_TOKEN)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", False).option("mode", "FAILFAST").csv(path)


def serialize_for_csv(df: DataFrame) -> DataFrame:
    """Turn array columns into JSON text, since CSV cannot hold them."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV folder; fails if ``path`` exists.

    Output stays parallel (one part file per task) unless ``single_file``
    asks for one part, which funnels every row through one task.
    """
    out = serialize_for_csv(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
