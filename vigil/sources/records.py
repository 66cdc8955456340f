"""In-memory records as a table, for scoring a handful of typed requests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vigil import spec

# Request records carry every feature as text, as a form would post it.
REQUEST_RECORD = T.StructType(
    [T.StructField("request_id", T.LongType(), True)]
    + [T.StructField(name, T.StringType(), True) for name in spec.REQUEST_FIELDS]
)


def records_source(spark: SparkSession, records: Iterable[Mapping], schema: T.StructType = REQUEST_RECORD) -> DataFrame:
    """Turn dict records into a DataFrame; absent keys become NULL.

    Values are kept as given apart from turning numbers into their text
    for string fields, so the request validator sees what a form would send.
    """
    rows = []
    for record in records:
        row = []
        for field in schema.fields:
            value = record.get(field.name)
            if value is not None and isinstance(field.dataType, T.StringType) and not isinstance(value, str):
                value = str(value)
            row.append(value)
        rows.append(tuple(row))
    return spark.createDataFrame(rows, schema)
