"""Reading tables with their schemas, CSV round trips and in-memory records."""

import pytest
from pyspark.sql import types as T

from vigil import spec
from vigil.session import new_run_dir
from vigil.sources.csv import csv_scan, csv_sink
from vigil.sources.records import records_source
from vigil.sources.tables import SchemaMismatch, read_parquet, read_table


def test_declared_schema_is_checked(spark):
    path = new_run_dir(spark, "bad-table")
    spark.createDataFrame([(1, "1999")], "incident_id bigint, iyear string").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="iyear is string"):
        read_parquet(spark, path, spec.INCIDENT_REPORTS)


@pytest.mark.parametrize("bad_first", [True, False])
def test_every_file_must_have_the_declared_columns(spark, sf001, bad_first):
    path = new_run_dir(spark, "mixed-table")
    good = read_table(spark, sf001, "incident_feed").limit(5)
    parts = [good.drop("nkill"), good] if bad_first else [good, good.drop("nkill")]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column nkill"):
        read_parquet(spark, path, spec.INCIDENT_FEED)


def test_reads_tables_with_declared_types(spark, sf001):
    df = read_table(spark, sf001, "incident_reports")
    assert df.schema == spec.INCIDENT_REPORTS


def test_csv_round_trip_and_refusal_to_overwrite(spark):
    path = new_run_dir(spark, "csv")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("label", T.StringType()),
                           T.StructField("p", T.DoubleType()), T.StructField("probs", T.ArrayType(T.DoubleType()))])
    rows = [(1, "Armed, assault", 0.1 + 0.2, [0.5, 0.5]), (2, "", 1e-17, [1.0]), (3, None, None, None),
            (4, 'say "hi"', 12000.0, [])]
    df = spark.createDataFrame(rows, schema)
    csv_sink(df, path)
    back = csv_scan(spark, path, T.StructType(schema.fields[:3] + [T.StructField("probs", T.StringType())]))
    got = {r["id"]: tuple(r) for r in back.collect()}
    assert got[1] == (1, "Armed, assault", 0.1 + 0.2, "[0.5,0.5]")
    assert got[2][1] == "" and got[2][2] == 1e-17
    assert got[3][1:] == (None, None, None)
    assert got[4][1] == 'say "hi"'
    with pytest.raises(Exception, match="already exists"):
        csv_sink(df, path)


def test_records_source_keeps_text(spark):
    df = records_source(spark, [{"request_id": 1, "iyear": 1970, "city": "Berlin"}, {"request_id": 2}])
    rows = {r["request_id"]: r for r in df.collect()}
    assert rows[1]["iyear"] == "1970" and rows[1]["city"] == "Berlin" and rows[2]["iyear"] is None


def test_csv_scan_infers_types_or_enforces_the_header(spark):
    path = new_run_dir(spark, "csv-infer")
    spark.createDataFrame([(1, "A", 2.5), (2, "B", None)], "id long, label string, p double") \
        .coalesce(1).write.option("header", True).csv(path)
    inferred = csv_scan(spark, path)
    assert dict(inferred.dtypes) == {"id": "int", "label": "string", "p": "double"}
    wrong = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                          T.StructField("p", T.DoubleType())])
    with pytest.raises(Exception):
        csv_scan(spark, path, wrong).collect()
