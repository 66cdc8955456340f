"""Regional surges: the stream against SQL, and the rules that its counts follow."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_match, duck
from vigil.functions.times import utc_day
from vigil.operators.surges import REGION_SURGES_SQL, surges
from vigil.session import new_run_dir
from vigil.sources.tables import read_table
from vigil.streaming import jobs
from vigil.streaming.sources import feed_stream


def run_stream(spark, rounds):
    run = new_run_dir(spark, "surges-test")
    for rows in rounds:
        rows.write.mode("append").parquet(f"{run}/landing")
        jobs.start_region_surges(feed_stream(spark, f"{run}/landing", 2), f"{run}/counts", f"{run}/ck").awaitTermination()
    return f"{run}/counts"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stream_with_a_restart_matches_sql(spark, request, tables):
    tables = request.getfixturevalue(tables)
    feed = read_table(spark, tables, "incident_feed")
    part = F.pmod(F.hash("received_at", "incident_id"), F.lit(3))  # neither round is in order of arrival
    counts = run_stream(spark, [feed.filter(part == 0).repartition(3), feed.filter(part > 0).repartition(3)])
    expected = duck(tables).execute(REGION_SURGES_SQL).fetchall()
    assert expected and jobs.read_surges(spark, counts).columns == ["region_txt", "day", "incidents", "upper_fence"]
    assert_rows_match(jobs.read_surges(spark, counts).collect(), expected)


def test_an_incident_moves_to_its_earliest_day(spark, odd):
    schema = read_table(spark, odd, "incident_feed").schema
    empty = dict.fromkeys(schema.names)
    def sent(*rows):
        return spark.createDataFrame([tuple({**empty, "incident_id": i, "region_txt": r, "received_at": datetime(2024, 1, d, 12)}.values())
                                      for i, r, d in rows], schema).coalesce(1)
    counts = run_stream(spark, [sent((1, None, 9), (1, None, 9), (2, "A", 9)), sent((1, None, 5), (1, "A", 7)), sent((1, None, 7))])
    found = {(r["region_txt"], r["day"].day): r["incidents"] for r in jobs.read_current(spark, counts).collect() if r["incidents"]}
    assert found == {("Unknown", 5): 1, ("A", 9): 1, ("A", 7): 1}


def test_quiet_days_count_as_zero_and_the_first_weeks_have_no_surge(spark):
    start = date(2024, 1, 1)
    rows = [("A", start, 100), ("A", start + timedelta(27), 50), ("A", start + timedelta(28), 1), ("B", start + timedelta(40), 1)]
    found = surges(spark.createDataFrame(rows, "region_txt string, day date, incidents long")).collect()
    assert_rows_match(found, [("A", start + timedelta(28), 1, 0.0), ("B", start + timedelta(40), 1, 0.0)])
    assert surges(spark.createDataFrame([], "region_txt string, day date, incidents long")).count() == 0


def test_days_are_utc_in_every_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.sql("SELECT timestamp_micros(x) AS t FROM VALUES (-1L), (0L), (86399999999L), (1717200000000000L), (null) AS v(x)")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        found = [r[0] for r in times.select(utc_day("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1), date(2024, 6, 1), None]
