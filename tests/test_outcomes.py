"""Labeled rows from served requests: streams against SQL, in any order, with revisions and withdrawals."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_match, duck
from vigil import spec
from vigil.plans.expected_sql import LABELED_REQUESTS_SQL
from vigil.plans.inputs import outcomes, requests
from vigil.session import new_run_dir
from vigil.streaming import jobs
from vigil.streaming.sources import outcome_stream, request_stream


def run_stream(spark, rounds):
    """Yields the labeled rows after each round of (requests, outcomes)."""
    run = new_run_dir(spark, "outcomes-test")
    for served, found in rounds:
        served.write.mode("append").parquet(f"{run}/requests")
        found.write.mode("append").parquet(f"{run}/outcomes")
        jobs.start_learning_from_outcomes(request_stream(spark, f"{run}/requests", 2), outcome_stream(spark, f"{run}/outcomes", 2),
                                          f"{run}/labeled", f"{run}/ck").awaitTermination()
        yield jobs.read_labeled_requests(spark, f"{run}/labeled")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_streams_with_a_restart_match_sql(spark, request, tables):
    tables = request.getfixturevalue(tables)
    served, found = requests(spark, tables), outcomes(spark, tables)
    part = lambda rows: F.pmod(F.hash(*rows.columns), F.lit(2))  # neither round is in order of time
    *_, result = run_stream(spark, [(served.filter(part(served) == i).repartition(3), found.filter(part(found) == i).repartition(3))
                                    for i in range(2)])
    expected = duck(tables).execute(LABELED_REQUESTS_SQL)
    assert result.columns == [d[0] for d in expected.description] == ["request_id", *spec.SLOTS, spec.LABEL]
    assert_rows_match(result.collect(), expected.fetchall())


def test_a_finding_is_revised_withdrawn_and_waits_for_its_request(spark):
    # Made-up requests and findings.
    def served(*ids):
        fields = {**dict.fromkeys(spec.REQUEST_FIELDS, "x"), **dict.fromkeys(spec.INTEGER_FIELDS, " -3 ")}
        return spark.createDataFrame([(i, datetime(2024, 1, 1), "web", *fields.values()) for i in ids], spec.SCORE_REQUESTS)

    def found(*rows):
        return spark.createDataFrame([(i, datetime(2024, 2, day), label) for i, day, label in rows], spec.REQUEST_OUTCOMES)

    rounds = [(served(1, 2, 2), found((1, 5, "Bombing"), (2, 5, "Bombing"), (3, 9, "Hijacking"), (4, 1, "Bombing"))),
              (served(3), found((1, 7, None), (2, 3, "Unknown"), (3, 8, None))),
              (served(3), found((1, 8, "Kidnapping"), (2, 6, "Unknown")))]
    seen = [{r["request_id"]: r[spec.LABEL] for r in rows.collect()} for rows in run_stream(spark, rounds)]
    assert seen == [{1: "Bombing", 2: "Bombing"}, {2: "Bombing", 3: "Hijacking"}, {1: "Kidnapping", 2: "Unknown", 3: "Hijacking"}]
