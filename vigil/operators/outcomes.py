"""Labeled rows from served requests, as their attack types are established and revised.

Neither the order of requests, outcomes and revisions matters, nor copies of them.
Requests that fail validation give no row, and rows without a request_id are passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil import spec
from vigil.operators.requests import parse_requests, validate_requests


def requests_with_outcomes(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(request_id, request, outcome): a valid request's features and its latest outcome, NULL where not yet there.

    On streams this is the running state.  One aggregation over both tables replaces
    a join, which would have to keep all earlier outcomes of a request too.
    """
    valid = parse_requests(validate_requests(requests, key=None).filter("valid"))
    served = valid.select("request_id", F.struct(*spec.SLOTS).alias("request"))
    found = outcomes.select("request_id", F.struct("confirmed_at", spec.LABEL).alias("outcome"))
    return (served.unionByName(found, allowMissingColumns=True).filter(F.col("request_id").isNotNull())
            .groupBy("request_id").agg(F.max("request").alias("request"), F.max("outcome").alias("outcome")))


def labeled_changes(known: DataFrame) -> DataFrame:
    """Rows of :func:`requests_with_outcomes` as labeled rows; a NULL label withdraws an earlier one."""
    both = known.filter(F.col("request").isNotNull() & F.col("outcome").isNotNull())
    return both.select("request_id", "request.*", f"outcome.{spec.LABEL}")


def newest_rows(changes: DataFrame, order: str) -> DataFrame:
    """The row of each request with the largest ``order``, unless that one withdraws it."""
    columns = [c for c in changes.columns if c != order]
    newest = changes.groupBy("request_id").agg(F.max_by(F.struct(*columns), order).alias("row"))
    return newest.select("row.*").filter(F.col(spec.LABEL).isNotNull())
