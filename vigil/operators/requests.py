"""Validation and scoring of form requests that carry every feature as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil import spec
from vigil.functions.measures import clean_count_number
from vigil.functions.requests import parse_int, request_errors
from vigil.operators.joins import stored
from vigil.operators.classifier import encode_and_predict
from vigil.operators.encode import encode_with_unknown
from vigil.sources.bundle import ModelBundle


def validate_requests(df: DataFrame, key: str | None = "request_id") -> DataFrame:
    """Tag each request with ``errors`` (failing fields, in field order) and ``valid``.

    A field is missing when NULL or empty; a date or measure field must be,
    once trimmed, an optional sign and ASCII digits that fit a 32-bit int.
    Ranges are not checked.  With ``key``, copies of a request (double
    submissions, identical by definition) are reduced to one row.
    """
    if key is not None:
        df = df.dropDuplicates([key])
    return df.withColumn("errors", request_errors()).withColumn("valid", F.size("errors") == 0)


def parse_requests(valid: DataFrame) -> DataFrame:
    """Typed feature columns for valid requests: integers parsed, negative measures to 0.

    Categorical text is kept exactly as typed; it is matched against the
    vocabularies without trimming or case folding.
    """
    exprs = {c: parse_int(c) for c in spec.DATE_PARTS}
    exprs.update({c: clean_count_number(parse_int(c)) for c in spec.MEASURES})
    return valid.withColumns(exprs)


def score_requests(df: DataFrame, bundle: ModelBundle, key: str | None = "request_id"):
    """Score requests with a bundle; returns ``(scored, rejected)``.

    ``scored`` has one row per valid request with ``prediction``,
    ``predicted_label``, ``probability`` and ``probabilities``; ``rejected``
    keeps the invalid requests with their ``errors``.
    """
    # Both outputs read the checked requests; storing them keeps the copy
    # removal (a shuffle) and the checks to one pass.
    checked = stored(validate_requests(df, key))
    rejected = checked.filter(~F.col("valid")).drop("valid")
    valid = parse_requests(checked.filter(F.col("valid")).drop("valid", "errors"))
    return encode_and_predict(valid, bundle), rejected


def rejection_counts(checked: DataFrame, key: str = "request_id") -> DataFrame:
    """``(field, reason, requests)`` over validated requests, one count per failing field."""
    failures = checked.select(key, F.explode("errors").alias("_e"))
    parts = F.split(F.col("_e"), ":", 2)
    return (failures.select(key, parts[0].alias("field"), parts[1].alias("reason"))
            .groupBy("field", "reason").agg(F.count(F.lit(1)).alias("requests")))


def unseen_counts(valid: DataFrame, bundle: ModelBundle, cols=spec.CATEGORICALS) -> DataFrame:
    """``(feature, requests, unseen)``: valid requests whose value the vocabulary lacks, per field."""
    encoded = encode_with_unknown(valid.select(*cols), bundle.vocab, bundle.vocab_sizes, cols=cols)
    aggs = [F.count(F.lit(1)).alias("_requests")]
    for i, c in enumerate(cols):
        size = bundle.vocab_sizes.get(c, 0)
        aggs.append(F.coalesce(F.sum((F.col(f"{c}_index") == F.lit(size)).cast("long")), F.lit(0)).alias(f"_u{i}"))
    one = encoded.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col("_requests").alias("requests"),
                               F.col(f"_u{i}").alias("unseen")) for i, c in enumerate(cols)])
    return one.select(F.inline(cells))
