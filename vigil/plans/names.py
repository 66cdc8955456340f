"""Jobs that deal with names typed in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import spec
from vigil.operators.spelling import other_spellings, suggest, unify
from vigil.plans.expected_sql import CATEGORICALS, CLEAN_REPORTS
from vigil.plans.inputs import clean_reports, model, requests
from vigil.sources.published import new_version, newest_version, published_path

UNIFY_SPELLINGS_SQL = f"WITH rows AS ({CLEAN_REPORTS})" + "".join(f""",
{c}_names AS (SELECT name, arg_min(value, (-n, value)) AS spelling
  FROM (SELECT lower(trim({c}, ' ')) AS name, {c} AS value, count(*) AS n FROM rows GROUP BY ALL) GROUP BY name)"""
    for c in CATEGORICALS) + "\nSELECT rows.* REPLACE (" + ", ".join(f"{c}_names.spelling AS {c}" for c in CATEGORICALS) + (
    ")\nFROM rows") + "".join(f"\nJOIN {c}_names ON {c}_names.name = lower(trim(rows.{c}, ' '))" for c in CATEGORICALS)


def suggest_known_values(spark: SparkSession, tables_dir: str, bundle_path: str | None = None) -> DataFrame:
    """For typed form values that the model does not know, the known value that was probably meant.

    ``requests`` tells how many requests carry the typed value in that field.
    """
    vocab = model(spark, tables_dir, bundle_path).vocab.filter(F.col("feature").isin(*spec.CATEGORICALS))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("typed")) for c in spec.CATEGORICALS])
    typed = requests(spark, tables_dir).select("request_id", F.inline(pairs)).filter("typed <> ''")
    known = vocab.select("feature", F.col("value").alias("known"))
    # Only the few unknown values are shuffled and counted.
    unknown = typed.join(known.withColumnRenamed("known", "typed"), ["feature", "typed"], "left_anti")
    counted = unknown.groupBy("feature", "typed").agg(F.count_distinct("request_id").alias("requests"))
    return suggest(counted.select("feature", "typed"), known).join(counted, ["feature", "typed"])


def unify_spellings(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish the clean training export with one spelling for each name.

    Beside the ``incidents``, the new version at ``path`` holds ``changes``: how many rows changed in each column.
    """
    path = path or published_path(spark, "unified_incidents")
    rows = clean_reports(spark, tables_dir)
    others = other_spellings(rows, spec.CATEGORICALS)
    with new_version(spark, path) as version:
        unify(rows, others, spec.CATEGORICALS).write.parquet(f"{version}/incidents")
        columns = spark.createDataFrame([(c,) for c in spec.CATEGORICALS], "feature string")
        changes = others.groupBy("feature").agg(F.sum("n").alias("changed_rows"))
        columns.join(changes, "feature", "left").fillna(0).write.parquet(f"{version}/changes")
    return spark.read.parquet(f"{newest_version(spark, path)}/incidents")
