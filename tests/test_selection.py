"""Choosing a classifier: its report, its use of training rows only, and the published bundle."""

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F
from vigil import spec
from vigil.operators.selection import ALIKE, NAMED, alike_together, candidates, fit_kind
from vigil.plans.selection import select_attack_classifier


def simple_rule_hits(train, test):
    """How many rows the commonest label of their weapon type predicts right."""
    counts = train.groupby(["weaptype1_txt", spec.LABEL]).size().reset_index(name="n").sort_values("n")
    rule = dict(zip(counts["weaptype1_txt"], counts[spec.LABEL]))
    common = train[spec.LABEL].mode()[0]
    return (test["weaptype1_txt"].map(lambda x: rule.get(x, common)) == test[spec.LABEL]).sum()


def named_rows(spark):
    """Rows made up for the test: 400 rows with 12 combinations of names and label."""
    return spark.range(400).select(
        *[F.concat(F.lit(f"{name} "), (F.col("id") % (2 + k % 2)).cast("string")).alias(name) for k, name in enumerate(NAMED)],
        F.when(F.col("id") % 7 < 5, F.col("id") % 2).otherwise(1 - F.col("id") % 2).cast("int").alias("label"))


@pytest.mark.parametrize("name", ["bayes", "linear"])
def test_kinds_that_weigh_names_fit_counted_combinations(spark, monkeypatch, name):
    rows, kind, fit, seen = named_rows(spark), candidates()[name], Pipeline.fit, []
    monkeypatch.setattr(Pipeline, "fit", lambda self, df, params=None: seen.append(df) or fit(self, df, params))
    counted = fit_kind(kind, rows)
    assert seen[0].count() == rows.distinct().count() < rows.count()
    assert seen[0].agg(F.sum("weight")).first()[0] == rows.count()

    single = fit(kind, rows.withColumn("weight", F.lit(1.0)))
    names = rows.select(*NAMED).distinct().orderBy(*NAMED)
    for one, other in zip(counted.transform(names).collect(), single.transform(names).collect(), strict=True):
        assert one["prediction"] == other["prediction"]
        assert list(one["probability"]) == pytest.approx(list(other["probability"]), abs=0.001)


def test_rows_that_are_alike_lie_together(spark):
    rows = spark.range(300).select("id", *[(F.col("id") * 7919 % (2 + k)).alias(c) for k, c in enumerate(ALIKE)]).repartition(3)
    parts = alike_together(rows).rdd.glom().collect()
    assert sorted(r["id"] for part in parts for r in part) == list(range(300))
    for part in parts:
        keys = [tuple(r[c] for c in ALIKE) for r in part]
        assert keys == sorted(keys)
