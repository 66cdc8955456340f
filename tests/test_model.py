"""Scoring expressions against MLlib, bundle round trips and the training job on made-up incidents."""

import math
import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from vigil import spec
from vigil.operators.classifier import classifier_weights, predict_slots
from vigil.operators.encode import slot_columns
from vigil.plans.inputs import requests
from vigil.plans.scoring import score_request_table
from vigil.sources.bundle import ModelBundle


def _toy(spark, classes, n=600, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = i % classes
        slots = [rng.gauss(label * 0.7, 1.0) if s % 3 == 0 else rng.gauss(0, 2) for s in range(16)]
        rows.append((i, float(label), *slots))
    cols = slot_columns()
    schema = "id int, label double, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(rows, schema), cols


@pytest.mark.parametrize("classes", [2, 4])
def test_expression_scoring_matches_mllib(spark, classes):
    df, cols = _toy(spark, classes)
    data = df.withColumn("features", array_to_vector(F.array(*cols)))
    model = LogisticRegression(maxIter=50).fit(data)
    intercepts, coefs = classifier_weights(model, classes)
    vocab = spark.createDataFrame([], "feature string, value string, idx int")
    bundle = ModelBundle(vocab=vocab, vocab_sizes={}, stds=[1.0] * 16, class_ids=list(range(classes)),
                         labels=[f"c{i}" for i in range(classes)], intercepts=intercepts, coefs=coefs)
    ours = {r["id"]: (r["prediction"], r["probabilities"]) for r in predict_slots(df, bundle, cols).collect()}
    theirs = model.transform(data).select("id", "prediction", vector_to_array("probability").alias("p")).collect()
    for r in theirs:
        pred, probs = ours[r["id"]]
        assert pred == int(r["prediction"])
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(probs, r["p"]))
        assert math.isclose(sum(probs), 1.0, rel_tol=1e-12)


def test_ties_go_to_the_lower_class(spark):
    vocab = spark.createDataFrame([], "feature string, value string, idx int")
    bundle = ModelBundle(vocab=vocab, vocab_sizes={}, stds=[1.0] * 16, class_ids=[0, 1, 2], labels=["a", "b", "c"],
                         intercepts=[0.0, 1.0, 1.0], coefs=[[0.0] * 16] * 3)
    df = spark.createDataFrame([tuple([1.0] * 16)], ", ".join(f"{c} double" for c in slot_columns()))
    row = predict_slots(df, bundle).collect()[0]
    assert row["prediction"] == 1 and row["predicted_label"] == "b"


def _incidents(spark, n=3000, seed=3):
    """Made-up incident rows whose attack type follows the weapon, with some noise and dirt."""
    rng = random.Random(seed)
    weapons = {"Explosives": "Bombing", "Firearms": "Armed assault", "Melee": "Assassination"}
    rows = []
    for i in range(n):
        weapon = rng.choice(list(weapons))
        label = weapons[weapon] if rng.random() < 0.8 else rng.choice(list(weapons.values()))
        rows.append((19900101000000000 + i, 1990 + i % 30, i % 13, i % 29 if i % 50 else None,
                     rng.choice(["Aland", "Bland", None]), "North", "P1", f"city{i % 40}", "Gov", "Aland", weapon,
                     rng.choice(["0", "2", "n/a", "-99", "1.2.3", "15"]), 0.0, None, str(i % 5), 1.0, -99.0,
                     label if i % 97 else None, "src", None))
    return spark.createDataFrame(rows, spec.INCIDENT_REPORTS)
