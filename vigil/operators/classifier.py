"""Fitting the multinomial logistic regression and scoring with a bundle.

Fitting uses MLlib.  Scoring evaluates the linear margins and the softmax
as ordinary column expressions built from the bundle, so it stays inside
whole-stage code generation and needs no shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil import spec
from vigil.operators.encode import encode_with_unknown, slot_columns
from vigil.operators.scale import scaled_slot
from vigil.sources.bundle import ModelBundle


def fit_classifier(train: DataFrame, features: str = "scaled", label: str = "label", max_iter: int = 100,
                   reg_param: float = 0.0, elastic_net: float = 0.0, tol: float = 1e-6, family: str = "auto"):
    """Fit logistic regression on an array-of-doubles feature column.

    Defaults match MLlib's: 100 iterations, no regularization, an intercept;
    more than two classes gives the multinomial model.
    """
    data = train.select(array_to_vector(F.col(features)).alias("_features"), F.col(label).cast("double").alias("_label"))
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=max_iter, regParam=reg_param,
                            elasticNetParam=elastic_net, tol=tol, family=family)
    return lr.fit(data)


def classifier_weights(model, num_classes: int):
    """Intercepts and coefficient rows, one per class, from a fitted model.

    A two-class model keeps one row of weights; it becomes a zero row for
    class 0 and the weights for class 1, which gives the same probabilities.
    """
    matrix = model.coefficientMatrix.toArray()
    intercepts = list(model.interceptVector.toArray())
    if matrix.shape[0] == 1 and num_classes == 2:
        return [0.0, intercepts[0]], [[0.0] * matrix.shape[1], list(matrix[0])]
    return intercepts, [list(row) for row in matrix]


def _margin(slots, stds, intercept, weights):
    expr = F.lit(float(intercept))
    for c, s, w in zip(slots, stds, weights):
        expr = expr + F.lit(float(w)) * scaled_slot(c, s)
    return expr


def predict_slots(df: DataFrame, bundle: ModelBundle, slots=None, keep_margins: bool = False) -> DataFrame:
    """Score rows whose 16 slot columns are present.

    Adds ``prediction`` (class index of the largest margin, ties to the
    lower index), ``predicted_label``, ``probabilities`` (softmax over the
    classes in class order, after subtracting the largest margin) and
    ``probability`` (that of the predicted class).

    The margins are built once as an array and everything else is an array
    function of it, so the plan stays small even where the optimizer copies
    an expression into a pushed-down filter.
    """
    slots = slots or slot_columns()
    k = bundle.num_classes
    margins = F.array(*[_margin(slots, bundle.stds, bundle.intercepts[j], bundle.coefs[j]) for j in range(k)])
    out = df.withColumn("_margins", margins)
    out = out.withColumn("_top", F.array_max("_margins"))
    out = out.withColumn("_exps", F.transform("_margins", lambda m: F.exp(m - F.col("_top"))))
    out = out.withColumn("_total", F.aggregate("_exps", F.lit(0.0), lambda acc, e: acc + e))
    # array_position finds the first largest margin: ties go to the lower class.
    out = out.withColumn("_pick", F.array_position("_margins", F.col("_top")).cast("int"))
    class_ids = F.array(*[F.lit(int(c)) for c in bundle.class_ids])
    labels = F.array(*[F.lit(l) for l in bundle.labels])
    out = out.withColumns({
        "probabilities": F.transform("_exps", lambda e: e / F.col("_total")),
        "prediction": F.element_at(class_ids, F.col("_pick")),
        "predicted_label": F.element_at(labels, F.col("_pick")),
    })
    out = out.withColumn("probability", F.element_at("probabilities", F.col("_pick")))
    if keep_margins:
        out = out.withColumn("margins", F.col("_margins"))
    return out.drop("_margins", "_top", "_exps", "_total", "_pick")


def encode_and_predict(df: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Encode the categoricals with the bundle's vocabularies (unseen to the size) and score."""
    encoded = encode_with_unknown(df, bundle.vocab, bundle.vocab_sizes)
    return predict_slots(encoded, bundle)


def decode_label(scored: DataFrame, labels, index: str = "prediction", name: str = "predicted_label") -> DataFrame:
    """Map a class index column back to its text with the label list in class order."""
    return scored.withColumn(name, F.element_at(F.array(*[F.lit(l) for l in labels]), F.col(index).cast("int") + 1))


def class_probability(scored: DataFrame, index: int = 1, name: str = "p") -> DataFrame:
    """The probability of one class (by position in class order) as a column."""
    return scored.withColumn(name, F.element_at("probabilities", index + 1))


def accuracy(scored: DataFrame, actual: str = spec.LABEL, predicted: str = "predicted_label") -> DataFrame:
    """``(test_rows, correct_rows, accuracy)`` in one aggregation."""
    hit = (F.col(predicted) == F.col(actual)).cast("long")
    return scored.agg(F.count(F.lit(1)).alias("test_rows"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct_rows")) \
        .withColumn("accuracy", F.try_divide(F.col("correct_rows").cast("double"), F.col("test_rows")))


def correct_predictions(scored: DataFrame, actual: str = "actual_label", predicted: str = "predicted_label") -> DataFrame:
    """Rows whose predicted label equals the actual label exactly."""
    return scored.filter(F.col(predicted) == F.col(actual))

