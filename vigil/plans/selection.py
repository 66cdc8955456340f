"""Finding a better attack type classifier than the linear one on 16 slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import spec
from vigil.operators.clean import split_by_dates
from vigil.operators.encode import encode_with_unknown, fit_vocabulary
from vigil.operators.joins import stored
from vigil.operators.selection import ChosenClassifier, alike_together, candidates, compare, fit_kind, load_classifier
from vigil.operators.split import keyed_split
from vigil.plans.inputs import clean_reports
from vigil.plans.modeling import spread
from vigil.sources.published import publish, published_path

JUDGED_FROM = 60  # training rows of this bucket and above judge the kinds, those below are fitted


def select_attack_classifier(spark: SparkSession, tables_dir: str, path: str | None = None,
                             report_path: str | None = None) -> DataFrame:
    """Compare several kinds of classifiers, keep the best, and predict the held-out incidents with it.

    A quarter of the training rows judges the kinds; the winner is then fitted on
    all of them and published at ``path``.  ``report_path`` gets the accuracy of
    every kind.  Held-out rows play no part before they are predicted.
    """
    path = path or published_path(spark, "chosen_attack_classifier")
    rows, _ = split_by_dates(clean_reports(spark, tables_dir))
    rows = keyed_split(rows.select("incident_id", *spec.SLOTS, spec.LABEL))
    train = rows.filter("is_train")
    vocab = stored(fit_vocabulary(train).select("feature", "value", "idx"))
    encoded = stored(alike_together(spread(encode_with_unknown(train, vocab, cols=spec.VOCAB_COLUMNS)
                                           .withColumnRenamed(f"{spec.LABEL}_index", "label"))))
    kinds = candidates()
    results = compare(encoded.filter(F.col("bucket") < JUDGED_FROM), encoded.filter(F.col("bucket") >= JUDGED_FROM), kinds)
    best = max(results, key=results.get)
    publish(spark.createDataFrame([(name, share, name == best) for name, share in results.items()],
                                  "kind string, accuracy double, chosen boolean"),
            report_path or published_path(spark, "classifier_comparison"))
    ChosenClassifier(vocab, fit_kind(kinds[best], encoded)).save(path)
    held_out = rows.filter("NOT is_train").drop("bucket", "is_train")
    return load_classifier(spark, path).predict(held_out).select("incident_id", "predicted_label", "probability")
