"""Choosing among several kinds of attack type classifiers, and keeping the best one for new rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import spec
from vigil.operators.encode import encode_with_unknown, slot_columns
from vigil.sources.published import new_version, newest_version

# Categories whose names are weighed one by one, and the width of the vector they are hashed into.
NAMED = ("country_txt", "region_txt", "targtype1_txt", "natlty1_txt", "weaptype1_txt")
HASHED_NAMES = 1 << 10
# Rows alike in these take the same way through most trees.
ALIKE = ("weaptype1_txt_index", "targtype1_txt_index", "country_txt_index", "nkill", "nwound", "iyear",
         "provstate_index", "city_index")
# Node statistics that the forest gathers in one pass.  They are updated at random places, which is fast
# only while they fit a processor's cache; with less room the forest makes more passes over the rows.
PASS_MEGABYTES = 12


def candidates() -> dict[str, Pipeline]:
    """The kinds that compete.  The forest splits on the 16 slots; the others weigh each category name by itself.

    Fit them with :func:`fit_kind`.
    """
    names = FeatureHasher(inputCols=list(NAMED), outputCol="features", numFeatures=HASHED_NAMES)
    slots = VectorAssembler(inputCols=slot_columns(), outputCol="features")
    return {
        "bayes": Pipeline(stages=[names, NaiveBayes(weightCol="weight")]),
        "linear": Pipeline(stages=[names, LogisticRegression(regParam=0.001, maxIter=50, weightCol="weight")]),
        "forest": Pipeline(stages=[slots, RandomForestClassifier(
            numTrees=40, maxDepth=8, maxBins=64, minInstancesPerNode=5, featureSubsetStrategy="0.6", seed=spec.SPLIT_SEED,
            maxMemoryInMB=PASS_MEGABYTES)]),
    }


def alike_together(encoded: DataFrame) -> DataFrame:
    """Sort each partition so that neighbouring rows update the same node statistics of a forest."""
    return encoded.sortWithinPartitions(*ALIKE)


def count_names(encoded: DataFrame) -> DataFrame:
    """Each combination of category names and label once, with its number of rows as ``weight``."""
    return encoded.groupBy(*NAMED, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def fit_kind(kind: Pipeline, encoded: DataFrame) -> PipelineModel:
    """Fit one of the :func:`candidates` on all rows.

    A kind that takes weights sees only names, of which there are far fewer
    combinations than rows, so its passes read the counted combinations.
    """
    return kind.fit(count_names(encoded) if kind.getStages()[-1].isSet("weightCol") else encoded)


def compare(fit_on: DataFrame, judge_on: DataFrame, kinds: dict[str, Pipeline]) -> dict[str, float]:
    """The share of ``judge_on`` that each kind predicts right after fitting it on ``fit_on``."""
    judge = MulticlassClassificationEvaluator(metricName="accuracy")
    return {name: judge.evaluate(fit_kind(kind, fit_on).transform(judge_on)) for name, kind in kinds.items()}


@dataclass
class ChosenClassifier:
    """A fitted classifier of any kind with the vocabularies that its rows are encoded with."""

    vocab: DataFrame
    model: PipelineModel

    def save(self, path: str) -> None:
        """Replace the classifier published at ``path``."""
        with new_version(self.vocab.sparkSession, path) as version:
            self.vocab.write.parquet(f"{version}/vocab")
            self.model.save(f"{version}/model")

    def predict(self, rows: DataFrame) -> DataFrame:
        """Clean rows with complete dates, with ``predicted_label`` and its ``probability``."""
        labels = self.vocab.filter(F.col("feature") == spec.LABEL).select(
            F.col("idx").cast("double").alias("prediction"), F.col("value").alias("predicted_label"))
        scored = self.model.transform(encode_with_unknown(rows, self.vocab))
        chance = F.element_at(vector_to_array("probability"), F.col("prediction").cast("int") + 1)
        return (scored.select(*rows.columns, "prediction", chance.alias("probability"))
                .join(labels, "prediction").drop("prediction"))


def load_classifier(spark: SparkSession, path: str) -> ChosenClassifier:
    version = newest_version(spark, path)
    return ChosenClassifier(spark.read.parquet(f"{version}/vocab"), PipelineModel.load(f"{version}/model"))
