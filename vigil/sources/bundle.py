"""The model bundle: vocabularies, scaler and classifier stored as three tables.

A bundle folder holds ``vocab``, ``scaler`` and ``coefs`` as Parquet.  The
scaler and classifier are small by construction (16 slots, one row per
class) and are held on the driver once loaded; the vocabularies stay a
DataFrame, because the city vocabulary grows with the data.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil import spec
from vigil.operators.joins import stored
from vigil.sources.tables import read_table


@dataclass
class ModelBundle:
    vocab: DataFrame
    vocab_sizes: dict
    stds: list
    class_ids: list
    labels: list
    intercepts: list
    coefs: list
    slot_names: tuple = field(default=spec.SLOTS)

    @property
    def num_classes(self) -> int:
        return len(self.class_ids)

    def scaler_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(i, self.slot_names[i], s) for i, s in enumerate(self.stds)], spec.MODEL_SCALER)

    def coefs_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, l, float(b), [float(x) for x in w])
                for c, l, b, w in zip(self.class_ids, self.labels, self.intercepts, self.coefs)]
        return spark.createDataFrame(rows, spec.MODEL_COEFS)

    def save(self, path: str) -> None:
        """Save the three tables under ``path`` as a new version; a later save replaces an earlier one.

        Each save appends a ``version`` partition to every table, written
        classifier last, and loading picks the newest version that has a
        classifier.  An earlier bundle is superseded, not deleted, so a
        reader never sees a half-written one.
        """
        spark = self.vocab.sparkSession
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        tag = F.lit(version).alias("version")
        (self.vocab.select("feature", "value", "idx", tag)
         .write.mode("append").partitionBy("version").parquet(f"{path}/vocab"))
        (self.scaler_frame(spark).select("*", tag).coalesce(1)
         .write.mode("append").partitionBy("version").parquet(f"{path}/scaler"))
        (self.coefs_frame(spark).select("*", tag).coalesce(1)
         .write.mode("append").partitionBy("version").parquet(f"{path}/coefs"))


def bundle_from_frames(vocab: DataFrame, scaler: DataFrame, coefs: DataFrame) -> ModelBundle:
    """Load a bundle from its three tables.

    Vocabulary copies of one (feature, value) are dropped and the vocabulary
    is stored so that repeated scoring (and every micro-batch of a stream)
    reads the small table.
    """
    vocab = vocab.select("feature", "value", F.col("idx").cast("int").alias("idx")).dropDuplicates(["feature", "value"])
    vocab = stored(vocab)
    sizes = {r["feature"]: r["n"] for r in vocab.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    scaler_rows = scaler.orderBy("slot").limit(len(spec.SLOTS) + 1).collect()
    if len(scaler_rows) != len(spec.SLOTS):
        raise ValueError(f"scaler has {len(scaler_rows)} slots, expected {len(spec.SLOTS)}")
    stds = [r["std"] for r in scaler_rows]
    coef_rows = coefs.orderBy("class_idx").collect()
    if not coef_rows:
        raise ValueError("classifier has no classes")
    for r in coef_rows:
        if len(r["coefs"]) != len(spec.SLOTS):
            raise ValueError(f"class {r['class_idx']} has {len(r['coefs'])} coefficients")
    return ModelBundle(
        vocab=vocab,
        vocab_sizes=sizes,
        stds=stds,
        class_ids=[r["class_idx"] for r in coef_rows],
        labels=[r["attack_label"] for r in coef_rows],
        intercepts=[r["intercept"] for r in coef_rows],
        coefs=[list(r["coefs"]) for r in coef_rows],
    )


def _versioned(spark: SparkSession, path: str, schema):
    return spark.read.schema(T.StructType(schema.fields + [T.StructField("version", T.StringType())])).parquet(path)


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """Restore the newest bundle saved under ``path`` by :meth:`ModelBundle.save`."""
    coefs = _versioned(spark, f"{path}/coefs", spec.MODEL_COEFS)
    latest = coefs.agg(F.max("version")).collect()[0][0]
    if latest is None:
        raise FileNotFoundError(f"no saved bundle under {path}")

    def pick(df):
        return df.filter(F.col("version") == F.lit(latest)).drop("version")

    return bundle_from_frames(
        pick(_versioned(spark, f"{path}/vocab", spec.MODEL_VOCAB)),
        pick(_versioned(spark, f"{path}/scaler", spec.MODEL_SCALER)),
        pick(coefs),
    )


def bundle_from_tables(spark: SparkSession, tables_dir: str) -> ModelBundle:
    """The bundle stored as the ``model_vocab``, ``model_scaler`` and ``model_coefs`` tables."""
    return bundle_from_frames(
        read_table(spark, tables_dir, "model_vocab"),
        read_table(spark, tables_dir, "model_scaler"),
        read_table(spark, tables_dir, "model_coefs"),
    )
