"""Vocabularies for the categorical columns and the label, and encoding with them.

A vocabulary is a table ``(feature, value, idx)``; it stays a DataFrame so
that encoding is a join and scales with the number of distinct values
instead of living on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil import spec
from vigil.operators.ranking import index_within_groups


def stack_columns(df: DataFrame, cols, key: str = "feature", value: str = "value") -> DataFrame:
    """One ``(feature, value)`` row per input row and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias(key), F.col(c).alias(value)) for c in cols])
    return df.select(F.inline(pairs))


def fit_vocabulary(df: DataFrame, cols=spec.VOCAB_COLUMNS) -> DataFrame:
    """Number each column's distinct values from 0, most frequent first.

    Ties go to the smaller value in binary order; text is compared exactly,
    so case and space variants are distinct values.  NULL is never an entry.
    Returns ``(feature, value, idx, n)``.  The counts use one shuffle with
    map-side partial aggregation, so a hot value costs one row per task.
    """
    counts = (
        stack_columns(df, cols)
        .filter(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = index_within_groups(counts, "feature", [F.col("n").desc(), F.col("value").asc()])
    return ranked.select("feature", "value", "idx", "n")


def vocabulary_sizes(vocab: DataFrame) -> dict[str, int]:
    """Entries per feature.  One row per feature reaches the driver."""
    return {r["feature"]: r["n"] for r in vocab.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}


def _lookup(vocab: DataFrame, feature: str, out: str) -> DataFrame:
    return vocab.filter(F.col("feature") == F.lit(feature)).select(
        F.col("value").alias(f"_{out}_value"), F.col("idx").cast("int").alias(out)
    )


def encode_with_unknown(df: DataFrame, vocab: DataFrame, sizes: dict[str, int] | None = None,
                        cols=spec.CATEGORICALS, suffix: str = "_index") -> DataFrame:
    """Add ``<col>_index`` for each column; an unseen value gets the vocabulary size.

    'Unknown' is an ordinary entry, so fill missing text before encoding, or
    NULL lands in the unseen bucket.  Spark decides by a vocabulary's size in
    bytes whether to broadcast it.
    """
    if sizes is None:
        sizes = vocabulary_sizes(vocab)
    out = df
    for c in cols:
        name = f"{c}{suffix}"
        lookup = _lookup(vocab, c, name)
        out = out.join(lookup, on=out[c] == lookup[f"_{name}_value"], how="left").drop(f"_{name}_value")
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(sizes.get(c, 0))).cast("int"))
    return out


def encode_strict(df: DataFrame, vocab: DataFrame, sizes: dict[str, int] | None = None,
                  cols=spec.CATEGORICALS, suffix: str = "_index") -> DataFrame:
    """As :func:`encode_with_unknown`, but any value missing from the vocabulary raises ValueError.

    All distinct values are checked before any row is returned; the error
    names a feature and value.
    """
    known = vocab.select("feature", F.col("value"))
    seen = stack_columns(df, cols).distinct()
    unknown = seen.join(known, (seen["feature"] == known["feature"]) & (seen["value"] == known["value"]), "left_anti")
    for row in unknown.limit(1).collect():
        value = "NULL" if row["value"] is None else row["value"]
        raise ValueError(f"value unknown to the {row['feature']} vocabulary: {value}")
    return encode_with_unknown(df, vocab, sizes, cols, suffix)


def assemble_slots(df: DataFrame, date_parts=spec.DATE_PARTS, measures=spec.MEASURES,
                   categoricals=spec.CATEGORICALS, suffix: str = "_index", name: str = "features") -> DataFrame:
    """Pack the 16 slots into an array of doubles; indices are used as plain numbers."""
    slots = list(date_parts) + list(measures) + [f"{c}{suffix}" for c in categoricals]
    return df.withColumn(name, F.array(*[F.col(c).cast("double") for c in slots]))


def slot_columns(date_parts=spec.DATE_PARTS, measures=spec.MEASURES, categoricals=spec.CATEGORICALS,
                 suffix: str = "_index") -> list[str]:
    """Column names of the 16 slots after encoding, in slot order."""
    return list(date_parts) + list(measures) + [f"{c}{suffix}" for c in categoricals]
