"""Names that are written in several ways: suggestions for unknown values, and one spelling for each name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.drift import value_counts
from vigil.operators.joins import stored


def plain(value: str) -> Column:
    """A name without case and outer spaces; accents, inner spaces and Unicode form still count."""
    return F.lower(F.trim(value))


def halves(name: Column, length: Column) -> Column:
    """What ``name`` shares with every name of ``length`` characters that is at most one edit away.

    An edit leaves either the first half of the other name or its second half as it is.
    """
    first = F.floor(length / 2).cast("int")
    return F.array(F.struct(length.alias("length"), F.lit(1).alias("half"), F.left(name, first).alias("part")),
                   F.struct(length.alias("length"), F.lit(2).alias("half"), F.right(name, length - first).alias("part")))


def suggest(typed: DataFrame, known: DataFrame) -> DataFrame:
    """(feature, typed, known, distance): for each typed value the nearest known ones, if at most one edit away.

    ``typed`` has (feature, typed), ``known`` has (feature, known).  The distance
    counts single characters inserted, deleted or replaced, after :func:`plain`.
    Only values that share a half are compared, never all pairs.
    """
    left = typed.distinct().withColumn("typed_name", plain("typed"))
    near = F.transform(F.array(*[F.lit(i) for i in (-1, 0, 1)]), lambda i: F.length("typed_name") + i)
    left = left.select("*", F.explode(F.filter(near, lambda n: n >= 0)).alias("n"))
    left = left.select("feature", "typed", "typed_name", F.inline(halves(F.col("typed_name"), F.col("n"))))
    right = known.distinct().withColumn("known_name", plain("known"))
    right = right.select("feature", "known", "known_name", F.inline(halves(F.col("known_name"), F.length("known_name"))))
    pairs = left.join(right, ["feature", "length", "half", "part"]).select(
        "feature", "typed", "known", F.levenshtein("typed_name", "known_name", 1).alias("distance"))
    found = pairs.filter("distance >= 0").groupBy("feature", "typed", "distance").agg(F.collect_set("known").alias("known"))
    return found.groupBy("feature", "typed").agg(F.min_by("known", "distance").alias("known"), F.min("distance").alias("distance")) \
        .select("feature", "typed", F.explode("known").alias("known"), "distance")


def other_spellings(df: DataFrame, cols) -> DataFrame:
    """(feature, value, spelling, n) of the values in ``cols`` that are not their name's commonest spelling.

    Values that are equal after :func:`plain` are one name.  Ties go to the first in binary order.
    """
    counts = stored(value_counts(df, cols).filter("value IS NOT NULL").withColumn("name", plain("value")))
    common = counts.groupBy("feature", "name").agg(
        F.min_by("value", F.struct(-F.col("n"), "value")).alias("spelling"))
    return counts.join(common, ["feature", "name"]).filter("value <> spelling").select("feature", "value", "spelling", "n")


def unify(df: DataFrame, others: DataFrame, cols) -> DataFrame:
    """``df`` with the spellings of :func:`other_spellings` replaced.  Only those rows find a partner in the joins."""
    out = df
    for c in cols:
        own = others.filter(F.col("feature") == c).select(F.col("value").alias("_value"), F.col("spelling").alias("_spelling"))
        out = out.join(own, out[c] == own["_value"], "left").withColumn(c, F.coalesce("_spelling", c)).drop("_value", "_spelling")
    return out.select(*df.columns)
