"""How far one table's values have moved away from another's, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.joins import stored


def value_counts(df: DataFrame, cols) -> DataFrame:
    """(feature, value, n): how often each distinct value of each column occurs; NULL is a value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(F.inline(pairs)).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def drift(before: DataFrame, after: DataFrame, cols) -> DataFrame:
    """(feature, shift, new_share) for each column that both tables have.

    ``shift`` is half the sum of the differences between the shares that each value
    has in either table: 0 for equal distributions, 1 when no value is common.
    ``new_share`` is the share of rows of ``after`` whose value ``before`` lacks.
    Both are NULL when a table that they need is empty.  The rows are counted
    first, so a frequent value costs one row for each task.
    """
    sides = value_counts(before, cols).select("feature", "value", F.col("n").alias("old"), F.lit(0).alias("new")).unionAll(
        value_counts(after, cols).select("feature", "value", F.lit(0), F.col("n")))
    values = stored(sides.groupBy("feature", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    totals = values.groupBy("feature").agg(F.sum("old").alias("all_old"), F.sum("new").alias("all_new"))
    apart = F.abs(F.try_divide("old", "all_old") - F.try_divide("new", "all_new"))
    unseen = F.when(F.col("old") == 0, F.col("new")).otherwise(0)
    found = values.join(totals, "feature").groupBy("feature").agg(
        (F.sum(apart) / 2).alias("shift"), F.try_divide(F.sum(unseen), F.first("all_new")).alias("new_share"))
    every = before.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return every.join(found, "feature", "left")
