"""Counts, shares, top-k lists, pivots and totals: the data behind the bar charts.

Every operator is a grouped aggregation with map-side partial aggregation,
so a hot key costs one row per task in the shuffle.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.joins import stored


def count_by(df: DataFrame, keys, name: str = "n", dropna: bool = False, sort: bool = False) -> DataFrame:
    """Rows per key combination; NULL keys form their own group unless ``dropna``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if dropna:
        for k in keys:
            df = df.filter(F.col(k).isNotNull())
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return out.orderBy(*[F.col(k).asc_nulls_last() for k in keys]) if sort else out


def top_k(df: DataFrame, key: str, k: int = 10, value: str | None = None, name: str = "n") -> DataFrame:
    """The ``k`` keys with the largest count (or sum of ``value``).

    Ties go to the smaller key in binary order, NULL last.  ``orderBy`` next
    to ``limit`` plans as a top-k per task, not a full sort.
    """
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    return (df.groupBy(key).agg(agg.alias(name))
            .orderBy(F.col(name).desc(), F.col(key).asc_nulls_last())
            .limit(k))


def class_share(df: DataFrame, key: str, name: str = "n", pct: str = "pct", decimals: int = 1) -> DataFrame:
    """Count and percentage per key, largest first, rounded half up.

    The percentage is one division of whole numbers, so it is rounded once.
    The total is a scalar subquery over the per-key counts, so
    no step gathers the groups into one task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    total = counts.agg(F.sum(name)).scalar()
    whole = lambda c: c.cast("decimal(38,0)")
    units = F.call_function("div", whole(F.col(name)) * F.lit(200 * 10 ** decimals) + whole(total), whole(total) * F.lit(2))
    return (counts.withColumn(pct, units / F.lit(float(10 ** decimals)))
            .orderBy(F.col(name).desc(), F.col(key).asc_nulls_last()))


def pivot_values(df: DataFrame, col: str) -> list:
    """Sorted distinct non-NULL values of ``col``: the pivot's column names."""
    return [r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct().orderBy(col).collect()]


def pivot_counts(df: DataFrame, row: str, col: str, values=None, fill=None) -> DataFrame:
    """Wide table of counts: one row per ``row`` value, one column per ``col`` value.

    Empty cells are NULL, or ``fill`` when given.
    """
    if values is None:
        values = pivot_values(df, col)
    wide = df.groupBy(row).pivot(col, values).count()
    if fill is not None:
        wide = wide.fillna(fill, subset=[c for c in wide.columns if c != row])
    return wide


def unpivot_counts(wide: DataFrame, row: str, values, name: str = "value", count: str = "n",
                   drop_null: bool = True) -> DataFrame:
    """Long form ``(row, name, count)`` of a pivoted table; NULL cells give no row when ``drop_null``."""
    cols = [c for c in wide.columns if c != row]
    positional = wide.toDF(row, *[f"_v{i}" for i in range(len(cols))])
    cells = F.array(*[
        F.struct(F.lit(v).alias(name), F.col(f"_v{i}").cast("long").alias(count)) for i, v in enumerate(values)
    ])
    long = positional.select(F.col(row), F.inline(cells))
    return long.filter(F.col(count).isNotNull()) if drop_null else long


def crosstab_counts(df: DataFrame, row: str, col: str) -> DataFrame:
    """Long-form crosstab with a zero for every (row value, column value) pair without rows.

    Counts are gathered into one map per row value and read out for every
    label, so labels never become column names and any text can be one.
    """
    counts = df.select(F.col(row).alias("r"), F.col(col).alias("c")).groupBy("r", "c").agg(F.count(F.lit(1)).alias("n"))
    labels = counts.agg(F.sort_array(F.collect_set("c"))).scalar()
    cells = counts.groupBy("r").agg(F.map_from_entries(
        F.collect_list(F.when(F.col("c").isNotNull(), F.struct("c", "n")))).alias("cells"))
    return (cells.select("r", "cells", F.explode(labels).alias("c"))
            .select("r", "c", F.coalesce(F.col("cells")[F.col("c")], F.lit(0)).alias("n")).toDF(row, col, "n"))


def sums_by(df: DataFrame, key: str, cols, order_by: str | None = None) -> DataFrame:
    """Sums of ``cols`` per key, optionally ordered by one of them descending, then key."""
    out = df.groupBy(key).agg(*[F.sum(c).alias(c) for c in cols])
    if order_by:
        out = out.orderBy(F.col(order_by).desc(), F.col(key).asc_nulls_last())
    return out


def weak_segments(df: DataFrame, cols, hit: str = "hit", least_share: float = 0.01, ratio: float = 0.5) -> DataFrame:
    """Segments of one or two columns' values where ``hit`` (0 or 1) is far rarer than over all rows.

    A segment needs ``least_share`` of all rows, and a share of hits below
    ``ratio`` times that of all.  Returns (feature_1, value_1, feature_2, value_2,
    incidents, correct, accuracy); for one column the second pair is empty text.
    A pair is no larger than either of its values, so only values that are frequent
    alone, at most 1 / ``least_share`` for each column, are combined.
    """
    counts = stored(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("hits")))
    total = counts.agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).first()
    if not total["n"]:
        total = {"n": 0, "hits": 0}
    enough = F.col("incidents") >= F.lit(least_share * total["n"] * (1 - 1e-12))  # 1 percent of 2900 is 29
    sums = [F.sum("n").alias("incidents"), F.sum("hits").alias("correct")]

    def cell(i, j=None):
        name, value = (F.lit(""), F.lit("")) if j is None else (F.lit(cols[j]), F.col(cols[j]))
        return F.struct(F.lit(cols[i]).alias("feature_1"), F.col(cols[i]).alias("value_1"),
                        name.alias("feature_2"), value.alias("value_2"))

    keys = ["feature_1", "value_1", "feature_2", "value_2"]
    single = counts.select("n", "hits", F.inline(F.array(*[cell(i) for i in range(len(cols))])))
    single = stored(single.filter("value_1 IS NOT NULL").groupBy(*keys).agg(*sums).filter(enough))
    frequent = {c: [] for c in cols}
    for row in single.select("feature_1", "value_1").collect():  # at most 1 / least_share for each column
        frequent[row["feature_1"]].append(row["value_1"])
    kept = counts.select("n", "hits", *[F.when(F.col(c).isin(frequent[c]), F.col(c)).alias(c) for c in cols])
    kept = kept.groupBy(*cols).agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    pairs = kept.select("n", "hits", F.inline(F.array(*[cell(i, j) for i, j in combinations(range(len(cols)), 2)])))
    pairs = pairs.filter("value_1 IS NOT NULL AND value_2 IS NOT NULL").groupBy(*keys).agg(*sums).filter(enough)
    found = single.unionByName(pairs).withColumn("accuracy", F.col("correct") / F.col("incidents"))
    return found.filter(F.col("accuracy") < F.lit(ratio * total["hits"] / max(total["n"], 1)))


def frequent_values(df: DataFrame, cols, k: int = 10, tracked: int = 100_000) -> DataFrame:
    """(feature, value, n): the ``k`` most frequent values of each column, NULL among them, from bounded sketches.

    Counts are exact for a column with up to ``tracked`` distinct values.  Beyond
    that, a count can be off by 3.5 / ``tracked`` of all rows.  Works on streams too,
    whose state is then one sketch per column.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols])
    tops = df.select(F.inline(pairs)).groupBy("feature").agg(F.expr(f"approx_top_k(value, {k}, {tracked})").alias("top"))
    return tops.select("feature", F.inline("top").alias("value", "n"))
