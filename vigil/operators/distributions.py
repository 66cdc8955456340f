"""Correlations, box statistics, kernel densities and histograms as Spark aggregations.

Each operator first collapses rows to ``(key, value, weight)`` with a
partially aggregated shuffle, so the later steps work on distinct values,
not on rows, and a hot key costs one row per distinct value.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.joins import stored
from vigil.operators.ranking import running_totals_within_groups

GRID_POINTS = 100
SQRT_2PI = math.sqrt(2.0 * math.pi)


# -- correlations -------------------------------------------------------------

def correlation_sums(df: DataFrame, cols) -> DataFrame:
    """(i, j, n, sxx, syy, sxy): co-moments of every two columns, by position; a pair skips rows where either is NULL.

    A row is counted once for each pair with one small set of sums, so the
    generated code and the state of a stream stay small however many columns there are.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(cols[i]).cast("double").alias("x"),
                               F.col(cols[j]).cast("double").alias("y"))
                      for i, j in itertools.combinations_with_replacement(range(len(cols)), 2)])
    rows = df.select(F.inline(pairs)).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return rows.groupBy("i", "j").agg(F.count(F.lit(1)).alias("n"), F.regr_sxx("y", "x").alias("sxx"),
                                      F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))


def correlations_from_sums(sums: DataFrame, cols) -> DataFrame:
    """``(x, y, r, pairs)`` for every ordered pair from the co-moments.

    ``r`` is NULL when fewer than two pairs exist or either side is constant
    over them; the diagonal is exactly 1 when defined.
    """
    order = [(min(i, j), max(i, j), cols[i], cols[j]) for i, j in itertools.product(range(len(cols)), repeat=2)]
    cells = sums.sparkSession.createDataFrame(order, "i int, j int, x string, y string")
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(F.col("i") == F.col("j"), 1.0).otherwise(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    return cells.join(sums, ["i", "j"], "left").select(
        "x", "y", F.when(defined, r).alias("r"), F.coalesce("n", F.lit(0)).cast("long").alias("pairs"))


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, in one pass."""
    return correlations_from_sums(correlation_sums(df, cols), cols)


# -- box statistics -----------------------------------------------------------

def value_weights(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, value, w)``: how many rows carry each value; NULL keys and values are skipped."""
    return (df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
            .groupBy(key, value).agg(F.count(F.lit(1)).alias("w")))


def quartiles(ranked: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, n, q1, median, q3)`` with linear interpolation between order statistics.

    ``ranked`` has (key, value, w), the weight ``before`` each value in its group,
    and the group's ``n``.  A quartile lies at position p(n-1), between two order
    statistics that are found by their ranks, so no group has to fit into one task.
    """

    def at(position):
        return F.max(F.when((F.col("before") <= position) & (position < F.col("before") + F.col("w")), F.col(value)))

    sides, found = [F.first("n").alias("n")], []
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        position = F.lit(p) * (F.col("n") - 1)
        low = F.floor(position).cast("long")
        sides += [at(low).alias(f"{name}_low"), at(F.least(low + 1, F.col("n") - 1)).alias(f"{name}_high")]
        found.append((F.col(f"{name}_low") + (position - low) * (F.col(f"{name}_high") - F.col(f"{name}_low"))).alias(name))
    return ranked.groupBy(key).agg(*sides).select(key, "n", *found)


def with_fences(stats: DataFrame, whisker: float = 1.5) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return stats.withColumn("lo_fence", F.col("q1") - F.lit(whisker) * iqr) \
                .withColumn("hi_fence", F.col("q3") + F.lit(whisker) * iqr)


def _weights_once(df: DataFrame, key: str, value: str) -> DataFrame:
    """The (key, value, w) table, stored so that every later step reads it, not the input."""
    return stored(value_weights(df, key, value).withColumn(value, F.col(value).cast("double")))


def _ranked_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """Each group's distinct values with their weights and the weight before them; the input is scanned once."""
    return running_totals_within_groups(_weights_once(df, key, value), key, [F.col(value).asc()], "w", total="n")


def box_stats(df: DataFrame, key: str, value: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier count of ``value`` per ``key``.

    Whiskers are the most extreme values within the fences (1.5 IQR beyond
    the quartiles); outliers lie strictly beyond them.  Returns
    ``(key, n, q1, median, q3, whisker_lo, whisker_hi, n_outliers)``.
    """
    ranked = _ranked_values(df, key, value)
    stats = with_fences(quartiles(ranked, key, value), whisker)
    v = F.col(value)
    inside = (v >= F.col("lo_fence")) & (v <= F.col("hi_fence"))
    once = [F.first(c).alias(c) for c in ("n", "q1", "median", "q3")]
    return ranked.drop("n").join(stats, on=key).groupBy(key).agg(
        *once, F.min(F.when(v >= F.col("lo_fence"), v)).alias("whisker_lo"),
        F.max(F.when(v <= F.col("hi_fence"), v)).alias("whisker_hi"),
        F.sum(F.when(inside, 0).otherwise(F.col("w"))).cast("long").alias("n_outliers"))


def outlier_rows(df: DataFrame, key: str, value: str, whisker: float = 1.5) -> DataFrame:
    """Rows whose value lies strictly beyond their key's fences, tagged ``side`` low or high."""
    fences = with_fences(quartiles(_ranked_values(df, key, value), key, value), whisker).select(key, "lo_fence", "hi_fence")
    v = F.col(value)
    side = F.when(v < F.col("lo_fence"), F.lit("low")).when(v > F.col("hi_fence"), F.lit("high"))
    return (df.filter(F.col(key).isNotNull() & v.isNotNull()).join(fences, on=key)
            .withColumn("side", side).filter(F.col("side").isNotNull())
            .drop("lo_fence", "hi_fence"))


def approx_quartiles(df: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """``(key, n, q1, median, q3)`` from a mergeable quantile sketch per key.

    Each quartile is a value of the group whose rank is within about
    ``1/accuracy`` of n of the exact rank; memory per group is bounded by
    the sketch, not by the group's size.
    """
    qs = F.percentile_approx(F.col(value).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
            .select(key, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))


def approx_box_stats(df: DataFrame, key: str, value: str, whisker: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """The columns of :func:`box_stats` from one mergeable quantile sketch per key; works on streams too.

    The sketch gives every thousandth of a group's values.  Quartiles and whiskers
    are values whose ranks are off by about a thousandth of n, and so is ``n_outliers``.
    """
    steps = 1000
    grid = F.percentile_approx(F.col(value).cast("double"), [i / steps for i in range(steps + 1)], accuracy)
    stats = (df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
             .groupBy(key).agg(F.count(F.lit(1)).alias("n"), grid.alias("_grid"))
             .select(key, "n", "_grid", *[F.col("_grid")[steps * i // 4].alias(name)
                                          for i, name in enumerate(("q1", "median", "q3"), 1)]))
    inside = F.filter("_grid", lambda v: (v >= F.col("lo_fence")) & (v <= F.col("hi_fence")))
    return with_fences(stats, whisker).withColumn("_inside", inside).select(
        key, "n", "q1", "median", "q3", F.array_min("_inside").alias("whisker_lo"), F.array_max("_inside").alias("whisker_hi"),
        F.round(F.col("n") * (1 - F.size("_inside") / (steps + 1))).cast("long").alias("n_outliers"))


# -- kernel densities ---------------------------------------------------------

def _grid_from_stats(stats: DataFrame, key: str, points: int) -> DataFrame:
    stats = stats.filter((F.col("n") >= 2) & (F.col("s") > 0))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    return (stats.withColumn("bandwidth", h)
            .withColumn("g_lo", F.col("vmin") - F.lit(2.0) * F.col("bandwidth"))
            .withColumn("g_hi", F.col("vmax") + F.lit(2.0) * F.col("bandwidth"))
            .withColumn("g_step", (F.col("g_hi") - F.col("g_lo")) / F.lit(points - 1))
            .select(key, "n", "bandwidth", "g_lo", "g_hi", "g_step"))


def density_grid(df: DataFrame, key: str, value: str, points: int = GRID_POINTS) -> DataFrame:
    """Per key: n, bandwidth h = s * n^(-1/5), and the grid from min-2h to max+2h, from the rows.

    Keys with fewer than two values or no spread get no grid.
    """
    x = F.col(value).cast("double")
    stats = (df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
             .groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(x).alias("s"),
                               F.min(x).alias("vmin"), F.max(x).alias("vmax")))
    return _grid_from_stats(stats, key, points)


def weighted_density_grid(weights: DataFrame, key: str, value: str, points: int = GRID_POINTS) -> DataFrame:
    """As :func:`density_grid`, from (key, value, w) weights; the deviation is computed in two passes."""
    x, w = F.col(value), F.col("w")
    first = stored(weights.groupBy(key).agg(
        F.sum(w).alias("n"), (F.sum(w * x) / F.sum(w)).alias("_mean"), F.min(x).alias("vmin"), F.max(x).alias("vmax")))
    spread = (weights.join(first.select(key, "_mean"), on=key)
              .groupBy(key).agg(F.sum(w * (x - F.col("_mean")) * (x - F.col("_mean"))).alias("_m2")))
    stats = spread.join(first, on=key).withColumn(
        "s", F.when(F.col("vmin") == F.col("vmax"), 0.0).otherwise(F.sqrt(F.col("_m2") / (F.col("n") - F.lit(1)))))
    return _grid_from_stats(stats, key, points)


def _kernel_sum(weights: DataFrame, grid: DataFrame, key: str, value: str, points: int) -> DataFrame:
    """Evaluate the Gaussian kernel sum at every grid point.

    Each distinct (key, value) row expands to the grid's points and the
    contributions are summed per (key, point); the expansion is a constant
    factor per distinct value, and partial aggregation collapses it within
    each task before the shuffle.
    """
    point = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    expanded = weights.join(grid, on=key).select(key, value, "w", "n", "bandwidth", "g_lo", "g_hi", "g_step", point)
    g = F.when(F.col("point") == points - 1, F.col("g_hi")).otherwise(F.col("g_lo") + F.col("point") * F.col("g_step"))
    z = (g - F.col(value)) / F.col("bandwidth")
    contrib = F.col("w") * F.exp(F.lit(-0.5) * z * z)
    summed = expanded.withColumn("g", g).groupBy(key, "point").agg(
        F.sum(contrib).alias("_k"), F.first("g").alias("g"), F.first("n").alias("n"), F.first("bandwidth").alias("bandwidth"))
    density = F.col("_k") / (F.col("n") * F.col("bandwidth") * F.lit(SQRT_2PI))
    return summed.select(key, F.col("point").cast("int").alias("point"), "g", density.alias("density"), "bandwidth")


def kernel_density(df: DataFrame, key: str, value: str, points: int = GRID_POINTS) -> DataFrame:
    """Exact Gaussian kernel density of ``value`` per ``key`` on a 100-point grid (violin data)."""
    weights = _weights_once(df, key, value)
    return _kernel_sum(weights, weighted_density_grid(weights, key, value, points), key, value, points)


def binned_kernel_density(df: DataFrame, key: str, value: str, points: int = GRID_POINTS,
                          bins_per_bandwidth: int = 50) -> DataFrame:
    """Kernel density from values rounded to bins of width h / ``bins_per_bandwidth``.

    Grid and bandwidth are exact; each value moves at most half a bin, so a
    density moves by roughly 1% of the kernel height at most, while the work
    depends on the number of occupied bins instead of distinct values.
    """
    grid = density_grid(df, key, value, points)
    width = F.col("bandwidth") / F.lit(float(bins_per_bandwidth))
    rows = (df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
            .select(key, F.col(value).cast("double").alias(value))
            .join(grid.select(key, "bandwidth", "g_lo"), on=key))
    bin_idx = F.floor((F.col(value) - F.col("g_lo")) / width)
    binned = (rows.withColumn("_bin", bin_idx).groupBy(key, "_bin")
              .agg(F.count(F.lit(1)).alias("w"), F.first("bandwidth").alias("_h"), F.first("g_lo").alias("_lo")))
    centers = binned.select(key, (F.col("_lo") + (F.col("_bin") + F.lit(0.5)) * F.col("_h") / F.lit(float(bins_per_bandwidth))).alias(value), "w")
    return _kernel_sum(centers, grid, key, value, points)


# -- histograms ---------------------------------------------------------------

def equal_width_histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """``(bin, lo, hi, n)`` for ``bins`` equal-width bins over [min, max], empty bins included.

    Bin i holds lo <= v < hi and the last bin also holds v = max; when every
    value is equal the range widens by 0.5 on each side.  The bounds come
    from one scalar subquery, computed once and attached as a constant.  A
    value is placed by arithmetic, then moved by one bin where rounding put
    it on the wrong side of an edge, so the counts agree with the edges.
    """
    vals = df.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    stats = vals.agg(F.min("v").alias("vmin"), F.max("v").alias("vmax"))
    same = F.col("vmin") == F.col("vmax")
    bounds = stats.select(F.struct(
        F.when(same, F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo"),
        F.when(same, F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi"),
    )).scalar()
    lo, hi = F.col("_b.lo"), F.col("_b.hi")
    step = (hi - lo) / F.lit(bins)

    def edge(i):
        return F.when(i >= bins, hi).otherwise(lo + i * step)

    raw = F.least(F.greatest(F.floor((F.col("v") - lo) / step).cast("int"), F.lit(0)), F.lit(bins - 1))
    placed = vals.withColumn("_b", bounds).withColumn("_raw", raw).withColumn(
        "_i",
        F.when(F.col("v") < edge(F.col("_raw")), F.col("_raw") - 1)
        .when((F.col("_raw") < bins - 1) & (F.col("v") >= edge(F.col("_raw") + 1)), F.col("_raw") + 1)
        .otherwise(F.col("_raw")),
    )
    counts = placed.groupBy("_i").agg(F.count(F.lit(1)).alias("n"))
    grid = (stats.filter(F.col("vmin").isNotNull())
            .select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_i"))
            .withColumn("_b", bounds))
    grid = grid.select("_i", edge(F.col("_i")).alias("lo"), edge(F.col("_i") + 1).alias("hi"))
    return (grid.join(counts, "_i", "left")
            .select((F.col("_i") + 1).cast("int").alias("bin"), "lo", "hi",
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
            .orderBy("bin"))


# -- distinct counts ----------------------------------------------------------

def approx_distinct(df: DataFrame, cols, rsd: float = 0.01) -> DataFrame:
    """``(feature, distinct)``: HyperLogLog++ distinct counts of several columns in one pass.

    The columns are stacked into ``(feature, value)`` rows and counted with
    one sketch per feature, so each task keeps one small sketch per column
    and the generated code stays that of a single sketch.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols])
    return (df.select(F.inline(pairs)).groupBy("feature")
            .agg(F.approx_count_distinct("value", rsd).alias("distinct")))
