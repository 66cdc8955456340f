"""Profiles of the clean export and of the raw feed: the data behind each chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil import spec
from vigil.operators.classifier import class_probability
from vigil.operators.clean import raw_measures
from vigil.operators.distributions import (
    approx_distinct,
    approx_quartiles,
    binned_kernel_density,
    box_stats,
    correlation_matrix,
    equal_width_histogram,
    kernel_density,
    outlier_rows,
)
from vigil.operators.joins import stored
from vigil.operators.summaries import (
    class_share,
    count_by,
    crosstab_counts,
    pivot_counts,
    pivot_values,
    sums_by,
    top_k,
    unpivot_counts,
)
from vigil.plans.inputs import clean_reports, feed, scored_feed, with_total

LABEL = spec.LABEL


# -- clean export -------------------------------------------------------------

def incidents_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean incidents per year, in year order; unknown years are not counted."""
    return count_by(clean_reports(spark, tables_dir), "iyear", dropna=True, sort=True)


def incidents_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean incidents per calendar month across years; month 0 (unknown) is kept."""
    return count_by(clean_reports(spark, tables_dir), "imonth", dropna=True, sort=True)


def attack_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage of clean incidents per attack type, largest first."""
    return class_share(clean_reports(spark, tables_dir), LABEL)


def country_attack_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country by attack type counts, zero where a pair has no incidents (long form)."""
    return crosstab_counts(clean_reports(spark, tables_dir), "country_txt", LABEL)


def casualties_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Killed and wounded totals per region, by killed descending."""
    return sums_by(clean_reports(spark, tables_dir), "region_txt", ["nkill", "nwound"], order_by="nkill")


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with the most clean incidents; ties by name in binary order."""
    return top_k(clean_reports(spark, tables_dir), "country_txt", 10)


def top_weapons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten weapon types used in the most clean incidents; NULL merged into 'Unknown'."""
    return top_k(clean_reports(spark, tables_dir), "weaptype1_txt", 10)


def top_attack_types_by_casualties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten attack types with the most killed plus wounded."""
    return top_k(with_total(clean_reports(spark, tables_dir)), LABEL, 10, value="total_casualties",
                 name="total_casualties")


def casualty_box_by_attack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics of killed plus wounded per attack type over the clean export."""
    return box_stats(with_total(clean_reports(spark, tables_dir)), LABEL, "total_casualties")


def casualty_outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean incidents whose killed plus wounded lie beyond their attack type's fences."""
    rows = with_total(clean_reports(spark, tables_dir)).select("incident_id", LABEL, "total_casualties")
    return outlier_rows(rows, LABEL, "total_casualties").select("incident_id", LABEL, "total_casualties", "side")


def approx_casualty_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of killed plus wounded per attack type from a bounded quantile sketch."""
    return approx_quartiles(with_total(clean_reports(spark, tables_dir)), LABEL, "total_casualties")


def casualty_density_by_weapon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violin data: exact Gaussian kernel density of killed plus wounded per weapon type."""
    return kernel_density(with_total(clean_reports(spark, tables_dir)), "weaptype1_txt", "total_casualties")


def approx_casualty_density_by_weapon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density per weapon type from binned values, for exports too large for the exact sum."""
    return binned_kernel_density(with_total(clean_reports(spark, tables_dir)), "weaptype1_txt", "total_casualties")


def approx_vocabulary_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct values per categorical column and the label, to size encoders."""
    return approx_distinct(clean_reports(spark, tables_dir), list(spec.VOCAB_COLUMNS))


# -- raw feed -----------------------------------------------------------------

def region_attack_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per (region, attack type) of the raw feed; NULL keys are groups of their own."""
    return count_by(feed(spark, tables_dir), ["region_txt", LABEL])


def region_attack_wide(df: DataFrame) -> tuple[DataFrame, list]:
    """Region by attack type counts in wide form, NULL keys dropped and empty cells NULL."""
    kept = df.filter(F.col("region_txt").isNotNull() & F.col(LABEL).isNotNull())
    values = pivot_values(kept, LABEL)
    return pivot_counts(kept, "region_txt", LABEL, values), values


def region_attack_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide region by attack type table, returned as its non-empty cells."""
    wide, values = region_attack_wide(feed(spark, tables_dir))
    return unpivot_counts(wide, "region_txt", values, name=LABEL)


def measure_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrix of the six raw measures of the feed, pairwise complete."""
    return correlation_matrix(raw_measures(feed(spark, tables_dir)), list(spec.MEASURES))


def killed_box_by_attack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics of the raw killed counts per attack type over the feed, skipping missing values."""
    return box_stats(raw_measures(feed(spark, tables_dir), ["nkill"]), LABEL, "nkill")


def wounded_box_by_attack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics of the raw wounded counts per attack type over the feed, skipping missing values."""
    return box_stats(raw_measures(feed(spark, tables_dir), ["nwound"]), LABEL, "nwound")


def top_attack_types_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent attack types of the raw feed; NULL competes as a group."""
    return top_k(feed(spark, tables_dir), LABEL, 10)


# -- whole reports ------------------------------------------------------------

REPORT_SCHEMA = "chart string, key string, series string, position int, value double"


def _long(df: DataFrame, chart: str, key, series_cols, position: str | None = None) -> DataFrame:
    """Chart rows in the report's long form: one row per (key, series[, position])."""
    key_expr = F.lit(None).cast("string") if key is None else F.col(key).cast("string")
    pos_expr = F.lit(None).cast("int") if position is None else F.col(position).cast("int")
    cells = F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("value")) for s in series_cols])
    return df.select(F.lit(chart).alias("chart"), key_expr.alias("key"), pos_expr.alias("position"), F.inline(cells)) \
             .select("chart", "key", "series", "position", "value")


def _cells(df: DataFrame, chart: str, key: str, series: str, value: str) -> DataFrame:
    return df.select(F.lit(chart).alias("chart"), F.col(key).cast("string").alias("key"),
                     F.col(series).cast("string").alias("series"), F.lit(None).cast("int").alias("position"),
                     F.col(value).cast("double").alias("value"))


def training_report(clean: DataFrame) -> DataFrame:
    """The data of the ten training-set charts as one long table ``(chart, key, series, position, value)``.

    The clean export is stored once and every chart aggregates the stored rows, so
    the export is scanned and cleaned a single time.
    """
    used = ["iyear", "imonth", "country_txt", "region_txt", "weaptype1_txt", LABEL, "nkill", "nwound"]
    clean = stored(with_total(clean.select(*used)))
    parts = [
        _long(count_by(clean, "iyear", dropna=True), "incidents_by_year", "iyear", ["n"]),
        _long(top_k(clean, "country_txt", 10), "top_countries", "country_txt", ["n"]),
        _long(class_share(clean, LABEL), "attack_type_share", LABEL, ["n", "pct"]),
        _long(top_k(clean, "weaptype1_txt", 10), "top_weapons", "weaptype1_txt", ["n"]),
        _long(box_stats(clean, LABEL, "total_casualties"), "casualty_box_by_attack", LABEL,
              ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]),
        _cells(crosstab_counts(clean, "country_txt", LABEL), "country_attack_crosstab", "country_txt", LABEL, "n"),
        _long(top_k(clean, LABEL, 10, value="total_casualties", name="total_casualties"),
              "top_attack_types_by_casualties", LABEL, ["total_casualties"]),
        _long(sums_by(clean, "region_txt", ["nkill", "nwound"]), "casualties_by_region", "region_txt", ["nkill", "nwound"]),
        _long(kernel_density(clean, "weaptype1_txt", "total_casualties"), "casualty_density_by_weapon",
              "weaptype1_txt", ["g", "density", "bandwidth"], position="point"),
        _long(count_by(clean, "imonth", dropna=True), "incidents_by_month", "imonth", ["n"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def training_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ten training-set charts over the clean export, in one job."""
    return training_report(clean_reports(spark, tables_dir))


def feed_report(raw: DataFrame, scored: DataFrame) -> DataFrame:
    """The data of the six scoring-time charts: four over the raw feed, one over its predictions.

    Charts: top attack types, measure correlations, region by attack type
    cells, killed and wounded box statistics, and the histogram of the
    second class's probability.
    """
    raw = stored(raw.select("region_txt", LABEL, *spec.MEASURES))
    measures = raw_measures(raw)
    wide, values = region_attack_wide(raw)
    probs = stored(class_probability(scored, 1).select("p"))
    corr = correlation_matrix(measures, list(spec.MEASURES))
    parts = [
        _long(top_k(raw, LABEL, 10), "top_attack_types_raw", LABEL, ["n"]),
        corr.select(F.lit("measure_correlations").alias("chart"), F.col("x").alias("key"), F.col("y").alias("series"),
                    F.lit(None).cast("int").alias("position"), F.col("r").alias("value")),
        _cells(unpivot_counts(wide, "region_txt", values, name=LABEL), "region_attack_pivot", "region_txt", LABEL, "n"),
        _long(box_stats(measures, LABEL, "nkill"), "killed_box_by_attack", LABEL,
              ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]),
        _long(box_stats(measures, LABEL, "nwound"), "wounded_box_by_attack", LABEL,
              ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]),
        _long(equal_width_histogram(probs, "p", 30), "class_probability_histogram", None, ["lo", "hi", "n"],
              position="bin"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six scoring-time charts over the raw feed and its scores, in one job."""
    return feed_report(feed(spark, tables_dir), scored_feed(spark, tables_dir))
