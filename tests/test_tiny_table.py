"""Operators on a nine-row incident table with NULLs, bad counts and an unlabeled row.

The rows are made up for the test; the expected values are worked out by hand.
"""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.clean import clean_incidents, raw_measures, total_casualties
from vigil.operators.distributions import box_stats, correlation_matrix, kernel_density
from vigil.operators.encode import fit_vocabulary
from vigil.operators.summaries import class_share, count_by, crosstab_counts, sums_by, top_k, unpivot_counts
from vigil.plans.profiles import region_attack_wide

SCHEMA = T.StructType(
    [T.StructField("incident_id", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in ("iyear", "imonth", "iday")]
    + [T.StructField(c, T.StringType()) for c in ("country_txt", "region_txt", "provstate", "city", "targtype1_txt",
                                                  "natlty1_txt", "weaptype1_txt", "nkill")]
    + [T.StructField(c, T.IntegerType()) for c in ("nkillus", "nkillter", "nwound", "nwoundus", "nwoundte")]
    + [T.StructField("attacktype1_txt", T.StringType())]
)
ROWS = [
    (1, 1970, 1, 10, "Aland", "North", "P1", "Ax", "Gov", "Aland", "W1", "0", 0, 0, 0, 0, 0, "A"),
    (2, 1970, 1, 11, "Aland", "North", "P1", "Ax", "Gov", "Aland", "W1", "1", 0, 0, 1, 0, 0, "A"),
    (3, 1971, 2, 1, "Aland", "North", "P2", "Bx, Old", "Biz", "Aland", "W1", "2", 0, 1, 1, 1, 0, "A"),
    (4, 1971, 0, 0, "Bland", "South", None, None, "Biz", None, "W2", "2.5", 0, None, 2, 0, None, "A"),
    (5, 1972, 3, 5, "Bland", "South", "P3", "Cx", "Gov", "Bland", "W1", "40", 0, 3, 60, 2, 1, "A"),
    (6, 1972, 3, 6, "Bland", "South", "P3", "Cx", "Civ", "Bland", "W2", "n/a", 0, 0, 3, 0, 0, "B"),
    (7, 1972, 12, 31, "Cland", "South", "P4", "Unknown", "Civ", "Cland", "W2", "-99", None, 0, None, 0, 0, "B"),
    (8, 1973, 6, 1, "Cland", "South", "P4", "Dx", "Civ", "Cland", "W3", "1.2.3", 0, 0, 5, 1, 0, "C"),
    (9, 1973, 6, 2, "Cland", "South", "P4", "Dx", "Civ", "Cland", "W3", "7", 0, 2, 7, 0, 0, None),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return total_casualties(clean_incidents(raw))


def by_id(df, col):
    return [r[col] for r in df.orderBy("incident_id").collect()]


def test_unlabeled_row_is_dropped(clean):
    assert by_id(clean, "incident_id") == [1, 2, 3, 4, 5, 6, 7, 8]


def test_sanitized_counts_and_totals(clean):
    assert by_id(clean, "nkill") == [0, 1, 2, 2.5, 40, 0, 0, 0]
    assert by_id(clean, "total_casualties") == [0, 2, 3, 4.5, 100, 3, 0, 5]
    assert by_id(clean, "nwound")[6] == 0.0


def test_city_vocabulary_order(clean):
    vocab = fit_vocabulary(clean).filter(F.col("feature") == "city").orderBy("idx").collect()
    assert [r["value"] for r in vocab] == ["Ax", "Cx", "Unknown", "Bx, Old", "Dx"]
    assert [r["idx"] for r in vocab] == [0, 1, 2, 3, 4]


def test_counts_by_year_and_month(clean):
    assert [tuple(r) for r in count_by(clean, "iyear", sort=True).collect()] == [(1970, 2), (1971, 2), (1972, 3), (1973, 1)]
    assert [tuple(r) for r in count_by(clean, "imonth", sort=True).collect()] == [(0, 1), (1, 2), (2, 1), (3, 2), (6, 1), (12, 1)]


def test_class_share(clean):
    assert [tuple(r) for r in class_share(clean, "attacktype1_txt").collect()] == [("A", 5, 62.5), ("B", 2, 25.0), ("C", 1, 12.5)]


def test_crosstab_fills_zero(clean):
    got = {(r[0], r[1]): r[2] for r in crosstab_counts(clean, "country_txt", "attacktype1_txt").collect()}
    assert got == {("Aland", "A"): 3, ("Aland", "B"): 0, ("Aland", "C"): 0, ("Bland", "A"): 2, ("Bland", "B"): 1,
                   ("Bland", "C"): 0, ("Cland", "A"): 0, ("Cland", "B"): 1, ("Cland", "C"): 1}


def test_raw_region_counts_keep_null_and_pivot_drops_it(raw):
    counts = {(r[0], r[1]): r[2] for r in count_by(raw, ["region_txt", "attacktype1_txt"]).collect()}
    assert counts == {("North", "A"): 3, ("South", "A"): 2, ("South", "B"): 2, ("South", "C"): 1, ("South", None): 1}
    wide, values = region_attack_wide(raw)
    rows = {r["region_txt"]: (r["A"], r["B"], r["C"]) for r in wide.collect()}
    assert rows == {"North": (3, None, None), "South": (2, 2, 1)}
    long = {(r[0], r[1]): r[2] for r in unpivot_counts(wide, "region_txt", values, name="attacktype1_txt").collect()}
    assert long == {("North", "A"): 3, ("South", "A"): 2, ("South", "B"): 2, ("South", "C"): 1}


def test_casualties_by_region(clean):
    got = [tuple(r) for r in sums_by(clean, "region_txt", ["nkill", "nwound"], order_by="nkill").collect()]
    assert got == [("South", 42.5, 70.0), ("North", 3.0, 2.0)]


def test_correlation_skips_pairs_with_null(raw):
    got = {(r["x"], r["y"]): (r["r"], r["pairs"]) for r in
           correlation_matrix(raw_measures(raw), ["nkillter", "nwound", "nkillus"]).collect()}
    r, pairs = got[("nkillter", "nwound")]
    assert pairs == 7 and math.isclose(r, 0.813648, abs_tol=1e-6)
    assert got[("nwound", "nkillter")] == got[("nkillter", "nwound")]
    assert got[("nkillus", "nwound")][0] is None


def test_box_statistics(clean):
    got = {r[0]: tuple(r[1:]) for r in box_stats(clean, "attacktype1_txt", "total_casualties").collect()}
    assert got["A"] == (5, 2.0, 3.0, 4.5, 0.0, 4.5, 1)
    assert got["B"] == (2, 0.75, 1.5, 2.25, 0.0, 3.0, 0)
    assert got["C"] == (1, 5.0, 5.0, 5.0, 5.0, 5.0, 0)


def test_density_grid(clean):
    rows = kernel_density(clean, "weaptype1_txt", "total_casualties").collect()
    assert len(rows) == 200 and not [r for r in rows if r["weaptype1_txt"] == "W3"]
    first = [r for r in rows if r["weaptype1_txt"] == "W2" and r["point"] == 0][0]
    assert math.isclose(first["bandwidth"], 1.839312, abs_tol=1e-6)
    assert math.isclose(first["g"], -3.678624, abs_tol=1e-6)
    assert math.isclose(first["density"], 0.009887, abs_tol=1e-6)


def test_top_attack_types_by_casualties(clean):
    got = [tuple(r) for r in top_k(clean, "attacktype1_txt", 10, value="total_casualties", name="t").collect()]
    assert got == [("A", 109.5), ("C", 5.0), ("B", 3.0)]


def test_label_aliasing_and_decoding(spark, clean):
    from vigil.operators.classifier import decode_label
    from vigil.operators.clean import alias_label
    from vigil.operators.encode import encode_with_unknown

    vocab = fit_vocabulary(clean)
    encoded = encode_with_unknown(clean, vocab, cols=["attacktype1_txt"])
    aliased = alias_label(encoded, actual="actual_label")
    assert "label" in aliased.columns and "attacktype1_txt_index" not in aliased.columns
    labels = [r["value"] for r in vocab.filter("feature = 'attacktype1_txt'").orderBy("idx").collect()]
    decoded = decode_label(aliased.withColumn("prediction", F.col("label")), labels)
    assert all(r["predicted_label"] == r["actual_label"] for r in decoded.collect())


def test_project_keeps_named_columns_in_order(clean):
    from vigil.operators.clean import project

    assert project(clean, ["nwound", "incident_id"]).columns == ["nwound", "incident_id"]
