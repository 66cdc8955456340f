"""Operators against brute-force versions in pandas and NumPy, on small built rows."""

import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vigil.functions.measures import clean_count_text, raw_number_text
from vigil.functions.requests import request_errors
from vigil.operators.distributions import (
    approx_distinct,
    approx_quartiles,
    binned_kernel_density,
    box_stats,
    correlation_matrix,
    equal_width_histogram,
    kernel_density,
)
from vigil.operators.encode import encode_strict, encode_with_unknown, fit_vocabulary
from vigil.operators.ranking import index_within_groups
from vigil.operators.summaries import class_share, crosstab_counts
from vigil import spec


def test_clean_count_tokens(spark):
    tokens = ["0", "12000.0", "007", ".5", "5.", "", None, "n/a", "-99", "1.2.3", ".", " 3", "+3", "1e3",
              "３", "3\n", "2.5"]
    expected = [0, 12000, 7, 0.5, 5, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 2.5]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tokens)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(clean_count_text("t")).collect()]
    assert got == expected


def test_raw_number_tokens(spark):
    tokens = ["0", "-99", " 3", "+3", "1e3", "1.2.3", ".", "n/a", "", None, "2.5", ".5", "5.", "３", "1E-2"]
    expected = [0, -99, 3, 3, 1000, None, None, None, None, None, 2.5, 0.5, 5, None, 0.01]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tokens)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(raw_number_text("t")).collect()]
    assert got == expected


def test_index_within_groups_matches_brute_force(spark):
    rng = random.Random(7)
    # One group holds a third of the rows, as a hot key would.
    rows = [("hot" if i % 3 == 0 else f"g{i % 5}", f"v{i:05d}", rng.randint(1, 4)) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, value string, n int").repartition(7)
    got = {(r["grp"], r["value"]): r["idx"] for r in
           index_within_groups(df, "grp", [F.col("n").desc(), F.col("value").asc()]).collect()}
    pdf = pd.DataFrame(rows, columns=["grp", "value", "n"]).sort_values(["grp", "n", "value"], ascending=[True, False, True])
    pdf["idx"] = pdf.groupby("grp").cumcount()
    assert got == {(g, v): i for g, v, i in zip(pdf.grp, pdf.value, pdf.idx)}


def test_vocabulary_ties_use_binary_order(spark):
    rows = [("b",), ("B",), ("a",), ("é",), ("e",), ("a",)]
    df = spark.createDataFrame(rows, "city string")
    got = [r["value"] for r in fit_vocabulary(df, ["city"]).orderBy("idx").collect()]
    assert got == ["a", "B", "b", "e", "é"]


def test_encoding_unseen_and_strict(spark):
    vocab = spark.createDataFrame([("city", "Ax", 0), ("city", "Unknown", 1)], "feature string, value string, idx int")
    rows = spark.createDataFrame([(1, "Ax"), (2, "Unknown"), (3, "ax"), (4, "Ax ")], "id int, city string")
    got = {r["id"]: r["city_index"] for r in encode_with_unknown(rows, vocab, cols=["city"]).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 4: 2}
    with pytest.raises(Exception, match="city vocabulary: [aA]x"):
        encode_strict(rows, vocab, cols=["city"]).limit(1)
    assert encode_strict(rows.filter("id < 3"), vocab, cols=["city"]).count() == 2


def test_correlation_matrix_matches_pandas(spark):
    rng = np.random.default_rng(3)
    n = 400
    x = rng.normal(size=n)
    y = x * 0.5 + rng.normal(size=n)
    z = np.where(rng.random(n) < 0.3, np.nan, y * 2 - x)
    const = np.ones(n)
    pdf = pd.DataFrame({"x": x, "y": np.where(rng.random(n) < 0.2, np.nan, y), "z": z, "c": const})
    df = spark.createDataFrame([tuple(None if (isinstance(v, float) and math.isnan(v)) else float(v) for v in r)
                                for r in pdf.itertuples(index=False)], "x double, y double, z double, c double")
    got = {(r["x"], r["y"]): r["r"] for r in correlation_matrix(df, ["x", "y", "z", "c"]).collect()}
    expected = pdf.corr()
    for a in "xyz":
        for b in "xyz":
            assert math.isclose(got[(a, b)], expected.loc[a, b], rel_tol=1e-9, abs_tol=1e-12)
    assert got[("x", "c")] is None and got[("c", "c")] is None


def test_box_stats_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [("k%d" % (i % 3), float(rng.integers(0, 50) if i % 7 else rng.integers(200, 400))) for i in range(900)]
    rows += [("single", 4.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in box_stats(df, "k", "v").collect()}
    pdf = pd.DataFrame(rows, columns=["k", "v"])
    for key, grp in pdf.groupby("k"):
        v = np.sort(grp.v.to_numpy())
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        expected = (len(v), q1, med, q3, v[v >= lo].min(), v[v <= hi].max(), int(((v < lo) | (v > hi)).sum()))
        assert got[key][0] == expected[0] and got[key][-1] == expected[-1]
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got[key][1:-1], expected[1:-1]))


def _numpy_density(values):
    v = np.asarray(values, dtype=float)
    h = v.std(ddof=1) * len(v) ** -0.2
    grid = np.linspace(v.min() - 2 * h, v.max() + 2 * h, 100)
    dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
    return grid, dens, h


def test_kernel_density_exact_and_binned(spark):
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.integers(0, 10, 500), rng.integers(0, 300, 40)]).astype(float)
    df = spark.createDataFrame([("w", float(v)) for v in values], "k string, v double")
    grid, dens, h = _numpy_density(values)
    exact = sorted(kernel_density(df, "k", "v").collect(), key=lambda r: r["point"])
    assert [r["point"] for r in exact] == list(range(100))
    assert all(math.isclose(r["g"], g, rel_tol=1e-12, abs_tol=1e-12) for r, g in zip(exact, grid))
    assert all(math.isclose(r["density"], d, rel_tol=1e-9, abs_tol=1e-15) for r, d in zip(exact, dens))
    binned = sorted(binned_kernel_density(df, "k", "v").collect(), key=lambda r: r["point"])
    assert all(abs(r["density"] - d) <= 0.02 * dens.max() for r, d in zip(binned, dens))
    assert all(math.isclose(r["bandwidth"], h, rel_tol=1e-12) for r in binned)


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(2)
    values = rng.random(1000)
    df = spark.createDataFrame([(float(v),) for v in values], "p double")
    got = equal_width_histogram(df, "p", 30).collect()
    counts, edges = np.histogram(values, bins=30)
    assert [r["n"] for r in got] == counts.tolist()
    assert all(math.isclose(r["lo"], e, rel_tol=1e-12) for r, e in zip(got, edges[:-1]))
    same = equal_width_histogram(spark.createDataFrame([(0.3,)] * 4, "p double"), "p", 30).collect()
    counts, edges = np.histogram([0.3] * 4, bins=30)
    assert [r["n"] for r in same] == counts.tolist() and math.isclose(same[0]["lo"], edges[0])


def test_approx_quartiles_rank_bound(spark):
    rng = np.random.default_rng(4)
    values = rng.exponential(10, 20000)
    df = spark.createDataFrame([("k", float(v)) for v in values], "k string, v double")
    row = approx_quartiles(df, "k", "v").collect()[0]
    v = np.sort(values)
    for q, got in zip([0.25, 0.5, 0.75], [row["q1"], row["median"], row["q3"]]):
        rank = np.searchsorted(v, got)
        assert got in set(values) and abs(rank - q * len(v)) <= 0.01 * len(v)
    assert row["n"] == len(values)


def test_approx_distinct_within_five_percent(spark):
    rows = [(f"c{i % 3000}", f"r{i % 40}") for i in range(30000)]
    df = spark.createDataFrame(rows, "city string, region string")
    got = {r["feature"]: r["distinct"] for r in approx_distinct(df, ["city", "region"]).collect()}
    assert abs(got["city"] - 3000) <= 150 and abs(got["region"] - 40) <= 2


def test_request_errors(spark):
    # Made-up form submissions covering each way a field can fail.
    base = {c: "1" for c in spec.REQUEST_FIELDS}
    cases = {
        1: {},
        2: {"iyear": None, "city": ""},
        3: {"imonth": " 7 ", "iday": "+4", "nkill": "-1", "country_txt": "  "},
        4: {"nkill": "2.5", "iyear": "abc", "iday": "１２", "nwound": "99999999999"},
        5: {"nkillus": " ", "region_txt": None},
    }
    rows = []
    for rid, change in cases.items():
        rec = dict(base, **change)
        rows.append((rid, *[rec[c] for c in spec.REQUEST_FIELDS]))
    schema = "id int, " + ", ".join(f"{c} string" for c in spec.REQUEST_FIELDS)
    df = spark.createDataFrame(rows, schema)
    got = {r["id"]: r["e"] for r in df.select("id", request_errors().alias("e")).collect()}
    assert got[1] == [] and got[3] == []
    assert got[2] == ["iyear:missing", "city:missing"]
    assert got[4] == ["iyear:not_integer", "iday:not_integer", "nkill:not_integer", "nwound:not_integer"]
    assert got[5] == ["nkillus:not_integer", "region_txt:missing"]


def test_distributed_exact_quantiles_match_numpy(spark):
    from vigil.operators.distributions import box_stats

    rng = np.random.default_rng(8)
    # A hot key with continuous values, a small key with repeats, and a single-row key.
    rows = [("hot", float(v)) for v in rng.normal(size=6000)]
    rows += [("small", float(v)) for v in rng.integers(0, 5, 300)] + [("one", 7.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(6)
    got = {r["k"]: r for r in box_stats(df, "k", "v").collect()}
    pdf = pd.DataFrame(rows, columns=["k", "v"])
    for key, grp in pdf.groupby("k"):
        expected = np.percentile(grp.v.to_numpy(), [25, 50, 75])
        assert got[key]["n"] == len(grp)
        for name, e in zip(("q1", "median", "q3"), expected):
            assert math.isclose(got[key][name], e, rel_tol=1e-12, abs_tol=1e-12)


def test_shares_are_rounded_once(spark):
    rows = spark.range(2000).select(F.when(F.col("id") < 247, "a").otherwise("b").alias("k"))
    assert {r["k"]: r["pct"] for r in class_share(rows, "k").collect()} == {"a": 12.4, "b": 87.7}


def test_crosstab_takes_any_label(spark):
    rows = spark.createDataFrame([("r", "A"), ("r", "a"), ("s", "a.b`"), ("s", "row"), ("t", None)], "row string, col string")
    got = {(r[0], r[1]): r[2] for r in crosstab_counts(rows, "row", "col").collect()}
    assert len(got) == 12 and sum(got.values()) == 4 and got["r", "A"] == 1 and got["t", "row"] == 0


def test_equal_values_have_no_density(spark):
    rows = spark.createDataFrame([("k", 0.1)] * 3, "k string, v double")
    assert kernel_density(rows, "k", "v").count() == 0


def test_new_files_reach_a_repeated_job(spark, tmp_path):
    path = str(tmp_path / "values")
    write = lambda name, value: pq.write_table(pa.table({"k": ["x"], "v": [value]}), f"{path}/{name}.parquet")
    (tmp_path / "values").mkdir()
    write("first", 1.0)
    assert box_stats(spark.read.parquet(path), "k", "v").first()["n"] == 1
    write("second", 2.0)
    assert box_stats(spark.read.parquet(path), "k", "v").first()["n"] == 2
