"""Empty inputs, single rows, constant values and NULL-only keys through the summary operators."""

from vigil.operators.distributions import (
    approx_quartiles,
    box_stats,
    correlation_matrix,
    equal_width_histogram,
    kernel_density,
)
from vigil.operators.summaries import class_share, count_by, crosstab_counts, top_k


def test_empty_inputs_give_empty_or_null_results(spark):
    empty = spark.createDataFrame([], "k string, v double, w double")
    assert box_stats(empty, "k", "v").count() == 0
    assert kernel_density(empty, "k", "v").count() == 0
    assert approx_quartiles(empty, "k", "v").count() == 0
    assert equal_width_histogram(empty, "v").count() == 0
    assert class_share(empty, "k").count() == 0
    assert top_k(empty, "k").count() == 0
    corr = correlation_matrix(empty, ["v", "w"]).collect()
    assert len(corr) == 4 and all(r["r"] is None and r["pairs"] == 0 for r in corr)


def test_single_row_and_constant_groups(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("b", 3.0, 3.0), ("b", 3.0, 5.0)], "k string, v double, w double")
    box = {r["k"]: tuple(r[1:]) for r in box_stats(df, "k", "v").collect()}
    assert box["a"] == (1, 1.0, 1.0, 1.0, 1.0, 1.0, 0) and box["b"] == (2, 3.0, 3.0, 3.0, 3.0, 3.0, 0)
    assert kernel_density(df, "k", "v").count() == 0
    corr = {(r["x"], r["y"]): r["r"] for r in correlation_matrix(df.filter("k = 'b'"), ["v", "w"]).collect()}
    assert corr[("v", "w")] is None and corr[("w", "w")] == 1.0


def test_null_keys_are_groups_where_asked(spark):
    df = spark.createDataFrame([(None, "x"), (None, "y"), ("a", "x")], "k string, c string")
    counts = {r["k"]: r["n"] for r in count_by(df, "k").collect()}
    assert counts == {None: 2, "a": 1}
    assert [tuple(r) for r in top_k(df, "k").collect()] == [(None, 2), ("a", 1)]
    assert {r["k"]: r["n"] for r in count_by(df, "k", dropna=True).collect()} == {"a": 1}
    cells = {(r[0], r[1]): r[2] for r in crosstab_counts(df.fillna("none", subset=["k"]), "k", "c").collect()}
    assert cells == {("none", "x"): 1, ("none", "y"): 1, ("a", "x"): 1, ("a", "y"): 0}
