"""Suggestions against a comparison of all pairs, and unified spellings against SQL."""

import random

import pytest

from tests.conftest import assert_rows_match, duck
from vigil import spec
from vigil.operators.spelling import other_spellings, suggest, unify
from vigil.plans import names
from vigil.plans.inputs import requests
from vigil.session import new_run_dir
from vigil.sources.published import newest_version
from vigil.sources.tables import read_table


def edits(a: str, b: str) -> int:
    """0 or 1 if that many edits turn one text into the other, else 2."""
    if a == b:
        return 0
    if abs(len(a) - len(b)) > 1:
        return 2
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest = a[start + (len(a) >= len(b)):], b[start + (len(b) >= len(a)):]
    return 1 if rest[0] == rest[1] else 2


def nearest(typed: set, known: set) -> list:
    out = []
    for feature, value in typed:
        apart = {k: edits(value.strip(" ").lower(), k.strip(" ").lower()) for f, k in known if f == feature}
        least = min(apart.values(), default=2)
        out += [(feature, value, k, least) for k, n in apart.items() if n == least < 2]
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_suggestions_match_all_pairs(spark, request, tables):
    tables = request.getfixturevalue(tables)
    known = {(r["feature"], r["value"]) for r in read_table(spark, tables, "model_vocab").collect()}
    ids = {}
    for row in requests(spark, tables).collect():
        for c in spec.CATEGORICALS:
            if row[c] and (c, row[c]) not in known:
                ids.setdefault((c, row[c]), set()).add(row["request_id"])
    expected = [(*found, len(ids[found[:2]])) for found in nearest(set(ids), known)]
    found = names.suggest_known_values(spark, tables)
    assert expected and found.columns == ["feature", "typed", "known", "distance", "requests"]
    assert_rows_match(found.collect(), expected)


def test_short_and_odd_names(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("aB é") for _ in range(draw.randrange(5)))
    typed, known = {("x", word()) for _ in range(150)}, {("x", word()) for _ in range(60)} | {("y", "ab"), ("x", "z" * 50_000)}
    typed.add(("x", "z" * 49_999))
    found = suggest(spark.createDataFrame(list(typed), "feature string, typed string"),
                    spark.createDataFrame(list(known), "feature string, known string"))
    assert_rows_match(found.collect(), nearest(typed, known))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_unified_export_matches_sql(spark, request, tables):
    tables = request.getfixturevalue(tables)
    path = new_run_dir(spark, "unified")
    found = names.unify_spellings(spark, tables, path)
    expected = duck(tables).execute(names.UNIFY_SPELLINGS_SQL)
    columns = [d[0] for d in expected.description]
    assert_rows_match(found.select(*columns).collect(), expected.fetchall())
    assert other_spellings(found, spec.CATEGORICALS).count() == 0
    changes = {r[0]: r[1] for r in spark.read.parquet(f"{newest_version(spark, path)}/changes").collect()}
    assert changes.keys() == set(spec.CATEGORICALS) and changes["city"] > 0


def test_the_commonest_spelling_wins_and_ties_go_by_bytes(spark):
    rows = spark.createDataFrame([("Rizi", 1), ("Rizi ", 2), ("rizi", 3), ("Rizi", 4), ("é", 5), ("É", 6), (None, 7)], "city string, n int")
    found = unify(rows, other_spellings(rows, ["city"]), ["city"]).orderBy("n").collect()
    assert [r["city"] for r in found] == ["Rizi"] * 4 + ["É", "É", None]
