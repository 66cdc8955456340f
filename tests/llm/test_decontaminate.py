"""Removal of documents with benchmark items when ids are missing or repeat."""

import random

import pytest

from vigil.llm.decontaminate import drop_contaminated, leaks


def test_leaks_are_dropped_by_id_and_text(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    items = [(i, f"{text(20)}. {text(8)}.") for i in range(3)]
    clean = [(None, text(120)), (None, None), (5, text(120)), (6, text(120))]
    leaked = [(doc_id, f"{text(30)} {item} {text(40)}") for doc_id, (_, item) in zip((None, 5, 8), items)]
    table = spark.createDataFrame(clean + leaked, "doc_id long, text string")
    kept = drop_contaminated(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(clean, key=str)


@pytest.fixture(scope="module")
def spans():
    """Texts of made-up words with common ones among them, and items of every length cut from their middle."""
    rng = random.Random(11)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 5000}"
    docs = [(i, " ".join(word() for _ in range(200))) for i in range(260)]
    items = [(i, " ".join(text.split()[90:90 + 1 + i % 26])) for i, text in docs]
    return docs, items


def test_word_for_word_items_of_every_length_are_found(spark, spans):
    docs, items = spans
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = {(r["doc_id"], r["item_id"]) for r in leaks(table, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for size in range(1, 27):
        own = [(i, i) in found for i, text in items if len(text.split()) == size]
        assert sum(own) >= 0.95 * len(own), size
    padded = {i: f" {text} " for i, text in docs}
    short = {(d, i) for i, item in items if len(item.split()) < 5 for d in padded if f" {item} " in padded[d]}
    assert short == {(d, i) for d, i in found if len(items[i][1].split()) < 5}


def test_repeated_and_null_items_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "One two three", 5), (None, "two", 5), (2, None, 5)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([("a", "two"), ("b", "TWO"), ("c", None), (None, "two three"), ("d", " ")], "item_id string, text string")
    found = sorted(((r["doc_id"], r["item_id"], r["first_word"]) for r in leaks(docs, items).collect()), key=str)
    assert found == [(1, "a", 1), (1, "b", 1), (1, None, 1), (None, "a", 0), (None, "b", 0)]
    assert drop_contaminated(docs, items).columns == docs.columns
