import math
import re
from collections import Counter

import numpy as np
import pytest

from vigil.llm import jobs, ranked_search
from vigil.llm.ranked_search import top_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_scoring_all(docs, items, k=10):
    counted = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    sizes = [c.total() for _, c in counted]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    spread = Counter(term for _, c in counted for term in c)
    out = []
    for item_id, text in dict.fromkeys(items):
        scores = []
        for (doc_id, counts), size in zip(counted, sizes):
            m = 25 + 75 * size * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * spread[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in words(text) if t in counts)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score)
                for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return out


def rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((x is None, x) for x in r))


def check(spark, docs, items, k=10):
    found = top_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                          spark.createDataFrame(items, "item_id long, text string"), k)
    assert rows(found) == sorted(ranked_by_scoring_all(docs, items, k), key=lambda r: tuple((x is None, x) for x in r))


@pytest.mark.parametrize("shard_bytes", [48 << 20, 2000])
def test_same_documents_as_scoring_all(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(ranked_search, "SLICE_BYTES", 500)
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Élan", "café", "x-ray", "ÜBER"]
    def draw(most):
        return " ".join(vocabulary[int(i)] for i in rng.zipf(1.4, rng.integers(0, most)) if i < 64)
    docs = [(i, draw(40)) for i in range(400)] + [(1000 + i, "w1 w2 w3 rare") for i in range(30)]
    check(spark, docs, [(i, draw(12)) for i in range(25)] + [(90, "rare w1"), (91, "W1 w1, w1!")])


def test_odd_rows(spark):
    docs = [(None, "one two"), (3, "one two"), (3, "one two"), (4, None), (5, ""), (6, "... !"),
            (7, "long " * 50_000 + "one"), (8, "three")]
    items = [(1, "one"), (1, "one"), (1, "three"), (None, "two"), (2, None), (3, ""), (4, "missing")]
    check(spark, docs, items, k=2)


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "one", 5, 6)], "doc_id long, text string, score int, rank int")
    items = spark.createDataFrame([("a", "one", 2)], "item_id string, text string, doc_id int")
    assert top_documents(docs.limit(0), items).count() == 0
    assert top_documents(docs, items.limit(0)).count() == 0
    assert [r["doc_id"] for r in top_documents(docs, items.unionAll(items)).collect()] == [1]


def test_job_ranks_the_whole_table(spark, odd):
    docs = jobs.table(spark, odd, "documents").select("doc_id", "text").collect()
    items = jobs.table(spark, odd, "benchmark").select("item_id", "text").collect()
    assert rows(jobs.rank_documents(spark, odd)) == sorted(ranked_by_scoring_all(docs, map(tuple, items)))
