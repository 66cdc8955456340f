"""Removal of repeated passages against a plain search."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from vigil.llm.substring_dedup import (FREQUENT, LAST, PIECE, WINDOW, Pieces, remove_repeats, reply_owners,
                                        reply_shared)
from vigil.llm.words import WordHasher


def plain(rows):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - WINDOW + 1):
            key = tuple(w[k:k + WINDOW])
            first[key] = min(first.get(key, float("inf")), float("inf") if i is None else i)
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - WINDOW + 1):
            if first[tuple(w[k:k + WINDOW])] < (float("inf") if i is None else i):
                gone |= set(range(k, k + WINDOW))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def test_equals_plain_search(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["été", "a"]
    shared = [[rng.choice(vocabulary) for _ in range(rng.choice([12, 13, 14, 30, 80]))] for _ in range(12)]
    rows = []
    for i in range(120):
        parts = [rng.choice(shared) if rng.random() < 0.5 else [rng.choice(vocabulary) for _ in range(rng.randrange(25))]
                 for _ in range(rng.randrange(6))]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(word for part in parts for word in part)))
    rows += [(None, rows[3][1]), (None, rows[5][1]), (7, rows[7][1]), (500, None), (501, ""), (502, "a " * 60), (503, "a " * 70)]
    rng.shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(str(tmp_path / "docs"))
    got = remove_repeats(spark.read.parquet(str(tmp_path / "docs"))).drop("kept").collect()
    assert sorted(map(tuple, got), key=str) == plain(rows)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    assert remove_repeats(spark.read.parquet(str(tmp_path / "docs"))).count() == 0


def test_different_pieces_with_one_key_stay_apart():
    pieces = np.zeros(4, PIECE)
    pieces["doc"], pieces["windows"] = [4, 9, 6, 3], 1
    pieces["words"][:, :WINDOW] = np.arange(WINDOW) + np.array([[100], [200], [100], [300]])
    answers, _ = reply_owners(np.zeros(4, np.int64), pieces, np.arange(4))
    assert answers["doc"][:, 0].tolist() == [4, 9, 4, 3] and (answers["doc"][:, 1:] == LAST).all()


def common_line(rng, n):
    """Texts that hold the same seven words, each between others; every tenth text is there twice."""
    word = lambda: f"w{rng.randrange(100_000)}"
    made = [" ".join([*(word() for _ in range(8)), "the seven words that all texts have", *(word() for _ in range(8))])
            for _ in range(n)]
    return list(enumerate(made + made[::10]))


def test_windows_of_a_frequent_anchor_are_dealt_out():
    ids, texts = zip(*common_line(random.Random(1), 20_000))
    pieces = Pieces(pa.RecordBatch.from_pydict({"doc_id": ids, "text": texts}), WordHasher())
    anchors, _, count = pieces.anchors()
    keys = pieces.shared(reply_shared(np.arange(len(anchors)), count, count)[0])[2]
    assert count.max() == FREQUENT  # the common line is one
    assert np.bincount((keys >> np.uint64(54)).astype(int)).max() < FREQUENT


def test_frequent_anchor_equals_plain_search(spark, tmp_path):
    rows = common_line(random.Random(2), 10_000)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(str(tmp_path / "docs"))
    got = remove_repeats(spark.read.parquet(str(tmp_path / "docs"))).drop("kept").collect()
    assert sorted(map(tuple, got), key=str) == plain(rows)
