import random
from collections import defaultdict
from hashlib import sha256

import pytest

from vigil.llm import prefix_trie as module
from vigil.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def tree_by_lists(rows):
    talks = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            talks[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {c: [t[1:] for t in sorted(turns)] for c, turns in talks.items()}
    members = defaultdict(list)
    for conv_id in sorted(talks):
        for depth in range(len(talks[conv_id]) + 1):
            members[tuple(talks[conv_id][:depth])].append(conv_id)
    out = []
    for node, found in members.items():
        below = [x for x in members if x[:len(node)] == node]
        childless = [x for x in below if not any(len(y) == len(x) + 1 and y[:len(x)] == x for y in members)]
        ends = ",".join(str(c) for c in found if len(talks[c]) == len(node))
        out.append((found[0], len(node), members[node[:-1]][0] if node else None, len(found),
                    sum(len(x) == len(node) + 1 for x in below), len(childless),
                    sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def tree(spark, rows):
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3))
    return sorted(map(tuple, found.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("shard", [4096, 7])
def test_same_tree_as_from_lists(spark, monkeypatch, shard):
    monkeypatch.setattr(module, "SHARD", shard)
    draw = random.Random(3)
    # Made-up chat turns of one or two letters, so that many conversations begin alike.
    rows = [(c, t, draw.choice(["user", "assistant"]), draw.choice(["a", "bb", "é"]))
            for c in range(0, 300, 2) for t in range(draw.randrange(6))]
    rows += [(1000 + c, t, "user", "same") for c in range(40) for t in range(4)]
    assert tree(spark, rows) == tree_by_lists(rows)


def test_odd_rows(spark):
    # Made-up turns: without number, role, text or conversation, repeated, very long, and one deep conversation.
    rows = [(1, 0, "user", None), (1, None, None, "first"), (2, None, "", "first"), (2, 1, "user", ""), (None, 0, "user", "x"),
            (3, 5, "user", "x"), (3, 5, "user", "x"), (4, 0, "u", "serx"), (5, 0, "user", "y" * 300_000), (-6, 0, "user", "x")]
    rows += [(7, t, "user", str(t)) for t in range(300)]
    assert tree(spark, rows) == tree_by_lists(rows)


def test_empty_table_and_clashing_columns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi", b"x", 9)], SCHEMA + ", node binary, depth int")
    assert prefix_trie(turns.limit(0)).count() == 0
    assert [r["depth"] for r in prefix_trie(turns).orderBy("depth").collect()] == [0, 1]
