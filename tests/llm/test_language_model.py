"""The Katz model against a plain one kept in dictionaries."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vigil.llm import language_model as lm

TEXTS = ["the cat sat", "The cat ran", "a dog sat", "the dog ran far", "the the the", "", None, "a cat  sat\ton",
         "the cat sat", "x", "dog the cat", "a b c d e f g"] * 2 + ["always after"] * 9
HELD_OUT = ["the cat flew", "always before", "", "zebra", "a dog sat on"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


class Plain:
    def __init__(self, texts):
        self.single, self.pairs, self.history = Counter(), Counter(), Counter()
        for text in texts:
            tokens = [*words(text), "</s>"]
            self.single.update(tokens)
            self.pairs.update(zip(["<s>", *tokens], tokens))
            self.history.update(["<s>", *tokens[:-1]])
        count = lambda table: [0] + [sum(c == r for c in table.values()) for r in range(1, lm.LARGE + 2)]
        import numpy as np
        self.d1, self.d2 = lm.discounts(np.array(count(self.single))), lm.discounts(np.array(count(self.pairs)))
        self.total = sum(self.single.values())

    def alone(self, w):
        kept = lambda c: self.d1[min(c, lm.LARGE + 1)] * c / self.total
        return kept(self.single[w]) if self.single[w] else 1 - sum(map(kept, self.single.values()))

    def chance(self, h, w):
        after = [v for g, v in self.pairs if g == h]
        discounted = lambda c: self.d2[min(c, lm.LARGE + 1)] * c
        nothing_freed = sum(discounted(self.pairs[h, v]) for v in after) > self.history[h] - 1e-6
        kept = lambda c: discounted(c) / (self.history[h] + nothing_freed)
        if self.pairs[h, w]:
            return kept(self.pairs[h, w])
        return (1 - sum(kept(self.pairs[h, v]) for v in after)) / (1 - sum(map(self.alone, after))) * self.alone(w)


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory):
    rows = [(i, text, i < len(TEXTS)) for i, text in enumerate(TEXTS + HELD_OUT)]
    path = str(tmp_path_factory.mktemp("texts") / "docs")
    spark.createDataFrame(rows, "doc_id long, text string, score boolean").repartition(3).write.parquet(path)
    return {r["doc_id"]: r for r in lm.score(spark.read.parquet(path), F.col("score")).collect()}


def test_scores_equal_the_plain_model(scored):
    plain = Plain(TEXTS)
    vocabulary = len(plain.single)
    for i, text in enumerate(TEXTS + HELD_OUT):
        tokens = [*words(text), "</s>"]
        row = scored[i]
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(t in plain.single for t in tokens))
        assert row["train_tokens"] == plain.total
        assert row["score"] == pytest.approx(sum(math.log10(plain.chance(h, w))
                                                 for h, w in zip(["<s>", *tokens], tokens)))
        assert row["base_score"] == pytest.approx(sum(
            math.log10((plain.single[t] + 0.5) / (plain.total + 0.5 * (vocabulary + 1))) for t in tokens))


def test_chances_after_each_history_add_up_to_one():
    plain = Plain(TEXTS)
    for history in plain.history:
        assert sum(plain.chance(history, w) for w in [*plain.single, "never seen"]) == pytest.approx(1)


def test_empty_table_and_nothing_to_learn_from(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none"))
    assert lm.score(spark.read.parquet(str(tmp_path / "none")), F.lit(True)).count() == 0
    spark.createDataFrame([(None, "a b")], "doc_id long, text string").write.parquet(str(tmp_path / "one"))
    row = lm.score(spark.read.parquet(str(tmp_path / "one")), F.lit(None).cast("boolean")).first()
    assert (row["doc_id"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (None, 3, 0, 0)
