"""Scores of texts under a Katz back-off model of word pairs, learned from the corpus itself.

A word pair seen c times counts as d(c) * c times, with Good-Turing discounts
d(c) for small counts.  What the discounts free is given to the words not seen
after a history, in proportion to their own chance, through a back-off weight
that makes each history's chances add up to exactly one:

    p(w | h) = d(c) * c(h, w) / c(h)         if the pair was seen
             = weight(h) * p(w)              otherwise

Where a history has large counts only, and so nothing is freed, c(h) counts one
more.  Single words are discounted in the same way; the freed share is the chance of
a word that was never seen.  Counts and weights are kept in tables partitioned by block
of documents (see :mod:`vigil.llm.lookup`), and each token is scored from them.

Null and empty texts hold the end token alone.  Documents that repeat count each
time.  Without training documents every word is unseen.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.llm import lookup
from vigil.llm.words import WordHasher, mix
from vigil.session import new_run_dir

END, START = np.uint64(0x5DEECE66D1234567), np.uint64(0x2545F4914F6CDD1D)
LARGE = 5  # counts above it are not discounted
WORD = np.dtype("<u4")
PAIR = np.dtype([("count", "<u4"), ("first", "?")])  # first: this block reports the pair to its history
SUMS = np.dtype([("seen", "<f8"), ("words", "<f8")])


def discounts(of_counts: np.ndarray) -> np.ndarray:
    """Good-Turing discount for each count from 0 to LARGE + 1; the last stands for all larger counts.

    ``of_counts[r]`` is the number of different items seen r times.  Where small data
    give a value outside (0, 1), absolute discounting by half takes its place.
    """
    out = np.ones(LARGE + 2)
    n = of_counts
    tail = (LARGE + 1) * n[LARGE + 1] / n[1] if n[1] else 1.0
    for r in range(1, LARGE + 1):
        value = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail != 1 else 0.0
        out[r] = value if 0 < value < 1 else 1 - 0.5 / r
    return out


@dataclass
class Words:
    """Chances of single words, from the whole corpus's totals."""

    tokens: float
    known: float
    of_counts: np.ndarray

    def chance(self, count: np.ndarray) -> np.ndarray:
        d = discounts(self.of_counts)
        r = np.arange(LARGE + 1)
        freed = (self.of_counts[:LARGE + 1] * r * (1 - d[:LARGE + 1])).sum()
        freed = freed or 0.5  # no rare words at all
        total = self.tokens + (freed if freed == 0.5 else 0)
        kept = np.where(count > 0, d[np.minimum(count, LARGE + 1)] * count, freed)
        return kept / total if self.tokens else np.ones(len(count))


class Block:
    """The tokens of one block of documents, with its distinct words and word pairs."""

    def __init__(self, rows: pa.RecordBatch, hasher: WordHasher):
        words, bounds = hasher.column(rows.column("text"))
        texts = len(bounds) - 1
        self.ends = bounds[1:] + np.arange(texts)  # place of each text's end token
        token = np.insert(words, bounds[1:], END)
        self.text = np.repeat(np.arange(texts), np.diff(bounds) + 1)
        self.learned = rows.column("learned").to_numpy(zero_copy_only=False)[self.text]
        self.words, place = np.unique(np.append(token, START), return_inverse=True)
        self.word = place[:-1]
        self.history = np.append(place[-1], self.word[:-1])
        self.history[self.ends[:-1] + 1] = place[-1]
        self.starts = place[-1]

    def word_counts(self) -> np.ndarray:
        """How often each distinct word was learned; for the start, the number of texts."""
        counts = np.bincount(self.word[self.learned], minlength=len(self.words))
        counts[self.starts] = self.learned[self.ends].sum()
        return counts.astype(WORD)

    def find_pairs(self) -> None:
        hashes = mix(self.words[self.history] * np.uint64(3)) + self.words[self.word]
        self.pairs, first, self.pair = np.unique(mix(hashes), return_index=True, return_inverse=True)
        self.pair_history, self.pair_word = self.history[first], self.word[first]

    def pair_counts(self) -> np.ndarray:
        out = np.zeros(len(self.pairs), PAIR)
        out["count"] = np.bincount(self.pair[self.learned], minlength=len(self.pairs))
        return out


def count_of_counts(count: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(count, LARGE + 2), minlength=LARGE + 3)[:LARGE + 2]


def reply_words(key: np.ndarray, values: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    count = np.bincount(key, values).astype(np.int64)
    return count[key].astype(WORD), np.append(count_of_counts(count), [count.sum(), (count > 0).sum()])


def reply_pairs(key: np.ndarray, values: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    count = np.bincount(key, values["count"]).astype(np.int64)
    out = np.zeros(len(key), PAIR)
    out["count"] = count[key]
    learned = np.flatnonzero(values["count"])
    out["first"][learned[np.unique(key[learned], return_index=True)[1]]] = True
    return out, count_of_counts(count)


def reply_sums(key: np.ndarray, values: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    out = np.zeros(len(key), SUMS)
    for name in SUMS.names:
        out[name] = np.bincount(key, values[name])[key]
    return out, np.zeros(1)


def score(docs: DataFrame, learned: Column) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score (both log10).

    The model learns from the documents for which ``learned`` is true.
    ``base_score`` is that of single words with half a count added to each.
    ``docs`` comes from files, unshuffled.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "language-model")
    rows = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))

    def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, Block]]:
        hasher = WordHasher(fold_case=True)
        for number, block_rows in lookup.blocks(batches):
            yield number, block_rows, Block(block_rows, hasher)

    def ask_words(batches):
        for number, _, block in each_block(batches):
            yield lookup.ask(number, block.words, block.word_counts())

    def ask_pairs(batches):
        for number, _, block in each_block(batches):
            block.find_pairs()
            yield lookup.ask(number, block.pairs, block.pair_counts())

    with lookup.same_blocks(spark, docs):
        answered = lookup.answer(rows.mapInArrow(ask_words, lookup.ASKED), WORD, reply_words, f"{folder}/words")
        found = lookup.totals(answered) if answered.take(1) else np.zeros(LARGE + 4)
        # The start of a text is asked for like a word but is none.
        starts = rows.filter("learned").count()
        if starts:
            found[-2:] -= [starts, 1]
            if starts <= LARGE + 1:
                found[starts] -= 1
        single = Words(found[-2], found[-1], found[:LARGE + 2])
        answered = lookup.answer(rows.mapInArrow(ask_pairs, lookup.ASKED), PAIR, reply_pairs, f"{folder}/pairs")
        pair_discount = discounts(lookup.totals(answered) if answered.take(1) else np.zeros(LARGE + 2))

        def ask_sums(batches):
            for number, _, block in each_block(batches):
                block.find_pairs()
                count = lookup.read_answers(f"{folder}/words", number, WORD)
                pair = lookup.read_answers(f"{folder}/pairs", number, PAIR)
                sums = np.zeros(len(block.words), SUMS)
                first, history = pair["first"], block.pair_history[pair["first"]]
                seen = pair["count"][first].astype(np.int64)
                sums["seen"] = np.bincount(history, pair_discount[np.minimum(seen, LARGE + 1)] * seen, len(sums))
                sums["words"] = np.bincount(history, single.chance(count[block.pair_word[first]]), len(sums))
                yield lookup.ask(number, block.words, sums)

        lookup.answer(rows.mapInArrow(ask_sums, lookup.ASKED), SUMS, reply_sums, f"{folder}/histories")

        def score_blocks(batches):
            for number, block_rows, block in each_block(batches):
                block.find_pairs()
                count = lookup.read_answers(f"{folder}/words", number, WORD).astype(np.int64)
                pair = lookup.read_answers(f"{folder}/pairs", number, PAIR)["count"].astype(np.int64)
                sums = lookup.read_answers(f"{folder}/histories", number, SUMS)
                alone = single.chance(count)
                with np.errstate(divide="ignore", invalid="ignore"):
                    total = count + (sums["seen"] > count - 1e-6)  # one more where discounts freed nothing
                    weight = np.where(count > 0, (1 - sums["seen"] / total) / (1 - sums["words"]), 1.0)
                    seen = pair_discount[np.minimum(pair, LARGE + 1)] * pair / total[block.pair_history]
                chance = np.where(pair > 0, seen, weight[block.pair_history] * alone[block.pair_word])
                texts = len(block_rows)
                base = np.log10((count + 0.5) / (single.tokens + 0.5 * (single.known + 1)))
                sizes = np.bincount(block.text, minlength=texts)
                yield pa.RecordBatch.from_arrays(
                    [block_rows.column("doc_id"), pa.array(sizes),
                     pa.array(np.bincount(block.text[count[block.word] > 0], minlength=texts)),
                     pa.array(np.full(texts, int(single.tokens))),
                     pa.array(np.bincount(block.text, base[block.word], texts)),
                     pa.array(np.bincount(block.text, np.log10(chance)[block.pair], texts))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

        schema = T.StructType([rows.schema["doc_id"]]
                              + [T.StructField(x, T.LongType()) for x in ("n_tokens", "n_known", "train_tokens")]
                              + [T.StructField(x, T.DoubleType()) for x in ("base_score", "score")])
        rows.mapInArrow(score_blocks, schema).write.parquet(f"{folder}/scores")
    return spark.read.schema(schema).parquet(f"{folder}/scores")
