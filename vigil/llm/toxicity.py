"""Toxicity scores from confirmed toxic examples and unlabelled text (non-negative positive-unlabelled learning).

The classifier never needs clean examples.  With the share of toxic text known,
the risk of a scorer on clean text is its risk on unlabelled text less its
weighted risk on toxic text; that difference is kept from going below zero,
which is what stops the fit from memorising the examples.

Features are the words of a text and their first four and five bytes, so an
inflected or compounded insult counts like its stem.  Null and empty texts get
the score of a text without features.  Rows without an id are scored too.
Without toxic examples every score is 0; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.llm.words import WordHasher

STEMS = (4, 5)
TOXIC_SAMPLE = 2_000  # the fit reads at most so many toxic texts
OTHER_SAMPLE = 8_000  # and so many others
STEPS = 400


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array, hasher: WordHasher) -> np.ndarray:
        """The estimated chance that each text is toxic."""
        hashes, bounds = hasher.stems(texts, *STEMS)
        margin = np.full(len(texts), self.bias)
        if len(self.features):
            likely = np.zeros(1 << 20, bool)
            likely[self.features >> np.uint64(44)] = True
            found = []
            for row in hashes:
                at = np.flatnonzero(likely[row >> np.uint64(44)])
                feature = np.minimum(np.searchsorted(self.features, row[at]), len(self.features) - 1)
                hit = self.features[feature] == row[at]
                found.append((np.searchsorted(bounds, at[hit], "right") - 1) * len(self.features) + feature[hit])
            text, feature = np.divmod(np.unique(np.concatenate(found)), len(self.features))
            margin += np.bincount(text, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(-margin))


def sampled_features(docs: DataFrame, ids: DataFrame, limit: int) -> list[np.ndarray]:
    """Distinct features of the texts of at most ``limit`` ids, taken in the order of the ids' hashes."""
    chosen = ids.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(limit)
    texts = docs.join(chosen, docs["doc_id"] == chosen["id"], "left_semi").select("text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            hashes, bounds = hasher.stems(batch.column(0), *STEMS)
            sets = [np.unique(hashes[:, a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary())], ["features"])

    rows = texts.mapInArrow(features, "features binary").limit(2 * limit).collect()
    return [np.frombuffer(row["features"], np.uint64) for row in rows]


def telling_features(toxic: list[np.ndarray], other: list[np.ndarray], least: float = 5.0) -> np.ndarray:
    """Features that toxic texts have more often than others do, by at least ``least`` standard errors."""
    names, counts = np.unique(np.concatenate(toxic), return_counts=True)
    names, counts = names[counts >= 3], counts[counts >= 3]
    rest = np.concatenate(other) if other else np.zeros(0, np.uint64)
    at = np.searchsorted(names, rest).clip(max=max(len(names) - 1, 0))
    seen = np.bincount(at[names[at] == rest], minlength=len(names)) if len(names) and len(rest) else np.zeros(len(names))
    n, m = len(toxic), max(len(other), 1)
    share = (counts + seen) / (n + m)
    error = np.sqrt(share * (1 - share) * (1 / n + 1 / m)) + 1e-12
    return names[(counts / n - seen / m) / error >= least]


def fit(toxic: list[np.ndarray], other: list[np.ndarray], prior: float) -> ToxicityModel:
    """Minimise prior * loss(toxic as toxic) + max(0, loss(other as clean) - prior * loss(toxic as clean))."""
    if not toxic or not 0 < prior < 1:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    names = telling_features(toxic, other)

    def pairs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        kept = [np.flatnonzero(np.isin(names, x, assume_unique=True)) for x in texts]
        return np.repeat(np.arange(len(kept)), [len(x) for x in kept]), np.concatenate([*kept, []]).astype(int)

    sides = [(*pairs(texts), len(texts)) for texts in (toxic, other or toxic)]
    weights = np.zeros(len(names) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    chance = lambda margin: 1 / (1 + np.exp(-margin))

    def slope(rows, columns, n, by_text):
        return np.append(np.bincount(columns, by_text[rows], len(names)), by_text.sum()) / n

    for step in range(1, STEPS + 1):
        (rows_p, cols_p, n_p), (rows_u, cols_u, n_u) = sides
        toxic_p = chance(np.bincount(rows_p, weights[cols_p], n_p) + weights[-1])
        toxic_u = chance(np.bincount(rows_u, weights[cols_u], n_u) + weights[-1])
        as_clean = lambda p: -np.log(np.maximum(1 - p, 1e-12)).mean()
        clean_risk = as_clean(toxic_u) - prior * as_clean(toxic_p)
        clean_slope = slope(rows_u, cols_u, n_u, toxic_u) - prior * slope(rows_p, cols_p, n_p, toxic_p)
        toxic_slope = prior * slope(rows_p, cols_p, n_p, toxic_p - 1)
        change = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
        change[:-1] += 1e-4 * weights[:-1]
        speed, size = 0.9 * speed + 0.1 * change, 0.99 * size + 0.01 * change ** 2
        weights -= 0.1 * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    # Set the bias so that the mean score of unlabelled text is the prior: scores can be read as chances.
    margin, low, high = np.bincount(rows_u, weights[cols_u], n_u), -50.0, 50.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (middle, high) if chance(margin + middle).mean() < prior else (low, middle)
    return ToxicityModel(names, weights[:-1], low)


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, prior: float | None = None) -> ToxicityModel:
    """Fit on the rows whose ``doc_id`` satisfies ``usable``.

    ``labels`` (doc_id, toxic 0/1) names the confirmed examples.  ``prior`` is
    the share of toxic texts; by default that among the usable labels.
    """
    usable = F.lit(True) if usable is None else usable
    named = labels.filter(usable & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select(
        F.col("doc_id").alias("id"), "toxic")
    if prior is None:
        prior = named.agg(F.avg("toxic")).first()[0] or 0.0
    texts = docs.select("doc_id", "text")
    toxic = sampled_features(texts, named.filter("toxic = 1"), TOXIC_SAMPLE)
    other = sampled_features(texts, texts.filter(usable & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("id")), OTHER_SAMPLE)
    return fit(toxic, other, min(max(prior, 1e-4), 1 - 1e-4) if toxic else 0.0)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row."""
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1), hasher))],
                                             ["doc_id", "score"])

    return rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], T.StructField("score", T.DoubleType())]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The input without the rows that score ``threshold`` or more; its columns stay as they are."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(place), hasher) < threshold))

    return docs.mapInArrow(run, docs.schema)
