"""The best documents of a corpus for each of a set of queries, by BM25-like scores in whole numbers.

Every shard of documents gets posting lists for the queries' terms, with a sparse
table that gives the largest impact in any stretch of a list at once.  A query
starts with the whole shard as one interval.  The interval with the highest
bound, the weighted sum of its lists' largest impacts, is split at the document
where one of them lies; that document is scored and both rests get bounds of
their own.  The search ends when no interval can hold a better document.

Terms are runs of letters, digits and all characters beyond ASCII, with only A-Z
lower-cased.  Null texts have none, and documents or queries without terms find
nothing.  Equal query rows count once; queries that share an id but not a text
are ranked each on their own.  Equal scores go by ascending document id, null last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from vigil.llm.batches import PARTS, add_parts, array_parts, slices
from vigil.llm.words import WordHasher, utf8

QUERY_BYTES = 4 << 20  # of query text searched in one pass over the documents
SHARD_BYTES = 48 << 20  # of document text in a shard
SLICE_BYTES = 8 << 20  # of text cut into terms by one call
SPLITS = 64  # intervals of a query split by one call
SALTS = 256

# Separators and A-Z as the bytes that they count as.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[:128] = [ord(c.lower()) if c.isalnum() else 32 for c in map(chr, range(128))]


def terms(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every term in order, index of each text's first term plus the total)."""
    data, bounds = utf8(texts)
    data = FOLDED[data]
    starts, ends = hasher.spans(data, bounds)
    return hasher.hashes(data, starts, ends)[0], np.searchsorted(starts, bounds)


class Queries:
    """A block of queries as counted terms of one sorted vocabulary."""

    def __init__(self, texts: pa.Array):
        hashes, bounds = terms(texts, WordHasher())
        self.vocabulary, found = np.unique(hashes, return_inverse=True)
        self.counts = [np.unique(found[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are in the vocabulary, and where."""
        if not len(self.vocabulary):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[at] == hashes)
        return known, at[known]


class Shard:
    """Posting lists of one shard, end to end, with the argmax of every stretch whose length is a power of two."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, norms: np.ndarray):
        self.documents = len(norms)
        self.keys, count = np.unique(term * self.documents + doc, return_counts=True)
        self.impact = 1_000_000_000 * count // (1000 * count + 8 * norms[self.keys % self.documents])
        top = np.arange(len(self.keys), dtype=np.int32)
        longest = np.bincount(self.keys // self.documents).max(initial=1)
        self.tops = [top]
        while 2 << len(self.tops) - 1 <= longest:
            half = 1 << len(self.tops) - 1
            left, right = top[:-half], top[half:]
            top = np.where(self.impact[left] >= self.impact[right], left, right)
            self.tops.append(top)

    def largest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The position of the largest impact in each non-empty stretch."""
        level = np.frexp(end - start)[1] - 1
        out = np.empty(len(start), np.int64)
        for k in np.unique(level):
            rows = np.flatnonzero(level == k)
            left, right = self.tops[k][start[rows]], self.tops[k][end[rows] - (1 << k)]
            out[rows] = np.where(self.impact[left] >= self.impact[right], left, right)
        return out

    def search(self, term: np.ndarray, weight: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores): the k best that score ``least`` or more, ties by document."""
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(term) or not len(self.keys):
            return best, scores
        first = np.array([0])
        start = np.searchsorted(self.keys, term * self.documents)[None]
        end = np.searchsorted(self.keys, (term + 1) * self.documents)[None]
        bound, split = self.bounds(start, end, weight)
        while len(first):
            chosen = np.argsort(-bound, kind="stable")[:SPLITS]
            doc = split[chosen]
            wanted = term * self.documents + doc[:, None]
            at = np.searchsorted(self.keys, wanted)
            near = np.minimum(at, len(self.keys) - 1)
            held = self.keys[near] == wanted
            score = np.where(held, self.impact[near], 0) @ weight
            best, scores = np.append(best, doc), np.append(scores, score)
            order = np.lexsort((best, -scores))[:k]
            best, scores = best[order], scores[order]
            rest = np.ones(len(first), bool)
            rest[chosen] = False
            halves = np.concatenate((start[chosen], at + held)), np.concatenate((at, end[chosen]))
            more, cut = self.bounds(*halves, weight)
            first = np.concatenate((first[rest], first[chosen], doc + 1))
            start, end = np.concatenate((start[rest], halves[0])), np.concatenate((end[rest], halves[1]))
            bound, split = np.concatenate((bound[rest], more)), np.concatenate((split[rest], cut))
            open_ = bound >= least
            if len(best) == k:
                open_ &= (bound > scores[-1]) | (bound == scores[-1]) & (first < best[-1])
            first, start, end, bound, split = first[open_], start[open_], end[open_], bound[open_], split[open_]
        return best[scores >= least], scores[scores >= least]

    def bounds(self, start: np.ndarray, end: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals given as stretches of the query's lists: the highest possible score, and where to split."""
        held = np.flatnonzero(end > start)
        top = self.largest(start.ravel()[held], end.ravel()[held])
        part = np.zeros(start.size, np.int64)
        part[held] = self.impact[top] * weight[held % len(weight)]
        where = np.zeros(start.size, np.int64)
        where[held] = top
        part = part.reshape(start.shape)
        split = where.reshape(start.shape)[np.arange(len(part)), part.argmax(1)]
        return part.sum(1), self.keys[split] % self.documents


def statistics(texts: DataFrame, queries: Queries) -> np.ndarray:
    """The documents that hold each term of the vocabulary, then those that hold any term, then all terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = WordHasher(), np.zeros(len(queries.vocabulary) + 2)
        for batch in slices(batches, SLICE_BYTES):
            hashes, bounds = terms(batch.column(0), hasher)
            sizes = np.diff(bounds)
            known, term = queries.find(hashes)
            pairs = np.unique(np.repeat(np.arange(len(sizes)), sizes)[known] * len(total) + term)
            total += np.bincount(pairs % len(total), minlength=len(total))
            total[-2:] += np.count_nonzero(sizes), len(hashes)
        yield array_parts(total)

    return add_parts(texts.mapInArrow(count, PARTS), (len(queries.vocabulary) + 2,))


def search_block(rows: DataFrame, items: pa.Array, queries: Queries, id_field: T.StructField, k: int) -> DataFrame:
    """(query, item_id, doc_id, score): for each query of a block the k best documents of every shard, or more."""
    found = T.StructType([T.StructField("query", T.LongType()), id_field, rows.schema["doc_id"],
                          T.StructField("score", T.LongType())])
    *spread, documents, length = statistics(rows.select("text"), queries).astype(np.int64).tolist()
    rarity = np.floor(1000 * np.log((2 * documents + 2) / (2 * np.array(spread) + 1))).astype(np.int64)
    plans = [(term[rarity[term] > 0], (count * rarity[term])[rarity[term] > 0]) for term, count in queries.counts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, least = WordHasher(), np.ones(len(plans), np.int64)
        ids, parts, sizes, size = [], [], [], 0

        def best() -> pa.RecordBatch:
            """The shard's best documents; they count from the smallest id on, so that ties go by id."""
            held = pa.concat_arrays(ids)
            order = pc.sort_indices(held).to_numpy()
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            lengths = np.concatenate(sizes)
            term, doc = (np.concatenate(side) for side in zip(*parts))
            norms = 25 + 75 * lengths * documents // max(length, 1)
            shard = Shard(term, place[doc], norms[order])
            out = []
            for query, (wanted, weight) in enumerate(plans):
                docs, scores = shard.search(wanted, weight, k, least[query])
                if len(docs) == k:
                    least[query] = scores[-1]
                out.append((np.full(len(docs), query), order[docs], scores))
            query, docs, scores = (np.concatenate(side) for side in zip(*out))
            return pa.RecordBatch.from_arrays(
                [pa.array(query), items.take(pa.array(query)), held.take(pa.array(docs)), pa.array(scores)], found.names)

        for batch in slices(batches, SLICE_BYTES):
            hashes, bounds = terms(batch.column(1), hasher)
            known, term = queries.find(hashes)
            lengths = np.diff(bounds)
            doc = np.repeat(np.arange(len(lengths)), lengths)[known] + sum(map(len, ids))
            ids.append(batch.column(0))
            parts.append((term, doc))
            sizes.append(lengths)
            size += batch.nbytes
            if size >= SHARD_BYTES:
                yield best()
                ids, parts, sizes, size = [], [], [], 0
        if ids:
            yield best()

    return rows.mapInArrow(run, found)


def blocks(items: DataFrame) -> Iterator[tuple[pa.Array, pa.Array]]:
    """(ids, texts) of the items, a bounded number of bytes at a time."""
    kind = to_arrow_type(items.schema["item_id"].dataType)
    ids, texts, size = [], [], 0
    for item_id, text in items.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += 64 + 4 * len(text)
        if size >= QUERY_BYTES:
            yield pa.array(ids, kind), pa.array(texts, pa.string())
            ids, texts, size = [], [], 0
    if ids:
        yield pa.array(ids, kind), pa.array(texts, pa.string())


def top_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): for every item its k best documents with a score above 0.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Items are searched
    for in blocks of a bounded size, each in two passes over the documents.
    """
    rows, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    best = [F.desc("score"), F.asc_nulls_last("doc_id")]
    empty = rows.sparkSession.createDataFrame([], T.StructType([
        items.schema["item_id"], T.StructField("rank", T.IntegerType()), rows.schema["doc_id"],
        T.StructField("score", T.LongType())]))
    ranked = []
    for ids, texts in blocks(items.filter("text is not null").distinct()):
        found = search_block(rows, ids, Queries(texts), items.schema["item_id"], k)
        # First the best of many groups of shards, so that no task ranks what all shards found.
        salted = found.withColumn("salt", F.spark_partition_id() % SALTS)
        part = salted.withColumn("rank", F.row_number().over(Window.partitionBy("query", "salt").orderBy(*best)))
        rank = F.row_number().over(Window.partitionBy("query").orderBy(*best))
        ranked.append(part.filter(F.col("rank") <= k).withColumn("rank", rank).filter(F.col("rank") <= k)
                      .select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, ranked, empty)
