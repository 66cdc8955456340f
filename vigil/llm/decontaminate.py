"""Benchmark passages in documents, paraphrased ones included, by latent semantic retrieval.

1. Every word is hashed to one of ``TERMS`` terms; inverse document frequencies
   come from all passages of all documents.
2. A randomised singular value decomposition of the TF-IDF passages gives the
   latent space.  Tasks multiply their own passages; only sums travel.
3. Short windows of every document are compared with every benchmark item by
   cosine in that space.
4. Each candidate is checked word by word: the longest common subsequence must
   cover enough of the item, and enough of its answer (the last sentence).
5. A short item is easily lost among a window's other words, so all items are also
   looked up word for word, whatever their length.  Paraphrases are found from
   ``MIN_WORDS`` words on.

Null and empty texts match nothing, and neither do items without words.  Repeated documents and items give repeated matches.  An
empty table on either side gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.llm.batches import PARTS, add_parts, array_parts
from vigil.llm.words import WordHasher, mix

TERMS = 8192
RANK = 64
SPARE = 8  # extra random directions of the decomposition
PASSAGE = 256  # words of a passage in the decomposition
STEP = 16  # words; a search window is two steps long
NEAR = 0.45  # least cosine of a candidate
MIN_WORDS = 5
OPENING = 8  # words by which items are looked up as they are
ITEM_BLOCK = 20_000  # items compared in one pass over the documents


def terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - 13)).astype(np.int64)


def cut(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of pieces of at most ``size`` words that cross no text's bounds, and each piece's text."""
    pieces = -(-np.diff(bounds) // size)
    text = np.repeat(np.arange(len(pieces)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return bounds[:-1][text] + nth * size, text


def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Term counts of all passages, some hundreds at a time."""
    hasher = WordHasher(fold_case=True)
    for batch in batches:
        hashes, bounds = hasher.column(batch.column(0))
        term, (starts, _) = terms(hashes), cut(bounds, PASSAGE)
        ends = np.append(starts[1:], len(term))
        for at in range(0, len(starts), 512):
            first, last = starts[at:at + 512], ends[at:at + 512]
            row = np.repeat(np.arange(len(first)), last - first)
            counts = np.bincount(row * TERMS + term[first[0]:last[-1]], minlength=len(first) * TERMS)
            yield counts.reshape(-1, TERMS)


def frequencies(texts: DataFrame) -> np.ndarray:
    """Inverse passage frequency of every term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS + 1)
        for block in passages(batches):
            total[:-1] += (block > 0).sum(0)
            total[-1] += len(block)
        yield array_parts(total)

    seen = add_parts(texts.mapInArrow(count, PARTS), (TERMS + 1,))
    return np.log((seen[-1] + 1) / (seen[:-1] + 1)) + 0.01


def latent_space(texts: DataFrame) -> np.ndarray:
    """For each term its weighted place in the latent space, TERMS x RANK.

    With A the normalised TF-IDF passages and R random directions, one pass
    sums S = A'(AR) over all tasks; S (R'S)^-1 S' then has A'A's leading
    eigenvectors, which are A's right singular vectors.
    """
    weight = frequencies(texts)
    random = np.random.default_rng(7).standard_normal((TERMS, RANK + SPARE)).astype(np.float32)
    scale = weight.astype(np.float32)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TERMS, RANK + SPARE))
        for block in passages(batches):
            tfidf = block.astype(np.float32) * scale
            tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
            total += tfidf.T @ (tfidf @ random)
        yield array_parts(total)

    sketch = add_parts(texts.mapInArrow(multiply, PARTS), (TERMS, RANK + SPARE))
    core = random.T.astype(float) @ sketch
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    kept = values > max(values[-1], 1e-12) * 1e-9
    left, singular, _ = np.linalg.svd(sketch @ (vectors[:, kept] / np.sqrt(values[kept])), full_matrices=False)
    rank = min(RANK, int((singular > singular[:1].sum() * 1e-6).sum()))
    return (weight[:, None] * left[:, :rank] / np.maximum(singular[:rank], 1e-12)).astype(np.float32)


def directions(sums: np.ndarray) -> np.ndarray:
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)


def windows(hashes: np.ndarray, bounds: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Direction, first word and text of every window."""
    term, (starts, text) = terms(hashes), cut(bounds, STEP)
    if not len(starts):
        return np.zeros((0, space.shape[1]), np.float32), starts, text
    padded, term = np.vstack([space, np.zeros_like(space[:1])]), np.append(term, TERMS)
    ends, sums = np.append(starts[1:], len(term) - 1), np.zeros((len(starts), space.shape[1]), np.float32)
    for at in range(0, len(starts), 256):
        for nth in range(STEP):
            word = starts[at:at + 256] + nth
            sums[at:at + 256] += np.take(padded, term[np.where(word < ends[at:at + 256], word, -1)], axis=0)
    pair = np.append(text[1:] == text[:-1], False)
    sums[pair] += sums[1:][pair[:-1]]
    alone = np.append(True, text[1:] != text[:-1])
    kept = pair | alone
    return directions(sums[kept]), starts[kept], text[kept]


class Item:
    """A benchmark item's words as bit masks, for longest common subsequences with whole numbers."""

    def __init__(self, hashes: np.ndarray, answer: int):
        self.words, self.answer = len(hashes), answer
        self.masks: dict[int, int] = {}
        for i, word in enumerate(hashes.tolist()):
            self.masks[word] = self.masks.get(word, 0) | 1 << i

    def common(self, region: np.ndarray) -> tuple[float, float]:
        """Shares of the item's and of its answer's words in a longest common subsequence with the region."""
        every = (1 << self.words) - 1
        state = every
        for mask in map(self.masks.get, region.tolist()):
            if mask:
                met = state & mask
                state = (state + met | state - met) & every
        matched = ~state & every
        return (matched.bit_count() / self.words,
                (matched >> self.words - self.answer).bit_count() / self.answer)


class Phrases:
    """The items as they are, looked up by their first words wherever the first one stands."""

    def __init__(self, items: list[np.ndarray]):
        self.items, self.first = items, np.zeros(1 << 20, bool)
        self.sizes: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # words looked up -> sorted keys and their items
        for size in {min(len(words), OPENING) for words in items} - {0}:
            names = np.array([i for i, words in enumerate(items) if min(len(words), OPENING) == size])
            rows = np.array([items[i][:size] for i in names])
            keys = self.keys(rows.ravel(), np.arange(len(rows)) * size, size)
            order = np.argsort(keys, kind="stable")
            self.sizes[size] = keys[order], names[order]
            self.first[rows[:, 0] >> np.uint64(44)] = True

    @staticmethod
    def keys(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        key = np.zeros(len(starts), np.uint64)
        for i in range(size):
            key = mix(key + words[starts + i])
        return key

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, first word) for each item in each text once, at its first place."""
        starts = np.flatnonzero(self.first[hashes >> np.uint64(44)])
        ends = bounds[np.searchsorted(bounds, starts, "right")]
        for size, (known, items) in self.sizes.items():
            at = starts[starts + size <= ends]
            keys = self.keys(hashes, at, size)
            low, high = np.searchsorted(known, keys), np.searchsorted(known, keys, "right")
            at = np.repeat(at, high - low)
            item = items[np.arange(len(at)) + np.repeat(low - np.cumsum(high - low) + high - low, high - low)]
            for i in np.unique(item).tolist():
                words, own = self.items[i], at[item == i]
                own = own[own + len(words) <= bounds[np.searchsorted(bounds, own, "right")]]
                for nth in range(size, len(words)):
                    own = own[hashes[own + nth] == words[nth]]
                texts, once = np.unique(np.searchsorted(bounds, own, "right") - 1, return_index=True)
                for text, place in zip(texts.tolist(), own[once].tolist()):
                    yield text, i, place - int(bounds[text])


def answer_words(text: str) -> int:
    """Number of words in the last sentence."""
    last = re.split(r"(?<=[.!?])[\x20\x09-\x0D]+", text.strip(" \t\n\r\x0b\x0c"))[-1]
    return max(1, len(last.encode().split()))


def leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.7, least_answer: float = 0.5) -> DataFrame:
    """(doc_id, item_id, first_word, item_share, answer_share): one row per document row and item found in it."""
    texts = docs.select("text")
    rows = docs.select("doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"], T.StructField("item_id", benchmark.schema["item_id"].dataType),
                           T.StructField("first_word", T.LongType()), T.StructField("item_share", T.DoubleType()),
                           T.StructField("answer_share", T.DoubleType())])
    items = benchmark.select("item_id", "text").filter(F.length(F.trim("text")) > 0)
    blocks = -(-items.count() // ITEM_BLOCK)
    found = docs.sparkSession.createDataFrame([], schema)
    if not blocks:
        return found
    space = latent_space(texts)
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found = found.unionByName(rows.mapInArrow(search(part, space, least, least_answer), schema))
    return found


def search(items: pa.Table, space: np.ndarray, least: float, least_answer: float):
    """The task that looks for these items in documents."""
    texts = items["text"].combine_chunks()
    hashes, bounds = WordHasher(fold_case=True).column(texts)
    kept = np.flatnonzero(np.diff(bounds) >= MIN_WORDS)
    known = [Item(hashes[bounds[i]:bounds[i + 1]], answer_words(texts[i].as_py())) for i in kept.tolist()]
    phrases = Phrases([hashes[a:b] for a, b in zip(bounds, bounds[1:])])
    names = items["item_id"].combine_chunks()
    term = terms(hashes)
    queries = directions(np.array([space[term[bounds[i]:bounds[i + 1]]].sum(0) for i in kept]).reshape(
        len(kept), space.shape[1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            hashes, bounds = hasher.column(batch.column(1))
            place, first, text = windows(hashes, bounds, space)
            best = {(text, item): (1.0, 1.0, -at) for text, item, at in phrases.find(hashes, bounds)}
            for at in range(0, len(place) if len(known) else 0, 8192):
                window, item = np.nonzero(place[at:at + 8192] @ queries.T >= NEAR)
                for w, i in zip((window + at).tolist(), item.tolist()):
                    size = known[i].words
                    start = max(first[w] - size, bounds[text[w]])
                    share = known[i].common(hashes[start:min(first[w] + 2 * STEP + size, bounds[text[w] + 1])])
                    if share[0] >= least and share[1] >= least_answer:
                        key = (int(text[w]), int(kept[i]))
                        best[key] = max(best.get(key, (0.0, 0.0, 0)), (*share, -int(first[w] - bounds[text[w]])))
            if best:
                docs, found = (pa.array(x) for x in zip(*best))
                item_share, answer_share, start = zip(*best.values())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(docs), names.take(found), pa.array([-x for x in start]),
                     pa.array(item_share), pa.array(answer_share)],
                    ["doc_id", "item_id", "first_word", "item_share", "answer_share"])

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The input without the documents that hold a benchmark item.

    Ids may be null or repeat, so a document is known by its id and its text's hash.
    """
    known = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")
    found = leaks(known, benchmark).select(F.col("doc_id.doc_id").alias("leaked_id"),
                                           F.col("doc_id.text_hash").alias("leaked_hash")).distinct()
    hashed = F.xxhash64(docs["text"]) == found["leaked_hash"]
    return docs.join(found, hashed & docs["doc_id"].eqNullSafe(found["leaked_id"]), "left_anti")
