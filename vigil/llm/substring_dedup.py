"""Removal of passages that an earlier document already has, found with compressed full-text indexes.

A passage is repeated if ``WINDOW`` consecutive words of it also start in a
document with a smaller id.  Comparing every document with every other would
never end, so each window is represented by an anchor, the ``ANCHOR`` consecutive
words in it with the smallest hash: equal windows have equal anchors.  Anchors
that occur once end the search for their windows.  The words around the others
go to the shard that owns the anchor; frequent anchors have no shard of their own,
and each of their windows goes where its own words send it.  Each shard builds an FM-index over its
distinct pieces, looks every window up by backward search, and answers with the
smallest id of the documents that have it.

Null and empty texts have no words.  Rows that repeat an id do not shorten each
other.  Null ids count as larger than any other.  An empty table gives an empty
result.  Words are compared by 32-bit codes within equal anchors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vigil.llm import lookup
from vigil.llm.fm_index import FmIndex
from vigil.llm.words import WordHasher, mix
from vigil.session import new_run_dir

WINDOW, ANCHOR = 13, 7
SHARING = WINDOW - ANCHOR + 1  # windows that one anchor can stand for
FREQUENT = 255  # pieces; an anchor with so many is dealt out by window
LAST = np.iinfo(np.int64).max
PIECE = np.dtype([("doc", "<i8"), ("windows", "u1"), ("words", "<u4", (WINDOW + SHARING - 1,))])
OWNERS = np.dtype([("doc", "<i8", (SHARING,))])


class Pieces:
    """The windows of a block of documents in runs that share an anchor."""

    def __init__(self, rows: pa.RecordBatch, hasher: WordHasher):
        self.words, self.bounds = hasher.column(rows.column("text"))
        ids = rows.column("doc_id").fill_null(LAST).to_numpy(zero_copy_only=False)
        size = np.diff(self.bounds)
        text = np.repeat(np.arange(len(size), dtype=np.int32), size)
        count = max(len(self.words) - WINDOW + 1, 0)
        whole = np.flatnonzero(text[:count] == text[WINDOW - 1:]) if count else np.zeros(0, np.int64)
        gram = np.zeros(max(len(self.words) - ANCHOR + 1, 0), np.uint64)
        for i in range(ANCHOR):
            gram = mix(gram + self.words[i:i + len(gram)])
        place = whole + least_within(gram, count)[whole]
        new = np.flatnonzero(np.append(True, (np.diff(place) != 0) | (np.diff(whole) != 1))[:len(place)])
        self.start, self.windows = whole[new], np.diff(np.append(new, len(place)))
        self.anchor, self.doc = gram[place[new]], ids[text[self.start]] if len(new) else ids[:0]

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, place, count = np.unique(self.anchor, return_inverse=True, return_counts=True)
        return keys, place, np.minimum(count, FREQUENT).astype("u1")

    def shared(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For anchors met elsewhere too: each piece's first word and id, sorted keys of the distinct pieces, which one
        each is, and these.  Pieces of frequent anchors are cut into single windows."""
        met = answers[self.anchors()[1]]
        piece = np.flatnonzero(met)
        parts = np.where(met[piece] == 2, self.windows[piece], 1)
        piece, start = np.repeat(piece, parts), np.repeat(self.start[piece], parts) + nth(parts)
        single = met[piece] == 2
        every = np.zeros(len(piece), PIECE)
        every["windows"], every["doc"] = np.where(single, 1, self.windows[piece]), self.doc[piece]
        length = every["windows"].astype(np.int64) + WINDOW - 1
        content = np.zeros(len(piece), np.uint64)
        for i in range(PIECE["words"].shape[0]):
            inside = np.flatnonzero(i < length)
            every["words"][inside, i] = self.words[start[inside] + i] >> np.uint64(32)
            content = mix(content + every["words"][:, i])
        key = np.where(single, content, self.anchor[piece] >> np.uint64(32) << np.uint64(32) | content >> np.uint64(32))
        first, of, out = distinct(key, every)
        return start, every["doc"], key[first], of, out


def distinct(key: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, of, kinds): pieces with the same words once, in order of their keys, with the smallest id of each.

    Equal pieces have equal keys.  Different ones that share a key stay apart; they
    may leave a kind listed twice, which costs space only.
    """
    order = np.argsort(key, kind="stable")
    words, windows, sorted_key = pieces["words"][order], pieces["windows"][order], key[order]
    differ = (sorted_key[1:] != sorted_key[:-1]) | (windows[1:] != windows[:-1]) | (words[1:] != words[:-1]).any(1)
    new = np.append(True, differ)[:len(order)]
    first, of = order[new], np.empty(len(order), np.int64)
    of[order] = np.cumsum(new) - 1
    kinds = pieces[first]
    np.minimum.at(kinds["doc"], of, pieces["doc"])
    return first, of, kinds


def reply_shared(key: np.ndarray, values: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """0 for anchors of one piece, 2 for frequent ones, else 1."""
    count = np.bincount(key, values)
    return ((count > 1).astype("u1") + (count >= FREQUENT))[key].astype("u1"), np.zeros(1)


def reply_owners(key: np.ndarray, values: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of each piece the smallest id of a document that has it."""
    _, kind, piece = distinct(key, values)
    doc = piece["doc"]
    length = piece["windows"].astype(np.int64) + WINDOW - 1
    column = np.arange(piece["words"].shape[1])
    text = np.where(column < length[:, None], piece["words"].astype(np.int64) + 1, 0)
    text = np.append(text, np.zeros((len(text), 1), np.int64), axis=1)  # a separator after every piece
    used = np.append(column, len(column)) <= length[:, None]
    symbols = np.unique(np.append(0, text[used]), return_inverse=True)[1][1:]
    index = FmIndex(symbols)
    begin = np.cumsum(length + 1) - length - 1
    window = np.repeat(begin, piece["windows"]) + nth(piece["windows"])
    low, high = index.search(sliding_window_view(symbols, WINDOW)[window])
    by_suffix = np.append(np.repeat(doc, length + 1)[index.suffixes], LAST)
    ranges, of = np.unique(np.stack((low, high)), axis=1, return_inverse=True)
    least = np.minimum.reduceat(by_suffix, ranges.T.ravel())[::2]
    out = np.full(len(piece), LAST, np.int64)[:, None] * np.ones(SHARING, np.int64)
    out[np.repeat(np.arange(len(piece)), piece["windows"]), nth(piece["windows"])] = least[of.ravel()]
    answers = np.zeros(len(key), OWNERS)
    answers["doc"] = out[kind]
    return answers, np.zeros(1)


def least_within(gram: np.ndarray, count: int) -> np.ndarray:
    """How far after each of the first ``count`` places the smallest of its ``SHARING`` next values lies, the first of equals."""
    least, at = gram[:count].copy(), np.zeros(count, np.int8)
    for i in range(1, SHARING):
        smaller = gram[i:i + count] < least
        np.copyto(least, gram[i:i + count], where=smaller)
        at[smaller] = i
    return at


def nth(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of consecutive runs."""
    sizes = sizes.astype(np.int64)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 and, if wanted, the kept words joined by spaces.

    Every word of a repeated window goes; windows are judged on the texts as they
    came.  ``docs`` (doc_id, text) comes from files, unshuffled.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "repeats")
    rows = docs.selectExpr("cast(doc_id as long) as doc_id", "text")

    def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, Pieces]]:
        hasher = WordHasher()
        for number, block_rows in lookup.blocks(batches):
            yield number, block_rows, Pieces(block_rows, hasher)

    def ask_anchors(batches):
        for number, _, pieces in each_block(batches):
            keys, _, counts = pieces.anchors()
            yield lookup.ask(number, keys, counts)

    def ask_owners(batches):
        for number, _, pieces in each_block(batches):
            _, _, keys, _, kinds = pieces.shared(lookup.read_answers(f"{folder}/anchors", number, np.dtype("u1")))
            yield lookup.ask(number, keys, kinds)

    def finish(batches):
        for number, block_rows, pieces in each_block(batches):
            first, doc, _, of, _ = pieces.shared(lookup.read_answers(f"{folder}/anchors", number, np.dtype("u1")))
            owner = lookup.read_answers(f"{folder}/owners", number, OWNERS)["doc"]
            row, window = np.nonzero(owner[of] < doc[:, None]) if len(first) else (first, first)
            change = np.zeros(len(pieces.words) + 1, np.int64)
            start = first[row] + window
            np.add.at(change, start, 1)
            np.add.at(change, start + WINDOW, -1)
            gone = np.cumsum(change)[:-1] > 0
            kept = []
            for text, a, b in zip(block_rows.column("text"), pieces.bounds, pieces.bounds[1:]):
                words = (text.as_py() or "").encode().split()
                if gone[a:b].any():
                    words = [word for word, out in zip(words, gone[a:b].tolist()) if not out]
                kept.append(b" ".join(words))
            before = np.concatenate(([0], np.cumsum(gone)))[pieces.bounds]
            yield pa.RecordBatch.from_arrays(
                [block_rows.column("doc_id"), pa.array(np.diff(pieces.bounds)), pa.array(np.diff(before)),
                 pa.array([hashlib.sha256(text).hexdigest() for text in kept], pa.string()),
                 *[pa.array(kept, pa.binary()).cast(pa.string())] * with_text], schema.names)

    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType())]
                          + [T.StructField("kept", T.StringType())] * with_text)
    with lookup.same_blocks(spark, docs):
        lookup.answer(rows.mapInArrow(ask_anchors, lookup.ASKED), np.dtype("u1"), reply_shared, f"{folder}/anchors")
        lookup.answer(rows.mapInArrow(ask_owners, lookup.ASKED), PIECE, reply_owners, f"{folder}/owners")
        rows.mapInArrow(finish, schema).write.parquet(f"{folder}/texts")
    return spark.read.schema(schema).parquet(f"{folder}/texts")
