"""Training windows filled with related documents, found by lexical retrieval.

Documents are put in order of the rarest pairs of tokens that they share with
enough others to fill a shard, and this order is cut into shards of a bounded
size, so related documents meet at any size of the corpus.  Each shard has an
inverted index with BM25 weights over its documents' token ids.  A seed document opens a window; its best unused neighbours fill it, the last one cut where the window
ends, and the rest of that document seeds the next window.  So every window is
full, and what is left at a shard's end goes into sequences whose lengths are
powers of two, which need no padding.

Null and empty texts are packed as their end id.  Documents that repeat, with or
without an id, are packed each on their own.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from vigil.llm.batches import PARTS, add_parts, array_parts, slices
from vigil.llm.tokens import crc32, encoder, id_kind
from vigil.session import new_run_dir

SHARD_TOKENS = 3 << 19  # in which a document looks for neighbours
TASK_TOKENS = 1 << 26  # a task packs several shards, one after the other
TERM_BITS = 18  # by which the shards' order tells pairs of tokens apart
SLICE_BYTES = 8 << 20  # of text tokenized at once
K1, B = 1.2, 0.75  # BM25's usual constants


class Index:
    """BM25 weights of one shard, by term."""

    def __init__(self, documents: list[np.ndarray]):
        sets = [np.unique(ids, return_counts=True) for ids in documents]
        self.terms = [terms for terms, _ in sets]
        sizes = np.array([len(ids) for ids in documents])
        owner = np.repeat(np.arange(len(sets)), [len(t) for t in self.terms])
        term, count = (np.concatenate(side) for side in zip(*sets))
        order = np.argsort(term, kind="stable")
        self.starts = np.searchsorted(term[order], np.arange(int(term.max()) + 2))
        spread = np.diff(self.starts)
        rarity = np.log(np.maximum((len(sets) - spread + 0.5) / (spread + 0.5), 1))  # 0 for terms in half the shard
        weight = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[owner] / sizes.mean()))
        self.owner, self.weight, self.telling = owner[order], weight[order], rarity > 0

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents, the best match for the seed's terms first."""
        terms = self.terms[seed][self.telling[self.terms[seed]]]
        first, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        score = np.bincount(self.owner[at], self.weight[at], len(unused))
        left = np.flatnonzero(unused)
        return left[np.argsort(-score[left], kind="stable")]


def arrange(documents: list[np.ndarray], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once."""
    index, unused = Index(documents), np.ones(len(documents), bool)
    queue: list[int] = []
    left, sequence, offset, size = sum(map(len, documents)), 0, 0, window
    for opener in range(len(documents)):
        seed, start = opener, 0
        while unused[seed]:
            piece = 0
            while start < len(documents[seed]):
                if offset == 0 and left < window:
                    size = 1 << left.bit_length() - 1
                piece = min(len(documents[seed]) - start, size - offset)
                yield seed, start, piece, sequence, offset
                start, offset, left = start + piece, offset + piece, left - piece
                if offset == size:
                    sequence, offset = sequence + 1, 0
                    queue = []  # the document that goes on seeds the next window
            unused[seed] = False
            if offset == 0:
                break
            if not queue:
                queue = index.neighbours(seed, unused)[:window].tolist()[::-1]
            if queue:
                seed, start = queue.pop(), 0


def terms(ids: np.ndarray) -> np.ndarray:
    """A document's pairs of neighbouring tokens, as numbers of ``TERM_BITS`` bits; repeats stay."""
    pairs = (ids[:-1].astype(np.uint32) * np.uint32(0x9E3779B1)) ^ ids[1:]
    return pairs * np.uint32(0x85EBCA6B) >> np.uint32(32 - TERM_BITS)


def document_counts(texts: DataFrame, kind: str) -> np.ndarray:
    """The number of documents that have each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << TERM_BITS)
        for batch in batches:
            for ids in batch.column(0):
                total[terms(np.frombuffer(ids.as_buffer(), kind))] += 1  # numpy adds one for repeats too
        yield array_parts(total)

    return add_parts(texts.mapInArrow(count, PARTS), (1 << TERM_BITS,))


def by_shared_terms(rows: DataFrame, kind: str, shards: int, tasks: int) -> DataFrame:
    """The rows in order of their three rarest terms, of those that enough documents for a shard have."""
    counts, none = document_counts(rows.select("ids"), kind), 1 << TERM_BITS
    rank = np.empty(none, np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(none)
    rank[counts < rows.count() / shards] = none
    rank = rank.astype(np.int32)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for ids in batch.column(1):
                left, key = rank[terms(np.frombuffer(ids.as_buffer(), kind))], 0
                for _ in range(3):
                    least = int(left.min(initial=none))
                    key, left = key << TERM_BITS + 1 | least, left[left > least]
                keys.append(key)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], ["doc_id", "ids", "place"])

    placed = rows.mapInArrow(place, T.StructType([*rows.schema.fields, T.StructField("place", T.LongType())]))
    order = ["place", F.xxhash64("ids"), "doc_id"]
    return placed.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("doc_id", "ids")


def tokenized(docs: DataFrame, spec: str, end_id: int, kind: str) -> DataFrame:
    """(doc_id, ids) of every document, stored so that no later step tokenizes again."""
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec).ids
        for batch in slices(batches, SLICE_BYTES):
            ids = [np.frombuffer(encode(text.as_py(), end_id), "<u4").astype(kind).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    folder = new_run_dir(docs.sparkSession, "token-ids")
    schema = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.BinaryType())])
    rows.mapInArrow(run, schema).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder)


def pack(docs: DataFrame, spec: str, window: int = 2048, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset and, if wanted, its ids.

    ``ids`` holds little-endian unsigned 32-bit integers.  ``window`` is a power of two.
    """
    kind = id_kind(spec, end_id)
    rows = tokenized(docs, spec, end_id, kind)
    total = (rows.agg(F.sum(F.octet_length("ids"))).first()[0] or 0) // np.dtype(kind).itemsize
    shards = max(1, -(-total // SHARD_TOKENS))
    parallel = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(min(shards, parallel), -(-total // TASK_TOKENS))
    fields = [rows.schema["doc_id"]] + [T.StructField(name, T.LongType()) for name in (
        "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    id_type = to_arrow_type(rows.schema["doc_id"].dataType)
    schema = T.StructType(fields + [T.StructField("ids", T.BinaryType())] * with_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, tokens, sequence = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                documents.append((doc_id, np.frombuffer(ids.as_py(), kind).astype("<u4")))
                tokens += len(documents[-1][1])
                if tokens >= SHARD_TOKENS:
                    sequence = yield from fill(documents, sequence)
                    documents, tokens = [], 0
        if documents:
            yield from fill(documents, sequence)

    def fill(documents: list[tuple], first: int) -> Iterator[pa.RecordBatch]:
        """The pieces of one shard, whose sequences count from ``first``; returns the next free number."""
        pieces = list(arrange([ids for _, ids in documents], window))
        for at in range(0, len(pieces), 4096):
            document, start, length, sequence, offset = (np.array(c) for c in zip(*pieces[at:at + 4096]))
            data = [documents[d][1][s:s + n].tobytes() for d, s, n in zip(document, start, length)]
            columns = [pa.array([documents[d][0] for d in document], id_type), pa.array(start),
                       pa.array(length), pa.array(map(crc32, data), pa.int64()),
                       pa.array([len(documents[d][1]) for d in document]), pa.array(first + sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(data, pa.binary())] * with_ids, schema.names)
        return first + pieces[-1][3] + 1

    return by_shared_terms(rows, kind, shards, tasks).mapInArrow(run, schema)
