"""Corpus-wide answers for the words and word runs of each block of documents.

Some models need, for every token, a number that depends on the whole corpus, and
the table behind it is too large to send to every task.  So each block of
documents asks only for its own distinct keys, the keys' owners add up what all
blocks sent, and the answers are written into one folder for each block.  The
next pass over the documents finds them there.  Keys and numbers travel as packed
arrays, a few bytes each; a frequent key costs one entry in each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.batches import whole_groups

BLOCK_BYTES = 32 << 20  # of text in a block
RANGE_BITS = 10  # keys are dealt out by so many leading bits
KEY_BYTES = 6  # of the remaining bits, so many bytes are kept
ASKED = "range long, block long, keys binary, values binary"
ANSWERED = "range long, block long, values binary"


@contextmanager
def same_blocks(spark: SparkSession, docs: DataFrame):
    """Within it, every pass over files deals them into the same partitions, also after executors are lost."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or str(max(1, spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """(number, rows): a partition's rows in blocks; numbers are unique over all partitions."""
    number, rest, size = TaskContext.get().partitionId() << 20, [], 0
    for batch in batches:
        rest.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield number, pa.concat_batches(rest)
            number, rest, size = number + 1, [], 0
    if rest:
        yield number, pa.concat_batches(rest)


def ask(number: int, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """One block's sorted 64-bit keys, each with its row of ``values``."""
    at = np.searchsorted(keys, np.arange(1 << RANGE_BITS, dtype=np.uint64) << np.uint64(64 - RANGE_BITS))
    cuts = np.append(at, len(keys))
    short = np.ascontiguousarray((keys << np.uint64(RANGE_BITS)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES])
    used = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(np.full(len(used), number)),
         pa.array([short[cuts[i]:cuts[i + 1]].tobytes() for i in used], pa.binary()),
         pa.array([values[cuts[i]:cuts[i + 1]].tobytes() for i in used], pa.binary())],
        ["range", "block", "keys", "values"])


def answer(asked: DataFrame, kind: np.dtype, reply: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
           folder: str) -> DataFrame:
    """Let the keys' owners reply, and write the replies by block into ``folder``.

    ``reply(key, values, block)`` gets every block's entries of one key range, with
    keys numbered from 0, and returns one value or row for each entry.  Rows of
    block -1, if ``reply`` returns a pair, hold the range's own totals.  Returns the table.
    """
    tasks = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches, 1):
            for i, j in zip(starts, starts[1:]):
                rows = batch.slice(i, j - i)
                number, block = rows.column(0)[0].as_py(), rows.column(1).to_numpy()
                packed = np.frombuffer(b"".join(rows.column(2).to_pylist()), np.uint8).reshape(-1, KEY_BYTES)
                wide = np.zeros((len(packed), 8), np.uint8)
                wide[:, 8 - KEY_BYTES:] = packed
                sizes = np.array([len(x.as_buffer()) // KEY_BYTES for x in rows.column(2)])
                _, key = np.unique(wide.view(">u8").ravel().astype(np.uint64), return_inverse=True)
                values = np.frombuffer(b"".join(rows.column(3).to_pylist()), kind)
                replies, totals = reply(key, values, np.repeat(block, sizes))
                cuts = np.cumsum(sizes)[:-1]
                parts = [part.tobytes() for part in np.split(replies, cuts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * (len(parts) + 1)), pa.array([*block.tolist(), -1]),
                     pa.array([*parts, totals.astype("<f8").tobytes()], pa.binary())], ["range", "block", "values"])

    owned = asked.repartition(tasks, "range").sortWithinPartitions("range", "block").mapInArrow(own, ANSWERED)
    (owned.repartition(tasks, "block", F.when(F.col("block") < 0, F.col("range"))).sortWithinPartitions("block", "range")
     .write.partitionBy("block").parquet(folder))
    return asked.sparkSession.read.schema(ANSWERED).parquet(folder)


def totals(answered: DataFrame) -> np.ndarray:
    """The sum of all ranges' own totals."""
    rows = answered.filter("block = -1").select("values").collect()  # one short row for each of the ranges
    return np.sum([np.frombuffer(row["values"], "<f8") for row in rows], axis=0)


def read_answers(folder: str, number: int, kind: np.dtype) -> np.ndarray:
    """The answers to one block's keys, in their order."""
    store, base = FileSystem.from_uri(folder)
    files = [x.path for x in store.get_file_info(FileSelector(f"{base}/block={number}", allow_not_found=True))
             if x.path.endswith(".parquet")]
    if not files:
        return np.zeros(0, kind)
    rows = pa.concat_tables([pq.read_table(x, columns=["range", "values"], filesystem=store, partitioning=None)
                             for x in files]).sort_by("range")
    return np.frombuffer(b"".join(rows["values"].to_pylist()), kind)
