"""Arrow batches of key-sorted partitions, regrouped so that no key is cut."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame


def group_starts(batch: pa.RecordBatch, keys: int) -> np.ndarray:
    """The first row of every run of equal values in the first ``keys`` columns, and the number of rows."""
    columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
    changes = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.concatenate(([0], np.flatnonzero(changes) + 1, [batch.num_rows]))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """(batch, group starts) where every group is whole; the input is sorted by its first ``keys`` columns."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = group_starts(batch, keys)
        same = bool(rest) and all(batch.column(i)[0] == rest[0].column(i)[0] for i in range(keys))
        if same and len(starts) == 2:
            rest.append(batch)
            continue
        done = pa.concat_batches([*rest, batch.slice(0, starts[-2])])
        if done.num_rows:
            yield done, group_starts(done, keys)
        rest = [batch.slice(starts[-2])]
    if rest:
        done = pa.concat_batches(rest)
        yield done, group_starts(done, keys)


def slices(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``most`` bytes, or of one row."""
    for batch in batches:
        rows = max(1, batch.num_rows * most // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


SLICES = 64
PARTS = "slice long, salt long, data binary"


def array_parts(total: np.ndarray) -> pa.RecordBatch:
    """A task's share of a sum of arrays, cut so that many tasks can add the shares up."""
    salt = TaskContext.get().partitionId() % SLICES
    cuts = [part.astype("<f8").tobytes() for part in np.array_split(total.ravel(), SLICES)]
    return pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int64()), pa.array([salt] * SLICES, pa.int64()),
                                       pa.array(cuts, pa.binary())], ["slice", "salt", "data"])


def add_parts(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of all tasks' arrays; no task adds more than a 64th of one slice's shares or 64 subtotals."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for at, salt, data in zip(*(column.to_pylist() for column in batch.columns)):
                sums[at, salt] = sums.get((at, salt), 0) + np.frombuffer(data, "<f8")
        for (at, salt), total in sums.items():
            yield pa.RecordBatch.from_pydict({"slice": [at], "salt": [salt], "data": [total.tobytes()]})

    salted = parts.repartition("slice", "salt").mapInArrow(add, PARTS)
    total = np.zeros(shape)
    cuts = np.array_split(total.ravel(), SLICES)
    for row in salted.selectExpr("slice", "0L as salt", "data").repartition("slice").mapInArrow(add, PARTS).collect():
        cuts[row["slice"]][:] = np.frombuffer(row["data"], "<f8")
    return total
