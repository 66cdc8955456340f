"""Encoded documents in length-delimited binary record files with an offset index, and their reading back.

A record is framed as: length of the data (8 bytes), masked checksum of those 8
bytes (4), the data, masked checksum of the data (4).  The data are one byte
that says whether the document has an id and how wide token ids are, the
document's id (8 bytes) and its token ids.  All numbers are little-endian.
Beside each ``part-N.records`` lies ``part-N.offsets`` with every record's first
byte, for reads in any order.  Files follow each other in ascending document
order, and the manifest table lists them with their counts.

Null texts count as empty, so such a document holds the end id alone.  Null ids
come first.  Documents that repeat an id lie next to each other.  An empty table
gives no files and an empty result.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.tokens import crc32, encoder

MANIFEST = "part int, documents long, tokens long"
READ = "doc_id long, start long, n_tokens long, ids_crc32 long, part int, first_byte long"
HAS_ID, WIDE = 1, 2


class DamagedRecord(ValueError):
    """A record's length or data do not fit their checksum."""


def masked(data: bytes) -> int:
    """CRC-32 rotated by 15 bits plus a constant, so that checksums of data holding checksums stay useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    wide = bool(len(ids)) and int(ids.max()) > 0xFFFF
    data = struct.pack("<Bq", HAS_ID * (doc_id is not None) | WIDE * wide, doc_id or 0)
    data += ids.astype("<u4" if wide else "<u2").tobytes()
    length = struct.pack("<Q", len(data))
    return length + struct.pack("<I", masked(length)) + data + struct.pack("<I", masked(data))


def read_frame(file) -> tuple[int | None, np.ndarray] | None:
    """The next record's document id and token ids; None at the end of the file."""
    head = file.read(12)
    if not head:
        return None
    length = head[:8]
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked(length):
        raise DamagedRecord("length of a record")
    size, = struct.unpack("<Q", length)
    body = file.read(size + 4)
    if len(body) < size + 4 or struct.unpack("<I", body[size:])[0] != masked(body[:size]):
        raise DamagedRecord("data of a record")
    kind, doc_id = struct.unpack("<Bq", body[:9])
    return doc_id if kind & HAS_ID else None, np.frombuffer(body[9:size], "<u4" if kind & WIDE else "<u2")


def write_records(docs: DataFrame, folder: str, spec: str, end_id: int | None = None) -> DataFrame:
    """Encode every text and write the files into ``folder``, a new folder that all executors share.

    Returns the manifest: part, documents, tokens.  Files appear under their
    names only when complete, so a task that runs again replaces its own file
    by the same bytes.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        store, base = FileSystem.from_uri(folder)
        store.create_dir(base)
        name = f"{base}/part-{context.partitionId():06d}"
        draft = f"{name}.draft-{context.taskAttemptId()}"
        encode, offsets, tokens, at = encoder(spec), [], 0, 0
        with store.open_output_stream(f"{draft}.records") as file:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.frombuffer(encode.ids(text.as_py(), end_id), "<u4")
                    record = frame(doc_id, ids)
                    file.write(record)
                    offsets.append(at)
                    tokens, at = tokens + len(ids), at + len(record)
        with store.open_output_stream(f"{draft}.offsets") as file:
            file.write(np.array(offsets, "<u8").tobytes())
        for kind in ("offsets", "records"):
            store.move(f"{draft}.{kind}", f"{name}.{kind}")
        yield pa.RecordBatch.from_arrays([pa.array([context.partitionId()], pa.int32()), pa.array([len(offsets)]),
                                          pa.array([tokens])], ["part", "documents", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tie = F.xxhash64("text")
    ordered = rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    ordered.mapInArrow(write, MANIFEST).filter("documents > 0").write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_records(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record, all checksums compared: doc_id, start (tokens before it in all files), n_tokens,
    ids_crc32 (of its ids as unsigned 32-bit integers), part and first_byte."""
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("part", F.coalesce(before, F.lit(0)).alias("start"))  # one short row per file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(folder)
        for batch in batches:
            for part, start in zip(*(column.to_pylist() for column in batch.columns)):
                with store.open_input_stream(f"{base}/part-{part:06d}.records", buffer_size=1 << 20) as file:
                    rows, at = [], 0
                    while (record := read_frame(file)) is not None:
                        doc_id, ids = record
                        rows.append((doc_id, start, len(ids), crc32(ids.astype("<u4").tobytes()), part, at))
                        start, at = start + len(ids), at + 25 + ids.nbytes
                        if len(rows) == 10_000:
                            yield as_batch(rows)
                            rows = []
                    if rows:
                        yield as_batch(rows)

    return files.repartition(max(1, files.count()), "part").mapInArrow(read, READ)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.int32(), pa.int64()]
    names = ["doc_id", "start", "n_tokens", "ids_crc32", "part", "first_byte"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_at(folder: str, part: int, number: int) -> tuple[int | None, np.ndarray]:
    """One record by its place in the offset index."""
    store, base = FileSystem.from_uri(folder)
    with store.open_input_file(f"{base}/part-{part:06d}.offsets") as index:
        index.seek(8 * number)
        first, = struct.unpack("<Q", index.read(8))
    with store.open_input_file(f"{base}/part-{part:06d}.records") as file:
        file.seek(first)
        return read_frame(file)
