"""The tree of shared beginnings of conversations.

Every distinct sequence of first turns is a node, with the textless root above
all.  Conversations are dealt into shards.  A shard keeps one bitmap of its
conversations for each (position, turn) and walks its part of the tree depth
first: a node's bitmap cut with a turn's bitmap is a child, and bit counts are
its sizes.  Nodes of different shards are the same if the digests of their turns
are, so what shards count is added up by digest.

Text that a node shares is counted without visiting its whole subtree: a turn of a
conversation is saved if a conversation with a smaller id begins with the same
turns.  So once every node knows its smallest conversation, the second walk of each
shard adds its own conversations' saved turns, leaves and ends to their nodes.

Turns are ordered by number (null first), then by content.  A null role or text
counts as empty.  Rows without a conversation id belong to none and are left out.
Repeated rows are repeated turns.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import new_run_dir

SHARD = 4096  # conversations with one bitmap
SHARD_TURNS = 1 << 16  # or so many that they reach this number of turns
TURN_BYTES = 16

NODES = "node binary, parent binary, depth long, conv_id long, n_convs long"
SUMS = "node binary, first long, n_leaves long, saved long, ends binary"


class Shard:
    """Bitmaps of up to ``SHARD`` conversations, given as their turns' digests end to end."""

    def __init__(self, turns: list[bytes]):
        self.turns = turns
        self.everyone = (1 << len(turns)) - 1
        self.postings: dict[tuple[int, bytes], int] = {}
        self.ended: dict[int, int] = {}
        for i, digests in enumerate(turns):
            for depth in range(len(digests) // TURN_BYTES):
                key = depth, digests[TURN_BYTES * depth:TURN_BYTES * (depth + 1)]
                self.postings[key] = self.postings.get(key, 0) | 1 << i
            depth = len(digests) // TURN_BYTES
            self.ended[depth] = self.ended.get(depth, 0) | 1 << i

    def walk(self) -> Iterator[tuple[int, int, bytes, bytes | None, int]]:
        """(number of the parent, depth, digest, parent's digest, members) of every node, parents first."""
        stack = [(-1, 0, b"", None, self.everyone)]
        number = 0
        while stack:
            _, depth, digest, _, members = node = stack.pop()
            yield node
            rest = members & ~self.ended.get(depth, 0)
            while rest:
                at = TURN_BYTES * depth
                turn = self.turns[lowest(rest)][at:at + TURN_BYTES]
                child = rest & self.postings[depth, turn]
                rest ^= child
                stack.append((number, depth + 1, blake2b(digest + turn, digest_size=TURN_BYTES).digest(), digest, child))
            number += 1


def lowest(members: int) -> int:
    return (members & -members).bit_length() - 1


def positions(members: int) -> Iterator[int]:
    while members:
        yield lowest(members)
        members &= members - 1


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """A partition's conversations in groups of a bounded size, each sorted by id."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            rows.append(row)
            size += len(row[1]) // TURN_BYTES
            if len(rows) == SHARD or size >= SHARD_TURNS:
                yield sorted(rows, key=itemgetter(0))
                rows, size = [], 0
    if rows:
        yield sorted(rows, key=itemgetter(0))


def count_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node of each shard with its number of conversations and the smallest of them."""
    for rows in shards(batches):
        found = [(digest, parent, depth, rows[lowest(members)][0], members.bit_count())
                 for _, depth, digest, parent, members in Shard([row[1] for row in rows]).walk()]
        yield from as_batches(found, [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()],
                              ["node", "parent", "depth", "conv_id", "n_convs"])


def add_up_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every node's leaves, saved text and ended conversations, as far as the shard's conversations bring them in."""
    for rows in shards(batches):
        shard = Shard([row[1] for row in rows])
        leaves = sum(1 << i for i, row in enumerate(rows) if row[4])
        later: dict[int, int] = {}  # depth -> conversations whose turn there is also an earlier conversation's
        for i, row in enumerate(rows):
            for depth in range(1, row[3]):
                later[depth] = later.get(depth, 0) | 1 << i
        nodes = list(shard.walk())
        saved = [0] * len(nodes)
        for number in range(len(nodes) - 1, -1, -1):
            above, depth, _, _, members = nodes[number]
            if depth:
                saved[number] += (members & later.get(depth, 0)).bit_count() * rows[lowest(members)][2][depth - 1]
                saved[above] += saved[number]
        found = []
        for (_, depth, digest, _, members), text in zip(nodes, saved):
            ended = [rows[i][0] for i in positions(members & shard.ended.get(depth, 0))]
            found.append((digest, rows[lowest(members)][0], (members & leaves).bit_count(), text,
                          ",".join(map(str, ended)).encode()))
        yield from as_batches(found, [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary()],
                              ["node", "first", "n_leaves", "saved", "ends"])


def as_batches(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows), 8192):
        columns = zip(*rows[at:at + 8192])
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)


def join_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node from its shards' rows, which come in order of their conversations."""
    node, leaves, saved, ends, some, done = None, 0, 0, sha256(), False, []
    for batch in batches:
        for digest, _, more_leaves, more_saved, ended in zip(*(column.to_pylist() for column in batch.columns)):
            if digest != node:
                if node is not None:
                    done.append((node, leaves, saved, ends.hexdigest()))
                node, leaves, saved, ends, some = digest, 0, 0, sha256(), False
            leaves += more_leaves
            saved += more_saved
            if ended:
                ends.update(b"," * some + ended)
                some = True
        yield from merged(done)
        done = []
    if node is not None:
        yield from merged([(node, leaves, saved, ends.hexdigest())])


def merged(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    return as_batches(rows, [pa.binary(), pa.int64(), pa.int64(), pa.string()],
                      ["node", "n_leaves", "saved_chars", "ends_sha256"])


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, turns, chars): each conversation's turn digests end to end and the code points of their texts.

    A row of ``turns`` whose column ``absent`` is true only says that the conversation exists.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    absent = F.col("absent") if "absent" in turns.columns else F.lit(False)
    turn = F.when(~absent, F.struct("turn", F.unhex(F.md5(content.cast("binary"))).alias("digest"),
                                    F.length(text).cast("long").alias("chars")))
    listed = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("t")).alias("t"))
    return listed.select("conv_id", F.expr("unhex(array_join(transform(t.digest, x -> hex(x)), ''))").alias("turns"),
                         F.col("t.chars").alias("chars"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per node, named by its smallest conversation and its depth.

    ``turns`` has conv_id (whole numbers), turn, role and text.  Columns: conv_id, depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_chars (code points that
    the subtree's conversations share) and ends_sha256 (of the ids of the
    conversations that end here, ascending and joined by commas).
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "trie")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    talks = save(digests(turns), "conversations")
    partial = talks.select("conv_id", "turns").mapInArrow(count_members, NODES)
    nodes = save(partial.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs")), "nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = save(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "families")

    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("from"), F.sum(F.expr("int(n_children = 0)")).alias("leaf"))
    # Without nodes of its own, all turns of a conversation are an earlier one's.
    known = talks.join(own, "conv_id", "left").select(
        "conv_id", "turns", "chars", F.coalesce("from", F.size("chars") + 1).cast("long").alias("from"),
        F.coalesce("leaf", F.lit(0)).alias("leaf"))
    sums = known.repartitionByRange(tasks, "conv_id").sortWithinPartitions("conv_id").mapInArrow(add_up_subtrees, SUMS)
    sums = save(sums.repartition(tasks, "node").sortWithinPartitions("node", "first").mapInArrow(
        join_shards, "node binary, n_leaves long, saved_chars long, ends_sha256 string"), "sums")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256")
