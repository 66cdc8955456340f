"""Near-duplicate texts by SimHash fingerprints and a generalised pigeonhole search.

Two 64-bit fingerprints that differ in at most ``distance`` bits must, for any
split of the bits into groups with allowances a1, a2, ... that sum to
``distance`` - groups + 1, agree within its allowance on at least one group.
Bits that vary together are put in one group, and the allowances come from
dynamic programming over estimated candidate counts.  Each fingerprint is then
looked up under its group values, and every candidate pair is checked in full.

Null texts and texts without words have fingerprint zero and link like any
other.  Equal fingerprints are searched once, whatever their number.  Null ids
are never a component's smallest id unless it has no other.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.batches import whole_groups
from vigil.llm.components import components
from vigil.session import new_run_dir

BITS = 64
SEED = 42
PROBE_COST = 100  # one looked-up value costs about as much as comparing so many pairs
CELL = 8192  # fingerprints of one value compared by one call; larger groups are dealt out as pairs of blocks


def fingerprint(text: str | None, width: int) -> int:
    """Majority vote, bit by bit, over the hashes of all runs of ``width`` words of the lower-cased text."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    runs = [joined[a:b - 1] for a, b in zip(starts, ends[width - 1:])] or [joined]
    hashes = np.array([hashed(run, SEED) for run in runs], "<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, width: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row; text_hash tells rows with one id apart."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"),
                       F.col(text).alias("text"))
    schema = rows.select("doc_id", "text_hash", F.lit(0).cast("long").alias("fingerprint")).schema

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), width) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                                             ["doc_id", "text_hash", "fingerprint"])

    return rows.mapInArrow(sign, schema)


def bit_moments(prints: DataFrame) -> tuple[np.ndarray, int]:
    """How often each two bits are set together over all fingerprints, and the number of fingerprints."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = unpack(batch.column(0).to_numpy(zero_copy_only=False)).astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        yield pa.RecordBatch.from_pydict({"i": [*range(BITS), BITS], "n": [*total.tolist(), [float(rows)] * BITS]})

    sums = prints.select("fingerprint").mapInArrow(count, "i long, n array<double>").select("i", F.posexplode("n"))
    table = sums.groupBy("i", "pos").agg(F.sum("col").alias("n")).toPandas()
    out = np.zeros((BITS + 1, BITS))
    out[table["i"], table["pos"]] = table["n"]
    return out[:BITS], int(out[BITS, 0])


def unpack(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(prints).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def group_bits(moments: np.ndarray, rows: int, groups: int) -> list[list[int]]:
    """Bits in groups of nearly equal size; each group takes the bits that vary most with those it has."""
    share = np.diag(moments) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    tie = np.abs(moments / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for size in [BITS // groups + (g < BITS % groups) for g in range(groups)]:
        group = [max(left, key=lambda b: (spread[b], -b))]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (tie[b, group].sum(), -b)))
            left.discard(group[-1])
        out.append(sorted(group))
    return out


def search_cost(moments: np.ndarray, rows: int, group: list[int], allowance: int) -> float:
    """Estimated work of one group: values looked up, and pairs of fingerprints within the allowance on its bits."""
    if allowance < 0:
        return 0.0
    share = moments[group, group] / max(rows, 1)
    within = np.zeros(allowance + 1)  # chance that two fingerprints differ in 0, 1, ... bits of the group
    within[0] = 1
    for differ in 2 * share * (1 - share):
        within[1:] = within[1:] * (1 - differ) + within[:-1] * differ
        within[0] *= 1 - differ
    probes = sum(comb(len(group), k) for k in range(allowance + 1))
    return rows * probes * PROBE_COST + rows * rows * within.sum() / 2


def plan_search(moments: np.ndarray, rows: int, distance: int) -> list[tuple[list[int], int]]:
    """The cheapest (bits, allowance) groups found; allowance -1 leaves a group out."""
    best: tuple[float, list] = (np.inf, [])
    for number in range(1, distance + 2):
        groups = group_bits(moments, rows, number)
        plans = {0: (0.0, [])}  # allowance + 1 units given out -> cost and allowances
        for group in groups:
            costs = [search_cost(moments, rows, group, a) if a < 3 or number == 1 else np.inf
                     for a in range(-1, distance + 1)]
            grown: dict[int, tuple[float, list]] = {}
            for used, (cost, given) in plans.items():
                for allowance, more in enumerate(costs, -1):
                    units = used + allowance + 1
                    if units <= distance + 1 and cost + more < grown.get(units, (np.inf,))[0]:
                        grown[units] = (cost + more, [*given, allowance])
            plans = grown
        if distance + 1 in plans and plans[distance + 1][0] < best[0]:
            best = (plans[distance + 1][0], list(zip(groups, plans[distance + 1][1])))
    return best[1]


def neighbour_masks(bits: list[int], allowance: int) -> np.ndarray:
    """Every change of at most ``allowance`` of these bits, as numbers to XOR with; no change comes first."""
    masks = [0]
    layer = [(0, -1)]
    for _ in range(allowance):
        layer = [(mask | 1 << bits[i], i) for mask, last in layer for i in range(last + 1, len(bits))]
        masks += [mask for mask, _ in layer]
    return np.array(masks, np.uint64)


def look_up_values(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """(part, value, own, fingerprint): each fingerprint under its own group values and under their neighbours."""
    searched = [(part, bits, allowance) for part, (bits, allowance) in enumerate(plan) if allowance >= 0]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for part, bits, allowance in searched:
                kept = found & np.uint64(sum(1 << b for b in bits))
                for i, mask in enumerate(neighbour_masks(bits, allowance)):
                    n = len(found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, part, np.int32)), pa.array((kept ^ mask).view(np.int64)),
                         pa.array(np.full(n, i == 0)), pa.array(found.view(np.int64))],
                        ["part", "value", "own", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(probe, "part int, value long, own boolean, fingerprint long")


def deal_out(values: DataFrame) -> DataFrame:
    """Adds the comparison cell: value groups above CELL rows become pairs of blocks that tasks compare apart."""
    large = (values.groupBy("part", "value").count().filter(F.col("count") > CELL)
             .select("part", "value", F.ceil(F.col("count") / CELL).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("blocks")).cast("int")
    cells = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(other, block) * F.col("blocks") + F.greatest(other, block)))
    return values.join(large, ["part", "value"], "left").select("part", "value", F.explode(cells).alias("cell"),
                                                                "own", "fingerprint")


def links_in(own: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Enough links to connect all fingerprints of one cell that are joined by steps of at most ``distance`` bits."""
    near = np.zeros(len(prints), bool)
    mine = np.flatnonzero(own)
    for at in range(0, len(mine), 256):
        rows = mine[at:at + 256]
        apart = np.bitwise_count(prints[rows, None] ^ prints)
        close = (apart <= distance) & (apart > 0)
        near[rows] |= close.any(1)
        near |= close.any(0)
    left, a, b = np.unique(prints[near]), [], []
    while len(left):
        root, front, left = left[0], [left[0]], left[1:]
        while front and len(left):
            close = np.bitwise_count(left ^ front.pop()) <= distance
            found, left = left[close], left[~close]
            front += list(found)
            a += [root] * len(found)
            b += list(found)
    return np.array(a, np.uint64), np.array(b, np.uint64)


def near_links(values: DataFrame, distance: int) -> DataFrame:
    """(a, b) links between fingerprints that meet in a cell."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches, 3):
            own = batch.column(3).to_numpy(zero_copy_only=False)
            prints = batch.column(4).to_numpy(zero_copy_only=False).view(np.uint64)
            found = [links_in(own[i:j], prints[i:j], distance) for i, j in zip(starts, starts[1:]) if j - i > 1]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], ["a", "b"])

    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # small rows, long work: keep them all
    dealt = values.repartition(tasks, "part", "value", "cell").sortWithinPartitions("part", "value", "cell")
    return dealt.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int, distance: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per input row: doc_id, text_hash, fingerprint, component_id and root.

    Rows are linked when their fingerprints differ in at most ``distance`` bits,
    and component_id is the smallest doc_id that links reach.  Ids may be null or
    repeat, so only root, a fingerprint of the component, tells components apart.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "fingerprints")
    fingerprints(docs, width, doc_id, text).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    moments, number = bit_moments(distinct)
    plan = plan_search(moments, number, distance)
    found = components(near_links(deal_out(look_up_values(distinct, plan)), distance))
    linked = distinct.join(found, distinct["fingerprint"] == found["node"])
    classes = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    known = linked.join(classes, "root").select("fingerprint", "component_id", "root")
    named = distinct.join(known, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id"),
        F.coalesce("root", "fingerprint").alias("root"))
    return rows.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "root")


def drop_near_duplicates(docs: DataFrame, width: int, distance: int, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """The input's rows without those linked to a row with a smaller id.

    Only the list of dropped rows is joined with the texts.  Rows that repeat
    both id and text stay or go together; remove exact copies first.
    """
    rows = near_duplicates(docs, width, distance, doc_id, text)
    member = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    classes = rows.groupBy("root").agg(F.min(member).alias("first"), F.count("*").alias("members"))
    gone = (rows.join(classes.filter("members > 1"), "root").filter(~member.eqNullSafe(F.col("first")))
            .select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct())
    hashed = F.xxhash64(docs[text]) == gone["gone_hash"]
    return docs.join(gone, hashed & docs[doc_id].eqNullSafe(gone["gone_id"]), "left_anti")
