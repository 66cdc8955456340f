"""Distributed ranking of rows within groups, without one task per group."""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.joins import stored

_POSITION_BITS = 33


def index_within_groups(df: DataFrame, group: str, order: list[Column], name: str = "idx") -> DataFrame:
    """Number rows 0, 1, ... within each ``group`` value under ``order``.

    A window partitioned by the group would sort a whole group in one task;
    a single hot group would then hold every row.  Instead the rows are
    range-partitioned and sorted on (group, order) across all tasks, each
    task numbers its own rows, and small offset tables (one row per task
    and one per group) turn those local numbers into positions within the
    group.  ``order`` must make the order total within a group.
    """
    sort_keys = [F.col(group).asc()] + list(order)
    numbered = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row_id", _POSITION_BITS))
        .withColumn("_pos", F.col("_row_id").bitwiseAND((1 << _POSITION_BITS) - 1))
        .drop("_row_id")
    )
    # The numbering depends on the task layout, so it is fixed before anything else reads it.
    numbered = stored(numbered)

    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    part_start = (
        numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_part_start", F.coalesce(F.sum("_n").over(every), F.lit(0)))
        .drop("_n")
    )
    groups = Window.orderBy(F.col(group).asc()).rowsBetween(Window.unboundedPreceding, -1)
    group_start = (
        numbered.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_group_start", F.coalesce(F.sum("_n").over(groups), F.lit(0)))
        .drop("_n")
    )
    # The task offsets have one row per task, a bound known before the join,
    # so they are broadcast; the group offsets are counted first.
    return (
        numbered.join(F.broadcast(part_start), "_part").join(group_start, on=group)
        .withColumn(name, (F.col("_part_start") + F.col("_pos") - F.col("_group_start")).cast("int"))
        .drop("_part", "_pos", "_part_start", "_group_start")
    )


def running_totals_within_groups(df: DataFrame, group: str, order: list[Column], weight: str,
                                 name: str = "before", total: str = "total") -> DataFrame:
    """Add the ``weight`` of the rows before each row within its group, under ``order``, and the whole group's.

    Works like :func:`index_within_groups` with weights: rows are
    range-sorted across all tasks, each task sums its own rows in order
    (Arrow batches in pandas), and a small table with one row per task and
    group turns the local sums into sums within the group.
    ``order`` must make the order total within a group; weights are integers.
    """
    sort_keys = [F.col(group).asc()] + list(order)
    ranged = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = T.StructType(ranged.schema.fields + [T.StructField("_part", T.LongType(), False),
                                                  T.StructField("_local", T.LongType(), False)])

    def local_totals(batches):
        part = TaskContext.get().partitionId()
        carry = 0
        for pdf in batches:
            w = pdf[weight].to_numpy(dtype=np.int64)
            ends = np.cumsum(w) + carry
            pdf["_part"] = part
            pdf["_local"] = ends - w
            carry = int(ends[-1]) if len(ends) else carry
            yield pdf

    numbered = stored(ranged.mapInPandas(local_totals, schema))
    parts = numbered.groupBy("_part", group).agg(F.sum(weight).alias("_sum"), F.min("_local").alias("_start"))
    every = Window.partitionBy(group)
    earlier = every.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", group, F.sum("_sum").over(every).alias(total),
                           (F.coalesce(F.sum("_sum").over(earlier), F.lit(0)) - F.col("_start")).alias("_offset"))
    return (numbered.join(offsets, ["_part", group]).withColumn(name, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_part", "_local", "_offset"))
