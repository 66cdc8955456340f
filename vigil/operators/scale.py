"""Feature scaling by the sample standard deviation of each slot, without centering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil import spec


def fit_scaler(df: DataFrame, slot_cols, names=spec.SLOTS) -> DataFrame:
    """``(slot, feature, std)``: the sample standard deviation of each slot column.

    One aggregation pass with partial aggregation; the result has one row per slot.
    """
    stds = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(slot_cols)])
    rows = F.array(*[
        F.struct(F.lit(i).alias("slot"), F.lit(names[i]).alias("feature"), F.col(f"_s{i}").alias("std"))
        for i in range(len(slot_cols))
    ])
    return stds.select(F.inline(rows))


def scaled_slot(c, std: float | None):
    """One slot divided by its deviation; a constant (or undefined) slot becomes 0."""
    if std is None or std == 0.0 or std != std:
        return F.lit(0.0)
    return F.col(c).cast("double") / F.lit(float(std))


def scale_slots(df: DataFrame, slot_cols, stds, name: str = "scaled") -> DataFrame:
    """Add the scaled vector as an array of doubles."""
    return df.withColumn(name, F.array(*[scaled_slot(c, s) for c, s in zip(slot_cols, stds)]))
