"""Connected components of a link table, by rounds of joins that each halve the distance to the root."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import new_run_dir


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; root is the smallest node of its component.

    ``links`` has two columns, a and b, of one orderable type.  Each round hangs
    every node's larger neighbours, then its smaller ones, under its smallest
    neighbour, until nothing changes.  Rounds are written to the shared folder,
    so a lost executor repeats one round at most.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")

    def save(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{folder}/{name}")
        df = spark.read.parquet(f"{folder}/{name}")
        seen = df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return df, tuple(seen)

    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    pairs, before = save(down, "start")
    number = 0
    while before[0]:
        number += 1
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        wide = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        wide, _ = save(wide, f"wide-{number}")
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = (wide.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        pairs, after = save(near, f"near-{number}")
        if after == before:
            break
        before = after
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
