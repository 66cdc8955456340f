"""Days on which a region reports unusually many incidents.

An incident counts once in a region, on the UTC day when it first arrived there,
however often and in whatever order its rows come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil import spec
from vigil.functions.times import utc_day

DAYS_BEFORE = 28

REGION_SURGES_SQL = """
WITH first_days AS (
  SELECT coalesce(region_txt, 'Unknown') AS region_txt, incident_id, min(received_at::TIMESTAMP)::DATE AS day
  FROM incident_feed GROUP BY ALL),
span AS (SELECT min(received_at::TIMESTAMP)::DATE AS first, max(received_at::TIMESTAMP)::DATE AS last FROM incident_feed),
days AS (SELECT region_txt, unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS day
         FROM (SELECT DISTINCT region_txt FROM first_days), span),
counts AS (SELECT d.region_txt, d.day, count(f.day) AS incidents
           FROM days d LEFT JOIN first_days f ON d.region_txt = f.region_txt AND d.day = f.day GROUP BY ALL),
quartiles AS (SELECT *, quantile_cont(incidents, 0.25) OVER before AS q1, quantile_cont(incidents, 0.75) OVER before AS q3
              FROM counts WINDOW before AS (PARTITION BY region_txt ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT region_txt, day, incidents, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM quartiles, span WHERE day >= first + 28 AND incidents > q3 + 1.5 * (q3 - q1)
"""


def arrivals(incidents: DataFrame, batch_time) -> DataFrame:
    """(region_txt, incident_id, seen): for each incident of a region the days it came on, with their batches' times.

    On a stream, this is the running state: one entry for each batch that carries the incident.
    """
    rows = incidents.filter(F.col("received_at").isNotNull()).select(
        F.coalesce("region_txt", F.lit(spec.UNKNOWN)).alias("region_txt"), "incident_id",
        F.struct(batch_time.alias("at"), utc_day("received_at").alias("day")).alias("arrival"))
    return rows.groupBy("region_txt", "incident_id").agg(F.collect_set("arrival").alias("seen"))


def count_changes(seen: DataFrame) -> DataFrame:
    """(region_txt, day, incidents): what the latest batch changes in the daily counts.

    A new incident adds one to its first day.  One that turns out to have come
    on an earlier day moves there.
    """
    first = lambda days: F.array_min(F.transform(days, lambda x: x["day"]))
    latest = F.array_max(F.transform("seen", lambda x: x["at"]))
    days = seen.withColumn("latest", latest).select(
        "region_txt", first("seen").alias("now"),
        first(F.filter("seen", lambda x: x["at"] < F.col("latest"))).alias("before"))
    moved = days.filter(~F.col("now").eqNullSafe(F.col("before")))
    steps = F.array(F.struct(F.col("now").alias("day"), F.lit(1).alias("n")),
                    F.struct(F.col("before").alias("day"), F.lit(-1).alias("n")))
    return (moved.select("region_txt", F.inline(steps)).filter(F.col("day").isNotNull())
            .groupBy("region_txt", "day").agg(F.sum("n").alias("incidents")))


def add_counts(*counts: DataFrame) -> DataFrame:
    """The sum of several tables of daily counts."""
    total = counts[0]
    for more in counts[1:]:
        total = total.unionByName(more)
    return total.groupBy("region_txt", "day").agg(F.sum("incidents").alias("incidents"))


def surges(counts: DataFrame, days_before: int = DAYS_BEFORE) -> DataFrame:
    """(region_txt, day, incidents, upper_fence) of the days whose count lies above the fence of the days before.

    ``counts`` has (region_txt, day, incidents); days without a row count 0.  The
    fence is the box plot's, q3 + 1.5 * (q3 - q1), over the region's
    ``days_before`` previous days.  The first ``days_before`` days of all have none.
    """
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    every_day = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    days = counts.select("region_txt").distinct().select("region_txt", every_day.alias("day"))
    filled = days.join(counts, ["region_txt", "day"], "left").fillna(0, ["incidents"])
    before = Window.partitionBy("region_txt").orderBy("day").rowsBetween(-days_before, -1)
    q1, q3 = (F.percentile("incidents", F.lit(share)).over(before) for share in (0.25, 0.75))
    return (filled.withColumn("upper_fence", q3 + 1.5 * (q3 - q1))
            .filter((F.col("day") >= F.date_add(F.lit(first).cast("date"), days_before))
                    & (F.col("incidents") > F.col("upper_fence"))))
