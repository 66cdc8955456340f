"""Streaming jobs: ingest, validation, scoring, export and running summaries.

Each ``start_*`` function starts a query and returns its handle; pass
``available_now=True`` to process what has arrived and stop, which is how
a scheduled run catches up after a restart.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil import spec
from vigil.operators.classifier import encode_and_predict
from vigil.operators.clean import clean_incidents, raw_measures, split_by_dates
from vigil.operators.distributions import approx_box_stats, correlation_sums, correlations_from_sums
from vigil.operators.outcomes import labeled_changes, newest_rows, requests_with_outcomes
from vigil.operators.requests import parse_requests, validate_requests
from vigil.operators.summaries import frequent_values, pivot_values, unpivot_counts
from vigil.operators.surges import add_counts, arrivals, count_changes, surges
from vigil.sources.csv import WRITE_OPTIONS
from vigil.sources.bundle import ModelBundle

# Columns of the clean incident table the ingest appends to.
CLEAN_FEED_COLUMNS = ("incident_id", "received_at", "batch_file", spec.LABEL) + spec.CATEGORICALS + spec.MEASURES


@contextmanager
def state_on_disk(spark: SparkSession):
    """Queries started within it keep their state in RocksDB, so it may outgrow the executors' memory.

    A setting that names another store stays.  A query that restarts keeps the store it began with.
    """
    name, default = "spark.sql.streaming.stateStore.providerClass", "HDFSBackedStateStoreProvider"
    before = spark.conf.get(name)
    if before.endswith(default):
        spark.conf.set(name, before.replace(default, "RocksDBStateStoreProvider"))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_feed_ingest(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                      interval: str | None = None) -> StreamingQuery:
    """Clean arriving feed rows and append them to the clean table at ``output``.

    Re-sent and late rows are kept as they come.  The file sink records each
    batch in its log, so a restart from ``checkpoint`` writes nothing twice.
    """
    clean = clean_incidents(stream).select(*CLEAN_FEED_COLUMNS)
    writer = (clean.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def unique_requests(stream: DataFrame, copies_within: str | None = None) -> DataFrame:
    """Drop copies of a request (double submissions) as they arrive.

    By default the state keeps every request_id seen, on disk, so a copy is
    caught however late it comes.  When copies
    are known to arrive within ``copies_within`` (for example ``"10 days"``)
    of each other, a watermark on ``received_at`` lets old keys expire and
    bounds the state.
    """
    if copies_within:
        return stream.withWatermark("received_at", copies_within).dropDuplicatesWithinWatermark(["request_id"])
    return stream.dropDuplicates(["request_id"])


def start_request_quarantine(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                             interval: str | None = None, copies_within: str | None = None) -> StreamingQuery:
    """Append invalid requests, with their reasons, to the quarantine table at ``output``.

    Each request counts once (see :func:`unique_requests`).
    """
    checked = validate_requests(unique_requests(stream, copies_within), key=None)
    bad = checked.filter(~F.col("valid")).select("request_id", "received_at", "errors")
    writer = (bad.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    with state_on_disk(stream.sparkSession):
        return _trigger(writer, available_now, interval).start()


def start_request_scoring(stream: DataFrame, bundle: ModelBundle, output: str, checkpoint: str,
                          available_now: bool = True, interval: str | None = None,
                          copies_within: str | None = None) -> StreamingQuery:
    """Check each arriving request once and score the valid ones with a bundle loaded once.

    The table at ``output`` has a partition of scored requests and one of
    rejected requests with their reasons; read them with
    :func:`read_predictions` and :func:`read_quarantine`.  One query feeds
    both, so the request ids seen so far are kept once.  The file sink's log
    makes a restart from ``checkpoint`` neither lose nor repeat rows.
    """
    checked = validate_requests(unique_requests(stream, copies_within), key=None)
    scored = encode_and_predict(parse_requests(checked), bundle)
    result = [F.when(F.col("valid"), F.col(c)).alias(c) for c in ("prediction", "predicted_label", "probability")]
    rows = scored.select("request_id", "received_at", "channel", "errors", *result,
                         F.when(F.col("valid"), "scored").otherwise("rejected").alias("outcome"))
    writer = (rows.writeStream.format("parquet").outputMode("append").partitionBy("outcome")
              .option("path", output).option("checkpointLocation", checkpoint))
    with state_on_disk(stream.sparkSession):
        return _trigger(writer, available_now, interval).start()


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """The valid requests that :func:`start_request_scoring` has scored."""
    return (spark.read.parquet(output).filter(F.col("outcome") == "scored")
            .select("request_id", "received_at", "prediction", "predicted_label", "probability"))


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The requests that :func:`start_request_scoring` has rejected, with their reasons."""
    return (spark.read.parquet(output).filter(F.col("outcome") == "rejected")
            .select("request_id", "received_at", "channel", "errors"))


def start_correct_prediction_export(stream: DataFrame, bundle: ModelBundle, output: str, checkpoint: str,
                                    available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Score arriving feed rows and append the correctly predicted ones to a headed CSV folder."""
    rows, _ = split_by_dates(clean_incidents(stream))
    scored = encode_and_predict(rows, bundle)
    hits = (scored.filter(F.col("predicted_label") == F.col(spec.LABEL))
            .select("incident_id", "predicted_label", "probability", F.col(spec.LABEL).alias("actual_label")))
    writer = (hits.writeStream.format("csv").outputMode("append").options(**WRITE_OPTIONS)
              .option("path", output).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def _start_complete(agg: DataFrame, write_current, checkpoint: str, available_now: bool, interval: str | None):
    """Run a complete-mode aggregation and hand each batch's full result to ``write_current``.

    The running state (one row per group) lives in the checkpoint, so no
    batch rereads earlier files.  ``write_current(df, folder)`` writes the
    current result into a new folder named by batch and attempt, so a
    replayed batch never touches what an earlier attempt wrote.
    """
    def handle(df: DataFrame, batch_id: int) -> None:
        write_current(df, f"batch={batch_id:012d}/attempt=a{uuid.uuid4().hex[:12]}")

    writer = agg.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def current_version(spark: SparkSession, output: str, before_batch: int | None = None) -> str | None:
    """Folder of the newest complete result under ``output``; only folder names are read.

    With ``before_batch``, that of the batches before it, or None at the start.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path
    files = folder(output).getFileSystem(spark._jsc.hadoopConfiguration())
    names = lambda path: sorted((x.getPath().getName() for x in files.listStatus(folder(path))), reverse=True)
    for batch in names(output) if files.exists(folder(output)) else []:
        if before_batch is not None and batch >= f"batch={before_batch:012d}":
            continue
        for attempt in names(f"{output}/{batch}") if batch.startswith("batch=") else []:
            if files.exists(folder(f"{output}/{batch}/{attempt}/_SUCCESS")):
                return f"{output}/{batch}/{attempt}"
    if before_batch is not None:
        return None
    raise FileNotFoundError(f"no complete result under {output}")


def read_current(spark: SparkSession, output: str) -> DataFrame:
    """The newest result a running summary wrote under ``output``."""
    return spark.read.parquet(current_version(spark, output))


def start_top_attack_types(stream: DataFrame, output: str, checkpoint: str, k: int = 10,
                           available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep the ``k`` most frequent attack types (NULL a group of its own) current at ``output``."""
    counts = stream.groupBy(spec.LABEL).agg(F.count(F.lit(1)).alias("n"))

    def write(df: DataFrame, folder: str) -> None:
        (df.orderBy(F.col("n").desc(), F.col(spec.LABEL).asc_nulls_last()).limit(k)
         .coalesce(1).write.parquet(f"{output}/{folder}"))

    return _start_complete(counts, write, checkpoint, available_now, interval)


def start_region_attack_counts(stream: DataFrame, output: str, checkpoint: str,
                               available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep counts per (region, attack type), NULL keys included, current at ``output``."""
    counts = stream.groupBy("region_txt", spec.LABEL).agg(F.count(F.lit(1)).alias("n"))
    return _start_complete(counts, lambda df, folder: df.write.parquet(f"{output}/{folder}"),
                           checkpoint, available_now, interval)


def distinct_names(labels: list[str], *taken: str) -> list[str]:
    """A column name for each label; names differ in more than case, from each other and from ``taken``."""
    used, names = {name.lower() for name in taken}, []
    for label in labels:
        name, number = label or "(empty)", 1
        while name.lower() in used:
            number += 1
            name = f"{label} ({number})"
        used.add(name.lower())
        names.append(name)
    return names


def start_region_attack_pivot(stream: DataFrame, output: str, checkpoint: str,
                              available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Rewrite the wide region by attack type table at ``output`` after each batch.

    Streaming aggregations cannot pivot, so the running counts are kept in
    long form and each batch's current counts (one row per cell) are pivoted.
    A column is named after its attack type, with a number added where names
    would otherwise clash; the exact text is in the column's metadata.
    """
    kept = stream.filter(F.col("region_txt").isNotNull() & F.col(spec.LABEL).isNotNull())
    counts = kept.groupBy("region_txt", spec.LABEL).agg(F.count(F.lit(1)).alias("n"))

    def write(df: DataFrame, folder: str) -> None:
        labels = pivot_values(df, spec.LABEL)
        wide = df.groupBy("region_txt").pivot(spec.LABEL, labels).agg(F.sum("n"))
        cells = [F.col(f"_{i}").alias(name, metadata={"label": label})
                 for i, (label, name) in enumerate(zip(labels, distinct_names(labels, "region_txt")))]
        (wide.toDF("region_txt", *[f"_{i}" for i in range(len(labels))]).select("region_txt", *cells)
         .write.parquet(f"{output}/{folder}"))

    return _start_complete(counts, write, checkpoint, available_now, interval)


def start_measure_correlations(stream: DataFrame, output: str, checkpoint: str,
                               available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep the Pearson matrix of the six raw measures current at ``output``.

    The state is one row of pairwise co-moments, merged batch by batch.
    """
    cols = list(spec.MEASURES)
    sums = correlation_sums(raw_measures(stream), cols)
    return _start_complete(sums, lambda df, folder: correlations_from_sums(df, cols).write.parquet(f"{output}/{folder}"),
                           checkpoint, available_now, interval)


def start_running_boxes(stream: DataFrame, output: str, checkpoint: str, key: str = spec.LABEL, value: str = "nkill",
                        available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep box statistics of a raw measure per ``key`` current at ``output``.

    The state is one quantile sketch per group, so it does not grow with the rows.
    """
    return _start_complete(approx_box_stats(raw_measures(stream, [value]), key, value),
                           lambda df, folder: df.write.parquet(f"{output}/{folder}"), checkpoint, available_now, interval)


def start_frequent_values(stream: DataFrame, output: str, checkpoint: str, cols=spec.CATEGORICALS, k: int = 10,
                          available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep the ``k`` most frequent values of each column current at ``output``, also where values are without number."""
    return _start_complete(frequent_values(stream, cols, k), lambda df, folder: df.write.parquet(f"{output}/{folder}"),
                           checkpoint, available_now, interval)


def start_region_surges(stream: DataFrame, output: str, checkpoint: str,
                        available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep the number of new incidents per region and day current at ``output``; see :func:`read_surges`.

    The state has one small entry for every incident and region, on disk.  Each
    batch adds its changes to the counts of the batch before it, in a new folder.
    """
    spark = stream.sparkSession

    def handle(seen: DataFrame, batch_id: int) -> None:
        before = current_version(seen.sparkSession, output, batch_id)
        changes = count_changes(seen)
        counts = add_counts(changes, seen.sparkSession.read.parquet(before)) if before else changes
        counts.write.parquet(f"{output}/batch={batch_id:012d}/attempt=a{uuid.uuid4().hex[:12]}")

    # A batch that runs again has the same time, so it counts the same changes.
    writer = (arrivals(stream, F.current_timestamp()).writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    with state_on_disk(spark):
        return _trigger(writer, available_now, interval).start()


def read_surges(spark: SparkSession, output: str) -> DataFrame:
    """The days of unusually many incidents, by the newest counts of :func:`start_region_surges`."""
    return surges(read_current(spark, output))


def start_learning_from_outcomes(requests: DataFrame, outcomes: DataFrame, output: str, checkpoint: str,
                                 available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Turn served requests into labeled rows as their attack types are established; see :func:`read_labeled_requests`.

    Each batch adds a folder with the rows that it changes: new ones, revised
    ones, and withdrawn ones without a label.  The state has one entry for every
    valid request and every outcome's request, on disk, since either may come first.
    """
    def handle(known: DataFrame, batch_id: int) -> None:
        labeled_changes(known).write.parquet(f"{output}/batch={batch_id:012d}/attempt=a{uuid.uuid4().hex[:12]}")

    writer = (requests_with_outcomes(requests, outcomes).writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    with state_on_disk(requests.sparkSession):
        return _trigger(writer, available_now, interval).start()


def read_labeled_requests(spark: SparkSession, output: str) -> DataFrame:
    """The served requests whose attack type is known by now, one row each, for the next training.

    A batch that ran again has written the same rows twice, which changes nothing.
    """
    return newest_rows(spark.read.parquet(output).drop("attempt"), "batch")


def read_wide_pivot(spark: SparkSession, path: str, row: str = "region_txt", name: str = spec.LABEL) -> DataFrame:
    """The newest wide table written by :func:`start_region_attack_pivot`, as its non-empty cells."""
    wide = spark.read.parquet(current_version(spark, path))
    return unpivot_counts(wide, row, [f.metadata["label"] for f in wide.schema.fields if f.name != row], name=name)


def start_serving(requests: DataFrame, incident_factory, bundle: ModelBundle, run_dir: str,
                  available_now: bool = True, interval: str | None = None) -> dict[str, StreamingQuery]:
    """Serve requests: score each arriving request, and keep the incident summaries current.

    Starts the request scoring (with quarantine) and, over the incident
    stream, the top attack types, the measure correlations and the region
    by attack type counts.  Outputs: ``requests``, ``top_attack_types``,
    ``correlations`` and ``region_attack_counts`` under ``run_dir``.
    ``incident_factory()`` returns a fresh stream for each summary.
    """
    ck = f"{run_dir}/checkpoints"
    queries = {"requests": start_request_scoring(requests, bundle, f"{run_dir}/requests", f"{ck}/requests",
                                                 available_now, interval)}
    queries.update({
        "top_attack_types": start_top_attack_types(incident_factory(), f"{run_dir}/top_attack_types", f"{ck}/top",
                                                   available_now=available_now, interval=interval),
        "correlations": start_measure_correlations(incident_factory(), f"{run_dir}/correlations", f"{ck}/corr",
                                                   available_now, interval),
        "region_attack_counts": start_region_attack_counts(incident_factory(), f"{run_dir}/region_attack_counts",
                                                           f"{ck}/region", available_now, interval),
    })
    return queries


def start_feed_summaries(stream_factory, run_dir: str, available_now: bool = True,
                         interval: str | None = None) -> dict[str, StreamingQuery]:
    """Keep top attack types, measure correlations, region counts and the wide pivot current.

    ``stream_factory()`` returns a fresh incident stream for each query, so
    each keeps its own progress under ``run_dir/checkpoints``.
    """
    ck = f"{run_dir}/checkpoints"
    return {
        "top_attack_types": start_top_attack_types(stream_factory(), f"{run_dir}/top_attack_types", f"{ck}/top",
                                                   available_now=available_now, interval=interval),
        "correlations": start_measure_correlations(stream_factory(), f"{run_dir}/correlations", f"{ck}/corr",
                                                   available_now, interval),
        "region_attack_counts": start_region_attack_counts(stream_factory(), f"{run_dir}/region_attack_counts",
                                                           f"{ck}/region", available_now, interval),
        "region_attack_pivot": start_region_attack_pivot(stream_factory(), f"{run_dir}/region_attack_pivot",
                                                         f"{ck}/pivot", available_now, interval),
    }
