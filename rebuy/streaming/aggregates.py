"""Incremental aggregates over the activity log read as a stream.

- Merchant action counts use Structured Streaming's own stateful
  aggregation (one state row per merchant and action code, a small state),
  written in complete mode: each trigger replaces the output table.
- Dedupe appends to its output the events whose ``log_seq`` isn't in it yet.
  Copies may arrive at any distance, so a state store would have to hold
  every ``log_seq`` in memory; the output already holds them on disk. A rerun
  of a batch finds what it has written and adds only the rest.
- Pair features cannot use streaming distinct counts, so each micro-batch
  writes two partial tables under its batch id: additive counts per pair,
  and the distinct (pair, kind, value) rows. A rerun of a batch overwrites
  its own folder, so restarts never double-count. Readers merge the
  partials: counts are summed and distinct values counted once. A periodic
  compaction folds everything so far into a snapshot, so readers merge one
  snapshot plus the later batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rebuy import schemas
from rebuy.operators.aggregates import keyed_events, merchant_action_counts, pair_values
from rebuy.streaming.sources import run_to_end


def stream_merchant_action_counts(events: DataFrame, output: str, checkpoint: str) -> None:
    """Maintain per-merchant, per-action event counts in ``output``."""
    counts = merchant_action_counts(events)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    run_to_end(writer)


def stream_dedupe(events: DataFrame, output: str, checkpoint: str) -> None:
    """Append the first delivery of every log_seq to ``output``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.dropDuplicates(["log_seq"])
        try:
            first = first.join(batch.sparkSession.read.parquet(output).select("log_seq"), "log_seq", "left_anti")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # nothing written yet
                raise
        first.select(events.columns).write.mode("append").parquet(output)

    run_to_end(events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))


def _partial_counts(batch: DataFrame) -> DataFrame:
    aggs = [F.count("item_id").alias("total_logs"), F.count("action_type").alias("n_actions")]
    aggs += [
        F.count(F.when(F.col("action_type") == code, F.col("item_id"))).alias(name)
        for name, code in schemas.ACTION_CODES.items()
    ]
    return keyed_events(batch).groupBy("user_id", F.col("seller_id").alias("merchant_id")).agg(*aggs)


def stream_pair_partials(events: DataFrame, output: str, checkpoint: str) -> None:
    """Write per-batch partial aggregates of the pair features under ``output``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _partial_counts(batch).write.mode("overwrite").parquet(f"{output}/counts/batch_id={batch_id}")
        pair_values(batch).write.mode("overwrite").parquet(f"{output}/values/batch_id={batch_id}")
        batch.unpersist()

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    run_to_end(writer)


def _latest_snapshot(spark: SparkSession, output: str) -> tuple[int, DataFrame | None, DataFrame | None]:
    """The newest compacted snapshot under ``output``: (last batch id, counts, values)."""
    try:
        marks = spark.read.parquet(f"{output}/snapshots/counts").select("upto").distinct().collect()
    except AnalysisException:
        return -1, None, None
    if not marks:
        return -1, None, None
    upto = max(r["upto"] for r in marks)
    counts = spark.read.parquet(f"{output}/snapshots/counts").where(F.col("upto") == upto).drop("upto")
    values = spark.read.parquet(f"{output}/snapshots/values").where(F.col("upto") == upto).drop("upto")
    return upto, counts, values


def _partials(spark: SparkSession, output: str, until: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Counts and distinct values of the snapshot plus every later batch (up
    to batch ``until`` when given)."""
    upto, snap_counts, snap_values = _latest_snapshot(spark, output)
    window = F.col("batch_id") > upto
    if until is not None:
        window = window & (F.col("batch_id") <= until)
    counts = spark.read.parquet(f"{output}/counts").where(window).drop("batch_id")
    values = spark.read.parquet(f"{output}/values").where(window).drop("batch_id")
    if snap_counts is not None:
        counts = snap_counts.unionByName(counts)
        values = snap_values.unionByName(values)
    return counts, values


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("user_id", "merchant_id").agg(
        F.sum("total_logs").alias("total_logs"),
        F.sum("n_actions").alias("n_actions"),
        *[F.sum(name).alias(name) for name in schemas.ACTION_CODES],
    )


def compact_pair_partials(spark: SparkSession, output: str) -> int:
    """Fold the snapshot and all batches written so far into a new snapshot.

    Readers then merge one snapshot plus the batches after it, so the merge
    cost stops growing with the number of batches. Earlier partial folders are
    left in place (a retention policy may remove them); nothing is deleted.
    Returns the last batch id the snapshot covers (-1 if there is none yet).
    """
    try:
        ids = spark.read.parquet(f"{output}/counts").select("batch_id").distinct().collect()
    except AnalysisException:
        return -1
    if not ids:
        return -1
    upto = max(r["batch_id"] for r in ids)
    # Only batches up to the mark: a stream may add batches while this runs.
    counts, values = _partials(spark, output, until=upto)
    _summed(counts).withColumn("upto", F.lit(upto)).write.mode("overwrite").parquet(
        f"{output}/snapshots/counts/upto={upto}"
    )
    values.distinct().withColumn("upto", F.lit(upto)).write.mode("overwrite").parquet(
        f"{output}/snapshots/values/upto={upto}"
    )
    return upto


def merge_pair_partials(spark: SparkSession, output: str) -> DataFrame:
    """The eight pair features from the latest snapshot and the batches after it."""
    counts, values = _partials(spark, output)
    summed = _summed(counts)
    distinct = values.distinct().groupBy("user_id", "merchant_id").pivot(
        "kind", list(schemas.DISTINCT_FEATURES.values())
    ).agg(F.count(F.lit(1)))
    joined = summed.join(distinct, ["user_id", "merchant_id"], "left")
    has_action = F.col("n_actions") > 0
    return joined.select(
        "user_id",
        "merchant_id",
        F.col("total_logs").cast("bigint").alias("total_logs"),
        *[F.col(column).cast("bigint").alias(name) for name, column in schemas.DISTINCT_FEATURES.items()],
        *[F.when(has_action, F.col(name)).cast("bigint").alias(name) for name in schemas.ACTION_CODES],
    )
