"""Streaming jobs over a folder of tables: each runs its stream over the
files available now, then returns the table the stream maintains.

Every run uses a fresh output and checkpoint folder under the shared output
root, so a run starts from an empty state; the library functions in
:mod:`rebuy.streaming` take explicit folders for long-running use, where a
restart with the same checkpoint resumes the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebuy.session import fresh_output_path
from rebuy.sources.tables import read_table
from rebuy.streaming import aggregates, ingest
from rebuy.streaming.sources import activity_stream, log_lines_stream


def stream_ingest_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Late export lines loaded as a stream; the resulting activity log."""
    root = fresh_output_path(spark, "streams", "ingest")
    activity = read_table(spark, folder, "activity")
    lines = log_lines_stream(spark, folder)
    ingest.stream_load_export_lines(spark, lines, activity, f"{root}/out", f"{root}/checkpoint")
    return ingest.resolved_log(spark, activity, f"{root}/out")


def stream_quarantined_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that the streaming log load rejected, with the reason."""
    root = fresh_output_path(spark, "streams", "quarantine")
    ingest.stream_load_export_lines(spark, log_lines_stream(spark, folder), read_table(spark, folder, "activity"), f"{root}/out", f"{root}/checkpoint")
    return ingest.quarantine_table(spark, f"{root}/out")


def stream_activity_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The activity log read as a stream with repeated deliveries dropped."""
    root = fresh_output_path(spark, "streams", "dedupe")
    aggregates.stream_dedupe(activity_stream(spark, folder), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def stream_pair_features(spark: SparkSession, folder: str) -> DataFrame:
    """The eight pair features kept up to date from the streamed log."""
    root = fresh_output_path(spark, "streams", "pair_features")
    aggregates.stream_pair_partials(activity_stream(spark, folder), f"{root}/out", f"{root}/checkpoint")
    return aggregates.merge_pair_partials(spark, f"{root}/out")


def stream_merchant_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-merchant, per-action event counts maintained from the streamed log."""
    root = fresh_output_path(spark, "streams", "merchant_action_counts")
    aggregates.stream_merchant_action_counts(activity_stream(spark, folder), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")
