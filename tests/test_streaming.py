"""Streams over files that arrive in several steps, with a stop and restart
in between, end with the same tables as the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_checks import sf_dir
from rebuy.operators.aggregates import merchant_action_counts, pair_activity_features
from rebuy.operators.ingest import dedupe_activity, merge_events
from rebuy.sources.export_lines import classify_lines, quarantined_lines, valid_events
from rebuy.sources.tables import read_log_lines, read_table
from rebuy.streaming import aggregates, ingest
from rebuy.streaming.sources import activity_stream, log_lines_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _drop_file(df, path):
    """Write a small DataFrame as one Parquet file, as an arriving export would."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(df.toArrow(), path)


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.001")


def test_ingest_stream_resumes_after_stop(spark, folder):
    work = tempfile.mkdtemp(prefix="rebuy-stream-test-")
    incoming = os.path.join(work, "incoming")
    lines = read_log_lines(spark, folder)
    files = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    activity = read_table(spark, folder, "activity")
    # Files arrive in reverse name order, in two groups.
    order = list(reversed(files))
    cut = max(1, len(order) // 2)
    for i, name in enumerate(order):
        if i == cut:
            out, ckpt = f"{work}/out", f"{work}/ckpt"
            ingest.stream_load_export_lines(spark, log_lines_stream(spark, incoming), activity, out, ckpt)
            # Fold the first batches into a snapshot before the rest arrives.
            assert ingest.compact_inserted(spark, out) >= 0
        _drop_file(lines.where(F.col("file_name") == name), f"{incoming}/log_lines_{i:03d}.parquet")
    ingest.stream_load_export_lines(spark, log_lines_stream(spark, incoming), activity, f"{work}/out", f"{work}/ckpt")
    # A rerun with nothing new changes nothing.
    ingest.stream_load_export_lines(spark, log_lines_stream(spark, incoming), activity, f"{work}/out", f"{work}/ckpt")
    got = ingest.resolved_log(spark, activity, f"{work}/out")
    want = merge_events(activity, valid_events(classify_lines(lines)))
    assert _rows(got) == _rows(want)
    assert _rows(ingest.quarantine_table(spark, f"{work}/out")) == _rows(quarantined_lines(classify_lines(lines)))


def _activity_in_parts(spark, folder, work, parts=3):
    activity = read_table(spark, folder, "activity")
    incoming = os.path.join(work, "incoming")
    for k in range(parts):
        part = activity.where(F.abs(F.hash("log_seq")) % parts == k)
        _drop_file(part, f"{incoming}/activity_{k}.parquet")
    return activity, incoming


def test_stream_aggregates_match_batch(spark, folder):
    work = tempfile.mkdtemp(prefix="rebuy-stream-test-")
    activity, incoming = _activity_in_parts(spark, folder, work)

    aggregates.stream_pair_partials(activity_stream(spark, incoming, max_files_per_trigger=1), f"{work}/pf", f"{work}/pf_ckpt")
    assert _rows(aggregates.merge_pair_partials(spark, f"{work}/pf")) == _rows(pair_activity_features(activity))
    # Compaction leaves the merged features unchanged, also with later batches.
    assert aggregates.compact_pair_partials(spark, f"{work}/pf") >= 0
    assert _rows(aggregates.merge_pair_partials(spark, f"{work}/pf")) == _rows(pair_activity_features(activity))
    # A late file repeating some events arrives after the compaction.
    _drop_file(activity.limit(50), f"{incoming}/activity_extra.parquet")
    activity = activity.unionByName(spark.read.parquet(f"{incoming}/activity_extra.parquet"))
    aggregates.stream_pair_partials(activity_stream(spark, incoming, max_files_per_trigger=1), f"{work}/pf", f"{work}/pf_ckpt")
    assert _rows(aggregates.merge_pair_partials(spark, f"{work}/pf")) == _rows(pair_activity_features(activity))

    aggregates.stream_merchant_action_counts(activity_stream(spark, incoming, max_files_per_trigger=1), f"{work}/mc", f"{work}/mc_ckpt")
    assert _rows(spark.read.parquet(f"{work}/mc")) == _rows(merchant_action_counts(activity))

    aggregates.stream_dedupe(activity_stream(spark, incoming, max_files_per_trigger=1), f"{work}/dd", f"{work}/dd_ckpt")
    assert _rows(spark.read.parquet(f"{work}/dd")) == _rows(dedupe_activity(activity))


def test_stream_dedupe_adds_only_the_rest_of_a_stopped_batch(spark, folder):
    work = tempfile.mkdtemp(prefix="rebuy-stream-test-")
    activity, incoming = _activity_in_parts(spark, folder, work)
    want = dedupe_activity(activity)
    want.where("log_seq % 3 = 0").write.parquet(f"{work}/dd")  # what a stopped run had written
    aggregates.stream_dedupe(activity_stream(spark, incoming), f"{work}/dd", f"{work}/dd_ckpt")
    assert _rows(spark.read.parquet(f"{work}/dd")) == _rows(want)
