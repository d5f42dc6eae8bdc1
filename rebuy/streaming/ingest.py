"""Loading export files into the activity log as they arrive.

Each micro-batch holds whole export files (a file's lines arrive together),
so each file is parsed by its own header inside the batch. The batch writes,
under its batch id (overwritten if the batch is run again after a stop):

- ``quarantine/``: rejected lines with file name, line number and reason;
- ``inserted/``: valid events whose ``log_seq`` is neither in the base log
  nor already inserted by an earlier batch with a greater (file_name,
  line_no), together with that key.

The file source's checkpoint records processed files, so a restart resumes
with the next file; per-batch overwrites make a repeated batch harmless.
Readers resolve ``inserted`` to one event per ``log_seq`` (the greatest
(file_name, line_no)), which gives the same log as the batch load whatever
the order in which files arrived. ``compact_inserted`` folds the batches so
far into a snapshot that later batches and readers start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from rebuy import schemas
from rebuy.operators.ingest import known_log_seqs, latest_per_log_seq
from rebuy.sources.export_lines import classify_lines, quarantined_lines, valid_events
from rebuy.streaming.sources import run_to_end


INSERTED_SCHEMA = T.StructType(
    schemas.ACTIVITY_SCHEMA.fields
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
       T.StructField("batch_id", T.LongType())]
)
SNAPSHOT_SCHEMA = T.StructType(
    schemas.ACTIVITY_SCHEMA.fields
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
       T.StructField("upto", T.LongType())]
)
QUARANTINE_SCHEMA = T.StructType(
    schemas.LOG_LINES_SCHEMA.fields
    + [T.StructField("reason", T.StringType()), T.StructField("batch_id", T.LongType())]
)


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path``, or None before the first batch has written it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _latest_with_source(events: DataFrame) -> DataFrame:
    """One row per log_seq, the greatest (file_name, line_no), keeping both."""
    payload = F.struct(*schemas.ACTIVITY_COLUMNS[1:], "file_name", "line_no")
    return events.groupBy("log_seq").agg(F.max_by(payload, F.struct("file_name", "line_no")).alias("__e")).select(
        "log_seq", "__e.*"
    )


def _inserted_rows(spark: SparkSession, output: str, exclude_batch: int | None = None,
                   until: int | None = None) -> DataFrame | None:
    """Inserted events of the latest snapshot plus the batches after it."""
    snapshots = _read_or_none(spark, f"{output}/inserted_snapshots", SNAPSHOT_SCHEMA)
    upto = -1
    rows = None
    if snapshots is not None:
        marks = [r["upto"] for r in snapshots.select("upto").distinct().collect()]
        if marks:
            upto = max(marks)
            rows = snapshots.where(F.col("upto") == upto).drop("upto")
    batches = _read_or_none(spark, f"{output}/inserted", INSERTED_SCHEMA)
    if batches is not None:
        window = F.col("batch_id") > upto
        if exclude_batch is not None:
            window = window & (F.col("batch_id") != exclude_batch)
        if until is not None:
            window = window & (F.col("batch_id") <= until)
        later = batches.where(window).drop("batch_id")
        rows = later if rows is None else rows.unionByName(later)
    return rows


def stream_load_export_lines(spark: SparkSession, lines: DataFrame, activity: DataFrame, output: str,
                             checkpoint: str) -> None:
    """Run the export-line stream until the available files are processed."""
    inserted_path = f"{output}/inserted"

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        quarantined_lines(classified).write.mode("overwrite").parquet(f"{output}/quarantine/batch_id={batch_id}")
        candidates = valid_events(classified)
        candidates = candidates.join(known_log_seqs(activity, candidates), "log_seq", "left_anti")
        previous = _inserted_rows(spark, output, exclude_batch=batch_id)
        if previous is not None:
            earlier = previous.groupBy("log_seq").agg(F.max(F.struct("file_name", "line_no")).alias("__best"))
            candidates = candidates.join(earlier, "log_seq", "left").where(
                F.col("__best").isNull() | (F.struct("file_name", "line_no") > F.col("__best"))
            ).drop("__best")
        _latest_with_source(candidates).write.mode("overwrite").parquet(f"{inserted_path}/batch_id={batch_id}")
        classified.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    run_to_end(writer)


def compact_inserted(spark: SparkSession, output: str) -> int:
    """Fold the inserted events written so far into one snapshot (one event per
    log_seq), so later batches and readers read it instead of every batch.
    Nothing is deleted. Returns the last batch id covered, or -1."""
    batches = _read_or_none(spark, f"{output}/inserted", INSERTED_SCHEMA)
    if batches is None:
        return -1
    ids = [r["batch_id"] for r in batches.select("batch_id").distinct().collect()]
    if not ids:
        return -1
    upto = max(ids)
    rows = _inserted_rows(spark, output, until=upto)
    _latest_with_source(rows).withColumn("upto", F.lit(upto).cast("bigint")).write.mode("overwrite").parquet(
        f"{output}/inserted_snapshots/upto={upto}"
    )
    return upto


def resolved_log(spark: SparkSession, activity: DataFrame, output: str) -> DataFrame:
    """The base log plus the inserted events, one per log_seq."""
    base = activity.select(*schemas.ACTIVITY_COLUMNS)
    inserted = _inserted_rows(spark, output)
    if inserted is None:
        return base
    return base.unionByName(latest_per_log_seq(inserted))


def quarantine_table(spark: SparkSession, output: str) -> DataFrame:
    """Rejected lines of every processed batch."""
    table = _read_or_none(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
    if table is None:
        return spark.createDataFrame([], QUARANTINE_SCHEMA).drop("batch_id")
    return table.drop("batch_id")
