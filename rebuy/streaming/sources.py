"""Streaming reads of the activity log and of export-line files.

Both read Parquet files as they land in a folder (the file source records
which files it has processed in the query's checkpoint, so a restarted query
resumes where it stopped). ``name_glob`` picks what in the folder belongs to the
stream, e.g. ``"activity*.parquet"``: single files, or tables that are folders of
part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebuy import schemas


def parquet_stream(spark: SparkSession, folder: str, schema, name_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{name_glob}" if name_glob else folder)


def activity_stream(spark: SparkSession, folder: str, name_glob: str | None = "activity*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, folder, schemas.ACTIVITY_SCHEMA, name_glob, max_files_per_trigger)


def log_lines_stream(spark: SparkSession, folder: str, name_glob: str | None = "log_lines*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, folder, schemas.LOG_LINES_SCHEMA, name_glob, max_files_per_trigger)


def run_to_end(writer, trigger_available_now: bool = True):
    """Start a stream writer, process everything available, and wait."""
    query = writer.trigger(availableNow=True).start() if trigger_available_now else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
