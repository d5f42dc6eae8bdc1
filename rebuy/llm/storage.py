"""Intermediate tables on storage that every executor can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rebuy.session import fresh_output_path


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the session's shared output
    location and read it back: its plan runs once, and a lost executor costs
    only the tasks it was running."""
    path = fresh_output_path(df.sparkSession, "llm", name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
