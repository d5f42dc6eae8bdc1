"""Loading the input tables from a folder of Parquet files or CSV exports.

A folder holds one Parquet file (or directory) per table, named
``<table>.parquet``, or else CSV files in ``<table>.csv``. Columns are selected by name and cast to the types in
:mod:`rebuy.schemas`, so extra or reordered columns do no harm and every
later plan prunes columns down to the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy import schemas

TABLE_SCHEMAS = {
    "activity": schemas.ACTIVITY_SCHEMA,
    "profiles": schemas.PROFILE_SCHEMA,
    "labelled_pairs": schemas.LABELLED_PAIRS_SCHEMA,
    "candidate_pairs": schemas.CANDIDATE_PAIRS_SCHEMA,
    "log_lines": schemas.LOG_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table from ``folder``, conformed to its schema. Without a Parquet
    table, the CSV files of ``<name>.csv`` are read."""
    schema = TABLE_SCHEMAS.get(name)
    try:
        df = spark.read.parquet(table_path(folder, name))
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_csv_files(spark, f"{folder.rstrip('/')}/{name}.csv", schema)
    return conform(df, schema) if schema is not None else df


def read_as_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table with all the columns that its files have; those of CSV files as text."""
    try:
        return spark.read.parquet(table_path(folder, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.read.option("header", True).csv(f"{folder.rstrip('/')}/{name}.csv")


@dataclass(frozen=True)
class Inputs:
    """The input tables of one folder."""

    activity: DataFrame
    profiles: DataFrame
    labelled_pairs: DataFrame
    candidate_pairs: DataFrame

    @property
    def candidates(self) -> DataFrame:
        """Candidate pairs without the placeholder score column."""
        return self.candidate_pairs.drop("prob")


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(
        activity=read_table(spark, folder, "activity"),
        profiles=read_table(spark, folder, "profiles"),
        labelled_pairs=read_table(spark, folder, "labelled_pairs"),
        candidate_pairs=read_table(spark, folder, "candidate_pairs"),
    )


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


# Bits kept for a row's position inside one file block when building a
# file-order column: the row counter of ``monotonically_increasing_id``.
_ROW_BITS = 33


def with_file_order(raw: DataFrame, order_col: str) -> DataFrame:
    """Add ``order_col``, a BIGINT that grows with the rows' order in the files.

    Spark keeps no row order, and it packs file blocks into tasks by size, so
    ``monotonically_increasing_id`` alone does not follow the file. Blocks are
    ranked by (file path, block start) in a small table with one row per
    block (broadcast; it grows with the number of blocks, not rows), and the
    row counter, which rises in file order inside a block, fills the low bits.
    Persist the result, so that the order is taken from one scan.
    """
    scanned = raw.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__mono"),
    )
    blocks = scanned.select("__file", "__block").distinct()
    ranked = blocks.withColumn(
        "__block_rank", F.row_number().over(Window.orderBy("__file", "__block")).cast("bigint")
    )
    low = F.col("__mono").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    order = F.shiftleft(F.col("__block_rank"), _ROW_BITS) + low
    return (
        scanned.join(F.broadcast(ranked), ["__file", "__block"])
        .withColumn(order_col, order)
        .drop("__file", "__block", "__mono", "__block_rank")
    )


def table_state(spark: SparkSession, folder: str, names: list[str]) -> str:
    """A text that changes whenever a file of the named tables does."""
    parts = []
    for name in names:
        try:
            table = spark.read.parquet(table_path(folder, name))
        except AnalysisException:
            table = spark.read.text(f"{folder.rstrip('/')}/{name}.csv")
        files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        parts.append(str(files.agg(F.count("*"), F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))).first()))
    return "|".join(parts)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, order_col: str | None = None) -> DataFrame:
    """A CSV export with a header, conformed to ``schema``.

    Every field is read as text and columns are matched to the schema by
    name (white space and case ignored). Files of one folder must agree in the order
    of their columns; a file with another header makes the read fail;
    integers written as ``6.0`` or day tokens as ``0829`` are cast through a
    decimal rather than turned into null; fractions and words become null.
    Columns the file lacks are null. ``order_col`` adds a file-order column
    (see :func:`with_file_order`) for files that carry none.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("enforceSchema", False).csv(path)
    cols = _csv_columns(raw, schema)
    if order_col is not None:
        return with_file_order(raw, order_col).select(*cols, order_col)
    return raw.select(cols)


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like :func:`read_csv_table`, for folders whose files order their columns
    differently: files with one header are read together. A file that lacks a
    column of ``schema`` is an error that names it; ``prob``, a placeholder, may be
    absent."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    files: dict[str, list[str]] = {}
    for row in lines.where("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header")).collect():  # one row per file
        names = {name.strip(' "\r').lower() for name in row.header.split(",")}
        missing = [f.name for f in schema.fields if f.name not in names | {"prob"}]
        if missing:
            raise ValueError(f"{unquote(row.file)} has no column {', '.join(missing)}")
        files.setdefault(row.header, []).append(unquote(row.file))
    parts = [spark.read.option("header", True).option("enforceSchema", False).csv(own) for _, own in sorted(files.items())]
    empty = spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, (part.select(_csv_columns(part, schema)) for part in parts), empty)


def _csv_columns(raw: DataFrame, schema: T.StructType) -> list[Column]:
    """The columns of ``schema``, by name and with its types, from text columns."""
    by_name = {c.strip().lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        source = by_name.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.trim(F.col(f"`{source}`"))
        if isinstance(field.dataType, T.IntegralType):
            number = text.try_cast("decimal(38,10)")
            # Whole numbers only: 6.0 reads as 6, 6.5 as null.
            value = F.when(number == F.floor(number), number)
        else:
            value = text
        cols.append(value.try_cast(field.dataType).alias(field.name))
    return cols


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)
