"""Session helpers: building a session and locating shared work folders.

Jobs that write (feature tables, exports, streaming sinks and their
checkpoints) place their output under a shared folder taken from the
session: ``spark.rebuy.output.dir`` when set, otherwise a ``rebuy`` folder
inside ``spark.checkpoint.dir``. On a cluster that folder must be on shared
storage; a machine-local folder is only used when the session runs in local
mode and neither setting is present.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.rebuy.output.dir"


def build_session(master: str = "local[*]", app_name: str = "rebuy", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``.

    If the session has none and runs in local mode, a fresh local folder is
    used; on a cluster a missing setting is an error, since lineage cuts must
    land on storage that every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running rebuy jobs")
        configured = tempfile.mkdtemp(prefix="rebuy-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    # getCheckpointDir() adds a per-application subfolder; write beside it so
    # that reruns of a job in new applications find earlier output.
    return os.path.dirname(base) + "/rebuy" if "/" in base else base + "/rebuy"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`output_root`."""
    return "/".join([output_root(spark)] + [p.strip("/") for p in parts])


def folder_key(folder: str) -> str:
    """A name for an input folder that keeps the outputs of different inputs apart."""
    return f"{os.path.basename(folder.rstrip('/'))}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}"


def published(df: DataFrame, *parts: str, file_format: str = "parquet") -> DataFrame:
    """Write ``df`` as the new version of the output at :func:`output_path` and return its
    rows from a checkpoint.

    A version gets a folder of its own, and counts only once it is complete and listed
    in ``versions`` beside it. A run that is stopped leaves the earlier version in force,
    and its readers are never disturbed. Old versions stay until someone removes them.
    """
    spark, root, version = df.sparkSession, output_path(df.sparkSession, *parts), uuid.uuid4().hex
    kept = materialize(df)
    kept.write.format(file_format).option("header", True).save(f"{root}/{version}")
    number = (_latest_version(spark, root) or (0, None))[0] + 1
    spark.createDataFrame([(number, version)], _VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return kept


_VERSION_SCHEMA = "number BIGINT, folder STRING"


def _latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    try:
        versions = spark.read.schema(_VERSION_SCHEMA).parquet(f"{root}/versions")
    except AnalysisException:  # nothing published yet
        return None
    latest = versions.agg(F.max(F.struct("number", "folder")).alias("v")).first().v
    return latest and (latest.number, latest.folder)


def published_path(spark: SparkSession, *parts: str) -> str | None:
    """The folder of the latest complete version of an output; None if there is none."""
    root = output_path(spark, *parts)
    latest = _latest_version(spark, root)
    return latest and f"{root}/{latest[1]}"


def fresh_output_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under :func:`output_root` (for per-run streams)."""
    return output_path(spark, *parts, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and return it with its
    lineage cut.

    The rows are cached while the checkpoint is written, so the plan runs
    once rather than once for the job and again for the checkpoint file.
    """
    checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def right_size(df: DataFrame, rows_per_partition: int = 200_000, least_rows: int = 20_000) -> DataFrame:
    """Merge the partitions of a materialized table (never adding any) down to one per
    core, or fewer if they would hold less than ``least_rows`` rows each, or more if they
    would hold over ``rows_per_partition``.

    Iterative model fitting runs several Spark jobs per iteration, so a small
    training table spread over many tiny partitions pays task overhead on
    every pass; a large one keeps its parallelism.
    """
    n_rows = df.count()
    for_cores = min(df.sparkSession.sparkContext.defaultParallelism, n_rows // least_rows)
    wanted = max(1, for_cores, -(-n_rows // rows_per_partition))
    return df.coalesce(wanted) if wanted < df.rdd.getNumPartitions() else df
