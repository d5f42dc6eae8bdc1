"""Merging parsed export lines into the activity log, and removing repeats.

Only events whose ``log_seq`` is not yet in the log are inserted; among
several valid lines with one new ``log_seq`` the greatest (file_name,
line_no) wins. Running the merge again on its own output inserts nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy import schemas
from rebuy.sources.export_lines import STATUS_BLANK, STATUS_HEADER, STATUS_VALID


def latest_per_log_seq(events: DataFrame) -> DataFrame:
    """One event per log_seq: the one from the greatest (file_name, line_no).

    An aggregate rather than a window, so a log_seq repeated many times is
    combined map-side instead of sorted in one task.
    """
    payload = F.struct(*[F.col(c) for c in schemas.ACTIVITY_COLUMNS[1:]])
    order = F.struct("file_name", "line_no")
    winners = events.groupBy("log_seq").agg(F.max_by(payload, order).alias("__e"))
    return winners.select("log_seq", *[F.col(f"__e.{c}").alias(c) for c in schemas.ACTIVITY_COLUMNS[1:]])


#: Up to so many different log_seq of a load are sent to the log's tasks.
SMALL_LOAD = 500_000
#: For larger loads, log rows that one task compares with them, roughly.
LOG_ROWS_PER_TASK = 2_000_000


def known_log_seqs(activity: DataFrame, events: DataFrame, small_load: int = SMALL_LOAD,
                   rows_per_task: int = LOG_ROWS_PER_TASK) -> DataFrame:
    """The different log_seq of ``events`` that the log has.

    A small load does not shuffle the log. For a larger one the log is dealt over
    more tasks the longer it is, so that none has to sort more than a fixed share.
    """
    log, asked = activity.select("log_seq"), events.select("log_seq").distinct()
    if asked.count() <= small_load:
        asked = F.broadcast(asked)
    else:
        partitions = int(activity.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        n_tasks = max(partitions, -(-log.count() // rows_per_task))
        log, asked = log.repartition(n_tasks, "log_seq"), asked.repartition(n_tasks, "log_seq")
    # Distinct, so copies of one event collapse.
    return log.join(asked, "log_seq", "left_semi").distinct()


def new_events(activity: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate events whose log_seq the log does not have, one per log_seq."""
    unseen = candidates.join(known_log_seqs(activity, candidates), "log_seq", "left_anti")
    return latest_per_log_seq(unseen)


def merge_events(activity: DataFrame, candidates: DataFrame) -> DataFrame:
    """The log with the unseen candidate events appended."""
    return activity.select(*schemas.ACTIVITY_COLUMNS).unionByName(new_events(activity, candidates))


def load_report(activity: DataFrame, classified: DataFrame) -> DataFrame:
    """What became of every classified export line, counted per file: skipped,
    rejected, already in ``activity``, replaced by a later line with the same
    log_seq, or inserted. The five counts add up to ``n_lines``."""
    valid = F.col("status") == STATUS_VALID
    lines = classified.select("file_name", "line_no", "status", F.when(valid, F.col("log_seq")).alias("log_seq"))
    known = known_log_seqs(activity, lines).withColumn("known", F.lit(True))
    judged = lines.join(known, "log_seq", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    winners = judged.where(valid & ~F.col("known")).groupBy("log_seq").agg(F.max(F.struct("file_name", "line_no")).alias("last"))
    inserted = winners.groupBy(F.col("last.file_name").alias("file_name")).agg(F.count("*").alias("n_inserted"))
    counts = judged.groupBy("file_name").agg(
        F.count("*").alias("n_lines"), F.count_if(F.col("status").isin(STATUS_HEADER, STATUS_BLANK)).alias("n_skipped"),
        F.count_if(valid).alias("n_valid"), F.count_if("known").alias("n_known"))
    n_inserted = F.coalesce("n_inserted", F.lit(0))
    return counts.join(inserted, "file_name", "left").select(
        "file_name", "n_lines", "n_skipped", (F.col("n_lines") - F.col("n_skipped") - F.col("n_valid")).alias("n_rejected"), "n_known",
        (F.col("n_valid") - F.col("n_known") - n_inserted).alias("n_replaced"), n_inserted.alias("n_inserted"))


def dedupe_activity(activity: DataFrame) -> DataFrame:
    """One row per distinct activity row (nulls equal to each other)."""
    return activity.select(*schemas.ACTIVITY_COLUMNS).distinct()


ACTIVITY_DEDUPE_SQL = "SELECT DISTINCT log_seq, user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type FROM activity"
