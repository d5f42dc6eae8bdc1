"""Loads add up, later runs leave earlier results alone, and changed tables count."""

import shutil

import pytest
from table_checks import sf_dir

from rebuy.models import estimators as est
from rebuy.operators import profiling
from rebuy.plans import stream_jobs, table_jobs
from rebuy.sources.tables import read_csv_table, read_log_lines, read_table, table_state
from rebuy.schemas import PROFILE_SCHEMA


def test_successive_loads_add_up(spark, tmp_path):
    folder, store = sf_dir("sf0.001"), str(tmp_path / "store")
    activity, lines = read_table(spark, folder, "activity"), read_log_lines(spark, folder)
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    before = activity.count()
    everything = table_jobs.load_export_lines(spark, activity, lines, str(tmp_path / "all")).count()
    half = lines.where(lines.line_no % 2 == 0).unionByName(lines.where("line_no = 1"))  # two deliveries of each file
    other = lines.where(lines.line_no % 2 == 1)
    first = table_jobs.load_export_lines(spark, activity, half, store)
    n_first = first.count()
    assert files and before < n_first < everything
    assert table_jobs.load_export_lines(spark, activity, other, store).count() == everything
    assert table_jobs.load_export_lines(spark, activity, other, store).count() == everything
    rejected = spark.read.parquet(f"{store}/quarantine")
    assert rejected.count() == rejected.select("file_name", "line_no").distinct().count() == table_jobs.quarantined_log_lines(spark, folder).count()


def test_a_later_run_leaves_an_earlier_result(spark):
    held = table_jobs.ingest_log_lines(spark, sf_dir("sf0.001"))
    table_jobs.ingest_log_lines(spark, sf_dir("odd")).count()
    assert held.count() == table_jobs.ingest_log_lines(spark, sf_dir("sf0.001")).count()


def test_table_state_follows_the_files(spark, tmp_path):
    path = str(tmp_path / "profiles.parquet")
    spark.range(3).write.parquet(path)
    before = table_state(spark, str(tmp_path), ["profiles"])
    assert before == table_state(spark, str(tmp_path), ["profiles"])
    spark.range(4).write.mode("overwrite").parquet(path)
    assert before != table_state(spark, str(tmp_path), ["profiles"])


@pytest.mark.parametrize("job", ["stream_ingest_log_lines", "stream_activity_dedupe", "stream_pair_features", "stream_merchant_action_counts"])
def test_streams_read_tables_that_are_folders(spark, tmp_path, job):
    folder = sf_dir("sf0.001")
    for name in ("activity", "log_lines"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    shutil.copy(f"{folder}/profiles.parquet", tmp_path)
    run = getattr(stream_jobs, job)
    assert sorted(map(str, run(spark, str(tmp_path)).collect())) == sorted(map(str, run(spark, folder).collect()))


def test_leaf_shares_are_kept(spark):
    rows = [(float(g), int(k < share)) for g, share in ((0, 5), (1, 30)) for k in range(100)]
    data = est.with_vector(spark.createDataFrame(rows, "g double, label int").selectExpr("array(g) AS features", "label"))
    shares = est.decision_tree().fit(data).transform(data).select("features", est.class1_probability("tree").alias("p")).distinct().collect()
    assert sorted(round(r.p, 6) for r in shares) == [0.05, 0.30]
    forest = est.random_forest().fit(data).transform(data).select(est.class1_probability("forest").alias("p")).distinct().collect()
    assert len(forest) == 2


def test_label_balance_of_no_pairs(spark):
    row = profiling.label_balance(spark.createDataFrame([], "label int")).first()
    assert (row.n_pairs, row.positive_rate) == (0, None)


def test_files_with_other_column_orders_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("user_id,age_range,gender\n1,3,0\n")
    (tmp_path / "b.csv").write_text("gender,user_id,age_range\n1,2,5\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_table(spark, str(tmp_path), PROFILE_SCHEMA).collect()
