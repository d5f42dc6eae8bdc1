"""CSV exports read back by column name, with number formats of hand-made
files (the rows are made up for the test)."""

import pytest

from rebuy import schemas
from rebuy.plans import table_jobs
from rebuy.sources.tables import read_as_stored, read_csv_files, read_csv_table, read_table, write_csv_table


def test_reordered_columns_and_number_formats(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(
        " SELLER_ID ,log_seq,user_id,item_id,cat_id,brand_id,time_stamp,action_type\n"
        "10,1,2,3,4,,0829,2\n"
        "11.0,2,5,6.0,7,8,1111,0.0\n"
        "12,3,x,9,9,9,1101,1.5\n"
    )
    rows = {r["log_seq"]: r for r in read_csv_table(spark, str(path), schemas.ACTIVITY_SCHEMA).collect()}
    assert rows[1]["seller_id"] == 10 and rows[1]["time_stamp"] == 829 and rows[1]["brand_id"] is None
    assert rows[2]["seller_id"] == 11 and rows[2]["item_id"] == 6 and rows[2]["action_type"] == 0
    assert rows[3]["user_id"] is None and rows[3]["action_type"] is None


def test_round_trip(spark, tmp_path):
    rows = [(1, 2, 3, 4, 5, None, 1111, 0), (2, None, 3, 4, 5, 6, 829, 9)]
    df = spark.createDataFrame(rows, schemas.ACTIVITY_SCHEMA)
    write_csv_table(df, str(tmp_path / "out"))
    back = read_csv_table(spark, str(tmp_path / "out"), schemas.ACTIVITY_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    assert back.schema == schemas.ACTIVITY_SCHEMA


def test_file_order_column_follows_the_file(spark, tmp_path):
    # Several blocks per file and two files, so tasks pack blocks out of order.
    for k in range(2):
        lines = ["log_seq,user_id"] + [f"{k * 100000 + i},{i % 7}" for i in range(20000)]
        (tmp_path / f"part{k}.csv").write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_csv_table(spark, str(tmp_path), schemas.ACTIVITY_SCHEMA, order_col="row_seq")
        rows = df.select("log_seq", "row_seq").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_order = [r["log_seq"] for r in sorted(rows, key=lambda r: r["row_seq"])]
    assert by_order == sorted(by_order)
    assert len({r["row_seq"] for r in rows}) == len(rows) == 40000


def test_files_with_their_own_column_orders(spark, tmp_path):
    folder = tmp_path / "profiles.csv"
    folder.mkdir()
    (folder / "a.csv").write_text("user_id,age_range,gender\n1,3,0\n9007199254740993,,1\n")
    (folder / "b c.csv").write_text("GENDER, user_id ,age_range\n1.0,2.0,5.0\n")
    (folder / "empty.csv").write_text("")
    rows = read_table(spark, str(tmp_path), "profiles").collect()
    assert sorted(map(tuple, rows)) == [(1, 3, 0), (2, 5, 1), (9007199254740993, None, 1)]
    (folder / "d.csv").write_text("user_id,gender\n1,3\n")
    with pytest.raises(ValueError, match="d.csv has no column age_range"):
        read_csv_files(spark, str(folder), schemas.PROFILE_SCHEMA)


def test_shapes_count_stored_columns(spark, tmp_path):
    for name in ("activity", "profiles", "labelled_pairs", "candidate_pairs"):
        spark.createDataFrame([(1, 2, 3)], "user_id int, age_range int, note int").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([(1, 2)], "a int, b int").write.option("header", True).csv(f"{tmp_path}/csv/activity.csv")
    assert {(r.n_rows, r.n_cols) for r in table_jobs.table_shapes(spark, str(tmp_path)).collect()} == {(1, 3)}
    assert read_as_stored(spark, f"{tmp_path}/csv", "activity").columns == ["a", "b"]
