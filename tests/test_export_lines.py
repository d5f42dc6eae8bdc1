"""Line rules of the late CSV exports, on small files built here (the lines
are made up for the test)."""

import pytest

from rebuy import schemas
from rebuy.operators.ingest import known_log_seqs, merge_events
from rebuy.sources.export_lines import classify_lines, quarantined_lines, valid_events

HEADER_A = "log_seq,user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type"
# Upper case, padded, log_seq last, ends with a carriage return.
HEADER_B = " USER_ID , ITEM_ID , CAT_ID , SELLER_ID , BRAND_ID , TIME_STAMP , ACTION_TYPE , LOG_SEQ \r"

LINES = [
    ("a.csv", 1, HEADER_A),
    ("a.csv", 2, "100,1,2,3,4,5,1111,0"),
    ("a.csv", 3, "101.0,1.0,2.0,3.0,4.0,5.0,0829,2.00"),
    ("a.csv", 4, ""),
    ("a.csv", 5, HEADER_A),
    ("a.csv", 6, '102, 7 ,"8",9,10,,1101,1'),
    ("a.csv", 7, "103,1,2,3"),
    ("a.csv", 8, "104,1,2,3,4,5,1111,0,9"),
    ("a.csv", 9, "105,1,2,x,4,5,1111,0"),
    ("a.csv", 10, ",1,2,3,4,5,1111,0"),
    ("a.csv", 11, "106,1,２,3,4,5,1111,0"),
    ("a.csv", 12, "107,1,2,3,4,5,1.5,0"),
    ("a.csv", 13, "1,9,9,9,9,9,9,9"),
    ("b.csv", 1, HEADER_B),
    ("b.csv", 2, "1,2,3,4,5,1102,3,200\r"),
    ("b.csv", 3, "1,2,3,4,5,1102,3,100\r"),
    ("b.csv", 4, "-3,2,3,4,5,1102,-1,201\r\r"),
    ("b.csv", 5, "1,2,3,4,5,99999999999,3,202"),
    ("b.csv", 6, "1,2,3,4,5,1102,3,99999999999999999999"),
    ("b.csv", 7, "1,2,3,4,5,\u00a0,3,203"),
    ("b.csv", 8, HEADER_A),
    ("b.csv", 9, HEADER_B),
]


@pytest.fixture(scope="module")
def classified(spark):
    lines = spark.createDataFrame(LINES, schemas.LOG_LINES_SCHEMA)
    return classify_lines(lines).cache()


def test_statuses(classified):
    status = {(r["file_name"], r["line_no"]): r["status"] for r in classified.collect()}
    assert status[("a.csv", 1)] == "header"
    assert status[("a.csv", 2)] == "valid"
    assert status[("a.csv", 3)] == "valid"
    assert status[("a.csv", 4)] == "blank"
    assert status[("a.csv", 5)] == "header"
    assert status[("a.csv", 6)] == "valid"
    assert status[("a.csv", 7)] == "field_count"
    assert status[("a.csv", 8)] == "field_count"
    assert status[("a.csv", 9)] == "bad_value"
    assert status[("a.csv", 10)] == "missing_log_seq"
    assert status[("a.csv", 11)] == "bad_value"
    assert status[("a.csv", 12)] == "bad_value"
    assert status[("b.csv", 1)] == "header"
    assert status[("b.csv", 2)] == "valid"
    # A second carriage return is white space around the last field.
    assert status[("b.csv", 4)] == "valid"
    # Too large for a day token, too large for a log position, and a no-break space.
    assert [status[("b.csv", n)] for n in (5, 6, 7)] == ["bad_value"] * 3
    # Another file's header is no copy of this file's.
    assert status[("b.csv", 8)] == "bad_value"
    assert status[("b.csv", 9)] == "header"


def test_values_follow_each_files_header(classified):
    events = {r["log_seq"]: r for r in valid_events(classified).collect() if r["file_name"] == "b.csv"}
    assert events[200]["user_id"] == 1 and events[200]["action_type"] == 3 and events[200]["time_stamp"] == 1102
    a = {r["log_seq"]: r for r in valid_events(classified).collect() if r["file_name"] == "a.csv"}
    assert a[101]["time_stamp"] == 829 and a[101]["action_type"] == 2
    assert a[102]["user_id"] == 7 and a[102]["item_id"] == 8 and a[102]["brand_id"] is None


def test_quarantine_keeps_the_stored_line(classified):
    rows = {(r["file_name"], r["line_no"]): r for r in quarantined_lines(classified).collect()}
    assert set(rows) == {("a.csv", n) for n in (7, 8, 9, 10, 11, 12)} | {("b.csv", n) for n in (5, 6, 7, 8)}
    assert rows[("b.csv", 7)]["line"] == "1,2,3,4,5,\u00a0,3,203"


def test_merge_inserts_only_unseen_and_latest(spark, classified):
    activity = spark.createDataFrame([(100, 1, 2, 3, 4, 5, 1111, 0)], schemas.ACTIVITY_SCHEMA)
    merged = merge_events(activity, valid_events(classified))
    rows = merged.collect()
    seqs = sorted(r["log_seq"] for r in rows)
    assert seqs == [1, 100, 101, 102, 200, 201]
    one = [r for r in rows if r["log_seq"] == 1][0]
    # log_seq 1 comes only from a.csv line 13; b.csv line 3 repeats the known log_seq 100.
    assert one["user_id"] == 9
    again = merge_events(merged, valid_events(classified))
    assert again.count() == merged.count()


def test_greatest_file_and_line_wins(spark):
    lines = spark.createDataFrame(
        [("a.csv", 1, HEADER_A), ("a.csv", 2, "7,1,1,1,1,1,101,0"), ("a.csv", 3, "7,2,2,2,2,2,101,0"),
         ("b.csv", 1, HEADER_A), ("b.csv", 2, "7,3,3,3,3,3,101,0")],
        schemas.LOG_LINES_SCHEMA,
    )
    activity = spark.createDataFrame([], schemas.ACTIVITY_SCHEMA)
    merged = merge_events(activity, valid_events(classify_lines(lines))).collect()
    assert len(merged) == 1 and merged[0]["user_id"] == 3


def test_a_long_log_is_dealt_over_more_tasks(spark):
    log = spark.range(0, 4000, 2).withColumnRenamed("id", "log_seq")
    log = log.unionAll(log.limit(50))
    asked = spark.range(0, 3000, 3).withColumnRenamed("id", "log_seq")
    small, large = known_log_seqs(log, asked), known_log_seqs(log, asked, small_load=10, rows_per_task=100)
    for known in (small, large):
        assert sorted(r.log_seq for r in known.collect()) == list(range(0, 3000, 6))
    assert large.rdd.getNumPartitions() == 21
