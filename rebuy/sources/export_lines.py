"""Parsing late CSV exports of the activity log, stored one row per line.

Each export file (``file_name``) has a header on line 1 that fixes its field
order; headers may be upper case and padded, lines may end with a carriage
return, integers may be written as ``123.0`` and day tokens as ``0829``.

Line rules:

- One trailing carriage return is removed from every line.
- Line 1 is the header: names split on commas, trimmed, case ignored.
- Blank lines and later copies of the file's own header are skipped (not
  rejected).
- A data line is valid when it has exactly eight comma-separated fields and
  every field, after trimming white space and then one pair of enclosing
  double quotes, is empty (null) or an optional minus sign, ASCII digits and
  optionally a point followed only by zeros; and its log_seq is not null.
- White space is ASCII white space. Other blanks, such as a no-break space, are
  text, so a field that holds one is a bad value.
- A number that its column's type can't hold is a bad value too, so it is kept
  for inspection instead of becoming null.
- Rejected lines carry a reason, checked in this order: ``field_count``,
  ``bad_value``, ``missing_log_seq``.

Everything is a built-in expression over the line (split, higher-order
array functions, regular expressions); the header is attached to its file's
lines with an equi-join on ``file_name`` that adaptive execution broadcasts
while the number of files is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy import schemas

STATUS_HEADER = "header"
STATUS_BLANK = "blank"
STATUS_VALID = "valid"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_VALUE = "bad_value"
REASON_MISSING_LOG_SEQ = "missing_log_seq"

_BLANK = "[ \t\n\r\f\v]"
_TRIM_PATTERN = f"^{_BLANK}+|{_BLANK}+$"


# One field as the line rules accept it: optional white space, then either
# a number (or nothing) in one pair of double quotes, or a bare number (or
# nothing), then optional white space.
_NUMBER = r"-?[0-9]+(?:[.]0+)?"
_FIELD = rf'{_BLANK}*(?:"(?:{_NUMBER})?"|(?:{_NUMBER})?){_BLANK}*'
# A line of eight such fields; "\z" is the very end of the text.
ALL_NUMBERS_PATTERN = rf"^{_FIELD}(?:,{_FIELD}){{7}}\z"
# A line of eight word-like fields: a candidate copy of the header.
HEADER_LIKE_PATTERN = rf"^{_BLANK}*[a-z_]+{_BLANK}*(?:,{_BLANK}*[a-z_]+{_BLANK}*){{7}}\z"


def _numbers(text: Column) -> Column:
    """The digits of a line's eight fields; null unless every field is a number or empty.
    Such a line holds nothing else but white space, quotes and zeros after a point, so
    these are taken out of the whole line at once."""
    bare = F.regexp_replace(F.translate(text, " \t\n\r\f\v\"", ""), "[.]0+", "")
    return F.when(text.rlike(ALL_NUMBERS_PATTERN), F.split(bare, ",", -1))


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def _trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '{_TRIM_PATTERN}', '')"


def classify_lines(log_lines: DataFrame) -> DataFrame:
    """Every line with ``status`` and, for lines of numbers, the eight typed values.

    ``status`` is 'header', 'blank', 'valid' or a rejection reason.
    """
    text = _strip_cr(F.col("line"))
    lines = log_lines.select("file_name", "line_no", "line", F.split(text, ",", -1).alias("__fields"), text.alias("__text"),
                             _numbers(text).alias("__numbers"))

    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("__h_file"),
        F.expr(f"transform(__fields, x -> lower({_trim_sql('x')}))").alias("__names"),
    )
    with_header = lines.join(headers, F.col("file_name") == F.col("__h_file"), "left").drop("__h_file")

    normalised = F.expr(f"transform(__fields, x -> lower({_trim_sql('x')}))")
    # The cheap pattern gate runs first, so the per-field check only runs on
    # lines that look like a header.
    looks_like_header = F.lower(F.col("__text")).rlike(HEADER_LIKE_PATTERN)
    is_header_copy = looks_like_header & (normalised == F.col("__names"))

    values, unfit = {}, F.lit(False)
    for name in schemas.ACTIVITY_COLUMNS:
        pos = F.array_position(F.col("__names"), name).cast("int")
        digits = F.when(pos > 0, F.try_element_at(F.col("__numbers"), pos))
        values[name] = digits.try_cast("int" if name in schemas.INT_ACTIVITY_COLUMNS else "bigint")
        unfit = unfit | F.coalesce((digits != "") & values[name].isNull(), F.lit(False))

    status = (
        F.when(F.col("line_no") == 1, F.lit(STATUS_HEADER))
        .when(F.regexp_replace(F.col("__text"), _TRIM_PATTERN, "") == "", F.lit(STATUS_BLANK))
        .when(is_header_copy, F.lit(STATUS_HEADER))
        .when(F.size("__fields") != len(schemas.ACTIVITY_COLUMNS), F.lit(REASON_FIELD_COUNT))
        .when(F.col("__numbers").isNull() | unfit, F.lit(REASON_BAD_VALUE))
        .when(values["log_seq"].isNull(), F.lit(REASON_MISSING_LOG_SEQ))
        .otherwise(F.lit(STATUS_VALID))
    )
    return with_header.select("file_name", "line_no", "line", status.alias("status"),
                             *[v.alias(k) for k, v in values.items()])


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Rejected data lines: file_name, line_no, line as stored, reason."""
    rejected = [REASON_FIELD_COUNT, REASON_BAD_VALUE, REASON_MISSING_LOG_SEQ]
    return classified.where(F.col("status").isin(rejected)).select(
        "file_name", "line_no", "line", F.col("status").alias("reason")
    )


def valid_events(classified: DataFrame) -> DataFrame:
    """Valid data lines as typed events, with their file and line number."""
    return classified.where(F.col("status") == STATUS_VALID).select(
        "file_name", "line_no", *schemas.ACTIVITY_COLUMNS
    )


# SQL for the same rules, for checking the Spark plan.
_CLASSIFY_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM log_lines
), f AS (
  SELECT file_name, line_no, line, t, string_split(t, ',') AS fields FROM l
), h AS (
  SELECT file_name, list_transform(fields, lambda x: lower(regexp_replace(x, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'))) AS names
  FROM f WHERE line_no = 1
), c AS (
  SELECT f.*, h.names,
    list_transform(fields, lambda x: CASE
      WHEN length(regexp_replace(x, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) >= 2
           AND regexp_replace(x, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') LIKE '"%"'
      THEN substring(regexp_replace(x, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), 2,
                     length(regexp_replace(x, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) - 2)
      ELSE regexp_replace(x, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') END) AS clean
  FROM f LEFT JOIN h USING (file_name)
), v AS (
  SELECT *,
    TRY_CAST(regexp_replace(clean[list_position(names, 'log_seq')], '\.0+$', '') AS BIGINT) AS log_seq,
    TRY_CAST(regexp_replace(clean[list_position(names, 'user_id')], '\.0+$', '') AS BIGINT) AS user_id,
    TRY_CAST(regexp_replace(clean[list_position(names, 'item_id')], '\.0+$', '') AS BIGINT) AS item_id,
    TRY_CAST(regexp_replace(clean[list_position(names, 'cat_id')], '\.0+$', '') AS BIGINT) AS cat_id,
    TRY_CAST(regexp_replace(clean[list_position(names, 'seller_id')], '\.0+$', '') AS BIGINT) AS seller_id,
    TRY_CAST(regexp_replace(clean[list_position(names, 'brand_id')], '\.0+$', '') AS BIGINT) AS brand_id,
    TRY_CAST(regexp_replace(clean[list_position(names, 'time_stamp')], '\.0+$', '') AS INTEGER) AS time_stamp,
    TRY_CAST(regexp_replace(clean[list_position(names, 'action_type')], '\.0+$', '') AS INTEGER) AS action_type
  FROM c
), s AS (
  SELECT *, CASE
    WHEN line_no = 1 THEN 'header'
    WHEN regexp_replace(t, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') = '' THEN 'blank'
    WHEN len(fields) = 8 AND list_transform(fields, lambda x: lower(regexp_replace(x, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'))) = names
      THEN 'header'
    WHEN len(fields) <> 8 THEN 'field_count'
    WHEN NOT list_bool_and(list_transform(clean, lambda x: x = '' OR regexp_full_match(x, '-?[0-9]+(\.0+)?'))) THEN 'bad_value'
    WHEN list_bool_or(list_transform(range(1, 9), lambda i: coalesce(
           clean[list_position(names, ['log_seq','user_id','item_id','cat_id','seller_id','brand_id','time_stamp','action_type'][i])] <> ''
           AND [log_seq, user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type][i] IS NULL, false))) THEN 'bad_value'
    WHEN log_seq IS NULL THEN 'missing_log_seq'
    ELSE 'valid' END AS status
  FROM v
)"""

QUARANTINED_LOG_LINES_SQL = _CLASSIFY_SQL + """
SELECT file_name, line_no, line, status AS reason FROM s
WHERE status IN ('field_count', 'bad_value', 'missing_log_seq')"""

INGEST_LOG_LINES_SQL = _CLASSIFY_SQL + """
, new_events AS (
  SELECT * FROM s WHERE status = 'valid' AND log_seq NOT IN (SELECT log_seq FROM activity)
), winners AS (
  SELECT *, row_number() OVER (PARTITION BY log_seq ORDER BY file_name DESC, line_no DESC) AS rk FROM new_events
)
SELECT log_seq, user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type FROM activity
UNION ALL
SELECT log_seq, user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type FROM winners WHERE rk = 1"""


EXPORT_LOAD_REPORT_SQL = _CLASSIFY_SQL + """
, k AS (
  SELECT *, status = 'valid' AND log_seq IN (SELECT log_seq FROM activity) AS known FROM s
), r AS (
  SELECT *, CASE WHEN status = 'valid' AND NOT known
    THEN row_number() OVER (PARTITION BY status, known, log_seq ORDER BY file_name DESC, line_no DESC) END AS rk
  FROM k
)
SELECT file_name, count(*), count(*) FILTER (status IN ('header', 'blank')),
  count(*) FILTER (status IN ('field_count', 'bad_value', 'missing_log_seq')), count(*) FILTER (known),
  count(*) FILTER (rk > 1), count(*) FILTER (rk = 1)
FROM r GROUP BY file_name"""
