"""Sketch-based distinct counts stay within their error bound, are exact for
small pairs, and are null exactly where the exact count is null."""

from pyspark.sql import functions as F

from table_checks import sf_dir
from rebuy import schemas
from rebuy.operators.aggregates import approx_pair_distinct_counts, pair_activity_features
from rebuy.sources.tables import read_table


def test_estimates_within_bound(spark):
    activity = read_table(spark, sf_dir("sf0.01"), "activity")
    exact = pair_activity_features(activity)
    approx = approx_pair_distinct_counts(activity)
    joined = exact.join(approx.select("user_id", "merchant_id", *[F.col(c).alias(f"a_{c}") for c in schemas.DISTINCT_FEATURES]),
                        ["user_id", "merchant_id"], "full")
    rows = joined.collect()
    assert len(rows) == exact.count()
    for r in rows:
        for c in schemas.DISTINCT_FEATURES:
            e, a = r[c], r[f"a_{c}"]
            assert (e is None) == (a is None)
            if e is not None:
                if e <= 10:
                    assert a == e
                assert abs(a - e) <= 0.05 * e


def test_large_pair_is_estimated_closely(spark):
    n = 60000
    df = spark.range(n).select(
        F.lit(1).cast("long").alias("user_id"), F.lit(2).cast("long").alias("seller_id"),
        F.col("id").alias("item_id"), (F.col("id") % 7).alias("cat_id"), F.lit(1101).alias("time_stamp"),
    )
    r = approx_pair_distinct_counts(df).first()
    assert abs(r["unique_item_ids"] - n) <= 0.05 * n
    assert r["categories"] == 7 and r["browse_days"] == 1
