"""Properties of the forward fill, the splits and the folds, checked against
brute-force versions on small tables built here, odd rows included."""

import math
import random

import pytest
from pyspark.sql import functions as F

from rebuy.operators.fill import forward_fill
from rebuy.operators.splits import holdout_split, stacking_split, stratified_folds


def _brute_ffill(rows, cols):
    last = {c: None for c in cols}
    out = []
    for r in sorted(rows, key=lambda r: r["seq"]):
        filled = dict(r)
        for c in cols:
            if r[c] is None:
                filled[c] = last[c]
            else:
                last[c] = r[c]
        out.append(filled)
    return out


@pytest.fixture(scope="module")
def gappy(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(1, 2001):
        # Long runs of nulls that cross many buckets, a column that is almost
        # all null, and leading nulls.
        a = None if (seq < 40 or 300 <= seq < 900 or rng.random() < 0.3) else rng.randint(0, 9)
        b = rng.randint(0, 5) if seq in (1500, 1777) else None
        c = None if rng.random() < 0.5 else rng.random()
        rows.append({"seq": seq * 3, "a": a, "b": b, "c": c})
    df = spark.createDataFrame(rows, "seq long, a int, b int, c double")
    return df, rows


@pytest.mark.parametrize("n_buckets", [1, 7, 64])
def test_forward_fill_matches_brute_force(spark, gappy, n_buckets):
    df, rows = gappy
    got = forward_fill(df.repartition(5), "seq", ["a", "b", "c"], n_buckets=n_buckets)
    want = _brute_ffill(rows, ["a", "b", "c"])
    got_rows = sorted((r["seq"], r["a"], r["b"], r["c"]) for r in got.collect())
    assert got_rows == [(w["seq"], w["a"], w["b"], w["c"]) for w in want]


def test_forward_fill_is_idempotent(spark, gappy):
    df, _ = gappy
    once = forward_fill(df, "seq", ["a", "b", "c"], n_buckets=9)
    twice = forward_fill(once, "seq", ["a", "b", "c"], n_buckets=4)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_forward_fill_ties_are_neighbours(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (2, None), (3, None)], "seq long, v int")
    got = sorted(tuple(r) for r in forward_fill(df, "seq", ["v"], n_buckets=3).collect())
    assert got == [(1, 5), (2, 5), (2, 5), (3, 5)]


def test_forward_fill_empty(spark):
    df = spark.createDataFrame([], "seq long, v int")
    assert forward_fill(df, "seq", ["v"]).count() == 0


@pytest.fixture(scope="module")
def pairs(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(1, 50), rng.randint(1, 5), int(rng.random() < 0.3)) for i in range(1, 1001)]
    # Repeated (user, merchant) pairs under different pair_seq.
    rows += [(2000 + i, r[1], r[2], 1 - r[3]) for i, r in enumerate(rows[:20])]
    return spark.createDataFrame(rows, "pair_seq long, user_id long, merchant_id long, label int")


KEYS = ["pair_seq", "user_id", "merchant_id"]


@pytest.mark.parametrize("fraction", [0.55, 0.2, 0.5])
def test_holdout_split_is_exact_and_stable(spark, pairs, fraction):
    n = pairs.count()
    a = {r["pair_seq"]: r["side"] for r in holdout_split(pairs, KEYS, fraction, 10).collect()}
    b = {r["pair_seq"]: r["side"] for r in holdout_split(pairs.repartition(7).orderBy(F.rand(1)), KEYS, fraction, 10).collect()}
    assert a == b
    assert len(a) == n
    assert sum(1 for s in a.values() if s == "test") == math.ceil(round(fraction * n, 9))
    other = {r["pair_seq"]: r["side"] for r in holdout_split(pairs, KEYS, fraction, 11).collect()}
    assert other != a


def test_holdout_split_uses_exact_decimal_sizes(spark):
    df = spark.range(1, 101).select(F.col("id").alias("pair_seq"))
    sides = holdout_split(df, ["pair_seq"], 0.55, 10).collect()
    assert sum(1 for r in sides if r["side"] == "test") == 55


def test_stacking_split_sizes(spark, pairs):
    n = pairs.count()
    sides = [r["side"] for r in stacking_split(pairs, KEYS).collect()]
    t = math.ceil(0.2 * n)
    m = n - t
    assert sides.count("test") == t
    assert sides.count("meta") == math.ceil(0.3 * m)
    assert sides.count("base") == m - math.ceil(0.3 * m)


def test_stratified_folds_are_balanced(spark, pairs):
    rows = stratified_folds(pairs.repartition(3), KEYS, k=3).collect()
    assert len({r["pair_seq"] for r in rows}) == pairs.count()
    for label in (0, 1):
        sizes = [sum(1 for r in rows if r["label"] == label and r["fold"] == f) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_forward_fill_spreads_a_large_group_of_copies(spark):
    # A third of the rows are copies of one event (equal in every column).
    rows = [(i, None if i % 3 else i) for i in range(1, 601)]
    rows += [(301, None)] * 300
    df = spark.createDataFrame(rows, "seq long, v long")
    got = forward_fill(df, "seq", ["v"], n_buckets=12)
    want = _brute_ffill([{"seq": s, "v": v} for s, v in rows], ["v"])
    assert sorted((r["seq"], r["v"]) for r in got.collect()) == sorted((w["seq"], w["v"]) for w in want)
    from rebuy.operators.fill import SUB, _bucketed
    staged = _bucketed(df, "seq", 12, 0.001)
    per_task = staged.groupBy("__fill_bucket", SUB).count().agg(F.max("count")).first()[0]
    assert per_task < 300
