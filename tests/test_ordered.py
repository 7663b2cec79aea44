"""Skew-safe positions and lags agree with a plain single-window computation."""

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fxlake.operators.features import lag_features
from fxlake.operators.ordered import ordered_positions


def _order():
    return [F.col("t").asc_nulls_first(), F.col("v").asc_nulls_first()]


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        k = rnd.choice(["A", "A", "A", "A", "B", "C", None])
        t = rnd.choice([None, 1, 2, 3, 3, 3, 4, 5, 6, 7, 8, 9, 10])
        v = rnd.choice([None, 1.0, 2.0, 2.0, float("nan"), 5.5, 0.0])
        rows.append((k, t, v))
    # a large group of identical rows, which must still be split correctly
    rows += [("A", 3, 2.0)] * 120
    return rows


def _bucket(width):
    """Buckets of some width along t; rows without t come first."""
    return F.coalesce(F.floor(F.col("t") / width), F.lit(-1))


def _norm(x):
    if x is None:
        return ("null",)
    if isinstance(x, float) and math.isnan(x):
        return ("nan",)
    return ("v", x)


def _key(r):
    return tuple(_norm(x) for x in r)


def test_positions_and_lags_match_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k string, t int, v double").repartition(5)
    got = ordered_positions(df, _order(), _bucket(3), ["k"], "pos", value="v", lags=["l1", "l2"])
    w = Window.partitionBy("k").orderBy(*_order())
    want = df.select(
        "*",
        F.row_number().over(w).cast("long").alias("pos"),
        F.lag("v", 1).over(w).alias("l1"),
        F.lag("v", 2).over(w).alias("l2"),
    )
    assert sorted(map(_key, got.collect())) == sorted(map(_key, want.collect()))


def test_positions_without_partition(spark):
    df = spark.createDataFrame([(i % 5, float(i)) for i in range(50)], "t int, v double")
    got = ordered_positions(df, [F.col("t"), F.col("v")], _bucket(2), position="p")
    rows = sorted(got.collect(), key=lambda r: r.p)
    assert [r.p for r in rows] == list(range(1, 51))
    assert [(r.t, r.v) for r in rows] == sorted((r.t, r.v) for r in rows)


def test_one_bucket_and_many_buckets_agree(spark):
    df = spark.createDataFrame(_rows(3, 200), "k string, t int, v double")
    a = ordered_positions(df, _order(), _bucket(1000), ["k"], "pos", value="v", lags=["l1", "l2"])
    b = ordered_positions(df, _order(), _bucket(1), ["k"], "pos", value="v", lags=["l1", "l2"])
    assert sorted(map(_key, a.collect())) == sorted(map(_key, b.collect()))


def test_crowded_buckets_agree(spark):
    df = spark.createDataFrame(_rows(5, 300), "k string, t int, v double")
    lags = ["l1", "l2", "l3"]
    some, none = (ordered_positions(df, _order(), _bucket(2), ["k"], "pos", value="v", lags=lags, crowded=n) for n in (40, 10**6))
    assert sorted(map(_key, some.collect())) == sorted(map(_key, none.collect()))


def test_places_within_buckets_change_nothing(spark):
    df = spark.createDataFrame(_rows(11, 300), "k string, t int, v double")
    within = F.coalesce(F.col("t").cast("long"), F.lit(0))
    lags = ["l1", "l2", "l3"]
    w = Window.partitionBy("k").orderBy(*_order())
    want = df.select("*", F.row_number().over(w).alias("pos"), *[F.lag("v", i).over(w).alias(f"l{i}") for i in (1, 2, 3)])
    want = sorted(map(_key, want.collect()))
    for width, crowded in ((4, 10**6), (4, 40), (1000, 10**6)):
        got = ordered_positions(df, _order(), _bucket(width), ["k"], "pos", value="v", lags=lags, crowded=crowded, within=within)
        assert sorted(map(_key, got.collect())) == want


def _shuffled_rows(plan):
    """Rows that all shuffles of a finished query wrote; one that is read again counts once."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _shuffled_rows(plan.plan())
    if kind == "ReusedExchangeExec":
        return 0
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(_shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_rows_are_shuffled_once(spark):
    df = spark.range(2000).selectExpr("'A' k", "cast(id as int) t", "cast(id as double) v")
    got = ordered_positions(df, _order(), _bucket(1000), ["k"], "pos", value="v", lags=["l1", "l2"])
    assert len(got.collect()) == 2000
    assert 2000 <= _shuffled_rows(got._jdf.queryExecution().executedPlan()) < 2100


def _inside(plan):
    """Plans below a node of a finished query, also those of stages and reused shuffles."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return [plan.executedPlan()]
    if kind.endswith("QueryStageExec"):
        return [plan.plan()]
    if kind == "ReusedExchangeExec":
        return [plan.child()]
    return [plan.children().apply(i) for i in range(plan.children().size())]


def _rows_into(plan):
    """Rows that a node got, as counted by the nearest node below that counts its own."""
    below = _inside(plan)[0]
    for name in ("shuffleRecordsWritten", "numOutputRows"):
        if below.metrics().contains(name):
            return below.metrics().apply(name).value()
    return _rows_into(below)


def _sorted_rows(plan):
    own = _rows_into(plan) if plan.getClass().getSimpleName() == "SortExec" else 0
    return own + sum(map(_sorted_rows, _inside(plan)))


def test_quotes_are_sorted_once(spark):
    quotes = spark.range(2000).selectExpr(
        "'USD' base", "if(id % 2 = 0, 'EUR', 'JPY') currency", "cast(id as double) rate", "'2025-01-01' event_date",
        "timestamp_seconds(1735700400 + id * 3) ingestion_time",
    )
    got = lag_features(quotes)
    assert len(got.collect()) == 1996
    assert 2000 <= _sorted_rows(got._jdf.queryExecution().executedPlan()) < 2200


def _kinds(plan):
    return {plan.getClass().getSimpleName()}.union(*map(_kinds, _inside(plan)))


def test_only_crowded_buckets_write_copies_out(spark):
    df = spark.range(2000).selectExpr("'A' k", "cast(id / 4 as int) t", "1.0D v")
    for crowded, written_out in ((10**6, False), (40, True)):
        got = ordered_positions(df, _order(), _bucket(100), ["k"], "pos", value="v", lags=["l1", "l2"], crowded=crowded)
        assert sorted(r.pos for r in got.collect()) == list(range(1, 2001))
        assert ("GenerateExec" in _kinds(got._jdf.queryExecution().executedPlan())) == written_out


def test_random_series_match_plain_window(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    row = st.tuples(
        st.sampled_from(["A", "B", None]),
        st.one_of(st.none(), st.integers(0, 5)),
        st.one_of(st.none(), st.sampled_from([0.0, 1.5, 2.0, float("nan")])),
    )

    @settings(max_examples=8, deadline=None)
    @given(st.lists(row, min_size=1, max_size=60), st.integers(1, 9))
    def check(rows, width):
        df = spark.createDataFrame(rows, "k string, t int, v double")
        got = ordered_positions(df, _order(), _bucket(width), ["k"], "pos", value="v", lags=["l1", "l2"])
        w = Window.partitionBy("k").orderBy(*_order())
        want = df.select(
            "*",
            F.row_number().over(w).cast("long").alias("pos"),
            F.lag("v", 1).over(w).alias("l1"),
            F.lag("v", 2).over(w).alias("l2"),
        )
        assert sorted(map(_key, got.collect())) == sorted(map(_key, want.collect()))

    check()
