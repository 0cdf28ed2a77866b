"""Distributed positions and peer statistics equal Spark's native windows, however the rows are split."""

import decimal

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from stationmaster.operators.ordering import key_stats, ntile, percent_rank, place_in_key, positions, ranked

ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(min_value=-3, max_value=6)), st.one_of(st.none(), st.integers(min_value=0, max_value=9))),
    min_size=1,
    max_size=60,
)


def _frame(spark, rows):
    data = [(i, None if k is None else decimal.Decimal(k) / 4, g) for i, (k, g) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, amount decimal(10,2), grp int")


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=7), descending=st.booleans())
def test_matches_native_windows(spark, rows, parts, descending):
    df = _frame(spark, rows)
    key = F.col("amount").desc_nulls_last() if descending else F.col("amount").asc_nulls_first()
    native = Window.orderBy(key)
    within = Window.partitionBy("amount").orderBy("id")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = {
        r.id: r
        for r in df.select(
            "id",
            F.row_number().over(Window.orderBy(key, F.col("id"))).alias("rn"),
            F.ntile(4).over(Window.orderBy(key, F.col("id"))).alias("tile"),
            F.rank().over(native).alias("rk"),
            F.dense_rank().over(native).alias("dr"),
            F.percent_rank().over(native).alias("pr"),
            F.cume_dist().over(native).alias("cd"),
            F.sum("grp").over(native.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("rs"),
            F.row_number().over(within).alias("place"),
            F.lag("grp").over(within).alias("before"),
            F.lead("grp").over(within).alias("after"),
            F.sum("grp").over(so_far).alias("sum_so_far"),
            F.max("grp").over(so_far).alias("max_so_far"),
        ).collect()
    }
    df = df.withColumn("same", F.col("grp"))
    far = {"grp": "sum", "same": "max"}
    x = ranked(df, "amount", [F.col("id").asc()], descending, sums=["grp"], beside=["grp"], so_far=far, parts=parts)
    got = x.select(
        "*",
        ntile(F.col("_pos"), F.col("_total"), 4).alias("tile"),
        percent_rank(F.col("_rank"), F.col("_total")).alias("pr"),
        (F.col("_through") / F.col("_total")).alias("cd"),
        place_in_key().alias("place"),
    )
    stats = {r.amount: r for r in key_stats(df, "amount", descending=descending, sums=["grp"], parts=parts).collect()}
    for r in got.collect():
        e = expected[r.id]
        assert (r._pos, r.tile, r._rank, r._dense, r._through_grp) == (e.rn, e.tile, e.rk, e.dr, e.rs)
        assert (r.place, r.prev_grp, r.next_grp) == (e.place, e.before, e.after)
        assert (r.so_far_grp, r.so_far_same) == (e.sum_so_far, e.max_so_far)
        peers = stats[r.amount]
        assert (peers._rank, peers._dense, peers._through, peers._through_grp) == (e.rk, e.dr, r._through, e.rs)
        assert abs(r.pr - e.pr) < 1e-12 and abs(r.cd - e.cd) < 1e-12


def test_running_sum_is_null_until_a_value(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, 5), (4, None)], "id long, v long")
    got = {r.id: r._cum_v for r in positions(df, [F.col("id").asc()], running=["v"], parts=3).collect()}
    assert got == {1: None, 2: None, 3: 5, 4: 5}


KEYED = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(min_value=0, max_value=2)), st.one_of(st.none(), st.integers(0, 50))),
    min_size=1,
    max_size=80,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=KEYED, parts=st.integers(min_value=2, max_value=9))
def test_carry_last_matches_native_window(spark, rows, parts):
    from stationmaster.operators.ordering import carry_last, stage

    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, k int, v int")
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    expected = {r.seq: r.lv for r in df.select("seq", F.last("v", ignorenulls=True).over(w).alias("lv")).collect()}
    staged = stage(df, [F.col("k").asc_nulls_first(), F.col("seq").asc()], parts=parts)
    got = {r.seq: r.lv for r in carry_last(staged, "k", {"lv": F.col("v")}).collect()}
    assert got == expected
