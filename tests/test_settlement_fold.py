"""The settlement fold against a brute-force sequential fold, and hand-worked cases."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopcart.operators.settlement import fold_run, in_parts, part_bounds, settle, stock_left

ATTEMPTS = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("order_id", T.StringType()),
    T.StructField("id_product", T.StringType()), T.StructField("id_store", T.StringType()),
    T.StructField("quantity", T.LongType()), T.StructField("state", T.StringType()),
    T.StructField("decided_at", T.TimestampNTZType()),
])
STOCK = T.StructType([
    T.StructField("id_product", T.StringType()), T.StructField("id_store", T.StringType()),
    T.StructField("quantity", T.LongType()),
])
T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def brute_force(rows, stock):
    """One row at a time in (decided_at, seq) order per pair, as a single serial worker would."""
    opening = {(p, s): q for p, s, q in stock}
    left = dict(opening)
    out = {}
    for seq, oid, p, s, q, state, at in sorted(rows, key=lambda r: (r[6], r[0])):
        if state != "Aprovado":
            out[seq] = (state, "skipped", None)
        elif (p, s) not in opening:
            out[seq] = ("Aprovado", "no_stock_row", None)
        elif left[(p, s)] >= q:
            left[(p, s)] -= q
            out[seq] = ("Aprovado", "fulfilled", left[(p, s)])
        else:
            out[seq] = ("Cancelado", "insufficient_stock", left[(p, s)])
    return out


def run(spark, rows, stock, **parts):
    got = settle(spark.createDataFrame(rows, ATTEMPTS), spark.createDataFrame(stock, STOCK), **parts).collect()
    return {r.seq: (r.state, r.outcome, r.remaining) for r in got}


decision = st.tuples(
    st.sampled_from(["p1", "p2", "p3"]),
    st.integers(min_value=-3, max_value=12),
    st.sampled_from(["Aprovado", "Aprovado", "Aprovado", "Reprovado", "aprovado", None]),
    st.integers(min_value=0, max_value=7200),
)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(decision, min_size=1, max_size=60), st.integers(min_value=-5, max_value=40),
       st.sampled_from([1, 60, 600, 3600]), st.sampled_from([1, 4, 10**6]))
def test_fold_equals_serial_worker(spark, decisions, opening, slot_seconds, part_rows):
    rows = [(i, f"o{i}", p, "s1", q, state, T0 + dt.timedelta(seconds=sec))
            for i, (p, q, state, sec) in enumerate(decisions)]
    # p3 has no stock row; p1 and p2 start from the drawn quantity
    stock = [("p1", "s1", opening), ("p2", "s1", opening // 2)]
    assert run(spark, rows, stock, part_rows=part_rows, slot_seconds=slot_seconds) == brute_force(rows, stock)


def test_long_history_of_one_pair_is_settled_in_parts(spark):
    import random

    draw = random.Random(3)
    rows = [(i, f"o{i}", "p1", "s1", draw.choice([*range(1, 11), -2, -9, 10**12 if i % 997 == 0 else 1]), "Aprovado",
             T0 + dt.timedelta(seconds=30 * i)) for i in range(6000)]
    stock = [("p1", "s1", 5000)]
    assert run(spark, rows, stock, part_rows=100, slot_seconds=600) == brute_force(rows, stock)
    attempts = spark.createDataFrame(rows, ATTEMPTS).withColumn("opening", F.lit(5000).cast("bigint"))
    parts = part_bounds(in_parts(attempts, part_rows=100, slot_seconds=600)).collect()
    assert max(p.attempts for p in parts) <= 120
    assert max(p.hi - p.lo for p in parts) <= 9  # the largest order that can succeed, less one


def test_very_large_orders_are_settled_in_one_stream(spark):
    import random

    draw = random.Random(4)
    rows = [(i, f"o{i}", f"p{i % 2}", "s1", draw.choice([5, 40, -30, 10**9 * (i % 2) + 7, 3 * 10**8]), "Aprovado",
             T0 + dt.timedelta(seconds=30 * i)) for i in range(2000)]
    stock = [("p0", "s1", 10**9), ("p1", "s1", 5 * 10**9)]
    assert run(spark, rows, stock, part_rows=50, slot_seconds=600) == brute_force(rows, stock)


def test_stock_left_for_many_starts():
    import numpy as np

    q = np.random.default_rng(8).integers(-3, 400, 500)
    starts = np.arange(0, 900)
    assert stock_left(q, starts).tolist() == [fold_run(q, int(v))[2] for v in starts]


def test_fold_kernel_on_long_alternating_history():
    import numpy as np

    rng = np.random.default_rng(5)
    q = rng.integers(-2, 11, size=20_000)
    remaining, ok, left = 37, [], []
    for x in q.tolist():
        if remaining >= x:
            remaining -= x
            ok.append(True)
        else:
            ok.append(False)
        left.append(remaining)
    got_ok, got_left, end = fold_run(q.astype(np.int64), 37)
    assert got_ok.tolist() == ok and got_left.tolist() == left and end == remaining


def test_hand_worked_settlement(spark):
    # ten units at store 010; s4 is an exact fit that a running sum would cancel
    at = [T0 + dt.timedelta(minutes=i) for i in range(6)]
    rows = [(1, "s1", "2000001", "010", 6, "Aprovado", at[0]),
            (2, "s2", "2000001", "010", 5, "Aprovado", at[1]),
            (3, "s3", "2000001", "010", 2, "Reprovado", at[2]),
            (4, "s4", "2000001", "010", 4, "Aprovado", at[3]),
            (5, "s5", "2000001", "010", 1, "Aprovado", at[4]),
            (6, "s6", "2000001", "011", 1, "Aprovado", at[5])]
    stock = [("2000001", "010", 10)]
    assert run(spark, rows, stock) == {
        1: ("Aprovado", "fulfilled", 4),
        2: ("Cancelado", "insufficient_stock", 4),
        3: ("Reprovado", "skipped", None),
        4: ("Aprovado", "fulfilled", 0),
        5: ("Cancelado", "insufficient_stock", 0),
        6: ("Aprovado", "no_stock_row", None),
    }
