"""Estimates, samples and models checked by their bounds, by brute force or on held-out rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hopcart.functions.pricing import is_finite
from hopcart.plans import estimates, models, quoting
from hopcart.sources.messages import first_deliveries, valid_messages
from hopcart.sources.tables import Tables


def test_distinct_customers_within_bounds(spark, sf001):
    got = {r.id_store: r for r in estimates.approx_distinct_customers_by_store(spark, sf001).collect()}
    msgs = valid_messages(Tables(spark, sf001).order_message)
    exact = {r.id_store: (r.m, r.c) for r in msgs.groupBy("id_store").agg(
        F.count(F.lit(1)).alias("m"), F.count_distinct("id_user").alias("c")).collect()}
    assert set(got) == set(exact)
    for store, (m, c) in exact.items():
        est = got[store].customers_estimate
        assert got[store].messages == m
        assert abs(est - c) <= 0.05 * c
        if c < 100:
            assert est == c
        assert est <= m * 1.05


def test_price_quantiles_rank_error(spark, sf001):
    got = estimates.approx_price_quantiles_by_store(spark, sf001).collect()
    q = quoting.quote_orders(spark, sf001).where(is_finite("price")).select("id_store", "price").toPandas()
    for r in got:
        prices = np.sort(q[q.id_store == r.id_store].price.to_numpy())
        n = len(prices)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for quant, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = np.searchsorted(prices, v, side="left") + 1
            hi = np.searchsorted(prices, v, side="right")
            target = math.ceil(quant * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_audit_sample_is_reproducible_and_sized(spark, sf001):
    a = estimates.store_audit_sample(spark, sf001, fraction=0.05, seed=3)
    b = estimates.store_audit_sample(spark, sf001, fraction=0.05, seed=3)
    rows_a = sorted(r.seq for r in a.collect())
    assert rows_a == sorted(r.seq for r in b.collect())
    assert len(rows_a) == len(set(rows_a))
    per_store = {r.id_store: r["count"] for r in quoting.quote_orders(spark, sf001).groupBy("id_store").count().collect()}
    drawn = {r.id_store: r["count"] for r in a.groupBy("id_store").count().collect()}
    for store, n in per_store.items():
        k = drawn.get(store, 0)
        assert abs(k - 0.05 * n) <= 3 * math.sqrt(0.05 * n) + 1
    other = sorted(r.seq for r in estimates.store_audit_sample(spark, sf001, fraction=0.05, seed=4).collect())
    assert other != rows_a


def test_approval_model_beats_share_baseline(spark, sf001):
    scored = models.approval_model(spark, sf001).toPandas()
    assert len(scored) > 0 and scored.p_approve.between(0, 1).all()
    test_share = scored.label.mean()
    eps = 1e-12
    p = scored.p_approve.clip(eps, 1 - eps)
    loss = -(scored.label * np.log(p) + (1 - scored.label) * np.log(1 - p)).mean()
    # the best constant guess on the held-out rows (no constant, the training share
    # included, does better)
    base = min(max(float(test_share), eps), 1 - eps)
    baseline = -(test_share * math.log(base) + (1 - test_share) * math.log(1 - base))
    assert loss <= baseline + 0.01
    assert abs(p.mean() - test_share) <= 0.03


def test_demand_forecast_on_held_out_week(spark, sf001):
    orders = first_deliveries(Tables(spark, sf001).order_message).select(
        "id_product", "id_store", F.to_date("date").alias("day"), "quantity")
    last = orders.agg(F.max("day")).first()[0]
    import datetime as dt

    cutoff = last - dt.timedelta(days=7)
    fc = models.demand_forecast(spark, sf001, horizon_days=7, history_days=14, as_of=cutoff)
    actual = (orders.where((F.col("day") > F.lit(cutoff)) & (F.col("day") <= F.lit(last)))
              .groupBy("id_product", "id_store").agg(F.sum("quantity").alias("actual")))
    per_pair = fc.groupBy("id_product", "id_store").agg(F.sum("forecast_units").alias("forecast"))
    both = per_pair.join(actual, ["id_product", "id_store"], "full").fillna(0).toPandas()
    total_f, total_a = both.forecast.sum(), both.actual.sum()
    assert abs(total_f - total_a) <= 0.25 * total_a
    mae = (both.forecast - both.actual).abs().mean()
    assert mae < both.actual.abs().mean()  # better than forecasting nothing


def test_anomaly_quantity_scores_match_brute_force(spark, tiny):
    got = models.order_anomaly_scores(spark, tiny).select("seq", "z_quantity").toPandas().set_index("seq")
    q = quoting.quote_orders(spark, tiny).select("seq", "id_product", "quantity").toPandas()
    for _, grp in q.groupby("id_product"):
        vals = np.sort(grp.quantity.to_numpy(dtype=float))
        med = vals[math.ceil(len(vals) / 2) - 1]
        dev = np.sort(np.abs(grp.quantity.to_numpy(dtype=float) - med))
        mad = dev[math.ceil(len(dev) / 2) - 1]
        scale = max(mad * 1.4826, 1e-9)
        for seq, x in zip(grp.seq, grp.quantity):
            assert got.loc[seq, "z_quantity"] == pytest.approx(abs(x - med) / scale)


def test_customer_segments_cover_every_customer(spark, tiny):
    seg = models.customer_segments(spark, tiny, k=3, seed=11)
    rows = seg.collect()
    customers = first_deliveries(Tables(spark, tiny).order_message).select("id_user").distinct().count()
    assert len(rows) == customers == len({r.id_user for r in rows})
    assert {r.segment for r in rows} <= {0, 1, 2}
    again = {r.id_user: r.segment for r in models.customer_segments(spark, tiny, k=3, seed=11).collect()}
    assert again == {r.id_user: r.segment for r in rows}
