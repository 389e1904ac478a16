"""Link load, rerouting, price history and baskets against brute force."""

from __future__ import annotations

import math
from collections import defaultdict
from operator import itemgetter

import pyarrow as pa
import pytest

from hopcart.operators import graph
from hopcart.operators.graph import link_load
from hopcart.plans import baskets, deliveries, price_history, quoting
from tests.brute_force import adjacency, hops_from, rows, settled_sql, stored_links, table
from tests.oracle import assert_same

ORDERS = """
SELECT r.*, h.hops AS links FROM resolved r JOIN orders o USING (seq)
LEFT JOIN hops h ON h.id = r.user_neighborhood AND h.landmark = r.store_neighborhood WHERE reason IS NULL
"""


@pytest.fixture(params=["tiny", "odd"])
def root(request) -> str:
    return request.getfixturevalue(request.param)


def same(a: float | None, b: float | None) -> bool:
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))


def test_products_bought_together(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(baskets.products_bought_together(spark, folder), folder, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_large_baskets_are_cut(spark):
    products = [f"p{i:03}" for i in range(60)]
    items = spark.createDataFrame([("x", p) for p in products] + [("y", p) for p in products[:3]],
                                  "basket string, id_product string")
    found = {(r["product_a"], r["product_b"]): r["baskets"] for r in baskets.pair_counts(items, part_items=7).collect()}
    assert found == {(a, b): 2 if b < "p003" else 1 for a in products for b in products if a < b}


@pytest.mark.parametrize("task_links", [1_000_000, 1])
def test_link_load_splits_between_routes(spark, monkeypatch, task_links):
    monkeypatch.setattr(graph, "TASK_ROWS", task_links)
    # two routes a-b-d and a-c-d, then d-e; f stands alone
    links = [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e")]
    both = spark.createDataFrame(links + [(b, a) for a, b in links], "src string, dst string")
    trips = spark.createDataFrame([("e", "a", 4.0), ("b", "a", 1.0), ("a", "a", 9.0), ("f", "a", 9.0)],
                                  "id string, landmark string, n double")
    assert {(r["src"], r["dst"]): r["n"] for r in link_load(both, trips, ["n"]).collect()} == {
        ("d", "e"): 4.0, ("b", "d"): 2.0, ("c", "d"): 2.0, ("a", "b"): 3.0, ("a", "c"): 2.0}


def test_link_load_of_long_routes_takes_few_jobs(spark):
    chain = [(f"{i:03}", f"{i + 1:03}") for i in range(60)]
    both = spark.createDataFrame(chain + [(b, a) for a, b in chain], "src string, dst string")
    trips = spark.createDataFrame([("060", "000", 2.0), ("030", "000", 0.0)], "id string, landmark string, n double")
    spark.sparkContext.setJobGroup("load", "load")
    found = {(r["src"], r["dst"]): r["n"] for r in link_load(both, trips, ["n"]).collect()}
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == dict.fromkeys(chain, 2.0)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("load")) < 30


def test_delivery_link_load(spark, root):
    near = adjacency(stored_links(root))
    orders = {r["id"]: r for r in rows(root, settled_sql(ORDERS))}
    crossed, travelled = defaultdict(lambda: [0.0, 0.0]), 0
    for attempt in rows(root, settled_sql("SELECT order_id FROM settled WHERE outcome = 'fulfilled' AND quantity >= 1")):
        order = orders.get(attempt["order_id"])
        if order is None or order["links"] is None:
            continue
        travelled += order["links"]
        start, end = order["store_neighborhood"], order["user_neighborhood"]
        there, back = hops_from(start, near), hops_from(end, near)
        on_route = sorted((v for v in there if there[v] + back[v] == there[end]), key=there.get)
        ways = {end: 1}
        for v in reversed(on_route[:-1]):
            ways[v] = sum(ways[u] for u in near[v] if u in ways and there[u] == there[v] + 1)
        share = {start: 1.0}
        for v in on_route:
            for u in near[v]:
                if u in ways and there[u] == there[v] + 1:
                    part = share[v] * ways[u] / ways[v]
                    share[u] = share.get(u, 0.0) + part
                    crossed[min(u, v), max(u, v)][0] += part
                    crossed[min(u, v), max(u, v)][1] += part * (order["weight"] or 0) * order["quantity"]
    found = {(r["neighborhood_a"], r["neighborhood_b"]): r for r in deliveries.delivery_link_load(spark, root).collect()}
    assert set(found) == set(crossed)
    assert all(same(found[k]["deliveries"], n) and same(found[k]["kilograms"], kg) for k, (n, kg) in crossed.items())
    assert math.isclose(sum(r["deliveries"] for r in found.values()), travelled)


def test_reroute_unfilled_orders(spark, root, tmp_path):
    near = adjacency(stored_links(root))
    known = {r["id"] for r in table(root, "neighborhood")}
    stores = [r for r in table(root, "store") if r["neighborhood_id"] in known]
    orders = {r["id"]: r for r in rows(root, settled_sql(ORDERS))}
    left = {(r["id_product"], r["id_store"]): r["quantity"] for r in rows(root, settled_sql("SELECT * FROM closing"))}
    attempts = rows(root, settled_sql("SELECT * FROM settled WHERE outcome <> 'skipped' ORDER BY decided_at, seq"))
    filled = {a["order_id"] for a in attempts if a["outcome"] == "fulfilled"}
    expected, hops = {}, {}
    for a in attempts:
        order = orders.get(a["order_id"])
        if a["order_id"] in filled or order is None or order["quantity"] < 1:
            continue
        filled.add(a["order_id"])
        q, home = order["quantity"], order["user_neighborhood"]
        there = hops.setdefault(home, hops_from(home, near))
        offers = []
        for s in stores:
            factors = order["unit_price"], order["weight"], s["weight_fee"], there.get(s["neighborhood_id"])
            if s["id"] != order["id_store"] and None not in factors and left.get((order["id_product"], s["id"]), 0) >= q:
                offers.append((factors[0] * q + factors[1] * q * factors[2] * factors[3], s["id"]))
        price, store = min(offers, default=(None, None))
        if store:
            left[order["id_product"], store] -= q
        expected[a["seq"]] = (order["id"], order["id_product"], q, order["id_store"], store, price)
    found = deliveries.reroute_unfilled_orders(spark, root, str(tmp_path)).collect()
    assert {r["seq"]: tuple(r[c] for c in ("order_id", "id_product", "quantity", "old_store", "new_store", "new_price"))
            for r in found} == expected
    assert any(r["new_store"] for r in found)
    stock = spark.read.parquet(f"{tmp_path}/stock.parquet").collect()
    assert {(r["id_product"], r["id_store"]): r["quantity"] for r in stock} == left


def test_quote_price_drift(spark, root):
    links = stored_links(root)
    known = {r["id"] for r in table(root, "neighborhood")}
    link_changes = sorted(table(root, "link_change"), key=itemgetter("valid_from", "seq"))
    fee_changes = sorted(table(root, "fee_change"), key=itemgetter("valid_from", "seq"))
    hops: dict = {}

    def unit_price(o: dict, day) -> float | None:
        fee, usable = o["weight_fee"], dict.fromkeys(links, True)
        for c in fee_changes:
            if day and c["valid_from"] <= day and c["id_store"] == o["id_store"]:
                fee = c["weight_fee"]
        home = o["user_neighborhood"]
        if (day, home) not in hops:
            for c in link_changes:
                ends = frozenset((c["neighborhood1_id"], c["neighborhood2_id"]))
                if day and c["valid_from"] <= day and len(ends) == 2 and known.issuperset(ends):
                    usable[ends] = c["is_open"]
            hops[day, home] = hops_from(home, adjacency({e for e, is_open in usable.items() if is_open}))
        far = hops[day, home].get(o["store_neighborhood"], math.inf)
        if None in (o["unit_price"], o["weight"], fee):
            return None
        price = o["unit_price"] + o["weight"] * fee * far
        return price if math.isfinite(price) else None

    groups = defaultdict(list)
    for o in rows(root, settled_sql(ORDERS)):
        groups[o["id_product"], o["id_store"], o["date"].date()].append((unit_price(o, o["date"].date()), unit_price(o, None)))
    previous, expected = {}, {}
    for key in sorted(groups):
        good = [p for p in groups[key] if None not in p]
        means = [sum(p[i] for p in good) / len(good) if good else None for i in (0, 1)]
        expected[key] = len(groups[key]), len(groups[key]) - len(good), *means, previous.get(key[:2])
        previous[key[:2]] = means[0]
    found = {(r["id_product"], r["id_store"], r["day"]): tuple(r)[3:] for r in price_history.quote_price_drift(spark, root).collect()}
    assert set(found) == set(expected)
    assert all(same(a, b) for k in expected for a, b in zip(found[k], expected[k], strict=True))
    assert any(not same(r[2], r[3]) for r in found.values())


def test_orders_are_served_without_a_list_of_offers_each():
    """A product's stores and the hops to them come once, however many orders follow."""
    types = pa.schema([
        ("seq", pa.int64()), ("id_store", pa.string()), ("quantity", pa.int64()), ("user_neighborhood", pa.string()),
        ("unit_price", pa.float64()), ("weight", pa.float64()), ("hops", pa.list_(pa.float32())),
        ("shelf", pa.list_(pa.struct([("id_store", pa.string()), ("stock", pa.int64()), ("weight_fee", pa.float64())])))])
    shelf = [{"id_store": s, "stock": n, "weight_fee": 1.0} for s, n in (("a", 9), ("b", 3), ("c", 2), ("d", 9))]
    order = {"id_store": "a", "user_neighborhood": "x", "unit_price": 10.0, "weight": 1.0}
    sent = [{"shelf": shelf}, {"user_neighborhood": "x", "hops": [0.0, 2.0, 2.0, math.inf]},
            *[order | {"seq": i, "quantity": q} for i, q in enumerate((2, 2, 2, 1, 1))], order | {"seq": 5, "quantity": 1, "id_store": "z"}]
    batches = [pa.RecordBatch.from_pylist(part, types) for part in (sent[:3], sent[3:])]
    served = [tuple(r.values()) for b in deliveries._serve(batches) for r in b.to_pylist()]
    assert served == [(0, "b", 24.0), (1, "c", 24.0), (3, "b", 12.0), (5, "a", 10.0)]


def test_only_quotes_that_stock_may_not_have_covered_are_followed(spark, tiny, monkeypatch):
    followed, stock_at = [], deliveries.stock_at

    def counted(moments, attempts):
        followed.append(moments.count())
        return stock_at(moments, attempts)

    monkeypatch.setattr(deliveries, "stock_at", counted)
    found = deliveries.quotes_beyond_stock(spark, tiny).count()
    assert 0 < found <= followed[0] < quoting.quote_orders(spark, tiny).count() / 2
