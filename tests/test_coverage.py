"""Critical links, new store sites, customers of any period and quotes beyond stock against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hopcart.operators.coverage import choose_sites, critical_links
from hopcart.plans import daily_customers, deliveries, planning
from hopcart.sources.tables import Tables
from tests.brute_force import adjacency, hops_from, rows, settled_sql, stored_links, table
from tests.oracle import assert_same


def reached(near: dict, stores: set[str]) -> set[str]:
    found = set()
    for store in stores:
        if store not in found:
            found |= hops_from(store, near).keys()
    return found


def lost_without(links: set[frozenset], stores: set[str], users: dict[str, int]) -> dict[tuple, tuple[int, int]]:
    out, served = {}, reached(adjacency(links), stores)
    for link in links:
        lost = served - reached(adjacency(links - {link}), stores)
        if any(users.get(v) for v in lost):
            out[tuple(sorted(link))] = sum(users.get(v, 0) for v in lost), len(lost)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_critical_links_of_random_graphs(spark, seed):
    rng = random.Random(seed)
    names = [f"v{i:02}" for i in range(40)]
    links = {frozenset(rng.sample(names, 2)) for _ in range(42)}
    stores, users = set(rng.sample(names, 3)), {v: rng.randrange(3) for v in names}
    both = [(a, b) for link in links for a, b in (sorted(link), sorted(link, reverse=True))]
    found = critical_links(spark.createDataFrame(both, "src string, dst string"), spark.createDataFrame([(s,) for s in stores], "id string"),
                           spark.createDataFrame(list(users.items()), "id string, users bigint"))
    assert {(r["src"], r["dst"]): tuple(r)[2:] for r in found.collect()} == lost_without(links, stores, users)


def homes(root: str) -> dict[str, int]:
    known, at, count = {r["id"] for r in table(root, "neighborhood")}, defaultdict(set), defaultdict(int)
    for user in table(root, "users"):
        at[user["id"]].add(user["neighborhood_id"])
    for places in at.values():
        if len(places) == 1 and places <= known:
            count[next(iter(places))] += 1
    return count


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_critical_links(spark, request, folder):
    root = request.getfixturevalue(folder)
    known = {r["id"] for r in table(root, "neighborhood")}
    stores = {r["neighborhood_id"] for r in table(root, "store")} & known
    found = {(r["neighborhood_a"], r["neighborhood_b"]): (r["users"], r["neighborhoods"])
             for r in planning.critical_links(spark, root).collect()}
    assert found == lost_without(stored_links(root), stores, homes(root))


def greedy(reach: dict[str, set[str]], users: dict[str, int]) -> list[tuple]:
    left, out = {p for places in reach.values() for p in places}, []
    while left:
        gain, site = min((-sum(users[p] for p in places & left), site) for site, places in reach.items())
        left -= reach[site]
        out.append((len(out) + 1, site, -gain, sum(users[p] for p in left)))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_sites_are_chosen_as_one_by_one(spark, seed):
    rng = random.Random(seed)
    users = {f"p{i}": rng.randrange(1, 6) for i in range(30)}
    reach = {f"s{i:02}": set(rng.sample(sorted(users), rng.randrange(1, 6))) for i in range(25)}
    found = choose_sites(spark.createDataFrame([(s, p, users[p]) for s, places in reach.items() for p in places],
                                               "site string, place string, users bigint"))
    assert sorted(map(tuple, found.collect())) == greedy(reach, users)


def test_new_store_sites(spark, sf001):
    near, users = adjacency(stored_links(sf001)), homes(sf001)
    known = {r["id"] for r in table(sf001, "neighborhood")}
    covered = {v for r in table(sf001, "store") if r["neighborhood_id"] in known for v in (r["neighborhood_id"], *near[r["neighborhood_id"]])}
    reach = {v: {p for p in (v, *near[v]) if users.get(p) and p not in covered} for v in known}
    assert sorted(map(tuple, planning.new_store_sites(spark, sf001).collect())) == greedy(reach, users)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customers_of_any_period(spark, request, tmp_path, folder):
    root, out = request.getfixturevalue(folder), str(tmp_path)
    sql = settled_sql("""
    SELECT d.id_store, d.day, p.days, CAST(count(DISTINCT v.id_user) AS DOUBLE) AS customers_estimate
    FROM (SELECT DISTINCT id_store, CAST(date AS DATE) AS day FROM valid) d, (VALUES (1), (7), (28)) p(days), valid v
    WHERE v.id_store = d.id_store AND CAST(v.date AS DATE) BETWEEN d.day - p.days + 1 AND d.day GROUP BY ALL""")
    # half of the messages first, then all: late and repeated ones only add what is new
    messages = Tables(spark, root).order_message
    daily_customers.add_messages(messages.where(F.col("seq") % 2 == 0), f"{out}/daily-customers")
    assert_same(daily_customers.distinct_customers_any_period(spark, root, out), root, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quotes_beyond_stock(spark, request, folder):
    root = request.getfixturevalue(folder)
    found = deliveries.quotes_beyond_stock(spark, root)
    assert_same(found, root, deliveries.QUOTES_BEYOND_STOCK_SQL, ["seq"])
    assert found.count() > 0 or not rows(root, deliveries.QUOTES_BEYOND_STOCK_SQL)
