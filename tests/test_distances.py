"""Searches from all landmarks at once: least distances against brute force, and how many tables they write."""

from __future__ import annotations

import os
import random

import pytest

from hopcart.operators import graph


def _both_ways(spark, links):
    return spark.createDataFrame([*links, *[(b, a, w) for a, b, w in links]], "src string, dst string, w bigint")


def _brute_force(links, landmarks):
    best = {(mark, mark): 0 for mark in landmarks}
    changed = True
    while changed:
        changed = False
        for a, b, w in [*links, *[(b, a, w) for a, b, w in links]]:
            for mark in landmarks:
                offer = best.get((a, mark), float("inf")) + w
                if offer < best.get((b, mark), float("inf")):
                    best[b, mark] = offer
                    changed = True
    return best


@pytest.mark.parametrize("broadcast_links", [1_000_000, 0])
def test_least_distances_equal_brute_force(spark, monkeypatch, broadcast_links):
    if not broadcast_links:
        monkeypatch.setattr(graph, "STEPS", 3)
        monkeypatch.setattr(graph, "TASK_ROWS", 1)
    rng = random.Random(5)
    chain = [(f"{i:02d}", f"{i + 1:02d}", rng.choice([0, 1, 2, 9])) for i in range(24)]
    across = [(f"{a:02d}", f"{b:02d}", rng.randint(0, 30)) for a, b in (rng.sample(range(25), 2) for _ in range(8))]
    links = [*chain, *across, ("far", "away", 4)]
    landmarks = ["00", "13", "away", "alone"]
    found = graph.landmark_route_distance(_both_ways(spark, links), spark.createDataFrame([(m,) for m in landmarks], "id string"))
    rows = [tuple(r) for r in found.select("id", "landmark", "route").collect()]
    assert len(rows) == len({r[:2] for r in rows})
    assert {r[:2]: r[2] for r in rows} == _brute_force(links, landmarks)


def test_long_routes_do_not_write_a_table_per_link(spark):
    def tables() -> int:
        root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return sum(any(name.startswith("part-") for name in files) for _, _, files in os.walk(root))

    length, before = 60, tables()
    chain = _both_ways(spark, [(f"{i:03d}", f"{i + 1:03d}", 3) for i in range(length)])
    found = graph.landmark_route_distance(chain, spark.createDataFrame([("000",)], "id string"))
    assert {r["id"]: r["route"] for r in found.collect()} == {f"{i:03d}": 3 * i for i in range(length + 1)}
    assert tables() - before < length / 3
