"""Repaired hop counts against a search of every day's graph."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from hopcart.operators import graph
from hopcart.operators.hop_repair import changed_hops
from hopcart.plans.link_changes import hops_after_link_changes
from tests.brute_force import adjacency, hops_from, stored_links, table


def _hops(landmarks, links: set[frozenset]) -> dict[tuple[str, str], int]:
    near = adjacency(links)
    return {(at, landmark): n for landmark in landmarks for at, n in hops_from(landmark, near).items()}


def _differences(before: dict, after: dict) -> set[tuple]:
    return {(*pair, before.get(pair), after.get(pair)) for pair in before.keys() | after.keys()
            if before.get(pair) != after.get(pair)}


def _both_ways(spark, links: set[frozenset]):
    return spark.createDataFrame([e for a, b in map(sorted, links) for e in ((a, b), (b, a))], "src string, dst string")


def _random_graphs(seed: int, graphs: int) -> tuple[list[str], set[frozenset], set[frozenset]]:
    """Landmarks, links before and links after of many small graphs side by side."""
    pick = random.Random(seed)
    landmarks, before, after = [], set(), set()
    for g in range(graphs):
        size = pick.randint(2, 12)
        pairs = [frozenset((f"{g}-{i}", f"{g}-{j}")) for i in range(size) for j in range(i)]
        chain = [frozenset((f"{g}-{i}", f"{g}-{i + 1}")) for i in range(size - 1)]
        here = set(chain) | set(pick.sample(pairs, min(len(pairs), pick.randint(0, 4))))
        before |= here
        after |= (here - set(pick.sample(sorted(here, key=sorted), min(len(here), pick.randint(0, 3))))
                  | set(pick.sample(pairs, min(len(pairs), pick.randint(0, 2)))))
        landmarks += [f"{g}-0", f"{g}-{size - 1}"]
    return landmarks, before, after


@pytest.mark.parametrize("task_links", [1_000_000, 1])
def test_changed_hops_of_random_graphs(spark, monkeypatch, task_links):
    monkeypatch.setattr(graph, "TASK_ROWS", task_links)
    landmarks, before, after = _random_graphs(seed=1, graphs=100)
    old, new = _hops(landmarks, before), _hops(landmarks, after)
    stored = spark.createDataFrame([(*pair, n) for pair, n in old.items()], "id string, landmark string, hops int")
    found = changed_hops(stored, _both_ways(spark, before), _both_ways(spark, after)).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _differences(old, new)


def test_long_chains_are_repaired_with_few_jobs(spark):
    def chain(*cut: int) -> set[frozenset]:
        return {frozenset((f"{i:03}", f"{(i + 1) % 80:03}")) for i in range(80) if i not in cut}

    def jobs() -> int:
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup("repair"))

    old, new = _hops(["000"], chain(79)), _hops(["000"], chain(0))
    stored = spark.createDataFrame([(*pair, n) for pair, n in old.items()], "id string, landmark string, hops int")
    spark.sparkContext.setJobGroup("repair", "repair")
    found = changed_hops(stored, _both_ways(spark, chain(79)), _both_ways(spark, chain(0))).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {tuple(r) for r in found} == _differences(old, new)
    assert 0 < jobs() < 40


def test_nothing_changes_without_changed_links(spark):
    links = _both_ways(spark, {frozenset("ab")})
    stored = spark.createDataFrame([("a", "a", 0), ("b", "a", 1)], "id string, landmark string, hops int")
    assert changed_hops(stored, links, links).isEmpty()


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_each_day_and_the_stored_table(spark, request, tmp_path, tables):
    root, out = request.getfixturevalue(tables), str(tmp_path / "history")
    known = {r["id"] for r in table(root, "neighborhood")}
    landmarks = {r["neighborhood_id"] for r in table(root, "store")} & known
    usable = stored_links(root)
    entries = sorted(table(root, "link_change"), key=lambda c: (c["valid_from"], c["seq"]))
    days = sorted({c["valid_from"] for c in entries})
    states = [_hops(landmarks, usable)]
    for day in days:
        for c in entries:
            ends = frozenset((c["neighborhood1_id"], c["neighborhood2_id"]))
            if c["valid_from"] == day and len(ends) == 2 and ends <= known:
                usable = usable | {ends} if c["is_open"] else usable - {ends}
        states.append(_hops(landmarks, usable))
    expected = {(day, *row) for day, (a, b) in zip(days, pairwise(states), strict=True) for row in _differences(a, b)}
    assert expected

    found = hops_after_link_changes(spark, root, out)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    stored = spark.read.parquet(f"{out}/hops/{days[-1]}")
    assert {(r["id"], r["landmark"]): r["hops"] for r in stored.collect()} == states[-1]

    # a day that stopped before its hop table was complete is done again, finished days are not
    (tmp_path / "history" / "hops" / str(days[-1]) / "_SUCCESS").unlink()
    kept = (tmp_path / "history" / "hops" / str(days[0]) / "_SUCCESS").stat().st_mtime_ns
    again = hops_after_link_changes(spark, root, out)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(expected, key=repr)
    assert (tmp_path / "history" / "hops" / str(days[0]) / "_SUCCESS").stat().st_mtime_ns == kept
