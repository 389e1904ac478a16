"""Connected components that take many rounds to find."""

from __future__ import annotations

import random

from hopcart.operators.graph import connected_components


def test_size_estimate_stays_small_over_many_rounds(spark):
    ids = [f"{i:03d}" for i in range(200)]
    random.Random(3).shuffle(ids)
    chains = [ids[:150], ids[150:199], ids[199:]]
    links = [pair for chain in chains for a, b in zip(chain, chain[1:]) for pair in ((a, b), (b, a))]
    found = connected_components(spark.createDataFrame([(i,) for i in ids], "id string"),
                                 spark.createDataFrame(links, "src string, dst string"))
    assert {r["id"]: r["component"] for r in found.collect()} == {i: min(chain) for chain in chains for i in chain}
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1_000_000
