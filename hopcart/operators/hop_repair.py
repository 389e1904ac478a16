"""Keeps a stored table of hop counts right when links close or open, without searching the graph again.

Only pairs (vertex, landmark) that a changed link can reach are looked at.  A vertex keeps its hop
count as long as some neighbour one hop nearer to the landmark keeps its own; where the last such
neighbour is lost, the loss passes on to the vertices behind it.  What was lost, and what new links
bring nearer, then takes the best offer of its neighbours until no offer is better.

Landmarks are repaired in many tasks at once, each with the stored rows of its own landmarks and all links.
Beyond ``TASK_ROWS`` links, Spark joins do the same in rounds.  Each is written out, so its size is known: Spark
broadcasts the few pairs in question to the stored table while they are few, and shuffles them beyond that.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopcart.operators import graph
from hopcart.operators.local_search import FAR, Graph, numbers
from hopcart.session import written

PAIR = ["id", "landmark"]


def _lost(hops: DataFrame, removed: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs that no longer have a route as short as their stored hop count."""
    def level(end: str, name: str) -> DataFrame:
        return hops.select(F.col("id").alias(end), "landmark", F.col("hops").alias(name))

    suspects = (removed.join(level("src", "near"), "src").join(level("dst", "hops"), ["dst", "landmark"])
                .where("hops = near + 1").select(F.col("dst").alias("id"), "landmark", "hops").distinct())
    rounds = [hops.select(*PAIR).limit(0)]
    while True:
        gone = reduce(DataFrame.unionByName, rounds).select(F.col("id").alias("dst"), "landmark", F.lit(True).alias("gone"))
        around = written(
            suspects.join(links.withColumnRenamed("src", "id"), "id", "left").join(level("dst", "near"), ["dst", "landmark"], "left")
            .join(gone, ["dst", "landmark"], "left"), "hop-suspects")
        holds = F.coalesce((F.col("near") == F.col("hops") - 1) & F.col("gone").isNull(), F.lit(False))
        lost = written(around.groupBy(*PAIR).agg(F.max(holds).alias("held")).where("not held").select(*PAIR), "hops-lost")
        if lost.isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        rounds.append(lost)
        suspects = (around.where("near = hops + 1").join(lost, PAIR, "left_semi")
                    .select(F.col("dst").alias("id"), "landmark", F.col("near").alias("hops")).distinct())


def _offers(known: DataFrame, links: DataFrame) -> DataFrame:
    """What the neighbours of ``known`` pairs could have: one hop more."""
    return known.join(links, known["id"] == links["src"]).select(
        F.col("dst").alias("id"), "landmark", (F.col("hops") + 1).alias("offer"))


def _without_support(links: Graph, hops: np.ndarray, suspects: np.ndarray) -> np.ndarray:
    """The pairs that lose their last neighbour one hop nearer, starting with those in ``suspects``."""
    gone = np.zeros(len(hops), bool)
    while len(suspects):
        of, near, _ = links.around(suspects)
        held = np.zeros(len(suspects), bool)
        held[of[(hops[near] == hops[suspects][of] - 1) & ~gone[near]]] = True
        lost = suspects[~held]
        gone[lost] = True
        of, behind, _ = links.around(lost)
        suspects = np.unique(behind[(hops[behind] == hops[lost][of] + 1) & ~gone[behind]])
    return np.flatnonzero(gone)


def _repair(stored: pa.Table, changes: pa.Table) -> pa.Table:
    """What changes for some landmarks.  ``changes`` has all links, with the sides (before, after) that have them."""
    landmarks = pc.unique(stored["landmark"])
    vertices = pc.unique(pa.chunked_array([*stored["id"].chunks, *changes["src"].chunks, *changes["dst"].chunks], pa.string()))
    src, dst = numbers(changes["src"], vertices), numbers(changes["dst"], vertices)
    was, stays = (changes[side].to_numpy().astype(bool) for side in ("before", "after"))
    links = Graph(src[stays], dst[stays], np.ones(stays.sum(), np.int64), len(vertices))
    every = np.arange(len(landmarks))[:, None] * len(vertices)

    hops = np.full(len(landmarks) * len(vertices), FAR)
    hops[numbers(stored["landmark"], landmarks) * len(vertices) + numbers(stored["id"], vertices)] = stored["hops"].to_numpy()
    near, behind = ((every + end[was & ~stays]).ravel() for end in (src, dst))
    lost = _without_support(links, hops, np.unique(behind[(hops[near] < FAR) & (hops[behind] == hops[near] + 1)]))
    now = hops.copy()
    now[lost] = FAR
    moving = np.unique(np.r_[links.around(lost)[1], (every + src[stays & ~was]).ravel()])
    links.shorten(now, moving[now[moving] < FAR])

    changed = np.flatnonzero(now != hops)
    at = changed // max(len(vertices), 1)
    return pa.table({
        "id": vertices.take(pa.array(changed - at * len(vertices))), "landmark": landmarks.take(pa.array(at)),
        **{name: pa.array(side[changed].clip(max=2**31 - 1).astype(np.int32), mask=side[changed] == FAR)
           for name, side in (("hops_before", hops), ("hops_after", now))}})


def changed_hops(hops: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """(id, landmark, hops_before, hops_after) of every pair whose hop count changes.

    ``hops`` (id, landmark, hops) holds the hop counts over the links ``before``; both link tables
    have the columns (src, dst), both ways round.  A side is null when there is no route.
    """
    sides = [links.select("src", "dst", F.lit(name == "before").alias("before"), F.lit(name == "after").alias("after"))
             for name, links in (("before", before), ("after", after))]
    links = written(sides[0].unionByName(sides[1]).groupBy("src", "dst").agg(
        F.max("before").alias("before"), F.max("after").alias("after")), "links-of-both-sides")
    if links.count() > graph.TASK_ROWS:
        return _changed_in_rounds(hops, before, after)
    shares = max(2 * hops.sparkSession.sparkContext.defaultParallelism, hops.count() // graph.TASK_ROWS)
    stored, links = graph.dealt_out(hops.select(*PAIR, "hops"), "landmark", links, shares)
    return stored.groupBy("share").cogroup(links.groupBy("share")).applyInArrow(
        _repair, "id string, landmark string, hops_before int, hops_after int")


def _changed_in_rounds(hops: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``changed_hops`` over links that no single task should hold."""
    removed = written(before.join(after, ["src", "dst"], "left_anti"), "links-removed")
    added = written(after.join(before, ["src", "dst"], "left_anti"), "links-added")
    lost = hops.select(*PAIR).limit(0)
    if not removed.isEmpty():
        lost = written(_lost(hops, removed, after), "hops-lost")
    elif added.isEmpty():
        return lost.select(*PAIR, *[F.lit(None).cast("int").alias(side) for side in ("hops_before", "hops_after")])
    known = hops.join(lost, PAIR, "left_anti")

    beside_lost = lost.join(after.withColumnRenamed("src", "id"), "id").join(
        known.select(F.col("id").alias("dst"), "landmark", "hops"), ["dst", "landmark"]).select(
        *PAIR, (F.col("hops") + 1).alias("offer"))
    offers = beside_lost.unionByName(_offers(known, added))
    better = hops.select(*PAIR, "hops", F.lit(True).alias("fresh")).limit(0)
    while True:
        now = F.least("held", "stored")
        met = (offers.withColumn("held", F.lit(None).cast("int"))
               .unionByName(better.select(*PAIR, F.lit(None).cast("int").alias("offer"), F.col("hops").alias("held")))
               .groupBy(*PAIR).agg(F.min("offer").alias("offer"), F.min("held").alias("held")))
        better = written(
            met.join(known.withColumnRenamed("hops", "stored"), PAIR, "left")
            .withColumn("fresh", F.col("offer").isNotNull() & (now.isNull() | (F.col("offer") < now)))
            .where("fresh or held is not null").select(*PAIR, F.least("offer", "held").alias("hops"), "fresh"), "hops-found")
        fresh = better.where("fresh")
        if fresh.isEmpty():
            break
        offers = _offers(fresh, after)

    touched = lost.unionByName(better.select(*PAIR)).distinct()
    return (touched.join(hops.withColumnRenamed("hops", "hops_before"), PAIR, "left")
            .join(better.select(*PAIR, F.col("hops").alias("hops_after")), PAIR, "left")
            .where(~F.col("hops_before").eqNullSafe(F.col("hops_after"))))
