"""The neighborhood graph as two DataFrames, and the searches run over it.

Vertices are neighborhood ids.  Each stored link joins its two ends both ways;
its ``distance`` is a weight that hop counts ignore.  Links with an end that is
not a neighborhood id take no part in searches.

Distances are searched for landmark by landmark in many tasks at once, as long as the links fit
into a task.  All other searches, and those over more links, are iterative DataFrame jobs.  Every
round is cut from the lineage by writing it out under ``spark.checkpoint.dir``, so plans
stay small and a lost executor recomputes one round, not the whole search.
Rounds stop on an empty frontier; none is cut short by a round limit, so a long
chain is searched to its end.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopcart.operators.local_search import FAR, Graph, numbers
from hopcart.session import checkpoint_root, written

STEPS = 8  # links that a search goes further with each table it writes
TASK_ROWS = 1_000_000  # links that a task of a search holds at most, and pairs of vertex and landmark meant for it


def undirected_edges(neighbors: DataFrame) -> DataFrame:
    """Each stored link in both directions with its distance (UNION ALL: repeats,
    self-links, unknown ends and null distances are kept)."""
    forward = neighbors.select(F.col("neighborhood1_id").alias("src"), F.col("neighborhood2_id").alias("dst"),
                               "distance")
    backward = neighbors.select(F.col("neighborhood2_id").alias("src"), F.col("neighborhood1_id").alias("dst"),
                                "distance")
    return forward.unionByName(backward)


def vertex_ids(neighborhood: DataFrame) -> DataFrame:
    return neighborhood.select("id").where(F.col("id").isNotNull()).distinct()


def known_links(neighborhood: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Directed (src, dst) pairs of links whose two ends are neighborhood ids, self-links
    left out, each pair once."""
    ids = vertex_ids(neighborhood)
    edges = undirected_edges(neighbors).where(F.col("src") != F.col("dst"))
    edges = edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    edges = edges.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    return edges.select("src", "dst").distinct()


def delivery_graph(neighborhood: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Adjacency lists: one row per neighborhood id with its name and the sorted
    distinct ids it links to (empty for an isolated neighborhood)."""
    adjacency = known_links(neighborhood, neighbors).groupBy(F.col("src").alias("id")).agg(
        F.array_sort(F.collect_set("dst")).alias("adjacent"))
    names = neighborhood.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("name").alias("name"))
    return names.join(adjacency, "id", "left").select(
        "id", "name", F.coalesce("adjacent", F.array().cast("array<string>")).alias("adjacent"))


def store_landmarks(store: DataFrame, neighborhood: DataFrame) -> DataFrame:
    """Distinct store neighborhoods that are neighborhood ids: the search sources."""
    return (store.select(F.col("neighborhood_id").alias("id")).where(F.col("id").isNotNull()).distinct()
            .join(vertex_ids(neighborhood), "id", "left_semi"))


def _cut(df: DataFrame) -> DataFrame:
    """Materialise one round under the shared checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


def _relaxed(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found`` after every pair that the last step made or shortened has offered its links."""
    return (found.join(links, found["id"] == links["src"]).where("fresh or stays")
            .select(F.col("dst").alias("id"), "landmark", (F.col("route") + F.col("w")).alias("route"),
                    F.when(F.col("stays"), F.col("route")).alias("held"))
            .groupBy("id", "landmark").agg(F.min("route").alias("route"), F.min("held").alias("held"))
            .select("id", "landmark", "route", (F.col("held").isNull() | (F.col("route") < F.col("held"))).alias("fresh")))


def _search(landmarks: pa.Table, links: pa.Table) -> pa.Table:
    """The least distance of every vertex to each of some landmarks."""
    vertices = pc.unique(pa.chunked_array([*landmarks["id"].chunks, *links["src"].chunks], pa.string()))
    graph = Graph(numbers(links["src"], vertices), numbers(links["dst"], vertices), links["w"].to_numpy(), len(vertices))
    start = np.arange(len(landmarks)) * len(vertices) + numbers(landmarks["id"], vertices)
    distance = np.full(len(landmarks) * len(vertices), FAR)
    distance[start] = 0
    graph.shorten(distance, start)
    found = np.flatnonzero(distance < FAR)
    return pa.table({"id": vertices.take(pa.array(found % max(len(vertices), 1))),
                     "landmark": landmarks["id"].take(pa.array(found // max(len(vertices), 1))), "route": distance[found]})


def dealt_out(landmarks: DataFrame, landmark: str, links: DataFrame, shares: int) -> tuple[DataFrame, DataFrame]:
    """Rows of landmarks dealt out to ``shares``, and all links for each share."""
    each = F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share")
    return landmarks.withColumn("share", F.pmod(F.xxhash64(landmark), F.lit(shares)).cast("int")), links.select("*", each)


def least_distances(weighted: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Least total weight from every vertex to each landmark: rows (id, landmark, route).

    ``weighted`` has (src, dst, w) both ways round, with no negative weight.  Unreachable pairs give no row.

    Landmarks are dealt out to tasks, which get all links; beyond ``TASK_ROWS`` links, Spark joins search for all
    landmarks together.
    """
    spark = weighted.sparkSession
    here = written(landmarks.select("id").distinct(), "landmarks")
    links = written(weighted.select("src", "dst", F.col("w").cast("bigint").alias("w")), "search-links")
    size = links.agg(F.count(F.lit(1)).alias("links"), F.count_distinct("src").alias("vertices")).first()
    shares = max(2 * spark.sparkContext.defaultParallelism, here.count() * size["vertices"] // TASK_ROWS)
    if size["links"] > TASK_ROWS:
        return _joined_search(links, here, shares)
    here, links = dealt_out(here, "id", links, shares)
    return here.groupBy("share").cogroup(links.groupBy("share")).applyInArrow(
        _search, "id string, landmark string, route bigint")


def _joined_search(links: DataFrame, landmarks: DataFrame, tasks: int) -> DataFrame:
    """``least_distances`` over links that no single task should hold.

    Bellman-Ford from all landmarks at once, ``STEPS`` links further with each table written.
    A pair that is nearer than every pair still moving, by more than the heaviest link, has only settled
    neighbours: no offer can reach it any more, and it leaves the search.
    """
    stay = links.select("src").union(landmarks).distinct().select(
        "src", F.col("src").alias("dst"), F.lit(0).cast("bigint").alias("w"), F.lit(True).alias("stays"))
    heaviest = links.agg(F.max("w")).first()[0] or 0
    links = written(links.withColumn("stays", F.lit(False)).unionByName(stay), "search-links")
    found = landmarks.select("id", F.col("id").alias("landmark"), F.lit(0).cast("bigint").alias("route"), F.lit(True).alias("fresh"))
    settled = []
    while True:
        found = found.repartition(tasks, "id")
        for _ in range(STEPS):
            found = _relaxed(found, links)
        found = written(found, "distances")
        nearest = found.where("fresh").agg(F.min("route")).first()[0]
        if nearest is None:
            return reduce(DataFrame.unionByName, settled, found.drop("fresh"))
        moving = F.col("route") >= nearest - heaviest
        settled.append(found.where(~moving).drop("fresh"))
        found = found.where(moving)


def landmark_hops(links: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Fewest links from every vertex to each landmark: rows (id, landmark, hops)."""
    return least_distances(links.select("src", "dst", F.lit(1).alias("w")), landmarks).select(
        "id", "landmark", F.col("route").cast("int").alias("hops"))


def route_counts(links: DataFrame, landmarks: DataFrame) -> list[DataFrame]:
    """Per hop count from 0 on, the vertices at that distance from each landmark with the number of
    shortest routes between them: (id, landmark, routes).

    The same search as ``landmark_hops``; the routes of a vertex are those of all its neighbours one
    level nearer, which the aggregation of each round adds up.
    """
    checkpoint_root(links.sparkSession)
    adjacency = links.select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    levels = [_cut(landmarks.select("id", F.col("id").alias("landmark"), F.lit(1.0).alias("routes")).distinct())]
    while True:
        reached = (levels[-1].join(adjacency, levels[-1]["id"] == adjacency["src"])
                   .select(F.col("dst").alias("id"), "landmark", "routes", F.lit(False).alias("seen")))
        known = [level.select("id", "landmark", F.lit(0.0).alias("routes"), F.lit(True).alias("seen"))
                 for level in levels[-2:]]
        step = _cut(reduce(DataFrame.unionByName, known, reached).groupBy("id", "landmark").agg(
            F.sum("routes").alias("routes"), F.max("seen").alias("seen")).where(~F.col("seen")).drop("seen"))
        if step.isEmpty():
            break
        levels.append(step)
    adjacency.unpersist()
    return levels


def _crossed(amounts: list[str], trips: pa.Table, links: pa.Table) -> pa.Table:
    """What the trips to some landmarks bring across each link, in the direction of the landmark."""
    vertices = pc.unique(pa.chunked_array(
        [*trips["landmark"].chunks, *trips["id"].chunks, *links["src"].chunks, *links["dst"].chunks], pa.string()))
    landmarks = pc.unique(trips["landmark"])
    graph = Graph(numbers(links["src"], vertices), numbers(links["dst"], vertices), np.arange(len(links)), len(vertices))
    level = np.arange(len(landmarks)) * len(vertices) + numbers(pa.chunked_array([landmarks]), vertices)
    hops, routes = np.full(len(landmarks) * len(vertices), -1), np.zeros(len(landmarks) * len(vertices))
    hops[level], routes[level], levels = 0, 1, []
    while len(level):
        levels.append(level)
        of, to, _ = graph.around(level)
        fresh = hops[to] < 0
        np.add.at(routes, to[fresh], routes[level][of[fresh]])
        level = np.unique(to[fresh])
        hops[level] = len(levels)

    carried, crossed = np.zeros((len(amounts), len(hops))), np.zeros((len(amounts), len(links)))
    ends = numbers(trips["landmark"], landmarks) * len(vertices) + numbers(trips["id"], vertices)
    for load, name in zip(carried, amounts, strict=True):
        np.add.at(load, ends, trips[name].to_numpy())
    loaded, used = np.zeros(len(hops), bool), np.zeros(len(links), bool)
    loaded[ends] = True
    for level in levels[:0:-1]:
        level = level[loaded[level]]
        of, to, link = graph.around(level)
        nearer = hops[to] == hops[level][of] - 1
        of, to, link = of[nearer], to[nearer], link[nearer]
        for load, total in zip(carried, crossed, strict=True):
            part = load[level][of] * routes[to] / routes[level][of]
            np.add.at(load, to, part)
            np.add.at(total, link, part)
        loaded[to], used[link] = True, True
    return pa.table({"src": links["src"].filter(pa.array(used)), "dst": links["dst"].filter(pa.array(used)),
                     **{name: total[used] for name, total in zip(amounts, crossed, strict=True)}})


def link_load(links: DataFrame, trips: DataFrame, amounts: list[str]) -> DataFrame:
    """What crosses each link when every trip takes all of its shortest routes in equal shares.

    ``trips`` has one row per (id, landmark) with the ``amounts`` that travel between the two; amounts
    must not be null.  Returns (src, dst) with src < dst and the sum of each amount.  Trips without a
    route, or within one vertex, cross nothing.

    Starting with the farthest vertices, what arrives at a vertex is passed to its neighbours one
    level nearer to the landmark, in proportion to the routes that lead through each of them.  Tasks do this for
    some landmarks each, with all links; beyond ``TASK_ROWS`` links, Spark joins do it level by level.
    """
    size = links.agg(F.count(F.lit(1)).alias("links"), F.count_distinct("src").alias("vertices")).first()
    if size["links"] > TASK_ROWS:
        return _joined_load(links, trips, amounts)
    pairs = trips.select("landmark").distinct().count() * size["vertices"]
    shares = max(2 * links.sparkSession.sparkContext.defaultParallelism, pairs // TASK_ROWS)
    dealt, every = dealt_out(trips.select("id", "landmark", *[F.col(a).cast("double").alias(a) for a in amounts]), "landmark",
                             links.select("src", "dst"), shares)
    crossed = dealt.groupBy("share").cogroup(every.groupBy("share")).applyInArrow(
        partial(_crossed, amounts), "src string, dst string, " + ", ".join(f"`{a}` double" for a in amounts))
    return _both_directions(crossed, amounts)


def _both_directions(crossed: DataFrame, amounts: list[str]) -> DataFrame:
    return crossed.groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(
        *[F.sum(a).alias(a) for a in amounts])


def _joined_load(links: DataFrame, trips: DataFrame, amounts: list[str]) -> DataFrame:
    """``link_load`` over links that no single task should hold."""
    levels = route_counts(links, trips.select(F.col("landmark").alias("id")).distinct())
    adjacency = links.select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    carried, crossed = None, []
    for nearer, level in zip(levels[-2::-1], levels[:0:-1]):
        here = trips.join(level.select("id", "landmark"), ["id", "landmark"], "left_semi").select("id", "landmark", *amounts)
        if carried is not None:
            here = here.unionByName(carried)
        here = here.groupBy("id", "landmark").agg(*[F.sum(a).alias(a) for a in amounts]).join(level, ["id", "landmark"])
        through = nearer.select(F.col("id").alias("dst"), "landmark", F.col("routes").alias("own"))
        step = _cut(here.join(adjacency, here["id"] == adjacency["src"]).join(through, ["dst", "landmark"]).select(
            "src", "dst", "landmark", *[(F.col(a) * F.col("own") / F.col("routes")).alias(a) for a in amounts]))
        crossed.append(step)
        carried = step.select(F.col("dst").alias("id"), "landmark", *amounts)
    adjacency.unpersist()
    if not crossed:
        return links.select("src", "dst", *[F.lit(0.0).alias(a) for a in amounts]).limit(0)
    return _both_directions(reduce(DataFrame.unionByName, crossed), amounts)


def hop_table(neighborhood: DataFrame, neighbors: DataFrame, store: DataFrame) -> DataFrame:
    """landmark_hops over the delivery graph with the store neighborhoods as landmarks."""
    return landmark_hops(known_links(neighborhood, neighbors), store_landmarks(store, neighborhood))


def distance_maps(neighborhood: DataFrame, hops: DataFrame) -> DataFrame:
    """One row per neighborhood id with a map landmark -> hops (empty when none is reachable)."""
    maps = hops.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("landmark", "hops"))).alias("distances"))
    return vertex_ids(neighborhood).join(maps, "id", "left").select(
        "id", F.coalesce("distances", F.create_map().cast("map<string,int>")).alias("distances"))


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """(id, component): the smallest id of each vertex's connected component.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among its neighbours and the label of the vertex its label
    names.  Labels only fall, so the rounds end; jumping makes them few.
    Labels are read back from files of known size.  Without them Spark would
    estimate each round's size as the product of the last one's joins, a number
    whose digits double every round until they fill the driver's memory.
    """
    adjacency = links.select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    labels = vertices.select("id").distinct().join(
        adjacency.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("m")), "id", "left")
    labels = written(labels.select("id", F.least("id", F.coalesce("m", "id")).alias("label")), "component-labels")
    while True:
        from_neighbours = (adjacency.join(labels.withColumnRenamed("id", "dst"), "dst")
                           .groupBy(F.col("src").alias("id")).agg(F.min("label").alias("nl")))
        jumped = labels.alias("a").join(labels.alias("b"), F.col("a.label") == F.col("b.id"), "left").select(
            F.col("a.id"), F.col("a.label"), F.col("b.label").alias("jl"))
        nxt = written(jumped.join(from_neighbours, "id", "left").select(
            "id", "label", F.least("label", F.coalesce("jl", "label"), F.coalesce("nl", "label")).alias("new")), "component-labels")
        if nxt.where(F.col("new") < F.col("label")).isEmpty():
            break
        labels = nxt.select("id", F.col("new").alias("label"))
    adjacency.unpersist()
    return nxt.select("id", F.col("new").alias("component"))


def weighted_links(neighborhood: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Directed (src, dst, w): links with both ends known and a distance, both ways,
    the smallest distance per pair."""
    ids = vertex_ids(neighborhood)
    edges = undirected_edges(neighbors).where(F.col("distance").isNotNull() & (F.col("src") != F.col("dst")))
    edges = edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    edges = edges.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    return edges.groupBy("src", "dst").agg(F.min(F.col("distance").cast("bigint")).alias("w"))


def landmark_route_distance(weighted: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Least total link distance from every vertex to each landmark: (id, landmark, route).

    A negative link would make distances fall forever, so it is rejected up front.
    """
    weighted = written(weighted, "weighted-links")
    if not weighted.where(F.col("w") < 0).isEmpty():
        raise ValueError("route distances need non-negative link distances")
    return least_distances(weighted, landmarks)


# DuckDB statement of the hop search, as WITH-clause entries over ``neighborhood``,
# ``neighbors`` and ``store``: ``links`` (known links both ways), ``landmarks``
# and ``hops`` (id, landmark, fewest links).  The walk is bounded by the vertex
# count, which no shortest path can exceed.
LANDMARK_HOPS_SQL = r"""
vid AS (SELECT DISTINCT id FROM neighborhood WHERE id IS NOT NULL),
links AS (
  SELECT DISTINCT src, dst FROM (
    SELECT neighborhood1_id AS src, neighborhood2_id AS dst FROM neighbors
    UNION ALL SELECT neighborhood2_id, neighborhood1_id FROM neighbors) e
  WHERE src <> dst AND src IN (SELECT id FROM vid) AND dst IN (SELECT id FROM vid)),
landmarks AS (SELECT DISTINCT neighborhood_id AS id FROM store WHERE neighborhood_id IN (SELECT id FROM vid)),
walk(id, landmark, hops) AS (
  SELECT id, id, 0 FROM landmarks
  UNION
  SELECT l.dst, w.landmark, w.hops + 1 FROM walk w JOIN links l ON l.src = w.id
  WHERE w.hops < (SELECT count(*) FROM vid)),
hops AS (SELECT id, landmark, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY id, landmark)
"""
