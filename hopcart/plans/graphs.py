"""Jobs over the delivery graph: hop tables, adjacency, reach and road distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.operators import graph as g
from hopcart.sources.tables import Tables


def undirected_edges(spark: SparkSession, root: str) -> DataFrame:
    """Every stored link in both directions with its distance, repeats kept."""
    return g.undirected_edges(Tables(spark, root).neighbors)


def delivery_graph(spark: SparkSession, root: str) -> DataFrame:
    """Adjacency lists of the delivery graph."""
    t = Tables(spark, root)
    return g.delivery_graph(t.neighborhood, t.neighbors)


def landmark_hops(spark: SparkSession, root: str) -> DataFrame:
    """Fewest links from every neighborhood to each neighborhood that holds a store."""
    t = Tables(spark, root)
    return g.hop_table(t.neighborhood, t.neighbors, t.store)


def landmark_distance_map(spark: SparkSession, root: str) -> DataFrame:
    """Per neighborhood, a map from each reachable store neighborhood to its hop count."""
    t = Tables(spark, root)
    return g.distance_maps(t.neighborhood, g.hop_table(t.neighborhood, t.neighbors, t.store))


def _agreeing_users(users: DataFrame) -> DataFrame:
    """Distinct users ids whose rows agree on neighborhood_id, with that neighborhood."""
    from hopcart.operators.resolve import users_by_id

    return users_by_id(users).where("user_agrees").select("id", F.col("user_neighborhood").alias("neighborhood_id"))


def _located_stores(store: DataFrame, neighborhood: DataFrame) -> DataFrame:
    """Stores whose neighborhood_id is a neighborhood id."""
    return store.select("id", "neighborhood_id").join(
        g.vertex_ids(neighborhood).withColumnRenamed("id", "neighborhood_id"), "neighborhood_id", "left_semi")


def neighborhood_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected delivery areas: each neighborhood with the smallest id of its component,
    the component's size and the users and stores that live in it."""
    t = Tables(spark, root)
    vertices = g.vertex_ids(t.neighborhood)
    comp = g.connected_components(vertices, g.known_links(t.neighborhood, t.neighbors))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))

    def residents(df: DataFrame, name: str) -> DataFrame:
        placed = df.select("id", "neighborhood_id").where(F.col("neighborhood_id").isNotNull()).distinct()
        joined = placed.join(comp.withColumnRenamed("id", "neighborhood_id"), "neighborhood_id")
        return joined.select("component", "id").distinct().groupBy("component").agg(F.count(F.lit(1)).alias(name))

    out = (comp.join(sizes, "component").join(residents(t.users, "users"), "component", "left")
           .join(residents(t.store, "stores"), "component", "left"))
    return out.select("id", "component", "size", F.coalesce("users", F.lit(0)).alias("users"),
                      F.coalesce("stores", F.lit(0)).alias("stores"))


def store_eccentricity(spark: SparkSession, root: str) -> DataFrame:
    """For each located store: neighborhoods it reaches, those it cannot, and the hop count
    of the farthest one it reaches."""
    t = Tables(spark, root)
    hops = g.hop_table(t.neighborhood, t.neighbors, t.store)
    reach = hops.groupBy(F.col("landmark").alias("neighborhood_id")).agg(
        F.count(F.lit(1)).alias("reachable"), F.max("hops").alias("eccentricity"))
    total = g.vertex_ids(t.neighborhood).count()
    stores = _located_stores(t.store, t.neighborhood).join(reach, "neighborhood_id", "left")
    return stores.select(
        "id", "neighborhood_id", F.coalesce("reachable", F.lit(0)).alias("reachable"),
        (F.lit(total) - F.coalesce("reachable", F.lit(0))).cast("bigint").alias("unreachable"),
        F.coalesce("eccentricity", F.lit(0)).cast("int").alias("eccentricity"))


def nearest_store_per_user(spark: SparkSession, root: str) -> DataFrame:
    """For each customer, the store reachable in the fewest hops (ties: smallest store id),
    with how many stores share that distance.

    The nearest store is found per neighborhood (neighborhoods x store neighborhoods rows)
    and then joined to the users, so the work does not grow with users x stores.
    """
    t = Tables(spark, root)
    hops = g.hop_table(t.neighborhood, t.neighbors, t.store)
    stores = _located_stores(t.store, t.neighborhood)
    per_store = hops.join(stores.select(F.col("id").alias("store"), F.col("neighborhood_id").alias("landmark")),
                          "landmark")
    at_hops = per_store.groupBy("id", "hops").agg(F.min("store").alias("store"), F.count(F.lit(1)).alias("stores"))
    best = at_hops.groupBy("id").agg(F.min(F.struct("hops", "store", "stores")).alias("b"))
    nearest = best.select(F.col("id").alias("neighborhood_id"), F.col("b.store").alias("nearest_store"),
                          F.col("b.hops").alias("hops"), F.col("b.stores").alias("stores_at_min"))
    located_users = _agreeing_users(t.users).join(
        g.vertex_ids(t.neighborhood).withColumnRenamed("id", "neighborhood_id"), "neighborhood_id", "left_semi")
    return located_users.join(nearest, "neighborhood_id", "left").select(
        F.col("id").alias("user_id"), "nearest_store", F.col("hops").cast("int").alias("hops"),
        F.coalesce("stores_at_min", F.lit(0)).cast("bigint").alias("stores_at_min"))


def store_users_by_hops(spark: SparkSession, root: str) -> DataFrame:
    """How many customers each located store reaches at each hop count; customers it cannot
    reach (or whose neighborhood is missing or unknown) fall under a null hop count."""
    t = Tables(spark, root)
    hops = g.hop_table(t.neighborhood, t.neighbors, t.store)
    users = _agreeing_users(t.users)
    per_nb = users.groupBy("neighborhood_id").agg(F.count(F.lit(1)).alias("n"))
    total = users.count()
    stores = _located_stores(t.store, t.neighborhood)
    reached = (stores.select(F.col("id").alias("id_store"), F.col("neighborhood_id").alias("landmark"))
               .join(hops, "landmark")
               .join(per_nb.withColumnRenamed("neighborhood_id", "id"), "id")
               .groupBy("id_store", "hops").agg(F.sum("n").alias("users")))
    covered = reached.groupBy("id_store").agg(F.sum("users").alias("covered"))
    rest = (stores.select(F.col("id").alias("id_store")).join(covered, "id_store", "left")
            .select("id_store", F.lit(None).cast("int").alias("hops"),
                    (F.lit(total) - F.coalesce("covered", F.lit(0))).alias("users"))
            .where(F.col("users") > 0))
    return reached.select("id_store", F.col("hops").cast("int"), F.col("users").cast("bigint")).unionByName(
        rest.select("id_store", "hops", F.col("users").cast("bigint")))


def weighted_order_distance(spark: SparkSession, root: str) -> DataFrame:
    """Road distance of each resolvable order: the least total link distance between the
    customer's and the store's neighborhoods (null without a path), beside its hop count."""
    from hopcart.plans.quoting import quotes

    t = Tables(spark, root)
    q = quotes(t)
    routes = g.landmark_route_distance(g.weighted_links(t.neighborhood, t.neighbors),
                                       g.store_landmarks(t.store, t.neighborhood))
    r = routes.select(F.col("id").alias("__u"), F.col("landmark").alias("__s"), "route")
    out = q.join(r, (q["user_neighborhood"] == r["__u"]) & (q["store_neighborhood"] == r["__s"]), "left")
    return out.select("seq", "id", "hops", F.col("route").alias("route_distance"))


def new_neighbor_links(spark: SparkSession, root: str) -> DataFrame:
    """Neighborhood pairs that customers order across but that no stored link joins
    directly, once each (smaller id first), with the number of quotes between them."""
    from hopcart.plans.quoting import quotes

    t = Tables(spark, root)
    q = quotes(t).where(F.col("user_neighborhood") != F.col("store_neighborhood"))
    pairs = q.select(F.least("user_neighborhood", "store_neighborhood").alias("neighborhood1_id"),
                     F.greatest("user_neighborhood", "store_neighborhood").alias("neighborhood2_id"))
    counted = pairs.groupBy("neighborhood1_id", "neighborhood2_id").agg(F.count(F.lit(1)).alias("orders"))
    stored = t.neighbors.select(F.least("neighborhood1_id", "neighborhood2_id").alias("neighborhood1_id"),
                                F.greatest("neighborhood1_id", "neighborhood2_id").alias("neighborhood2_id"))
    return counted.join(stored, ["neighborhood1_id", "neighborhood2_id"], "left_anti")


def _graph_sql(select: str) -> str:
    return "WITH RECURSIVE " + g.LANDMARK_HOPS_SQL + select


UNDIRECTED_EDGES_SQL = """
SELECT neighborhood1_id AS src, neighborhood2_id AS dst, distance FROM neighbors
UNION ALL SELECT neighborhood2_id, neighborhood1_id, distance FROM neighbors
"""

DELIVERY_GRAPH_SQL = _graph_sql(""",
names AS (SELECT id, min(name) AS name FROM neighborhood WHERE id IS NOT NULL GROUP BY id)
SELECT n.id, n.name, coalesce(list_sort(list(l.dst) FILTER (WHERE l.dst IS NOT NULL)), []) AS adjacent
FROM names n LEFT JOIN links l ON l.src = n.id GROUP BY n.id, n.name
""")

LANDMARK_DISTANCE_MAP_SQL = _graph_sql("""
SELECT v.id, coalesce(map_from_entries(list((h.landmark, h.hops)) FILTER (WHERE h.landmark IS NOT NULL)),
                      MAP {}) AS distances
FROM vid v LEFT JOIN hops h ON h.id = v.id GROUP BY v.id
""")

STORE_ECCENTRICITY_SQL = _graph_sql("""
SELECT s.id, s.neighborhood_id, count(h.id) AS reachable, (SELECT count(*) FROM vid) - count(h.id) AS unreachable,
       coalesce(max(h.hops), 0) AS eccentricity
FROM store s JOIN vid v ON v.id = s.neighborhood_id LEFT JOIN hops h ON h.landmark = s.neighborhood_id
GROUP BY s.id, s.neighborhood_id
""")

NEIGHBORHOOD_COMPONENTS_SQL = """
WITH RECURSIVE vid AS (SELECT DISTINCT id FROM neighborhood WHERE id IS NOT NULL),
links AS (
  SELECT DISTINCT src, dst FROM (
    SELECT neighborhood1_id AS src, neighborhood2_id AS dst FROM neighbors
    UNION ALL SELECT neighborhood2_id, neighborhood1_id FROM neighbors) e
  WHERE src <> dst AND src IN (SELECT id FROM vid) AND dst IN (SELECT id FROM vid)),
reach(id, other) AS (SELECT id, id FROM vid UNION SELECT l.dst, r.other FROM reach r JOIN links l ON l.src = r.id),
comp AS (SELECT id, min(other) AS component FROM reach GROUP BY id),
sizes AS (SELECT component, count(*) AS size FROM comp GROUP BY component),
u AS (SELECT c.component, count(DISTINCT x.id) AS users FROM users x JOIN comp c ON c.id = x.neighborhood_id
      GROUP BY c.component),
s AS (SELECT c.component, count(DISTINCT x.id) AS stores FROM store x JOIN comp c ON c.id = x.neighborhood_id
      GROUP BY c.component)
SELECT comp.id, comp.component, sizes.size, coalesce(u.users, 0) AS users, coalesce(s.stores, 0) AS stores
FROM comp JOIN sizes USING (component) LEFT JOIN u USING (component) LEFT JOIN s USING (component)
"""

_AGREEING_USERS_SQL = """,
agree AS (SELECT id, min(neighborhood_id) AS nb FROM (SELECT DISTINCT id, neighborhood_id FROM users)
          GROUP BY id HAVING count(*) = 1),
located AS (SELECT s.id, s.neighborhood_id FROM store s JOIN vid v ON v.id = s.neighborhood_id)
"""

NEAREST_STORE_PER_USER_SQL = _graph_sql(_AGREEING_USERS_SQL + """,
cand AS (SELECT a.id AS user_id, l.id AS store, h.hops FROM agree a JOIN vid v ON v.id = a.nb
         JOIN hops h ON h.id = a.nb JOIN located l ON l.neighborhood_id = h.landmark)
SELECT a.id AS user_id, b.store AS nearest_store, b.hops,
       coalesce((SELECT count(*) FROM cand c WHERE c.user_id = a.id AND c.hops = b.hops), 0) AS stores_at_min
FROM agree a JOIN vid v ON v.id = a.nb
LEFT JOIN (SELECT user_id, arg_min(store, (hops, store)) AS store, min(hops) AS hops FROM cand GROUP BY user_id) b
  ON b.user_id = a.id
""")

STORE_USERS_BY_HOPS_SQL = _graph_sql(_AGREEING_USERS_SQL + """
SELECT l.id AS id_store, h.hops, count(*) AS users
FROM located l CROSS JOIN agree a LEFT JOIN hops h ON h.landmark = l.neighborhood_id AND h.id = a.nb
GROUP BY l.id, h.hops
""")

def _quote_sql(select: str) -> str:
    from hopcart.plans.quoting import quoting_sql

    return quoting_sql(select)


NEW_NEIGHBOR_LINKS_SQL_SELECT = """
SELECT least(user_neighborhood, store_neighborhood) AS neighborhood1_id,
       greatest(user_neighborhood, store_neighborhood) AS neighborhood2_id, count(*) AS orders
FROM quotes q
WHERE user_neighborhood <> store_neighborhood
  AND NOT EXISTS (SELECT 1 FROM neighbors n
                  WHERE least(n.neighborhood1_id, n.neighborhood2_id) = least(q.user_neighborhood, q.store_neighborhood)
                    AND greatest(n.neighborhood1_id, n.neighborhood2_id)
                        = greatest(q.user_neighborhood, q.store_neighborhood))
GROUP BY 1, 2
"""

WEIGHTED_ORDER_DISTANCE_SQL_SELECT = """,
wl AS (SELECT src, dst, min(CAST(distance AS BIGINT)) AS w FROM (
         SELECT neighborhood1_id AS src, neighborhood2_id AS dst, distance FROM neighbors
         UNION ALL SELECT neighborhood2_id, neighborhood1_id, distance FROM neighbors) e
       WHERE distance IS NOT NULL AND src <> dst AND src IN (SELECT id FROM vid) AND dst IN (SELECT id FROM vid)
       GROUP BY src, dst),
road(id, landmark, d) AS (
  SELECT id, id, CAST(0 AS BIGINT) FROM landmarks
  UNION
  SELECT wl.dst, r.landmark, r.d + wl.w FROM road r JOIN wl ON wl.src = r.id
  WHERE r.d + wl.w <= (SELECT coalesce(sum(w), 0) FROM wl)),
best AS (SELECT id, landmark, min(d) AS d FROM road GROUP BY id, landmark)
SELECT q.seq, q.id, q.hops, b.d AS route_distance
FROM quotes q LEFT JOIN best b ON b.id = q.user_neighborhood AND b.landmark = q.store_neighborhood
"""

NEW_NEIGHBOR_LINKS_SQL = _quote_sql(NEW_NEIGHBOR_LINKS_SQL_SELECT)
WEIGHTED_ORDER_DISTANCE_SQL = _quote_sql(WEIGHTED_ORDER_DISTANCE_SQL_SELECT)
