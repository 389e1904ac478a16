"""Which links customers depend on, and where new stores would reach most of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopcart.operators.graph import landmark_hops
from hopcart.session import written

_ROOT = "\u0001stores"  # a vertex that stands for all stores; no neighborhood has this id


def critical_links(links: DataFrame, stores: DataFrame, users: DataFrame) -> DataFrame:
    """Links whose loss leaves vertices without any store: (src, dst, users, neighborhoods), src < dst.

    ``links`` holds (src, dst) both ways, ``stores`` the vertices (id) with a store and ``users`` (id, users).

    All stores hang from one root, so a link is critical if it is the only way between the root and what
    lies behind it.  A breadth-first tree from the root has every such link.  Each link outside the tree
    closes a circle; it gets a random number, which is combined by exclusive or at both its ends and on up
    the tree.  Above the circle the two cancel out, so what arrives at a vertex is 0 exactly where no
    circle passes the link to its parent (but for a chance of 2**-64).
    """
    ids = stores.select("id").distinct()
    to_stores = ids.select(F.lit(_ROOT).alias("src"), F.col("id").alias("dst"))
    links = written(links.select("src", "dst").unionByName(to_stores).unionByName(
        to_stores.select(F.col("dst").alias("src"), F.col("src").alias("dst"))), "rooted-links")
    root = ids.sparkSession.createDataFrame([(_ROOT,)], "id string")
    depth = written(landmark_hops(links, root).select("id", "hops"), "depths")

    above = depth.select(F.col("id").alias("src"), F.col("hops").alias("above"))
    parents = written(links.join(depth.withColumnRenamed("id", "dst"), "dst").join(above, "src").where("above = hops - 1")
                      .groupBy(F.col("dst").alias("id"), "hops").agg(F.min("src").alias("parent")), "tree")
    tree = parents.select(F.least("id", "parent").alias("src"), F.greatest("id", "parent").alias("dst"))
    circles = links.where("src < dst").join(tree, ["src", "dst"], "left_anti").withColumn("mark", F.xxhash64("src", "dst"))
    marks = circles.select(F.explode(F.array("src", "dst")).alias("id"), "mark").groupBy("id").agg(F.bit_xor("mark").alias("mark"))
    nodes = written(parents.join(marks, "id", "left").join(users, "id", "left").select(
        "id", "hops", "parent", F.coalesce("mark", F.lit(0)).alias("mark"), F.coalesce("users", F.lit(0)).alias("users"),
        F.lit(1).alias("neighborhoods")), "tree-vertices")

    deepest, carried, levels = nodes.agg(F.max("hops")).first()[0] or 0, None, []
    for hops in range(deepest, 1, -1):
        here = nodes.where(F.col("hops") == hops).drop("hops")
        if carried is not None:
            here = here.unionByName(carried)
        here = written(here.groupBy("id").agg(F.max("parent").alias("parent"), F.bit_xor("mark").alias("mark"),
                                              F.sum("users").alias("users"), F.sum("neighborhoods").alias("neighborhoods")),
                       "tree-level")
        levels.append(here)
        carried = here.select(F.col("parent").alias("id"), F.lit(None).cast("string").alias("parent"), "mark", "users",
                              "neighborhoods")
    found = reduce(DataFrame.unionByName, levels) if levels else nodes.drop("hops").limit(0)
    return found.where("mark = 0 and users > 0").select(
        F.least("id", "parent").alias("src"), F.greatest("id", "parent").alias("dst"), F.col("users").cast("bigint").alias("users"),
        F.col("neighborhoods").cast("bigint").alias("neighborhoods"))


def choose_sites(reach: DataFrame) -> DataFrame:
    """Sites in order of choice until all users are covered: (rank, site, users_gained, users_left).

    ``reach`` has one row per site and place it covers, with the place's users.  Each choice is the site
    that newly covers most users, the smallest id among equals.

    Sites that share no open place don't influence each other.  So every round chooses all sites that
    beat each other site at all of their places, and the order of choice follows from the gains, which
    never rise.
    """
    open_, chosen = written(reach.select("site", "place", "users"), "open-places"), []
    while not open_.isEmpty():
        gains = written(open_.groupBy("site").agg(F.sum("users").alias("gain")), "site-gains")
        offers = open_.join(gains, "site")
        best = offers.groupBy("place").agg(F.min(F.struct(-F.col("gain"), F.col("site")))["site"].alias("best"))
        won = written(offers.join(best, "place").groupBy("site", "gain").agg(
            F.min(F.col("best") == F.col("site")).alias("everywhere")).where("everywhere").select("site", "gain"), "chosen-sites")
        chosen.append(won)
        covered = open_.join(won, "site", "left_semi").select("place").distinct()
        open_ = written(open_.join(covered, "place", "left_anti"), "open-places")
    if not chosen:
        return reach.select(F.lit(0).alias("rank"), "site", F.col("users").cast("bigint").alias("users_gained"),
                            F.col("users").cast("bigint").alias("users_left")).limit(0)
    order = Window.orderBy(F.desc("gain"), "site")  # one row per chosen site
    rest = order.rowsBetween(1, Window.unboundedFollowing)
    return reduce(DataFrame.unionByName, chosen).select(
        F.row_number().over(order).alias("rank"), "site", F.col("gain").cast("bigint").alias("users_gained"),
        F.coalesce(F.sum("gain").over(rest), F.lit(0)).cast("bigint").alias("users_left"))
